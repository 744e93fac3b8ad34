"""Mending broken references: known source IDs close in spelling to unknown ones.

Two IDs at most d edits apart become equal after at most d deletions on each
side. So every ID has a key for each spelling that up to d deletions leave,
IDs sharing one are compared, and no other pair needs a look. For 14
characters and two deletions that is about a hundred keys for each ID. Nearly
all IDs are known ones unlike any unknown ID, so a bitmap of the unknown IDs'
keys drops theirs where they are made, and few are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.operators.joins import heavy_keys, join_dimension

#: Bits of the bitmap for each key, and the exponents of its least and greatest size (32 MB).
BITS_PER_KEY, LEAST_BITS, MOST_BITS = 32, 16, 28
#: Bytes of each block that Spark's bitmap functions make.
BLOCK = 4096


def shortened(words: list[str], deletions: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all spellings left by at most `deletions` deletions of single characters.

    Yields (places in `words`, hashes) for words of equal length, with one
    column for each word and one row for each choice of characters to delete.
    """
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    for size in np.unique(sizes).tolist():
        alike = np.flatnonzero(sizes == size)
        step = max(1, 200_000 // sum(comb(size, k) for k in range(deletions + 1)))
        for places in np.split(alike, range(step, len(alike), step)):
            text = "".join([words[i] for i in places.tolist()])
            letters = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").reshape(len(places), size)
            # left[k] has the hashes of what k deletions leave of the letters read so far.
            left = [np.full((int(k == 0), len(places)), 1, dtype=np.uint64) for k in range(deletions + 1)]
            for letter in letters.T.astype(np.uint64):
                kept = [x * np.uint64(0x9E3779B97F4A7C15) + letter for x in left]
                left = [kept[0], *(np.concatenate(both) for both in zip(kept[1:], left))]
            hashes = np.concatenate(left)
            hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            yield places, hashes ^ (hashes >> np.uint64(32))


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap with two bits set for each `_key`; its size follows their number, up to 32 MB."""
    size = min(MOST_BITS, max(LEAST_BITS, (BITS_PER_KEY * keys.count()).bit_length()))
    # Spark's bitmap functions count from 1.
    high = F.shiftrightunsigned("_key", 64 - size) + 1
    low = F.col("_key").bitwiseAND(F.lit(2**size - 1)) + 1
    blocks = (
        keys.select(F.explode(F.array(high, low)).alias("_bit"))
        .groupBy(F.bitmap_bucket_number("_bit").alias("number"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("bits"))
    )
    bitmap = np.zeros((2**size // 8 // BLOCK, BLOCK), dtype=np.uint8)
    for number, bits in blocks.collect():
        bitmap[number - 1] = np.frombuffer(bits, dtype=np.uint8)
    return bitmap.reshape(-1)


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether both bits of each hash are set: always for keys of the bitmap, seldom for others."""
    size = (8 * len(bitmap)).bit_length() - 1

    def is_set(bit: np.ndarray) -> np.ndarray:
        return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1

    found = is_set(hashes >> np.uint64(64 - size))
    found[found] = is_set(hashes[found] & np.uint64(2**size - 1))
    return found


def spelling_keys(ids: DataFrame, name: str, deletions: int, among: DataFrame | None = None) -> DataFrame:
    """Each `source_id` as `name` with the `_key` of every spelling that up to `deletions` deletions leave.

    With `among`, such a table of other IDs, keys that it lacks are left out, but for a few.
    """
    bitmap = None if among is None else ids.sparkSession.sparkContext.broadcast(key_bitmap(among))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, hashes in shortened(batch.column(0).to_pylist(), deletions):
                row, at = np.nonzero(np.ones(hashes.shape, dtype=bool) if bitmap is None else in_bitmap(bitmap.value, hashes))
                # Deleting either of two equal neighbours leaves the same spelling.
                found = np.unique(np.rec.fromarrays([places[at], hashes[row, at].view(np.int64)], names="place,key"))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(found.place)), pa.array(found.key)], [name, "_key"])

    return ids.select("source_id").where(F.col("source_id").isNotNull()).mapInArrow(keys, f"{name} string, _key long")


def suggest_project_sources(projects: DataFrame, sources: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each project with an unknown source, the known source IDs fewest edits away.

    Only IDs at most `max_distance` edits away count; a project without any
    gives one row with NULL and 0 suggestions. Case and white space matter.
    """
    orphans = projects.select("project_id", "source_id").join(
        sources.select("source_id"), "source_id", "left_anti"
    ).checkpoint(eager=True)
    unknown = spelling_keys(orphans.select("source_id").distinct(), "source_id", max_distance).checkpoint(eager=True)
    known = spelling_keys(sources, "suggested_source_id", max_distance, among=unknown)
    distance = F.levenshtein("source_id", "suggested_source_id", max_distance)
    close = (
        unknown.join(known, "_key")
        .select("source_id", "suggested_source_id", distance.alias("distance"))
        .where(F.col("distance") >= 0)
        .distinct()
    )
    # An ID has few neighbours within a few edits, however many projects or sources there are.
    of_id = Window.partitionBy("source_id")
    closest = (
        close.withColumn("_least", F.min("distance").over(of_id))
        .where(F.col("distance") == F.col("_least"))
        .withColumn("suggestions", F.count(F.lit(1)).over(of_id))
        .drop("_least")
    )
    return join_dimension(orphans, closest, "source_id", "left", heavy_keys(orphans, "source_id")).select(
        "project_id", "source_id", "suggested_source_id", "distance",
        F.coalesce("suggestions", F.lit(0)).cast("long").alias("suggestions"),
    )


# Reference SQL (DuckDB): compares every unknown ID with every source.
SUGGEST_PROJECT_SOURCES_SQL = """
WITH orphans AS (
  SELECT project_id, source_id FROM backlog_projects p
  WHERE NOT EXISTS (SELECT 1 FROM water_sources s WHERE s.source_id = p.source_id)
), pairs AS (
  SELECT o.source_id, s.source_id AS suggested, levenshtein(o.source_id, s.source_id) AS distance
  FROM (SELECT DISTINCT source_id FROM orphans) o, (SELECT DISTINCT source_id FROM water_sources) s
), best AS (
  SELECT *, count(*) OVER (PARTITION BY source_id) AS n FROM (
    SELECT * FROM pairs WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY source_id))
)
SELECT o.project_id, o.source_id, b.suggested, b.distance, coalesce(b.n, 0)
FROM orphans o LEFT JOIN best b ON b.source_id = o.source_id
"""
