"""Finding benchmark passages in documents.

Every stretch of a document that is as long as a benchmark item gets a
SimHash fingerprint of its five-word shingles. A table of fingerprint blocks
finds all items of that length within a radius, and the shingles themselves then decide.

Only stretches that have a shingle in common with an item are worth a
fingerprint: without one their similarity is zero. Benchmarks are a stated
set of queries; they pass over the documents in blocks of bounded size.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wellspring.llm.simhash import fingerprint, joined_shingles, shingle_hashes
from wellspring.llm.tables import released, text_groups

SHINGLE = 5
SIMILARITY = 0.8
#: Largest distance of fingerprints that are compared in full. Shingles alike by 0.8 give about 13 differing bits.
RADIUS = 23
#: Fingerprints are looked up by bytes: within the radius, one of the eight differs in RADIUS // 8 bits at most.
NEAR_BYTE = [sum(1 << b for b in bits) for n in range(RADIUS // 8 + 1) for bits in combinations(range(8), n)]
#: Bytes of benchmark text that each task holds at once.
BLOCK_BYTES = 8_000_000


def words_of(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


class PassageFinder:
    """One block of benchmark items, ready to be looked for in texts."""

    def __init__(self, items: list[Row]):
        self.ids, self.counts, self.prints = [], [], []
        self.word_ids: dict[str, int] = {}
        # By length in words, block and byte: only items as long as a stretch are compared with it.
        self.table: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        places = defaultdict(list)
        for row in items:
            words = words_of(row["text"] or "")
            if len(words) < SHINGLE:
                continue
            shingles = joined_shingles([w.encode() for w in words], SHINGLE)
            item, mark = len(self.ids), fingerprint(shingle_hashes(shingles))
            self.ids.append(row["item_id"])
            self.counts.append(Counter(shingles))
            self.prints.append(mark)
            for block, byte in enumerate(mark.to_bytes(8, "big")):
                for flip in NEAR_BYTE:
                    self.table[len(words), block, byte ^ flip].append(item)
            numbers = np.array([self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words], dtype=np.uint64)
            for at, key in enumerate(self._keys(numbers).tolist()):
                places[key].append((at, len(words)))
        self.keys, self.places = np.array(sorted(places), dtype=np.uint64), dict(places)

    @staticmethod
    def _keys(numbers: np.ndarray) -> np.ndarray:
        """One number for each run of SHINGLE words; runs with an unknown word (0) give 0."""
        n = len(numbers) - SHINGLE + 1
        key, known = np.zeros(n, dtype=np.uint64), np.ones(n, dtype=bool)
        for i in range(SHINGLE):
            key = key * np.uint64(0x9E3779B97F4A7C15) + numbers[i : i + n]
            known &= numbers[i : i + n] > 0
        return np.where(known, key, np.uint64(0))

    def find(self, text: str) -> dict[int, tuple[float, int]]:
        """For each item in the text: (similarity, first word) of the stretch most like it."""
        words = words_of(text)
        if len(words) < SHINGLE or not len(self.keys):
            return {}
        get = self.word_ids.get
        keys = self._keys(np.fromiter((get(w, 0) for w in words), dtype=np.uint64, count=len(words)))
        shared = np.flatnonzero(keys)
        at = np.minimum(np.searchsorted(self.keys, keys[shared]), len(self.keys) - 1)
        shared = shared[self.keys[at] == keys[shared]]
        stretches = {(max(0, i - before), size) for i in shared.tolist() for before, size in self.places[int(keys[i])]}
        best: dict[int, tuple[float, int]] = {}
        for start, size in sorted(stretches):
            shingles = joined_shingles([w.encode() for w in words[start : start + size]], SHINGLE)
            mark, counts = fingerprint(shingle_hashes(shingles)), Counter(shingles)
            near = set().union(*(self.table.get((size, block, byte), ()) for block, byte in enumerate(mark.to_bytes(8, "big"))))
            for item in near:
                if (mark ^ self.prints[item]).bit_count() > RADIUS:
                    continue
                common = (counts & self.counts[item]).total()
                alike = 2 * common / (len(shingles) + self.counts[item].total())
                if alike >= SIMILARITY and alike > best.get(item, (0.0, 0))[0]:
                    best[item] = (alike, start)
        return best


def _blocks(benchmark: DataFrame) -> Iterator[PassageFinder]:
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // BLOCK_BYTES
    for i in range(n):
        yield PassageFinder(benchmark.where(F.pmod(F.xxhash64("text"), F.lit(n)) == i).select("item_id", "text").collect())


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each benchmark item found in a document: doc_id, item_id, first_word (from 0) and similarity.

    Similarity is twice the shingles in common over those of both sides,
    counting repeats; from 0.8 a stretch counts as the item. Case and
    punctuation don't matter. Documents without a passage have no row;
    repeated rows are reported each time. Null texts and items of fewer than
    five words match nothing. Other columns are ignored.
    """
    id_type, item_type = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (benchmark, "item_id")))

    def search(finder: PassageFinder) -> DataFrame:
        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(i, item, *hit) for i, text in _numbered(batch) for item, hit in finder.find(text).items()]
                at, item, alike, start = zip(*found) if found else [[]] * 4
                ids = pa.array([finder.ids[i] for i in item])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(at, pa.int64())), ids.cast(pa.int64()) if item_type == "bigint" else ids.cast(pa.string()), pa.array(start, pa.int64()), pa.array(alike, pa.float64())],
                    ["doc_id", "item_id", "first_word", "similarity"],
                )

        kind = "long" if item_type == "bigint" else "string"
        return docs.select("doc_id", "text").mapInArrow(released(look), f"doc_id {id_type}, item_id {kind}, first_word long, similarity double")

    found = [search(finder) for finder in _blocks(benchmark)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    for finder in _blocks(benchmark):
        docs = docs.mapInArrow(released(_without(finder)), docs.schema)
    return docs


def _without(finder: PassageFinder):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not finder.find(text) for _, text in _numbered(batch)], pa.bool_()))

    return keep


def _numbered(batch: pa.RecordBatch) -> Iterator[tuple[int, str]]:
    return ((first + i, text) for first, texts in text_groups(batch) for i, text in enumerate(texts))
