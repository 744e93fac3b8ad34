"""Near-duplicate documents by SimHash and multi-index hashing.

A fingerprint is cut into two halves. Two fingerprints that differ in at most
two bits differ in at most one bit in one half, so looking up each half and
its 32 neighbours in a table of halves finds all of them; complete distances
are then checked.

A half shared by very many fingerprints would pair them all. Fingerprints
that meet such a crowded half are instead grouped by their whole neighbours
one bit away: two fingerprints share such a neighbour exactly if they differ
in at most two bits, and no group can hold more than 65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.components import components
from wellspring.llm.simhash import fingerprint, joined_shingles, shingle_hashes
from wellspring.llm.tables import released, saved, text_groups

DISTANCE = 2
#: Fingerprints with one half in common from which the half counts as crowded.
CROWDED = 50


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of each document's lower-cased (A-Z) word shingles."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [
                fingerprint(shingle_hashes(joined_shingles(text.encode().lower().split(), shingle)))
                for _, texts in text_groups(batch)
                for text in texts
            ]
            found = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(released(compute), f"doc_id {id_type}, fingerprint long")


def close_pairs(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Edges (a, b) that link all distinct fingerprints (column fp) differing in at most two bits.

    Fingerprints that meet a crowded half are linked through shared
    neighbours: those pairs are joined directly or through a third one.
    """
    halves = F.array(
        F.struct(F.lit(0).alias("half"), F.shiftrightunsigned("fp", 32).alias("value")),
        F.struct(F.lit(1).alias("half"), F.col("fp").bitwiseAND(0xFFFFFFFF).alias("value")),
    )
    table = prints.select("fp", F.explode(halves).alias("h")).select("fp", "h.*")
    shared = table.groupBy("half", "value").agg(F.count("*").alias("n"))
    ball = table.select("fp", "half", F.explode(_flipped("value", 32)).alias("value"))
    full = saved(shared.where(F.col("n") > crowded).select("half", "value"), "crowded-halves")
    free = table.join(full, ["half", "value"], "left_anti").withColumnRenamed("fp", "b")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    near = ball.withColumnRenamed("fp", "a").join(free, ["half", "value"]).where((F.col("a") != F.col("b")) & (apart <= DISTANCE)).select("a", "b")
    if full.isEmpty():
        return near
    met = ball.join(full, ["half", "value"], "left_semi").select("fp").distinct()
    around = met.select("fp", F.explode(_flipped("fp", 64)).alias("neighbour"))
    groups = around.groupBy("neighbour").agg(F.collect_list("fp").alias("members")).where(F.size("members") > 1)
    linked = groups.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b")
    return near.union(linked.distinct())


def _flipped(value: str, bits: int):
    """The value itself and each value one bit away."""
    return F.expr(f"concat(array({value}), transform(sequence(0, {bits - 1}), i -> {value} ^ shiftleft(1L, i)))")


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most two bits are linked, and
    component_id is the smallest doc_id reachable over such links. Null, empty
    and blank texts have fingerprint zero and are linked like any other.
    Repeated rows are kept; null ids keep their rows and never name a component,
    unless no document in it has an id. Other columns are ignored.
    """
    found = saved(fingerprints(docs, shingle), "fingerprints")
    distinct = saved(found.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    linked = components(close_pairs(distinct.select("fp"))).toDF("fp", "class")
    classes = saved(distinct.join(linked, "fp", "left").withColumn("class", F.coalesce("class", "fp")), "classes")
    names = classes.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    named = classes.join(names, "class").select(F.col("fp").alias("fingerprint"), "component_id")
    return found.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The documents without near copies: of each component the one with the smallest doc_id stays.

    Of rows that repeat a doc_id one stays. Documents without an id cannot be
    told apart, so all of them stay.
    """
    groups = saved(near_duplicates(docs, shingle), "near-duplicates")
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    if groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))
