"""Operators against brute-force Python, on small rows the tests build (odd rows included)."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.test_partitioning import shuffle_partitions
from wellspring.functions.arithmetic import rounded_percent
from wellspring.operators.histograms import histogram_medians, histogram_quantiles
from wellspring.operators.integrity import (
    assign_ids,
    cascade_delete,
    cascade_update,
    check_allowed_values,
    check_foreign_key,
    check_max_length,
    check_primary_key,
)
from wellspring.operators.latest import pick_per_key


def exact_percent(a: int, b: int):
    if b == 0:
        return None
    q = Fraction(100 * a, b)
    sign = -1 if q < 0 else 1
    return sign * math.floor(abs(q) + Fraction(1, 2))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(-10**15, 10**15)), min_size=1, max_size=300))
def test_rounded_percent_is_exact(spark, pairs):
    pairs = pairs + [(23, 40), (1, 8), (51, 101), (5, 0), (0, 0), (-23, 40)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(rounded_percent(F.col("a"), F.col("b"))).collect()]
    assert got == [exact_percent(a, b) for a, b in pairs]


def test_rounded_percent_null_operands(spark):
    df = spark.createDataFrame([(None, 3), (3, None)], "a long, b long")
    assert [r[0] for r in df.select(rounded_percent(F.col("a"), F.col("b"))).collect()] == [None, None]


def test_assign_ids_are_consecutive_and_independent_of_ranges(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None, "c"]), rnd.randint(0, 50)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k string, v int")
    order = [F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first()]
    results = []
    for ranges in (1, 3, 7):
        out = assign_ids(df, order, start_after=100, id_col="id", ranges=ranges)
        results.append(sorted((r["id"], r["k"], r["v"]) for r in out.collect()))
    assert results[0] == results[1] == results[2]
    ids = [r[0] for r in results[0]]
    assert ids == list(range(101, 101 + len(rows)))
    keys = [((k is not None), k or "", v) for _, k, v in results[0]]
    assert keys == sorted(keys)


def brute_rank(rows):
    out = {}
    for i, (g, v) in enumerate(rows):
        same = [w for h, w in rows if h == g]
        smaller = sum(1 for w in same if (w is None and v is not None) or (w is not None and v is not None and w < v))
        out[i] = 1 + smaller
    return out


def test_pick_per_key_latest_with_ties(spark):
    df = spark.createDataFrame(
        [("a", 1, 10, "old"), ("a", 2, 10, "new"), ("a", 2, 11, "newest"), ("b", None, 1, "only")],
        "k string, t int, tie int, v string",
    )
    got = {r["k"]: r["v"] for r in pick_per_key(df, ["k"], [F.col("t"), F.col("tie")], ["v"]).collect()}
    assert got == {"a": "newest", "b": "only"}


def test_integrity_checks_find_planted_violations(spark):
    # Made-up project rows with planted problems.
    rows = [
        (1, "S1", "Backlog", "Town"),
        (1, "S2", "complete", "T" * 31),
        (None, "S3", " Backlog", "x" * 30),
        (4, None, None, "ok"),
        (5, "ZZ", "Cancelled", "ok"),
    ]
    df = spark.createDataFrame(rows, "project_id long, source_id string, source_status string, town string")
    keys = {(r[0], r[1]) for r in check_primary_key(df, "project_id").collect()}
    assert keys == {(1, 2), (None, 1)}
    bad = {r["project_id"] for r in check_allowed_values(df, "source_status", ["Backlog", "In progress", "Complete"]).collect()}
    assert bad == {None, 5}
    widths = [tuple(r) for r in check_max_length(df, {"town": 30}, "project_id").collect()]
    assert widths == [(1, "town", 31, 30)]
    parents = spark.createDataFrame([("S1",), ("S2",), ("S3",)], "source_id string")
    assert [r["project_id"] for r in check_foreign_key(df, parents, "source_id").collect()] == [5]
    deleted = spark.createDataFrame([("S1",)], "source_id string")
    assert sorted(r["source_id"] or "" for r in cascade_delete(df, deleted, "source_id").collect()) == ["", "S2", "S3", "ZZ"]
    mapping = spark.createDataFrame([("S2", "R2")], "source_id string, new_id string")
    updated = cascade_update(df, mapping, "source_id", "new_id")
    assert updated.columns == df.columns
    assert sorted(r["source_id"] or "" for r in updated.collect()) == ["", "R2", "S1", "S3", "ZZ"]


def test_histogram_quantiles_pick_the_ranked_value(spark):
    rnd = random.Random(5)
    values = [rnd.randint(0, 60) for _ in range(501)]
    counts = Counter(values)
    df = spark.createDataFrame([("t", v, c) for v, c in counts.items()], "g string, v int, c long")
    row = histogram_quantiles(df, ["g"], "v", "c", {"p50": 0.5, "p90": 0.9}).first()
    ordered = sorted(values)
    assert row["n"] == 501
    assert row["p50"] == ordered[math.ceil(0.5 * 501) - 1]
    assert row["p90"] == ordered[math.ceil(0.9 * 501) - 1]


def test_histogram_medians_take_the_mean_of_the_middle_two(spark):
    counts = [("a", "x", 1, 2), ("a", "x", 4, 1), ("a", "x", 9, 1), ("a", "y", 7, 3), (None, "y", 5, 1), (None, "y", 6, 2)]
    df = spark.createDataFrame(counts, "g string, h string, v int, c long")
    medians = {(r["g"], r["h"]): r["m"] for r in histogram_medians(df, ["g", "h"], "v", "c", "m").collect()}
    assert medians == {("a", "x"): 2.5, ("a", "y"): 7.0, (None, "y"): 6.0}


def test_salted_join_equals_plain_join(spark):
    from wellspring.operators.joins import heavy_keys, join_dimension

    rnd = random.Random(13)
    # Made-up facts: one key holds a third of the rows; some keys are NULL or unknown.
    keys = ["hot"] * 400 + [rnd.choice(["a", "b", "c", "gone", None]) for _ in range(800)]
    fact = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i int, k string").repartition(5)
    dim = spark.createDataFrame([("hot", 1), ("a", 2), ("b", 3), ("c", 4)], "k string, v int")
    hot = heavy_keys(fact, "k", 0.2)
    assert hot == ["hot"]
    for how in ("inner", "left"):
        plain = sorted(tuple(r) for r in fact.join(dim, "k", how).select("i", "k", "v").collect())
        salted = sorted(
            tuple(r) for r in join_dimension(fact, dim, "k", how, hot, spread=7).select("i", "k", "v").collect()
        )
        assert salted == plain


def test_join_drops_copies_in_its_own_shuffle(spark):
    from wellspring.operators.joins import join_dimension

    # Made-up facts: every row comes twice; some keys are NULL or unknown.
    rows = [(i, k) for i, k in enumerate(["hot", "hot", "hot", "a", "gone", None] * 20)]
    fact = spark.createDataFrame(rows * 2, "i int, k string").repartition(5)
    dim = spark.createDataFrame([("hot", 1), ("a", 2)], "k string, v int")
    for how in ("inner", "left"):
        want = sorted(tuple(r) for r in fact.distinct().join(dim, "k", how).select("i", "k", "v").collect())
        for hot in ([], ["hot"]):
            joined = join_dimension(fact, dim, "k", how, hot, spread=7, distinct=True)
            assert sorted(tuple(r) for r in joined.select("i", "k", "v").collect()) == want
            shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", joined._jdf.queryExecution().executedPlan().toString())
            assert shuffles and not any("i#" in keys for keys in shuffles)


def test_hot_keys_follow_the_partition_count(spark):
    from wellspring.operators.joins import heavy_keys, join_dimension

    # Made-up facts: one placeholder key holds 0.2% of the rows, all others are unique.
    fact = spark.range(10_000).select(
        F.col("id").alias("i"), F.when(F.col("id") < 20, "none").otherwise(F.col("id").cast("string")).alias("k")
    )
    assert heavy_keys(fact, "k") == []
    with shuffle_partitions(spark, 1000):
        assert heavy_keys(fact, "k") == ["none"]
    dim = fact.where("i > 5000").select("k", F.col("i").alias("v")).unionByName(spark.createDataFrame([("none", -1)], "k string, v long"))
    # Later hot keys take fewer salt values; the rows stay the same.
    hot = ["none", "6000", "6001", "6002", "6003"]
    joined = join_dimension(fact, dim, "k", "left", hot, spread=9)
    assert joined.exceptAll(fact.join(dim, "k", "left").select(joined.columns)).isEmpty()
    assert joined.count() == 10_000
