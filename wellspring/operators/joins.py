"""Joins that stay balanced when one key holds a large part of the rows.

A fact table joined to a dimension on a key where one value holds, say, a
third of all rows would send all of them to one task in a shuffle join.
Such keys are found first: those with more rows than an average shuffle
partition, of which there can be no more than partitions. Their fact rows are
then spread over salt values by a hash of the row, and their few dimension
rows are replicated once per salt value; other keys keep salt 0. The join runs
on (key, salt) in a single pass, so the fact plan is computed once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Share of the rows from which a key counts as hot however few the partitions.
HOT_FRACTION = 0.005


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def heavy_keys(df: DataFrame, key: str, fraction: float | None = None) -> list:
    """Values of `key` held by at least `fraction` of the rows (at most 1/fraction values), most frequent first.

    By default the fraction is an average shuffle partition's share of the rows, and 0.5% at most.

    One job: per-key counts (map-side partial aggregation, so a hot key costs
    one row per task) are unioned with their total, which sorts first, and
    only the top 1/fraction + 1 rows reach the driver.
    """
    return heavy_keys_and_count(df, key, fraction)[0]


def heavy_keys_and_count(df: DataFrame, key: str, fraction: float | None = None) -> tuple[list, int]:
    """``heavy_keys`` and the number of rows with a non-NULL key, from the same job."""
    fraction = fraction or min(HOT_FRACTION, 1 / shuffle_partitions(df))
    bound = int(1 / fraction) + 1
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.lit(None).cast(df.schema[key].dataType).alias(key), F.sum("_n").alias("_n"))
    rows = (
        counts.withColumn("_total", F.lit(False))
        .unionByName(total.withColumn("_total", F.lit(True)))
        .orderBy(F.col("_n").desc(), F.col("_total").desc())
        .limit(bound + 1)
        .collect()
    )
    n = next((r["_n"] for r in rows if r["_total"]), None)
    if not n:
        return [], 0
    threshold = max(1, n * fraction)
    return [r[key] for r in rows if not r["_total"] and r["_n"] >= threshold], int(n)


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    hot: Sequence = (),
    spread: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Many-to-one join of `fact` to `dim` (unique on `key`), salting hot keys.

    `hot` lists keys with the most frequent first, as ``heavy_keys`` gives
    them. The rows of the first are spread over `spread` salt values (default:
    the session's shuffle partitions) by a hash of the whole row, which is
    deterministic, so a recomputed task sends every row to the same place.
    The i-th most frequent key holds 1/i of the rows at most, so later keys
    need fewer salt values. Dimension rows are replicated once per salt value
    of their key; the join itself is Spark's choice.

    With `distinct`, equal `fact` rows count once. They share their key and
    salt, so the join's own shuffle and sort bring them together.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"join_dimension supports inner and left joins, not {how}")
    if not hot:
        return (_without_copies(fact, [key]) if distinct else fact).join(dim, key, how)
    salts = _salt_values(key, list(hot), spread or shuffle_partitions(fact))
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = fact.withColumn("_salt", F.pmod(row_hash, salts).cast("int"))
    if distinct:
        salted_fact = _without_copies(salted_fact, [key, "_salt"])
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")


def _without_copies(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct rows, shuffled and sorted by `keys` as a join on them needs it.

    Sorted rows have their copies next to them; ``distinct`` would also hold every row in a hash table.
    """
    equal = Window.partitionBy(*keys, *[c for c in rows.columns if c not in keys]).orderBy(*keys)
    numbered = rows.repartition(*keys).withColumn("_copy", F.row_number().over(equal))
    return numbered.where(F.col("_copy") == 1).drop("_copy")


def _salt_values(key: str, hot: list, spread: int) -> Column:
    """How many salt values a row's key has: `spread` for the first hot key, half as many from the second, a quarter from the fourth."""
    salts = F.when(F.col(key) == hot[0], spread)
    first = 2
    while first <= len(hot):
        salts = salts.when(F.col(key).isin(hot[first - 1 : 2 * first - 1]), math.ceil(spread / first))
        first *= 2
    return salts.otherwise(1)
