"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], measures: Mapping[str, Column]
) -> DataFrame:
    """Add, per name in `measures`, the sum of its values over the row and all earlier ones in its group.

    A group may hold most of the table, so no task sees a whole one: rows are
    range-partitioned on (groups, order) and summed within each range; each
    range then adds the totals of the ranges before it, from a table with one
    row per range and group. The ranged rows are checkpointed, because range
    bounds are sampled and could move in a recomputation. NULL values add
    nothing; NULL group values form one group.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.withColumns({name: F.coalesce(value, F.lit(0)).cast("long") for name, value in measures.items()})
        .repartitionByRange(ranges, *[F.col(g).asc_nulls_first() for g in groups], *order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_range", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_range", *groups).agg(*[F.sum(m).alias(m) for m in measures])
    earlier = totals.select(
        F.col("_range").alias("_of"),
        *[F.col(g).alias(f"_of_{g}") for g in groups],
        *[F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"_before_{m}") for m in measures],
    )
    summed = placed.withColumns({m: F.sum(m).over(within) for m in measures})
    same = [F.col("_range") == F.col("_of"), *[F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups]]
    joined = summed.join(earlier, reduce(Column.__and__, same))
    return joined.select(
        *[c for c in df.columns if c not in measures],
        *[(F.col(m) + F.col(f"_before_{m}")).alias(m) for m in measures],
    )
