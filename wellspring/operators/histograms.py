"""Quantiles of a small-domain integer (such as queue minutes) from value counts.

Rows are counted map-side, so only (group, value, count) rows move, however
large or skewed the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def histogram_quantiles(
    counts: DataFrame, groups: Sequence[str], value: str, count: str, quantiles: dict[str, float]
) -> DataFrame:
    """Quantiles per group from (group, value, count) rows.

    For quantile q over n rows, returns the value holding rank ceil(q × n)
    (1-based) in the group's sorted values, and n as `n`.
    """
    by_group = Window.partitionBy(*groups)
    upto = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select(
        *groups, value, count,
        F.sum(count).over(upto).alias("_upto"),
        F.sum(count).over(by_group).alias("n"),
    )
    aggs = [F.sum(count).alias("n")]
    for name, q in quantiles.items():
        target = F.greatest(F.ceil(F.col("n") * F.lit(q)), F.lit(1))
        reaches = F.col("_upto") >= target
        aggs.append(F.min(F.when(reaches, F.col(value))).alias(name))
    return ranked.groupBy(*groups).agg(*aggs)


def histogram_medians(counts: DataFrame, groups: Sequence[str], value: str, count: str, name: str) -> DataFrame:
    """Median per group from (group, value, count) rows: the mean of the middle two for an even number."""
    in_order = Window.partitionBy(*groups).orderBy(value)
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # Both sums share one order, so one pass over the rows gives them.
    all_rows = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = counts.select(
        *groups, value, F.sum(count).over(upto).alias("_upto"), (F.sum(count).over(all_rows) / 2).alias("_half")
    )
    lower = F.min(F.when(F.col("_upto") >= F.col("_half"), F.col(value)))
    upper = F.min(F.when(F.col("_upto") > F.col("_half"), F.col(value)))
    return ranked.groupBy(*groups).agg(((lower + upper) / 2).alias(name))
