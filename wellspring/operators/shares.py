"""Weighted category shares (a conditional-sum pivot).

One aggregation computes, per group, a summed weight for each listed
category and the group total. Every sum is decomposable, so the pivot can
run in two levels: sum at a fine grain first (where rows are many and a hot
key collapses map-side), join the small result to a dimension, then roll
up. ``DataFrame.pivot`` is avoided: it plans an extra pass and leaves NULL
cells where a category is absent, where the shares need 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.functions.arithmetic import rounded_percent

TOTAL = "total"


def category_sums(
    rows: DataFrame,
    keys: Sequence[str],
    category: Column,
    weight: Column,
    categories: Sequence[str],
    numerators: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per group: one column per category (its summed weight, 0 when absent) and `total`.

    `numerators` replaces the weight summed for chosen categories, e.g. to
    count only some rows of a category while the total keeps them all.
    Rows of unlisted categories count towards the total only.
    """
    numerators = dict(numerators or {})
    aggs = [
        F.sum(F.when(category == c, numerators.get(c, weight)).otherwise(F.lit(0))).alias(c)
        for c in categories
    ]
    aggs.append(F.sum(weight).alias(TOTAL))
    return rows.groupBy(*keys).agg(*aggs)


def roll_up(sums: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Sum already-summed columns to a coarser grain (NULL partial sums add nothing)."""
    return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns])


def to_shares(sums: DataFrame, keys: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """Whole-number percentage of the total for each category; NULL for a 0 or NULL total."""
    return sums.select(*keys, *[rounded_percent(c, TOTAL).alias(c) for c in categories])
