"""Latest (or earliest) row per key without a window.

``max_by`` over a struct aggregates partially on each task, so a key that
holds a third of the rows is reduced map-side instead of being sorted in
one task as ``row_number()`` over a window would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    latest: bool = True,
) -> DataFrame:
    """One row per key: the `values` of the row with the greatest (or least) `order`.

    `order` is compared as a struct, left to right; NULLs order lowest.
    """
    picker = F.max_by if latest else F.min_by
    chosen = picker(F.struct(*[F.col(v) for v in values]), F.struct(*order)).alias("_chosen")
    return df.groupBy(*keys).agg(chosen).select(*keys, *[F.col(f"_chosen.{v}").alias(v) for v in values])
