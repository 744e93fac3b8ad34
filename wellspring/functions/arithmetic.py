"""Exact arithmetic for whole-number percentages.

Floating-point division misrounds shares: 23/40 × 100 is 57.4999... as a
double and 57.5 exactly, which must round to 58. Shares are computed with
integral division on decimals instead, so every result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def rounded_percent_sql(part: str, whole: str) -> str:
    """SQL text of ``rounded_percent`` over two column names."""
    p, w = f"CAST(`{part}` AS {_EXACT})", f"CAST(`{whole}` AS {_EXACT})"
    return (
        f"CASE WHEN {w} != 0 THEN CAST(((abs({p}) * 200 + abs({w})) div (abs({w}) * 2))"
        f" * signum({p}) * signum({w}) AS BIGINT) END"
    )


def rounded_percent(part: Column | str, whole: Column | str) -> Column:
    """100 × part ÷ whole, rounded half away from zero, as a long.

    NULL when either side is NULL or the whole is 0. Given two column names
    the expression is built from SQL text in one call.
    """
    if isinstance(part, str) and isinstance(whole, str):
        return F.expr(rounded_percent_sql(part, whole))
    p = part.cast(_EXACT)
    w = whole.cast(_EXACT)
    magnitude = F.call_function("div", F.abs(p) * 200 + F.abs(w), F.abs(w) * 2)
    sign = F.signum(p) * F.signum(w)
    return F.when(w != 0, (magnitude * sign).cast("long"))


def queue_blocks(minutes: Column, block: int) -> Column:
    """Whole blocks of `block` minutes in a queue time (floor division)."""
    return F.floor(minutes / F.lit(block)).cast("int")
