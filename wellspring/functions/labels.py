"""Label comparisons.

Stored labels vary in case and surrounding white space (`River`, `WELL`,
`tap_in_home `). Comparisons with a label fold case and trim; join, group
and sort keys stay exactly as stored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(col: Column | str, trim: bool = True) -> Column:
    """Lower-cased (and by default trimmed) form of a text column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c) if trim else c)


def source_type(col: Column | str = "type_of_water_source") -> Column:
    """Normalized source type: trimmed and lower-cased."""
    return folded(col)


def is_label(col: Column | str, label: str, trim: bool = True) -> Column:
    """True when the column equals `label` ignoring case (and white space around it).

    NULL stays NULL, so a NULL never matches and never fails a check by itself.
    """
    return folded(col, trim) == label.lower()


def in_labels(col: Column | str, labels: Iterable[str], trim: bool = True) -> Column:
    return folded(col, trim).isin([label.lower() for label in labels])


def canonical(col: Column | str, labels: Iterable[str], trim: bool = True) -> Column:
    """The canonical spelling the value matches ignoring case, else NULL."""
    out = None
    for label in labels:
        cond = is_label(col, label, trim)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def contains_text(col: Column | str, text: str) -> Column:
    """Substring match ignoring case; NULL never matches."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c).contains(text.lower())
