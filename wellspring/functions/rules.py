"""The survey's rules: which sources need work and what to do about each.

A first-visit row is a candidate when its pollution result is present and
not clean, when it is a river or a broken home tap, or when it is a shared
tap with a queue of 30 minutes or more. The action is then chosen by the
first matching rule; a shared tap queued exactly 30 minutes is a candidate
with no action, because the tap rule asks for a queue above 30.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspring import schemas
from wellspring.functions.arithmetic import queue_blocks
from wellspring.functions.labels import folded, source_type

MIN_QUEUE_MINUTES = 30


def is_polluted(results: Column | str = "results") -> Column:
    """Result present and not clean (NULL results are unknown, not polluted)."""
    return folded(results) != schemas.CLEAN.lower()


def needs_work(
    type_col: Column | str = "type_of_water_source",
    results: Column | str = "results",
    queue: Column | str = "time_in_queue",
    min_queue: int = MIN_QUEUE_MINUTES,
) -> Column:
    """Candidate test; NULL-safe so that NULL never qualifies on its own."""
    t = source_type(type_col)
    q = F.col(queue) if isinstance(queue, str) else queue
    return F.coalesce(
        is_polluted(results)
        | t.isin("river", "tap_in_home_broken")
        | ((t == "shared_tap") & (q >= min_queue)),
        F.lit(False),
    )


def new_taps(queue: Column, block: int = schemas.QUEUE_BLOCK_MINUTES, inclusive_queue: bool = False) -> Column:
    """New taps a queue calls for: one per whole block when it is longer than one, else 0."""
    long_queue = (queue >= block) if inclusive_queue else (queue > block)
    return F.when(long_queue, queue_blocks(queue, block)).otherwise(F.lit(0))


def improvement(
    type_col: Column | str = "type_of_water_source",
    results: Column | str = "results",
    queue: Column | str = "time_in_queue",
    block: int = schemas.QUEUE_BLOCK_MINUTES,
    inclusive_queue: bool = False,
) -> Column:
    """The action for a candidate row; first matching rule wins, else NULL."""
    t = source_type(type_col)
    r = folded(results)
    q = F.col(queue) if isinstance(queue, str) else queue
    long_queue = (q >= block) if inclusive_queue else (q > block)
    taps = F.concat(
        F.lit(schemas.TAPS_PREFIX), queue_blocks(q, block).cast("string"), F.lit(schemas.TAPS_SUFFIX)
    )
    return (
        F.when((t == "well") & (r == schemas.BIOLOGICAL.lower()), F.lit(schemas.INSTALL_UV))
        .when((t == "well") & (r == schemas.CHEMICAL.lower()), F.lit(schemas.INSTALL_RO))
        .when(t == "river", F.lit(schemas.DRILL_WELL))
        .when((t == "shared_tap") & long_queue, taps)
        .when(t == "tap_in_home_broken", F.lit(schemas.DIAGNOSE))
        .otherwise(F.lit(None).cast("string"))
    )
