"""Compact survey summaries: queue quantiles, distinct sources and crowded locations.

Each keeps its per-row work map-side and shuffles only compact summaries:
queue-time histograms, HyperLogLog sketches and row counts per location. A crowded location therefore costs one summary per task
rather than a skewed shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.functions.labels import source_type
from wellspring.operators.histograms import histogram_quantiles
from wellspring.plans.first_visits import first_visits_with_sources
from wellspring.sources.tables import Survey

TOWN = ["province_name", "town_name"]


def approx_queue_quantiles(survey: Survey) -> DataFrame:
    """Median and 90th percentile of shared-tap first-visit queue times per town.

    Queue times are whole minutes in a bounded range, so the quantiles come
    from per-town histograms and are exact (well inside the tolerance).
    """
    taps = first_visits_with_sources(survey, ("time_in_queue",)).where(
        (source_type() == "shared_tap") & F.col("time_in_queue").isNotNull()
    )
    per_location = taps.groupBy("location_id", "time_in_queue").agg(F.count(F.lit(1)).alias("_n"))
    located = per_location.join(survey.locations.select("location_id", *TOWN), "location_id")
    located = located.where(F.col("province_name").isNotNull() & F.col("town_name").isNotNull())
    histogram = located.groupBy(*TOWN, "time_in_queue").agg(F.sum("_n").alias("_n"))
    q = histogram_quantiles(histogram, TOWN, "time_in_queue", "_n", {"p50": 0.5, "p90": 0.9})
    return q.select(*TOWN, F.col("n").cast("long").alias("visits"), F.col("p50").cast("int"), F.col("p90").cast("int"))


# HyperLogLog precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14


def approx_distinct_sources_by_town(survey: Survey) -> DataFrame:
    """Approximate distinct sources visited per town, over all visits.

    One mergeable HLL sketch per location is built map-side, the sketches
    are joined to locations and unioned per town.
    """
    per_location = survey.visits.groupBy("location_id").agg(
        F.hll_sketch_agg("source_id", HLL_LG_K).alias("_sketch")
    )
    located = per_location.join(survey.locations.select("location_id", *TOWN), "location_id")
    located = located.where(F.col("province_name").isNotNull() & F.col("town_name").isNotNull())
    per_town = located.groupBy(*TOWN).agg(F.hll_union_agg("_sketch").alias("_sketch"))
    return per_town.select(*TOWN, F.hll_sketch_estimate("_sketch").cast("long").alias("sources"))


def heavy_hitter_locations(survey: Survey, fraction: float = 0.01) -> DataFrame:
    """Locations holding at least `fraction` of all visit rows, with their number of rows.

    The counts are exact: they combine in each task, so a crowded location
    costs one row per task.
    """
    counts = survey.visits.groupBy("location_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows").alias("rows")).scalar()
    return counts.where(F.col("location_id").isNotNull() & (F.col("est_rows") >= fraction * total))
