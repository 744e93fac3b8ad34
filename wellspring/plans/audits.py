"""Survey audits: first visits whose recorded queue time looks wrong for their place.

A location's typical queue is the median of its first-visit queue times and
its spread the median absolute deviation from that median (both exact, the
lower middle value for an even count). A first visit is far from typical
when its deviation exceeds both `spread_factor` spreads and `min_minutes`;
the floor keeps locations whose visits all agree (spread 0) from flagging
every small difference. Each flagged visit is listed with its field worker's
number of first visits and flagged visits, to pick whose surveys to audit.

Medians and spreads come from (location, minute) counts, so a location
holding a third of all visits is a few hundred counted rows, not a sorted
group; per-location and per-worker figures are joined back with hot keys
salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.functions.labels import source_type
from wellspring.operators.histograms import histogram_medians, histogram_quantiles
from wellspring.operators.joins import heavy_keys, join_dimension
from wellspring.plans.first_visits import first_visit_records, first_visits_with_sources, locate
from wellspring.sources.tables import Survey


def _queue_norms(timed: DataFrame) -> DataFrame:
    """Per location: the lower median queue and the lower median distance from it.

    Both come from (location, minute) counts: distances are computed per
    counted minute, not per visit, so no visit row is joined to do it.
    """
    counts = timed.groupBy("location_id", "time_in_queue").agg(F.count(F.lit(1)).alias("_n"))
    typical = histogram_quantiles(counts, ["location_id"], "time_in_queue", "_n", {"typical_queue": 0.5})
    distances = (
        counts.join(typical.select("location_id", "typical_queue"), "location_id")
        .groupBy("location_id", F.abs(F.col("time_in_queue") - F.col("typical_queue")).alias("_distance"))
        .agg(F.sum("_n").alias("_n"))
    )
    spread = histogram_quantiles(distances, ["location_id"], "_distance", "_n", {"queue_spread": 0.5})
    return typical.select("location_id", "typical_queue").join(
        spread.select("location_id", "queue_spread"), "location_id"
    )


def employee_visit_anomalies(survey: Survey, spread_factor: float = 3.0, min_minutes: int = 30) -> DataFrame:
    """First visits far from their location's typical queue, with their worker's totals.

    Output: assigned_employee_id, record_id, location_id, time_in_queue,
    typical_queue, queue_spread, deviation, employee_first_visits,
    employee_flagged.
    """
    visits = first_visit_records(
        survey, ("record_id", "location_id", "assigned_employee_id", "time_in_queue")
    ).checkpoint(eager=True)
    timed = visits.where(F.col("time_in_queue").isNotNull())
    norms = _queue_norms(timed)
    scored = join_dimension(timed, norms, "location_id", "inner", heavy_keys(timed, "location_id")).withColumn(
        "deviation", F.abs(F.col("time_in_queue") - F.col("typical_queue"))
    )
    far = (F.col("deviation") > F.col("queue_spread") * F.lit(spread_factor)) & (
        F.col("deviation") > F.lit(min_minutes)
    )
    # Flagged visits are few; keep them once for the counts and the listing.
    flagged = scored.where(far).checkpoint(eager=True)
    per_worker = visits.groupBy("assigned_employee_id").agg(
        F.count(F.lit(1)).alias("employee_first_visits")
    ).join(
        flagged.groupBy("assigned_employee_id").agg(F.count(F.lit(1)).alias("employee_flagged")),
        "assigned_employee_id",
    )
    listed = join_dimension(
        flagged, per_worker, "assigned_employee_id", "inner", heavy_keys(flagged, "assigned_employee_id")
    )
    return listed.select(
        "assigned_employee_id",
        "record_id",
        "location_id",
        "time_in_queue",
        "typical_queue",
        "queue_spread",
        "deviation",
        F.col("employee_first_visits").cast("long").alias("employee_first_visits"),
        F.col("employee_flagged").cast("long").alias("employee_flagged"),
    )


def employee_visit_anomalies_by_source_type(
    survey: Survey, spread_factor: float = 3.0, min_minutes: int = 30
) -> DataFrame:
    """First visits far from the typical queue of their location and source type.

    Comparing within a source type keeps a busy shared tap from standing out
    among home taps. Here a median of an even number of queues is the mean of
    the middle two. Visits to unknown locations or sources are left out.
    """
    columns = ("assigned_employee_id", "time_in_queue")
    # Copies go where the visits are shuffled to their locations, not in shuffles of their own.
    visits = locate(survey, first_visits_with_sources(survey, columns, copies=True), [], distinct=True).select(
        "record_id", "assigned_employee_id", "location_id", "source_id", source_type().alias("source_type"),
        "time_in_queue",
    ).withColumn("_place", F.to_json(F.struct("location_id", "source_type"))).checkpoint(eager=True)
    timed = visits.where(F.col("time_in_queue").isNotNull())
    counts = timed.groupBy("_place", "time_in_queue").agg(F.count(F.lit(1)).alias("_n"))
    typical = histogram_medians(counts, ["_place"], "time_in_queue", "_n", "typical_queue")
    distance = F.abs(F.col("time_in_queue") - F.col("typical_queue"))
    # A place has one typical queue; grouped by both, the spreads need no join to bring it back.
    place = ["_place", "typical_queue"]
    distances = counts.join(typical, "_place").groupBy(*place, distance.alias("_distance")).agg(F.sum("_n").alias("_n"))
    norms = histogram_medians(distances, place, "_distance", "_n", "spread")
    flagged = join_dimension(timed, norms, "_place", "inner", heavy_keys(timed, "_place")).where(
        (distance > min_minutes) & (distance > F.col("spread") * spread_factor)
    ).checkpoint(eager=True)
    workers = visits.groupBy("assigned_employee_id").agg(F.count(F.lit(1)).alias("employee_first_visits")).join(
        flagged.groupBy("assigned_employee_id").agg(F.count(F.lit(1)).alias("employee_flagged")),
        "assigned_employee_id",
    )
    return join_dimension(
        flagged, workers, "assigned_employee_id", "left", heavy_keys(flagged, "assigned_employee_id")
    ).select(
        "record_id", "assigned_employee_id", "location_id", "source_id", "source_type", "time_in_queue",
        "typical_queue", "spread", "employee_first_visits", "employee_flagged",
    )


# Reference SQL (DuckDB), for the default factor 3 and floor of 30 minutes.
EMPLOYEE_VISIT_ANOMALIES_BY_SOURCE_TYPE_SQL = """
WITH visits AS (
  SELECT DISTINCT v.record_id, v.assigned_employee_id, v.location_id, v.source_id,
         lower(trim(s.type_of_water_source)) AS source_type, v.time_in_queue
  FROM survey_visits v JOIN survey_locations USING (location_id) JOIN water_sources s ON s.source_id = v.source_id
  WHERE v.visit_count = 1
), placed AS (
  SELECT *, median(time_in_queue) OVER (PARTITION BY location_id, source_type) AS typical_queue,
         count(*) OVER (PARTITION BY assigned_employee_id) AS employee_first_visits
  FROM visits
), spreads AS (
  SELECT *, median(abs(time_in_queue - typical_queue)) OVER (PARTITION BY location_id, source_type) AS spread
  FROM placed
)
SELECT record_id, assigned_employee_id, location_id, source_id, source_type, time_in_queue, typical_queue, spread,
       employee_first_visits, count(*) OVER (PARTITION BY assigned_employee_id) AS employee_flagged
FROM spreads WHERE abs(time_in_queue - typical_queue) > 30 AND abs(time_in_queue - typical_queue) > 3 * spread
"""

# Reference SQL (DuckDB), for the default factor 3 and floor of 30 minutes.
EMPLOYEE_VISIT_ANOMALIES_SQL = """
WITH visits AS (
  SELECT DISTINCT record_id, location_id, assigned_employee_id, time_in_queue
  FROM survey_visits WHERE visit_count = 1
), timed AS (
  SELECT * FROM visits WHERE time_in_queue IS NOT NULL
), typical AS (
  SELECT location_id, time_in_queue AS typical_queue FROM (
    SELECT location_id, time_in_queue,
           row_number() OVER (PARTITION BY location_id ORDER BY time_in_queue) AS rn,
           count(*) OVER (PARTITION BY location_id) AS n
    FROM timed) WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)
), placed AS (
  SELECT t.*, y.typical_queue, abs(t.time_in_queue - y.typical_queue) AS deviation
  FROM timed t JOIN typical y USING (location_id)
), spread AS (
  SELECT location_id, deviation AS queue_spread FROM (
    SELECT location_id, deviation,
           row_number() OVER (PARTITION BY location_id ORDER BY deviation) AS rn,
           count(*) OVER (PARTITION BY location_id) AS n
    FROM placed) WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)
), flagged AS (
  SELECT p.*, s.queue_spread FROM placed p JOIN spread s USING (location_id)
  WHERE p.deviation > s.queue_spread * 3 AND p.deviation > 30
), workers AS (
  SELECT assigned_employee_id, count(*) AS employee_first_visits FROM visits GROUP BY 1
), worker_flags AS (
  SELECT assigned_employee_id, count(*) AS employee_flagged FROM flagged GROUP BY 1
)
SELECT f.assigned_employee_id, f.record_id, f.location_id, f.time_in_queue, f.typical_queue,
       f.queue_spread, f.deviation, w.employee_first_visits, x.employee_flagged
FROM flagged f JOIN workers w USING (assigned_employee_id) JOIN worker_flags x USING (assigned_employee_id)
"""
