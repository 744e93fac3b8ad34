"""Planning reports: what to do next, what the programme overlooks, and which tap counts are outdated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring import schemas
from wellspring.functions.labels import is_label, source_type
from wellspring.functions.rules import is_polluted, needs_work, new_taps
from wellspring.operators.joins import heavy_keys, join_dimension
from wellspring.operators.running import running_totals
from wellspring.plans.first_visits import locate
from wellspring.sources.tables import Survey


def costed_work_plan(projects: DataFrame, sources: DataFrame, prices: DataFrame) -> DataFrame:
    """Waiting projects of each province, greatest need first, with the cost up to each.

    A project waits when its status is Backlog or missing. Need is the number
    of people its source serves (unknown last, ties by project_id). Projects
    without a listed price add nothing to the cost and are counted apart.
    """
    waiting = projects.where(
        F.col("source_status").isNull() | is_label("source_status", schemas.BACKLOG)
    ).select("project_id", "province", "town", "address", "source_id", "improvement")
    served = sources.select("source_id", F.col("number_of_people_served").alias("people"))
    known = join_dimension(waiting, served, "source_id", "left", heavy_keys(waiting, "source_id"))
    priced = known.join(
        prices.select("improvement", F.col("unit_cost_usd").alias("cost_usd")), "improvement", "left"
    )
    return running_totals(
        priced,
        ["province"],
        [F.col("people").desc_nulls_last(), F.col("project_id")],
        {
            "position": F.lit(1),
            "running_cost_usd": F.col("cost_usd"),
            "running_unpriced": F.col("cost_usd").isNull().cast("int"),
        },
    ).select(
        "project_id", "province", "town", "address", "source_id", "improvement", "people", "cost_usd",
        "position", "running_cost_usd", "running_unpriced",
    )


def need_against_plan(survey: Survey) -> DataFrame:
    """Per town, people whose source needs work, by whether its projects are done, open or missing.

    A source counts once, in the town of its earliest-numbered first visit;
    its longest first-visit queue decides whether a shared tap needs work.
    """
    visits = survey.visits.where(F.col("visit_count") == 1).select(
        "record_id", "source_id", "location_id", "time_in_queue"
    )
    seen = locate(survey, visits, ["province_name", "town_name"]).groupBy("source_id").agg(
        F.min_by(F.struct("province_name", "town_name"), "record_id").alias("place"),
        F.max("time_in_queue").alias("time_in_queue"),
    )
    polluted = survey.pollution.where(is_polluted()).groupBy("source_id").agg(F.max("results").alias("results"))
    complete = F.coalesce(is_label("source_status", schemas.COMPLETE), F.lit(False))
    planned = survey.projects.groupBy("source_id").agg(F.min(complete).alias("done"))
    needing = (
        survey.sources.join(seen, "source_id").join(polluted, "source_id", "left").where(needs_work())
        .join(planned, "source_id", "left")
        .select("place.province_name", "place.town_name", "number_of_people_served", "done")
        .dropna(subset=["province_name", "town_name"])
    )

    def people(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("number_of_people_served"))), F.lit(0)).cast("long")

    return needing.groupBy("province_name", "town_name").agg(
        F.count(F.lit(1)).alias("needing_sources"),
        people(F.lit(True)).alias("needing_people"),
        people(F.col("done")).alias("done_people"),
        people(~F.col("done")).alias("open_people"),
        people(F.col("done").isNull()).alias("unplanned_people"),
    )


def outdated_tap_counts(visits: DataFrame, sources: DataFrame, inclusive_queue: bool = False) -> DataFrame:
    """Shared taps whose latest visit calls for another number of new taps than the first one did.

    Visits without a queue time are left out, and so are sources without a
    first visit. Copies of a record change nothing.
    """
    ends = visits.where(F.col("time_in_queue").isNotNull()).groupBy("source_id").agg(
        F.min_by("time_in_queue", F.when(F.col("visit_count") == 1, F.col("record_id"))).alias("first_queue"),
        F.max_by(F.struct("time_in_queue", "time_of_record"), F.struct("time_of_record", "record_id")).alias("latest"),
    )
    taps = sources.where(source_type() == "shared_tap").select("source_id")
    return (
        ends.where(F.col("first_queue").isNotNull()).join(taps, "source_id")
        .select(
            "source_id",
            "first_queue",
            F.col("latest.time_in_queue").alias("latest_queue"),
            new_taps(F.col("first_queue"), inclusive_queue=inclusive_queue).alias("first_taps"),
            new_taps(F.col("latest.time_in_queue"), inclusive_queue=inclusive_queue).alias("latest_taps"),
            F.col("latest.time_of_record").alias("latest_visit_at"),
        )
        .where(F.col("first_taps") != F.col("latest_taps"))
    )


# Reference SQL (DuckDB).
COSTED_WORK_PLAN_SQL = """
SELECT p.project_id, p.province, p.town, p.address, p.source_id, p.improvement,
       s.number_of_people_served AS people, c.unit_cost_usd AS cost_usd,
       count(*) OVER w AS position,
       CAST(coalesce(sum(c.unit_cost_usd) OVER w, 0) AS BIGINT) AS running_cost_usd,
       count(*) FILTER (c.unit_cost_usd IS NULL) OVER w AS running_unpriced
FROM backlog_projects p
LEFT JOIN water_sources s ON s.source_id = p.source_id
LEFT JOIN infrastructure_cost c ON c.improvement = p.improvement
WHERE p.source_status IS NULL OR lower(trim(p.source_status)) = 'backlog'
WINDOW w AS (PARTITION BY p.province ORDER BY s.number_of_people_served DESC NULLS LAST, p.project_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

NEED_AGAINST_PLAN_SQL = """
WITH firsts AS (
  SELECT v.source_id, v.record_id, v.time_in_queue, l.province_name, l.town_name
  FROM survey_visits v JOIN survey_locations l USING (location_id) WHERE v.visit_count = 1
), needing AS (
  SELECT f.province_name, f.town_name, s.source_id, coalesce(s.number_of_people_served, 0) AS people,
         CASE WHEN s.source_id NOT IN (SELECT source_id FROM backlog_projects WHERE source_id IS NOT NULL) THEN 'unplanned'
              WHEN EXISTS (SELECT 1 FROM backlog_projects b WHERE b.source_id = s.source_id
                           AND coalesce(lower(trim(b.source_status)), '') <> 'complete') THEN 'open'
              ELSE 'done' END AS state
  FROM water_sources s
  JOIN (SELECT DISTINCT source_id, province_name, town_name FROM firsts f
        WHERE record_id = (SELECT min(record_id) FROM firsts g WHERE g.source_id = f.source_id)) f
    ON f.source_id = s.source_id
  WHERE lower(trim(s.type_of_water_source)) IN ('river', 'tap_in_home_broken')
     OR s.source_id IN (SELECT source_id FROM well_pollution WHERE lower(trim(results)) <> 'clean')
     OR (lower(trim(s.type_of_water_source)) = 'shared_tap'
         AND s.source_id IN (SELECT source_id FROM firsts WHERE time_in_queue >= 30))
)
SELECT province_name, town_name, count(*), CAST(sum(people) AS BIGINT),
       CAST(coalesce(sum(people) FILTER (state = 'done'), 0) AS BIGINT),
       CAST(coalesce(sum(people) FILTER (state = 'open'), 0) AS BIGINT),
       CAST(coalesce(sum(people) FILTER (state = 'unplanned'), 0) AS BIGINT)
FROM needing WHERE province_name IS NOT NULL AND town_name IS NOT NULL GROUP BY 1, 2
"""

OUTDATED_TAP_COUNTS_SQL = """
WITH v AS (
  SELECT DISTINCT v.* FROM survey_visits v JOIN water_sources s USING (source_id)
  WHERE lower(trim(s.type_of_water_source)) = 'shared_tap' AND v.time_in_queue IS NOT NULL
), a AS (
  SELECT * FROM v WHERE visit_count = 1 QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY record_id) = 1
), z AS (
  SELECT * FROM v
  QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY time_of_record DESC, record_id DESC) = 1
)
SELECT * FROM (
  SELECT source_id, a.time_in_queue AS first_queue, z.time_in_queue AS latest_queue,
         CASE WHEN a.time_in_queue > 30 THEN a.time_in_queue // 30 ELSE 0 END AS first_taps,
         CASE WHEN z.time_in_queue > 30 THEN z.time_in_queue // 30 ELSE 0 END AS latest_taps,
         z.time_of_record AS latest_visit_at
  FROM a JOIN z USING (source_id)) WHERE first_taps <> latest_taps
"""
