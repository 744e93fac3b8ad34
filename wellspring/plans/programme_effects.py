"""What the programme has changed, how fast it moves, and which of its work nobody needs.

- ``town_access_now`` sets each town's water sources as surveyed beside the
  ones its people have after the completed projects.
- ``programme_burndown`` counts each province's projects by status at every
  month's end.
- ``projects_without_need`` lists open projects whose work the survey does not
  call for, so that no crew is sent to mend what needs no mending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring import schemas
from wellspring.functions.labels import folded, in_labels, is_label, source_type
from wellspring.functions.rules import improvement, is_polluted
from wellspring.operators.joins import heavy_keys, join_dimension
from wellspring.operators.latest import pick_per_key
from wellspring.plans.first_visits import locate
from wellspring.sources.tables import Survey

#: Counted columns of the burndown; a status outside the declared ones is invalid.
STATES = ("backlog", "in_progress", "complete", "invalid")


def current_statuses(projects: DataFrame, reports: DataFrame) -> DataFrame:
    """`projects` with the status of their latest valid report, or their stored one without any."""
    valid = reports.where(F.col("project_id").isNotNull() & in_labels("source_status", schemas.STATUS_LABELS))
    latest = pick_per_key(
        valid, ["project_id"], [F.col("reported_at"), F.col("report_id")], ["source_status"]
    ).withColumnRenamed("source_status", "_reported")
    status = F.coalesce("_reported", "source_status")
    return projects.join(latest, "project_id", "left").withColumn("source_status", status).drop("_reported")


def town_access_now(survey: Survey) -> DataFrame:
    """Per town and kind of source: sources and people at the survey, and after the completed projects.

    A source counts once, in the town of its earliest-numbered first visit at
    a known location. A drilled well replaces a river, and a diagnosed home
    tap works again; any other source keeps its kind, so a town's totals are
    equal before and after.
    """
    visits = survey.visits.where(F.col("visit_count") == 1).select("record_id", "source_id", "location_id")
    places = locate(survey, visits, ["province_name", "town_name"]).groupBy("source_id").agg(
        F.min_by(F.struct("province_name", "town_name"), "record_id").alias("place")
    )
    works = survey.projects.select("project_id", "source_id", "source_status", "improvement").where(
        in_labels("improvement", (schemas.DRILL_WELL, schemas.DIAGNOSE))
    )
    finished = (
        current_statuses(works, survey.reports).where(is_label("source_status", schemas.COMPLETE))
        .groupBy("source_id").agg(
            F.max(is_label("improvement", schemas.DRILL_WELL)).alias("drilled"),
            F.max(is_label("improvement", schemas.DIAGNOSE)).alias("mended"),
        )
    )
    surveyed = source_type()
    now = (
        F.when((surveyed == "river") & F.col("drilled"), "well")
        .when((surveyed == "tap_in_home_broken") & F.col("mended"), "tap_in_home")
        .otherwise(surveyed)
    )
    # Few rows are left before each is counted under its former and its present kind.
    changes = (
        survey.sources.join(places, "source_id").join(finished, "source_id", "left")
        .select("place.*", surveyed.alias("surveyed"), now.alias("now"), "number_of_people_served")
        .dropna(subset=["province_name", "town_name"])
        .groupBy("province_name", "town_name", "surveyed", "now")
        .agg(F.count(F.lit(1)).alias("sources"), F.coalesce(F.sum("number_of_people_served"), F.lit(0)).alias("people"))
    )
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(
            F.col("surveyed").alias("source_type"), F.col("sources").alias("surveyed_sources"),
            none.alias("current_sources"), F.col("people").alias("surveyed_people"), none.alias("current_people"),
        ),
        F.struct(
            F.col("now").alias("source_type"), none.alias("surveyed_sources"),
            F.col("sources").alias("current_sources"), none.alias("surveyed_people"), F.col("people").alias("current_people"),
        ),
    )
    counted = ("surveyed_sources", "current_sources", "surveyed_people", "current_people")
    return changes.select("province_name", "town_name", F.inline(sides)).groupBy(
        "province_name", "town_name", "source_type"
    ).agg(*[F.sum(c).alias(c) for c in counted])


def _state(status: Column) -> Column:
    """Which of STATES a status counts as; a missing one is backlog, the column's default."""
    label = folded(F.coalesce(status, F.lit(schemas.BACKLOG)))
    known = F.when(label == schemas.BACKLOG.lower(), "backlog").when(label == schemas.IN_PROGRESS.lower(), "in_progress")
    return known.when(label == schemas.COMPLETE.lower(), "complete").otherwise("invalid")


def programme_burndown(projects: DataFrame, reports: DataFrame) -> DataFrame:
    """Per month and province, how many projects stood in each status at the month's end.

    Months run from the first valid report's to the last one's, without gaps.
    Only a project's last report of a month matters, so a project has one row
    a month at most; its moves between statuses are then summed by province,
    and the counts follow by adding up the moves. Without valid reports there
    are no months and no rows.
    """
    month = F.trunc(F.col("reported_at").cast("date"), "month")
    valid = reports.where(F.col("project_id").isNotNull() & in_labels("source_status", schemas.STATUS_LABELS))
    monthly = pick_per_key(
        valid.withColumn("month", month), ["project_id", "month"], [F.col("reported_at"), F.col("report_id")], ["source_status"]
    ).select("project_id", "month", _state(F.col("source_status")).alias("state"))
    stored = projects.select("project_id", "province", _state(F.col("source_status")).alias("stored"))
    before = F.coalesce(F.lag("state").over(Window.partitionBy("project_id").orderBy("month")), F.col("stored"))
    moves = monthly.join(stored, "project_id").withColumn("before", before).groupBy("province", "month").agg(
        *[F.sum((F.col("state") == s).cast("int") - (F.col("before") == s).cast("int")).alias(s) for s in STATES]
    )
    starts = stored.groupBy("province").agg(
        F.lit(None).cast("date").alias("month"), *[F.count(F.when(F.col("stored") == s, 1)).alias(s) for s in STATES]
    )
    # One row per province and month from here on.
    everything = Window.partitionBy()
    spans = moves.unionByName(starts).select(
        "*", F.min("month").over(everything).alias("first"), F.max("month").over(everything).alias("last")
    )
    months = F.when(F.col("month").isNotNull(), F.array("month")).otherwise(
        F.sequence("first", "last", F.expr("interval 1 month"))
    )
    filled = spans.withColumn("at", F.explode(months))
    counts = F.col("month").isNotNull() | (F.col("at") == F.col("first"))
    steps = filled.groupBy("province", "at").agg(*[F.sum(F.when(counts, F.col(s)).otherwise(0)).alias(s) for s in STATES])
    so_far = Window.partitionBy("province").orderBy("at")
    return steps.select(F.col("at").alias("month"), "province", *[F.sum(s).over(so_far).alias(s) for s in STATES])


def work_called_for(survey: Survey) -> DataFrame:
    """Every source with the distinct actions its first visits at known locations call for; NULL without such a visit.

    A well calls for a filter for each kind of contamination ever found, a
    shared tap for new taps by each of its queues. A day has few blocks of
    queue time, so the list is short.
    """
    visits = survey.visits.where(F.col("visit_count") == 1).select("source_id", "location_id", "time_in_queue")
    seen = locate(survey, visits, []).select("source_id", "time_in_queue").distinct()
    tests = survey.pollution.where(is_polluted()).select("source_id", folded("results").alias("results")).distinct()
    called = survey.sources.join(seen, "source_id").join(tests, "source_id", "left").groupBy("source_id").agg(
        F.collect_set(improvement()).alias("actions")
    )
    return survey.sources.select("source_id", F.lit(True).alias("known")).join(called, "source_id", "left")


def projects_without_need(survey: Survey) -> DataFrame:
    """Open projects whose improvement their source does not call for, each with the reason."""
    open_projects = survey.projects.where(
        ~F.coalesce(is_label("source_status", schemas.COMPLETE), F.lit(False))
    ).select("project_id", "source_id", "improvement")
    judged = join_dimension(
        open_projects, work_called_for(survey), "source_id", "left", heavy_keys(open_projects, "source_id")
    )
    needed = F.exists("actions", lambda action: F.lower(action) == folded("improvement"))
    reason = (
        F.when(F.col("known").isNull(), "unknown source")
        .when(F.col("actions").isNull(), "no first visit")
        .when(F.size("actions") == 0, "no work called for")
        .otherwise("other work called for")
    )
    return judged.where(~F.coalesce(needed, F.lit(False))).select(
        "project_id", "source_id", "improvement", reason.alias("reason")
    )


# Reference SQL (DuckDB).
TOWN_ACCESS_NOW_SQL = """
WITH r AS (
  SELECT project_id, arg_max(lower(trim(source_status)), (reported_at, report_id)) AS status
  FROM progress_reports WHERE lower(trim(source_status)) IN ('backlog', 'in progress', 'complete') GROUP BY 1
), done AS (
  SELECT p.source_id, lower(trim(p.improvement)) AS action
  FROM backlog_projects p LEFT JOIN r USING (project_id)
  WHERE coalesce(r.status, lower(trim(p.source_status))) = 'complete'
), placed AS (
  SELECT v.source_id, l.province_name, l.town_name
  FROM survey_visits v JOIN survey_locations l USING (location_id) WHERE v.visit_count = 1
  QUALIFY row_number() OVER (PARTITION BY v.source_id ORDER BY v.record_id) = 1
), s AS (
  SELECT province_name, town_name, number_of_people_served AS people, lower(trim(type_of_water_source)) AS old,
         CASE WHEN old = 'river' AND source_id IN (SELECT source_id FROM done WHERE action = 'drill well') THEN 'well'
              WHEN old = 'tap_in_home_broken' AND source_id IN
                   (SELECT source_id FROM done WHERE action = 'diagnose local infrastructure') THEN 'tap_in_home'
              ELSE old END AS new
  FROM water_sources JOIN placed USING (source_id) WHERE province_name IS NOT NULL AND town_name IS NOT NULL
), sides AS (
  SELECT province_name, town_name, old AS source_type, 1 AS a, 0 AS b, people AS c, 0 AS d FROM s
  UNION ALL SELECT province_name, town_name, new, 0, 1, 0, people FROM s
)
SELECT province_name, town_name, source_type, CAST(sum(a) AS BIGINT), CAST(sum(b) AS BIGINT),
       CAST(coalesce(sum(c), 0) AS BIGINT), CAST(coalesce(sum(d), 0) AS BIGINT)
FROM sides GROUP BY ALL
"""

PROGRAMME_BURNDOWN_SQL = """
WITH valid AS (
  SELECT r.*, lower(trim(r.source_status)) AS status FROM progress_reports r
  WHERE project_id IN (SELECT project_id FROM backlog_projects)
    AND lower(trim(source_status)) IN ('backlog', 'in progress', 'complete')
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(reported_at)), date_trunc('month', max(reported_at)),
                                     INTERVAL 1 MONTH)) AS DATE) AS month FROM valid
), latest AS (
  SELECT m.month, v.project_id, arg_max(v.status, (v.reported_at, v.report_id)) AS status
  FROM months m JOIN valid v ON v.reported_at < m.month + INTERVAL 1 MONTH GROUP BY 1, 2
), states AS (
  SELECT m.month, p.province, coalesce(l.status, lower(trim(p.source_status)), 'backlog') AS status
  FROM months m CROSS JOIN backlog_projects p
  LEFT JOIN latest l ON l.month = m.month AND l.project_id = p.project_id
)
SELECT month, province, count(*) FILTER (status = 'backlog'), count(*) FILTER (status = 'in progress'),
       count(*) FILTER (status = 'complete'), count(*) FILTER (status NOT IN ('backlog', 'in progress', 'complete'))
FROM states GROUP BY 1, 2
"""

PROJECTS_WITHOUT_NEED_SQL = """
WITH firsts AS (
  SELECT s.source_id, lower(trim(s.type_of_water_source)) AS kind, v.time_in_queue
  FROM survey_visits v JOIN survey_locations l USING (location_id) JOIN water_sources s ON s.source_id = v.source_id
  WHERE v.visit_count = 1
), calls AS (
  SELECT source_id, 'drill well' AS action FROM firsts WHERE kind = 'river'
  UNION SELECT source_id, 'diagnose local infrastructure' FROM firsts WHERE kind = 'tap_in_home_broken'
  UNION SELECT source_id, 'install ' || (time_in_queue // 30) || ' taps nearby' FROM firsts
        WHERE kind = 'shared_tap' AND time_in_queue > 30
  UNION SELECT f.source_id, CASE lower(trim(p.results)) WHEN 'contaminated: biological' THEN 'install uv filter'
                                                        ELSE 'install ro filter' END
        FROM firsts f JOIN well_pollution p USING (source_id)
        WHERE kind = 'well' AND lower(trim(p.results)) IN ('contaminated: biological', 'contaminated: chemical')
)
SELECT project_id, source_id, improvement,
       CASE WHEN NOT EXISTS (SELECT 1 FROM water_sources s WHERE s.source_id = b.source_id) THEN 'unknown source'
            WHEN NOT EXISTS (SELECT 1 FROM firsts f WHERE f.source_id = b.source_id) THEN 'no first visit'
            WHEN NOT EXISTS (SELECT 1 FROM calls c WHERE c.source_id = b.source_id) THEN 'no work called for'
            ELSE 'other work called for' END AS reason
FROM backlog_projects b
WHERE coalesce(lower(trim(source_status)), '') <> 'complete'
  AND NOT EXISTS (SELECT 1 FROM calls c WHERE c.source_id = b.source_id AND c.action = lower(trim(b.improvement)))
"""
