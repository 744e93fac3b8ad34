"""Programme follow-up: where project work stalls and what each town should do first.

- ``project_status_history`` turns each project's valid progress reports into
  its runs of one status (Backlog, In progress, Complete), with when each run
  began and ended and the days spent in it, to see where work stalls.
- ``stalled_projects`` counts, per province, action and status, the projects
  whose current Backlog or In-progress run has lasted longer than a limit.
- ``town_improvement_plan`` groups each town's projects by action with the
  people their sources serve and the priced cost, and ranks the actions of a
  town by people served per dollar, to schedule teams town by town.

Neither sorts a whole project or town in one task. Report order is a global
sequence number from range partitions, so "the previous report" is an
equi-join on a unique number; town ranks come from per-value counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring import schemas
from wellspring.functions.labels import canonical
from wellspring.operators.integrity import assign_ids
from wellspring.operators.joins import heavy_keys, join_dimension
from wellspring.operators.ranking import rank_within
from wellspring.plans.backlog_reports import prices
from wellspring.plans.projects import tag_reports


def project_status_history(projects: DataFrame, reports: DataFrame) -> DataFrame:
    """Per project, its runs of one status in report order, with the days spent in each.

    Reports are the ones ``record_progress`` would accept (copies count once;
    known project, a valid status), ordered by reported_at, ties by report_id.
    Consecutive reports with the same status form one run. A run is entered
    at its first report and left at the next run's first report (NULL for a
    project's current run); days_in_status counts the calendar days between.

    Output: project_id, stint (1 for a project's first run), source_status
    (canonical spelling), entered_at, left_at, days_in_status, reports.
    """
    valid = tag_reports(projects, reports).where(F.col("reason").isNull()).select(
        "project_id",
        "reported_at",
        "report_id",
        canonical("source_status", schemas.STATUS_LABELS).alias("source_status"),
    )
    rows = assign_ids(valid, [F.col("project_id"), F.col("reported_at"), F.col("report_id")], id_col="seq")
    total = rows.count()
    before = rows.select(
        (F.col("seq") + 1).alias("seq"),
        F.col("project_id").alias("_prev_project"),
        F.col("source_status").alias("_prev_status"),
    )
    flagged = rows.join(before, "seq", "left")
    begins = (
        F.col("_prev_project").isNull()
        | (F.col("_prev_project") != F.col("project_id"))
        | (F.col("_prev_status") != F.col("source_status"))
    )
    starts = assign_ids(
        flagged.where(begins).select("seq", "project_id", "source_status", "reported_at"), [F.col("seq")], id_col="run"
    )
    after = starts.select(
        (F.col("run") - 1).alias("run"),
        F.col("seq").alias("_next_seq"),
        F.col("project_id").alias("_next_project"),
        F.col("reported_at").alias("_next_at"),
    )
    firsts = starts.groupBy("project_id").agg(F.min("run").alias("_first_run"))
    runs = join_dimension(
        starts.join(after, "run", "left"), firsts, "project_id", "inner", heavy_keys(starts, "project_id")
    )
    left_at = F.when(F.col("_next_project") == F.col("project_id"), F.col("_next_at"))
    # Every project's first report starts a run, so the next run's first
    # report ends this run's reports whichever project it belongs to.
    return runs.select(
        "project_id",
        (F.col("run") - F.col("_first_run") + 1).cast("long").alias("stint"),
        "source_status",
        F.col("reported_at").alias("entered_at"),
        left_at.alias("left_at"),
        F.datediff(left_at, F.col("reported_at")).alias("days_in_status"),
        (F.coalesce(F.col("_next_seq"), F.lit(total + 1)) - F.col("seq")).cast("long").alias("reports"),
    )


def stalled_projects(projects: DataFrame, reports: DataFrame, min_days: int = 90, as_of=None) -> DataFrame:
    """Per province, action and status: projects whose unfinished current run is old.

    A project is stalled when its current run (the last in
    ``project_status_history``) is Backlog or In progress and began more
    than `min_days` calendar days before `as_of` (a date; by default the day
    of the latest valid report, so the report is reproducible from the tables).
    Output: province, improvement, source_status, stalled_projects,
    oldest_entered_at, max_days_stalled.
    """
    runs = project_status_history(projects, reports).where(F.col("left_at").isNull())
    if as_of is None:
        valid = tag_reports(projects, reports).where(F.col("reason").isNull())
        as_of = valid.agg(F.max(F.to_date("reported_at"))).first()[0]
    day = F.lit(as_of).cast("date")
    waiting = runs.where(F.col("source_status") != schemas.COMPLETE).withColumn(
        "_days", F.datediff(day, F.col("entered_at"))
    ).where(F.col("_days") > min_days)
    placed = waiting.join(projects.select("project_id", "province", "improvement"), "project_id")
    return placed.groupBy("province", "improvement", "source_status").agg(
        F.count(F.lit(1)).cast("long").alias("stalled_projects"),
        F.min("entered_at").alias("oldest_entered_at"),
        F.max("_days").alias("max_days_stalled"),
    )


def town_improvement_plan(projects: DataFrame, sources: DataFrame, price_list: DataFrame) -> DataFrame:
    """Per town and action: projects, people served, priced cost and the action's priority.

    People served are summed over projects (a source with two projects of
    one action counts twice); a project whose source is unknown or has no
    head count adds none. Prices match the action name exactly; an unpriced
    action has NULL cost and NULL people_per_dollar and ranks last.
    priority is the SQL rank of people_per_dollar, highest first, within
    (province, town).

    Projects are counted per (town, action, source) before the join to
    sources, so a source with many projects is one row per group there.
    """
    per_source = projects.groupBy("province", "town", "improvement", "source_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    people = per_source.join(sources.select("source_id", "number_of_people_served"), "source_id", "left")
    groups = people.groupBy("province", "town", "improvement").agg(
        F.sum("_n").cast("long").alias("project_count"),
        F.coalesce(F.sum(F.col("_n") * F.col("number_of_people_served")), F.lit(0)).cast("long").alias("people_served"),
    )
    priced = groups.join(prices(price_list), "improvement", "left")
    cost = (F.col("project_count") * F.col("unit_cost_usd")).cast("long")
    planned = priced.select(
        "province",
        "town",
        "improvement",
        "project_count",
        "people_served",
        "unit_cost_usd",
        cost.alias("cost_usd"),
        F.try_divide(F.col("people_served").cast("double"), cost.cast("double")).alias("people_per_dollar"),
    )
    ranked = rank_within(planned, ["province", "town"], "people_per_dollar", "priority", descending=True)
    return ranked.orderBy("province", "town", "priority", "improvement")


# Reference SQL (DuckDB).
PROJECT_STATUS_HISTORY_SQL = """
WITH valid AS (
  SELECT project_id, reported_at, report_id,
         CASE lower(trim(source_status)) WHEN 'backlog' THEN 'Backlog'
              WHEN 'in progress' THEN 'In progress' ELSE 'Complete' END AS source_status
  FROM (SELECT DISTINCT * FROM progress_reports)
  WHERE project_id IN (SELECT project_id FROM backlog_projects)
    AND lower(trim(source_status)) IN ('backlog', 'in progress', 'complete')
), flagged AS (
  SELECT *, CASE WHEN lag(source_status) OVER w IS DISTINCT FROM source_status THEN 1 ELSE 0 END AS begins
  FROM valid WINDOW w AS (PARTITION BY project_id ORDER BY reported_at, report_id)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY project_id ORDER BY reported_at, report_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stint
  FROM flagged
), runs AS (
  SELECT project_id, stint, any_value(source_status) AS source_status,
         min(reported_at) AS entered_at, count(*) AS reports
  FROM numbered GROUP BY project_id, stint
), ended AS (
  SELECT *, lead(entered_at) OVER (PARTITION BY project_id ORDER BY stint) AS left_at FROM runs
)
SELECT project_id, stint, source_status, entered_at, left_at,
       date_diff('day', CAST(entered_at AS DATE), CAST(left_at AS DATE)) AS days_in_status, reports
FROM ended
"""

STALLED_PROJECTS_SQL = f"""
WITH runs AS ({PROJECT_STATUS_HISTORY_SQL}),
current AS (SELECT * FROM runs WHERE left_at IS NULL),
as_of AS (
  SELECT max(CAST(reported_at AS DATE)) AS day FROM progress_reports
  WHERE project_id IN (SELECT project_id FROM backlog_projects)
    AND lower(trim(source_status)) IN ('backlog', 'in progress', 'complete')
),
waiting AS (
  SELECT c.*, date_diff('day', CAST(c.entered_at AS DATE), a.day) AS days
  FROM current c, as_of a WHERE c.source_status <> 'Complete'
)
SELECT p.province, p.improvement, w.source_status, count(*) AS stalled_projects,
       min(w.entered_at) AS oldest_entered_at, max(w.days) AS max_days_stalled
FROM waiting w JOIN backlog_projects p USING (project_id)
WHERE w.days > 90
GROUP BY p.province, p.improvement, w.source_status
"""

TOWN_IMPROVEMENT_PLAN_SQL = """
WITH groups AS (
  SELECT p.province, p.town, p.improvement, count(*) AS project_count,
         coalesce(sum(s.number_of_people_served), 0) AS people_served
  FROM backlog_projects p LEFT JOIN water_sources s ON s.source_id = p.source_id
  GROUP BY p.province, p.town, p.improvement
), priced AS (
  SELECT g.*, c.unit_cost_usd, g.project_count * c.unit_cost_usd AS cost_usd,
         CAST(g.people_served AS DOUBLE) / NULLIF(g.project_count * c.unit_cost_usd, 0) AS people_per_dollar
  FROM groups g LEFT JOIN infrastructure_cost c ON c.improvement = g.improvement
)
SELECT *, rank() OVER (PARTITION BY province, town ORDER BY people_per_dollar DESC NULLS LAST) AS priority
FROM priced
"""
