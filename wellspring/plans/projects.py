"""From survey to work plan: candidates, recommended actions and the project table.

Candidates are combined first-visit rows that need work (see
``wellspring.functions.rules``). Each gets an action, and the loader turns
recommendations into backlog projects with fresh, consecutive IDs after
quarantining rows that break the project table's rules. Engineers' progress
reports are applied with the latest valid report per project winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring import schemas
from wellspring.functions.labels import canonical, folded, in_labels
from wellspring.functions.rules import improvement, needs_work
from wellspring.operators.integrity import apply_defaults, assign_ids, first_broken_rule
from wellspring.operators.latest import pick_per_key
from wellspring.plans.first_visits import COMBINED_ROWS_SQL, locate, tested_first_visits
from wellspring.sources.kept_table import PART, PART_SIZE, add_rows, read_current, replace_parts, write_version
from wellspring.sources.tables import Survey

CANDIDATE_COLUMNS = (
    "address", "province_name", "town_name", "type_of_water_source", "source_id", "results", "time_in_queue",
)


def candidate_rows(survey: Survey, min_queue: int = 30, copies: bool = False) -> DataFrame:
    """Combined first-visit rows that need work, with their location (rows may repeat)."""
    rows = tested_first_visits(survey, copies).where(needs_work(min_queue=min_queue))
    return locate(survey, rows, ["address", "province_name", "town_name"])


def sources_to_improve(survey: Survey) -> DataFrame:
    return candidate_rows(survey).select(*CANDIDATE_COLUMNS)


def recommendations(
    survey: Survey, keep=("record_id",), inclusive_queue: bool = False, copies: bool = False
) -> DataFrame:
    """Candidates with the action the rules prescribe (NULL when no rule fits).

    With `inclusive_queue` a shared tap queued for exactly one block also gets a new tap.
    With `copies`, visits and sources listed twice repeat their rows; that is
    cheaper where only one row per source and action is kept.
    """
    return candidate_rows(survey, copies=copies).select(
        "source_id", "address", "town_name", "province_name", "type_of_water_source",
        improvement(inclusive_queue=inclusive_queue).alias("improvement"), *keep,
    )


def recommend_improvement(survey: Survey, inclusive_queue: bool = False) -> DataFrame:
    return recommendations(survey, keep=(), inclusive_queue=inclusive_queue)


def as_projects(recs: DataFrame) -> DataFrame:
    """Recommendations shaped as project rows without IDs: status Backlog, no date or comments."""
    rows = recs.select(
        "source_id",
        "address",
        F.col("town_name").alias("town"),
        F.col("province_name").alias("province"),
        F.col("type_of_water_source").alias("source_type"),
        "improvement",
    )
    no_id = schemas.PROJECTS[1:]
    return apply_defaults(rows, no_id, {"source_status": schemas.BACKLOG})


def project_rules():
    """The project table's rules, each as (reason, broken-condition)."""
    rules = [("missing_source_id", F.col("source_id").isNull())]
    for col in ("source_id", "address", "town", "province", "source_type", "improvement"):
        width = schemas.PROJECT_WIDTHS[col]
        rules.append((f"{col}_longer_than_{width}", F.char_length(col) > width))
    return rules


ID_ORDER = ("source_id", "address", "town", "province", "source_type", "improvement")


def greatest_id(projects: DataFrame) -> int:
    value = projects.agg(F.max("project_id")).first()[0]
    return int(value or 0)


def number_projects(rows: DataFrame, after: int, order=ID_ORDER) -> DataFrame:
    """Give project rows IDs after+1, after+2, … in `order` (NULLs first)."""
    numbered = assign_ids(rows, [F.col(c).asc_nulls_first() for c in order], after, "project_id")
    return numbered.select(*schemas.PROJECT_COLUMNS)


def validate_new_projects(numbered: DataFrame, after: int) -> None:
    """Refuse to write IDs that leave gaps, repeat, are NULL, or overlap the table; or over-long values.

    One aggregation over the numbered rows checks all of it. As many IDs as
    there are numbers from the first to the last, with the sum of all those
    numbers and of their squares, are those numbers once each.
    """
    too_long = F.lit(0)
    for col, width in schemas.PROJECT_WIDTHS.items():
        too_long = too_long + F.coalesce((F.char_length(col) > width).cast("int"), F.lit(0))
    place = (F.col("project_id") - after).cast("decimal(19,0)")
    stats = numbered.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("project_id").alias("ids"),
        F.min("project_id").alias("low"),
        F.max("project_id").alias("high"),
        F.sum(place).alias("total"),
        F.sum(place * place).alias("squares"),
        F.sum(too_long).alias("too_long"),
    ).first()
    n = stats["rows"]
    if n and stats["low"] is not None and stats["low"] <= after:
        raise ValueError("new project IDs overlap existing ones")
    if n and (stats["ids"] != n or stats["high"] != after + n or stats["total"] != n * (n + 1) // 2 or stats["squares"] != n * (n + 1) * (2 * n + 1) // 6):
        raise ValueError("new project IDs repeat or are NULL")
    if stats["too_long"]:
        raise ValueError("new projects have values longer than their columns allow")


def load_projects(
    candidates: DataFrame,
    existing: DataFrame,
    table_path: str,
    quarantine_path: str,
    order=ID_ORDER,
) -> DataFrame:
    """Add candidate projects to the project table and return the added rows.

    Rows breaking the table's rules go to the quarantine with a reason; the
    rest are numbered after the greatest ID of the `existing` projects, validated
    and added in one step: a load that is rejected or stopped leaves the table
    as it was, and existing projects are neither read nor written again.
    """
    tagged = candidates.withColumn("reason", first_broken_rule(project_rules()))
    after = greatest_id(existing)
    # Rejected rows are numbered last, so the others' IDs have no gaps.
    order = [F.col("reason").isNotNull(), *(F.col(c).asc_nulls_first() for c in order)]
    numbered = assign_ids(tagged, order, after, "project_id")
    added = numbered.where(F.col("reason").isNull()).select(*schemas.PROJECT_COLUMNS)
    validate_new_projects(added, after)
    write_version(numbered.where(F.col("reason").isNotNull()).select(*tagged.columns), quarantine_path)
    add_rows(added, table_path, "project_id")
    return added


def project_backlog(survey: Survey, table_path: str, quarantine_path: str) -> DataFrame:
    """Load every recommendation (repeats kept) as a new backlog project."""
    return load_projects(as_projects(recommendations(survey, keep=())), survey.projects, table_path, quarantine_path)


def new_recommendations(recs: DataFrame, held: DataFrame) -> DataFrame:
    """Distinct (source_id, improvement) pairs of `recs` that the project table does not hold.

    A project holds one when its source_id is equal and its improvement is
    equal after trimming and ignoring case (two NULLs are equal). The place
    and type come from the recommending first visit with the smallest record_id.
    """
    first = pick_per_key(
        recs.withColumn("_action", folded("improvement")),
        ["source_id", "_action", "improvement"],
        [F.col("record_id")],
        ["address", "town_name", "province_name", "type_of_water_source"],
        latest=False,
    )
    have = held.select("source_id", folded("improvement").alias("_held")).distinct()
    cond = (first["source_id"] == have["source_id"]) & first["_action"].eqNullSafe(have["_held"])
    return first.join(have, cond, "left_anti").drop("_action")


def refresh_backlog(survey: Survey, held: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Add only recommendations not already held; a rerun right after adds nothing."""
    rows = as_projects(new_recommendations(recommendations(survey), held))
    order = ("source_id", "improvement", "address", "town", "province")
    return load_projects(rows, held, table_path, quarantine_path, order)


# Progress reports.

MISSING_PROJECT = "missing_project"
UNKNOWN_PROJECT = "unknown_project"
INVALID_STATUS = "invalid_status"
COMPLETE_WITHOUT_DATE = "complete_without_date"


def tag_reports(projects: DataFrame, reports: DataFrame, require_completion_date: bool = False) -> DataFrame:
    """Distinct reports, each with the first reason it cannot be applied (NULL when valid).

    Rows sharing a report_id are identical copies, so ``distinct`` keeps one.
    """
    known = projects.select(F.col("project_id").alias("_key"), F.lit(True).alias("_known")).dropDuplicates(["_key"])
    # Reports without a project need no match; a key of their own keeps them from meeting in one task.
    key = F.coalesce("project_id", F.xxhash64("report_id"))
    rows = reports.distinct().withColumn("_key", key).join(known, "_key", "left").drop("_key")
    status_ok = in_labels("source_status", schemas.STATUS_LABELS)
    reason = (
        F.when(F.col("project_id").isNull(), F.lit(MISSING_PROJECT))
        .when(F.col("_known").isNull(), F.lit(UNKNOWN_PROJECT))
        .when(~F.coalesce(status_ok, F.lit(False)), F.lit(INVALID_STATUS))
    )
    if require_completion_date:
        complete = folded("source_status") == schemas.COMPLETE.lower()
        reason = reason.when(complete & F.col("date_of_completion").isNull(), F.lit(COMPLETE_WITHOUT_DATE))
    return rows.withColumn("reason", reason).drop("_known")


def rejected_progress_reports(projects: DataFrame, reports: DataFrame) -> DataFrame:
    tagged = tag_reports(projects, reports, require_completion_date=True)
    return tagged.where(F.col("reason").isNotNull()).select("report_id", "project_id", "source_status", "reason")


def winning_reports(valid_reports: DataFrame) -> DataFrame:
    """Per project, the latest valid report (ties to the greatest report_id)."""
    rows = valid_reports.withColumn("source_status", canonical("source_status", schemas.STATUS_LABELS))
    return pick_per_key(
        rows,
        ["project_id"],
        [F.col("reported_at"), F.col("report_id")],
        ["source_status", "date_of_completion", "comments", "reported_at", "report_id"],
    )


def apply_reports(projects: DataFrame, winners: DataFrame) -> DataFrame:
    """Replace status, completion date and comments of projects that have a winning report."""
    w = winners.select(
        "project_id",
        F.lit(True).alias("_won"),
        F.col("source_status").alias("_status"),
        F.col("date_of_completion").alias("_date"),
        F.col("comments").alias("_comments"),
    )
    joined = projects.join(w, "project_id", "left")
    won = F.col("_won").isNotNull()
    replaced = {"source_status": "_status", "date_of_completion": "_date", "comments": "_comments"}
    return joined.select(*[
        F.when(won, F.col(replaced[c])).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c)
        for c in schemas.PROJECT_COLUMNS
    ])


def winning_progress(projects: DataFrame, reports: DataFrame, quarantine_path: str) -> DataFrame:
    """Per project its winning report; reports that cannot be applied go to the quarantine."""
    tagged = tag_reports(projects, reports).checkpoint(eager=True)
    write_version(tagged.where(F.col("reason").isNotNull()), quarantine_path)
    return winning_reports(tagged.where(F.col("reason").isNull()))


def record_progress(stored: DataFrame, reports: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Apply valid reports, quarantine the rest, and return the project table.

    `stored` holds the projects that the table starts from. Only ranges of
    project IDs that a valid report concerns are written again.
    """
    spark = stored.sparkSession
    projects = read_current(spark, table_path, stored, "project_id")
    winners = winning_progress(projects, reports, quarantine_path)
    touched = winners.select(F.floor(F.col("project_id") / PART_SIZE).alias(PART)).distinct()
    # One row per range of IDs, so every task can hold them all.
    rows = projects.join(F.broadcast(touched), PART, "left_semi")
    replace_parts(apply_reports(rows, winners), table_path, "project_id")
    return read_current(spark, table_path, stored, "project_id").select(*schemas.PROJECT_COLUMNS)


# Reference SQL (DuckDB).
CANDIDATES_SQL = f"""
SELECT * FROM ({COMBINED_ROWS_SQL})
WHERE (results IS NOT NULL AND lower(trim(results)) <> 'clean')
   OR kind IN ('river', 'tap_in_home_broken')
   OR (kind = 'shared_tap' AND time_in_queue >= 30)
"""

ACTION_SQL = """
CASE WHEN kind = 'well' AND lower(trim(results)) = 'contaminated: biological' THEN 'Install UV filter'
     WHEN kind = 'well' AND lower(trim(results)) = 'contaminated: chemical' THEN 'Install RO filter'
     WHEN kind = 'river' THEN 'Drill well'
     WHEN kind = 'shared_tap' AND time_in_queue > 30
          THEN 'Install ' || CAST(time_in_queue // 30 AS VARCHAR) || ' taps nearby'
     WHEN kind = 'tap_in_home_broken' THEN 'Diagnose local infrastructure'
END
"""

SOURCES_TO_IMPROVE_SQL = f"""
SELECT address, province_name, town_name, type_of_water_source, source_id, results, time_in_queue
FROM ({CANDIDATES_SQL})
"""

RECOMMEND_IMPROVEMENT_SQL = f"""
SELECT source_id, address, town_name, province_name, type_of_water_source, {ACTION_SQL} AS improvement
FROM ({CANDIDATES_SQL})
"""

PROJECT_BACKLOG_SQL = f"""
WITH r AS (
  SELECT source_id, address, town_name AS town, province_name AS province,
         type_of_water_source AS source_type, {ACTION_SQL} AS improvement
  FROM ({CANDIDATES_SQL})
), ok AS (
  SELECT * FROM r
  WHERE source_id IS NOT NULL AND length(source_id) <= 20
    AND coalesce(length(address), 0) <= 50 AND coalesce(length(town), 0) <= 30
    AND coalesce(length(province), 0) <= 30 AND coalesce(length(source_type), 0) <= 50
    AND coalesce(length(improvement), 0) <= 50
)
SELECT (SELECT coalesce(max(project_id), 0) FROM backlog_projects)
       + row_number() OVER (ORDER BY source_id NULLS FIRST, address NULLS FIRST, town NULLS FIRST,
                                     province NULLS FIRST, source_type NULLS FIRST, improvement NULLS FIRST)
         AS project_id,
       source_id, address, town, province, source_type, improvement,
       'Backlog' AS source_status, CAST(NULL AS DATE) AS date_of_completion, CAST(NULL AS VARCHAR) AS comments
FROM ok
"""

_VALID_REPORTS = """
SELECT DISTINCT r.* FROM progress_reports r
WHERE r.project_id IN (SELECT project_id FROM backlog_projects)
  AND lower(trim(r.source_status)) IN ('backlog', 'in progress', 'complete')
"""

RECORD_PROGRESS_SQL = f"""
WITH w AS (
  SELECT * FROM ({_VALID_REPORTS})
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT p.project_id, p.source_id, p.address, p.town, p.province, p.source_type, p.improvement,
       CASE WHEN w.report_id IS NULL THEN p.source_status
            WHEN lower(trim(w.source_status)) = 'backlog' THEN 'Backlog'
            WHEN lower(trim(w.source_status)) = 'in progress' THEN 'In progress'
            ELSE 'Complete' END AS source_status,
       CASE WHEN w.report_id IS NULL THEN p.date_of_completion ELSE w.date_of_completion END AS date_of_completion,
       CASE WHEN w.report_id IS NULL THEN p.comments ELSE w.comments END AS comments
FROM backlog_projects p LEFT JOIN w ON p.project_id = w.project_id
"""

_REPORT_REASONS_SQL = """
SELECT report_id, project_id, source_status,
  CASE WHEN project_id IS NULL THEN 'missing_project'
       WHEN project_id NOT IN (SELECT project_id FROM backlog_projects) THEN 'unknown_project'
       WHEN source_status IS NULL
         OR lower(trim(source_status)) NOT IN ('backlog', 'in progress', 'complete') THEN 'invalid_status'
       WHEN lower(trim(source_status)) = 'complete' AND date_of_completion IS NULL THEN 'complete_without_date'
  END AS reason
FROM (SELECT DISTINCT * FROM progress_reports)
"""
REJECTED_PROGRESS_REPORTS_SQL = f"SELECT * FROM ({_REPORT_REASONS_SQL}) WHERE reason IS NOT NULL"


FIRST_RECOMMENDATIONS_SQL = f"""
SELECT source_id, {ACTION_SQL} AS improvement, min(record_id) AS first_record_id
FROM ({CANDIDATES_SQL}) GROUP BY 1, 2
"""

REFRESH_BACKLOG_SQL = f"""
WITH r AS (
  SELECT source_id, address, town_name AS town, province_name AS province,
         type_of_water_source AS source_type, {ACTION_SQL} AS improvement, record_id
  FROM ({CANDIDATES_SQL})
), firsts AS (
  SELECT source_id, improvement,
         arg_min(struct_pack(address := address, town := town, province := province, source_type := source_type),
                 record_id) AS place
  FROM r GROUP BY source_id, improvement
), fresh AS (
  SELECT f.source_id, f.place.address AS address, f.place.town AS town, f.place.province AS province,
         f.place.source_type AS source_type, f.improvement
  FROM firsts f
  WHERE NOT EXISTS (
    SELECT 1 FROM backlog_projects b
    WHERE b.source_id = f.source_id
      AND lower(trim(b.improvement)) IS NOT DISTINCT FROM lower(trim(f.improvement)))
), ok AS (
  SELECT * FROM fresh
  WHERE source_id IS NOT NULL AND length(source_id) <= 20
    AND coalesce(length(address), 0) <= 50 AND coalesce(length(town), 0) <= 30
    AND coalesce(length(province), 0) <= 30 AND coalesce(length(source_type), 0) <= 50
    AND coalesce(length(improvement), 0) <= 50
)
SELECT (SELECT coalesce(max(project_id), 0) FROM backlog_projects)
       + row_number() OVER (ORDER BY source_id NULLS FIRST, improvement NULLS FIRST, address NULLS FIRST,
                                     town NULLS FIRST, province NULLS FIRST) AS project_id,
       source_id, address, town, province, source_type, improvement,
       'Backlog' AS source_status, CAST(NULL AS DATE) AS date_of_completion, CAST(NULL AS VARCHAR) AS comments
FROM ok
"""
