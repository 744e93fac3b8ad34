"""Upkeep of one lasting project table: source changes, new recommendations, progress.

All three steps end in a single new version of the table, so a stopped run
changes nothing and the next one starts over. A run that meets no new data
gives the same rows again: final source IDs have no further changes, held
recommendations are not added twice, and the same reports win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.operators.joins import heavy_keys, join_dimension
from wellspring.plans.projects import (
    ACTION_SQL,
    CANDIDATES_SQL,
    apply_reports,
    as_projects,
    greatest_id,
    new_recommendations,
    number_projects,
    recommendations,
    winning_progress,
)
from wellspring.plans.source_changes import RETIRED, resolve_source_id_chains
from wellspring.sources.kept_table import write_version
from wellspring.sources.tables import Survey, snapshot


def follow_changes(rows: DataFrame, resolved: DataFrame) -> DataFrame:
    """Rows under their source's final ID; rows of retired sources go, looping renames change nothing."""
    ends = resolved.select("source_id", F.col("current_id").alias("_final"), (F.col("status") == RETIRED).alias("_retired"))
    joined = join_dimension(rows, ends, "source_id", "left", heavy_keys(rows, "source_id"))
    return joined.where(~F.coalesce("_retired", F.lit(False))).select(*[
        F.coalesce("_final", "source_id").alias(c) if c == "source_id" else c for c in rows.columns
    ])


def maintain_project_table(
    survey: Survey, table_path: str, quarantine_path: str, inclusive_queue: bool = False
) -> DataFrame:
    """Bring the project table up to date and return all projects.

    New projects are numbered after every ID that a project or a report has
    used, so no report meant for a lost project can reach a new one.
    """
    resolved = snapshot(resolve_source_id_chains(survey.changes))
    held = snapshot(follow_changes(survey.projects, resolved))
    # Copies of a visit or source stay in: only the first visit per source and action becomes a project.
    recs = snapshot(recommendations(survey, inclusive_queue=inclusive_queue, copies=True))
    missing = new_recommendations(follow_changes(recs, resolved), held)
    used = max(greatest_id(survey.projects), greatest_id(survey.reports))
    added = number_projects(as_projects(missing), used, ("source_id", "improvement"))
    projects = held.unionByName(added)
    return write_version(apply_reports(projects, winning_progress(projects, survey.reports, quarantine_path)), table_path)


# Reference SQL (DuckDB), for a table that starts from the stored projects.
MAINTAIN_PROJECT_TABLE_SQL = f"""
WITH RECURSIVE last AS (
  SELECT source_id, lower(trim(change_type)) AS kind, new_source_id FROM source_changes
  QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY changed_at DESC, change_id DESC) = 1
), renames AS (
  SELECT source_id, new_source_id FROM last WHERE kind = 'renamed' AND new_source_id IS NOT NULL
), walk AS (
  SELECT source_id, source_id AS tip, [source_id] AS path FROM last
  UNION ALL
  SELECT w.source_id, r.new_source_id, list_append(w.path, r.new_source_id)
  FROM walk w JOIN renames r ON r.source_id = w.tip WHERE NOT list_contains(w.path, r.new_source_id)
), ends AS (
  SELECT source_id, arg_max(tip, len(path)) AS tip FROM walk GROUP BY source_id
), final AS (
  SELECT source_id, CASE WHEN tip IN (SELECT source_id FROM renames) THEN source_id ELSE tip END AS final_id,
         tip IN (SELECT source_id FROM last WHERE kind = 'retired') AS retired
  FROM ends
), held AS (
  SELECT p.* REPLACE (coalesce(f.final_id, p.source_id) AS source_id)
  FROM backlog_projects p LEFT JOIN final f ON f.source_id = p.source_id WHERE NOT coalesce(f.retired, false)
), pairs AS (
  SELECT coalesce(f.final_id, r.source_id) AS source_id, r.improvement,
         arg_min(struct_pack(a := address, t := town_name, p := province_name, k := type_of_water_source), record_id) AS place
  FROM (SELECT *, {ACTION_SQL} AS improvement FROM ({CANDIDATES_SQL})) r
  LEFT JOIN final f ON f.source_id = r.source_id WHERE NOT coalesce(f.retired, false) GROUP BY 1, 2
), added AS (
  SELECT greatest((SELECT max(project_id) FROM backlog_projects), (SELECT max(project_id) FROM progress_reports))
         + row_number() OVER (ORDER BY source_id, improvement NULLS FIRST) AS project_id,
         source_id, place.a, place.t, place.p, place.k, improvement, 'Backlog', CAST(NULL AS DATE), CAST(NULL AS VARCHAR)
  FROM pairs n WHERE NOT EXISTS (
    SELECT 1 FROM held h WHERE h.source_id = n.source_id
      AND lower(trim(h.improvement)) IS NOT DISTINCT FROM lower(n.improvement))
), latest AS (
  SELECT *, lower(trim(source_status)) AS state FROM progress_reports
  WHERE lower(trim(source_status)) IN ('backlog', 'in progress', 'complete')
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT p.project_id, p.source_id, p.address, p.town, p.province, p.source_type, p.improvement,
       CASE WHEN r.state IS NULL THEN p.source_status ELSE upper(r.state[1]) || r.state[2:] END,
       CASE WHEN r.state IS NULL THEN p.date_of_completion ELSE r.date_of_completion END,
       CASE WHEN r.state IS NULL THEN p.comments ELSE r.comments END
FROM (SELECT * FROM held UNION ALL SELECT * FROM added) p LEFT JOIN latest r ON r.project_id = p.project_id
"""
