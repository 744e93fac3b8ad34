"""Single relational operations over the survey tables.

Each function applies one operation of the analysis on its own, over whole
tables: reading a table or view by name, a named subquery, a typed table
with column defaults loaded by an insert, label and threshold filters, the
conditional-sum pivot, and joins that attach a group's total to its rows.
The combined reports in the other plan modules compose the same operations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring import schemas
from wellspring.functions.labels import is_label, source_type
from wellspring.functions.rules import MIN_QUEUE_MINUTES
from wellspring.operators.integrity import first_broken_rule
from wellspring.operators.shares import TOTAL
from wellspring.plans.access import PROVINCE, TOWN, TYPES, group_sums, province_people_totals, town_people_totals
from wellspring.plans.first_visits import COMBINED_COLUMNS, COMBINED_ROWS_SQL, combined_rows, first_visit_queues
from wellspring.plans.projects import (
    PROJECT_BACKLOG_SQL,
    as_projects,
    number_projects,
    project_rules,
    recommendations,
)
from wellspring.sources.tables import Survey, write_table

COMBINED_VIEW = "combined_analysis_table"


def register_views(survey: Survey) -> None:
    """Name every survey table as a temporary view, so SQL can read it by name."""
    for name in schemas.TABLES:
        survey.table(name).createOrReplaceTempView(name)


def scan_table(survey: Survey, name: str = "water_sources") -> DataFrame:
    register_views(survey)
    return survey.spark.table(name)


def create_view(survey: Survey) -> DataFrame:
    """Name the combined first-visit rows as a view; it is evaluated on each read."""
    rows = combined_rows(survey).withColumn("visit_source_id", F.col("source_id")).select(*COMBINED_COLUMNS)
    rows.createOrReplaceTempView(COMBINED_VIEW)
    return survey.spark.table(COMBINED_VIEW)


def named_subquery(survey: Survey) -> DataFrame:
    """Per province: locations visited and the most sources any of them has, from a named count per location."""
    register_views(survey)
    return survey.spark.sql("""
        WITH seen AS (SELECT location_id, COUNT(DISTINCT source_id) AS n FROM survey_visits GROUP BY location_id)
        SELECT place.province_name, COUNT(*) AS visited_locations, MAX(seen.n) AS most_sources
        FROM seen JOIN survey_locations AS place ON place.location_id = seen.location_id
        WHERE place.province_name IS NOT NULL
        GROUP BY place.province_name
    """)


PROJECT_DDL = """
CREATE TABLE {name} (
  project_id BIGINT,
  source_id VARCHAR(20) NOT NULL,
  address VARCHAR(50),
  town VARCHAR(30),
  province VARCHAR(30),
  source_type VARCHAR(50),
  improvement VARCHAR(50),
  source_status VARCHAR(50) DEFAULT 'Backlog',
  date_of_completion DATE,
  comments STRING
) USING parquet LOCATION '{location}'
"""


def create_project_table(survey: Survey, location: str, quarantine_path: str) -> DataFrame:
    """Create a typed project table at `location` and insert every valid recommendation.

    The insert lists its columns, so status, completion date and comments
    take their declared defaults (Backlog, NULL, NULL). IDs count from 1 in
    the project order. Rows breaking the table's rules, which would make the
    whole insert fail, go to the quarantine with the reason.
    """
    spark = survey.spark
    name = f"project_progress_{uuid.uuid4().hex[:12]}"
    spark.sql(PROJECT_DDL.format(name=name, location=location))
    rows = as_projects(recommendations(survey, keep=())).withColumn("reason", first_broken_rule(project_rules()))
    rows.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    numbered = number_projects(rows.where(F.col("reason").isNull()).drop("reason"), 0)
    view = f"{name}_new"
    numbered.createOrReplaceTempView(view)
    cols = "project_id, source_id, address, town, province, source_type, improvement"
    spark.sql(f"INSERT INTO {name} ({cols}) SELECT {cols} FROM {view}")
    return spark.table(name)


def filter_equal_ci(projects: DataFrame, action: str = schemas.DRILL_WELL) -> DataFrame:
    """Projects whose improvement equals `action` ignoring case and surrounding space."""
    return projects.where(is_label("improvement", action))


def filter_not_equal(pollution: DataFrame) -> DataFrame:
    """Tests whose result is not clean; a NULL result is unknown and does not pass."""
    return pollution.where(~is_label("results", schemas.CLEAN))


def filter_threshold(survey: Survey, minutes: int = MIN_QUEUE_MINUTES) -> DataFrame:
    """Shared-tap first visits queued at least `minutes`, flagging those strictly above."""
    rows = first_visit_queues(survey).where(
        (source_type() == "shared_tap") & (F.col("time_in_queue") >= minutes)
    )
    return rows.select(
        "province_name", "town_name", "source_id", "time_in_queue",
        (F.col("time_in_queue") > minutes).alias("above_threshold"),
    )


def filter_in(sources: DataFrame, kinds=("river", "tap_in_home_broken")) -> DataFrame:
    return sources.where(source_type().isin(list(kinds)))


def conditional_sum_pivot(survey: Survey) -> DataFrame:
    """People of each source kind and in total per province (the sums behind the shares)."""
    return group_sums(survey, PROVINCE).withColumnRenamed(TOTAL, "total_ppl_serv")


def join_group_total(survey: Survey, totals_path: str) -> DataFrame:
    """Each first-visit row with the people served in its province (rows without a province drop out).

    The totals, one row per province, are summed over locations and written
    first, so that Spark knows their real size when it chooses the join.
    """
    totals = write_table(province_people_totals(survey), totals_path)
    rows = combined_rows(survey).select(
        "province_name", "source_id", "type_of_water_source", "number_of_people_served"
    )
    return rows.join(totals, PROVINCE)


def join_composite_key(survey: Survey, totals_path: str) -> DataFrame:
    """Each first-visit row with the people served in its town, a town being named by province and town."""
    totals = write_table(town_people_totals(survey), totals_path)
    rows = combined_rows(survey).select(
        "province_name", "town_name", "source_id", "type_of_water_source", "number_of_people_served"
    )
    return rows.join(totals, TOWN)


# Reference SQL (DuckDB).
SCAN_TABLE_SQL = "SELECT * FROM water_sources"
NAMED_SUBQUERY_SQL = """
SELECT province_name, COUNT(*) AS visited_locations, MAX(n) AS most_sources
FROM (SELECT l.province_name, l.location_id, COUNT(DISTINCT v.source_id) AS n
      FROM survey_locations l JOIN survey_visits v ON v.location_id = l.location_id
      WHERE l.province_name IS NOT NULL GROUP BY 1, 2)
GROUP BY province_name
"""
FILTER_EQUAL_CI_SQL = "SELECT * FROM backlog_projects WHERE lower(trim(improvement)) = 'drill well'"
FILTER_NOT_EQUAL_SQL = "SELECT * FROM well_pollution WHERE lower(trim(results)) <> 'clean'"
FILTER_THRESHOLD_SQL = """
SELECT l.province_name, l.town_name, s.source_id, v.time_in_queue, v.time_in_queue > 30 AS above_threshold
FROM (SELECT DISTINCT * FROM survey_visits WHERE visit_count = 1) v
JOIN survey_locations l ON v.location_id = l.location_id
JOIN water_sources s ON v.source_id = s.source_id
WHERE lower(trim(s.type_of_water_source)) = 'shared_tap' AND v.time_in_queue >= 30
"""
FILTER_IN_SQL = """
SELECT * FROM water_sources WHERE lower(trim(type_of_water_source)) IN ('river', 'tap_in_home_broken')
"""
CONDITIONAL_SUM_PIVOT_SQL = "SELECT province_name, " + ", ".join(
    f"CAST(SUM(CASE WHEN kind = '{t}' THEN number_of_people_served ELSE 0 END) AS BIGINT) AS {t}" for t in TYPES
) + f""", CAST(SUM(number_of_people_served) AS BIGINT) AS total_ppl_serv
FROM ({COMBINED_ROWS_SQL}) WHERE province_name IS NOT NULL GROUP BY province_name"""
JOIN_GROUP_TOTAL_SQL = f"""
WITH r AS ({COMBINED_ROWS_SQL})
SELECT r.province_name, r.source_id, r.type_of_water_source, r.number_of_people_served, t.total_ppl_serv
FROM r JOIN (SELECT province_name, CAST(SUM(number_of_people_served) AS BIGINT) AS total_ppl_serv
             FROM r GROUP BY 1) t ON r.province_name = t.province_name
"""
JOIN_COMPOSITE_KEY_SQL = f"""
WITH r AS ({COMBINED_ROWS_SQL})
SELECT r.province_name, r.town_name, r.source_id, r.type_of_water_source, r.number_of_people_served,
       t.total_ppl_serv
FROM r JOIN (SELECT province_name, town_name, CAST(SUM(number_of_people_served) AS BIGINT) AS total_ppl_serv
             FROM r GROUP BY 1, 2) t ON r.province_name = t.province_name AND r.town_name = t.town_name
"""
CREATE_TABLE_SQL = PROJECT_BACKLOG_SQL.replace("(SELECT coalesce(max(project_id), 0) FROM backlog_projects)", "0")
