"""Reports over the project table: counts, costs, ranks and progress.

All of them read the project table as stored. Action labels are matched as
each report states (exactly, or ignoring case); prices come from the price
list by exact action name, and no price is invented for an unlisted action.
The price list is joined with a size-checked broadcast; per-group counts are
computed before any join so that the joins see one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring import schemas
from wellspring.functions.labels import canonical, contains_text, folded, is_label
from wellspring.operators.ranking import rank_within
from wellspring.plans.access import PROVINCE_SOURCE_MIX_SQL


def prices(price_list: DataFrame) -> DataFrame:
    return price_list.select("improvement", "unit_cost_usd")


def uv_filter_projects(projects: DataFrame) -> DataFrame:
    return projects.where(contains_text("improvement", "UV filter"))


def uv_filter_count(projects: DataFrame) -> DataFrame:
    return uv_filter_projects(projects).agg(F.count(F.lit(1)).alias("project_count"))


def drill_projects_by_province(projects: DataFrame) -> DataFrame:
    drills = projects.where(contains_text("improvement", schemas.DRILL_WELL))
    counts = drills.groupBy("province", "improvement").agg(F.count(F.lit(1)).alias("project_count"))
    return counts.select("province", "project_count", "improvement")


def improvement_cost(projects: DataFrame, action: str = schemas.DIAGNOSE, unit_cost: int = 350) -> DataFrame:
    chosen = projects.where(F.col("improvement") == action)
    return chosen.groupBy("improvement").agg((F.count(F.lit(1)) * F.lit(unit_cost)).cast("long").alias("cost_usd"))


def total_upgrade_cost(projects: DataFrame, price_list: DataFrame) -> DataFrame:
    """Total priced cost, with how many projects have a price and how many do not."""
    per_action = projects.groupBy("improvement").agg(F.count(F.lit(1)).alias("_n"))
    priced = per_action.join(prices(price_list), "improvement", "left")
    has_price = F.col("unit_cost_usd").isNotNull()
    return priced.agg(
        F.coalesce(F.sum(F.col("_n") * F.col("unit_cost_usd")), F.lit(0)).cast("long").alias("total_cost_usd"),
        F.coalesce(F.sum(F.when(has_price, F.col("_n"))), F.lit(0)).cast("long").alias("priced_projects"),
        F.coalesce(F.sum(F.when(~has_price, F.col("_n"))), F.lit(0)).cast("long").alias("unpriced_projects"),
    )


def rank_drill_projects(projects: DataFrame, sources: DataFrame, descending: bool = False) -> DataFrame:
    """Drilling projects ranked within their province by people served, fewest first."""
    drills = projects.where(is_label("improvement", schemas.DRILL_WELL)).select(
        "project_id", "source_id", "town", "province", "source_type", "improvement"
    )
    people = sources.select("source_id", "number_of_people_served")
    joined = drills.join(people, "source_id")
    ranked = rank_within(joined, ["province"], "number_of_people_served", "people_rank", descending)
    return ranked.select(
        "project_id", "town", "province", "source_type", "improvement", "number_of_people_served", "people_rank"
    ).orderBy(F.col("province").desc(), F.col("number_of_people_served").asc())


def cost_by_province(projects: DataFrame, price_list: DataFrame) -> DataFrame:
    counts = projects.groupBy("province", "improvement").agg(F.count(F.lit(1)).alias("project_count"))
    priced = counts.join(prices(price_list), "improvement", "left")
    return priced.select(
        "province", "improvement", "project_count", "unit_cost_usd",
        (F.col("project_count") * F.col("unit_cost_usd")).cast("long").alias("cost_usd"),
    )


TAPS_PATTERN = r"^install ([0-9]+) taps nearby$"


def taps_to_install(projects: DataFrame) -> DataFrame:
    action = folded("improvement")
    n = F.regexp_extract(action, TAPS_PATTERN, 1)
    taps = projects.where(action.rlike(TAPS_PATTERN)).withColumn("_taps", n.cast("long"))
    return taps.groupBy("province", "town").agg(
        F.count(F.lit(1)).alias("tap_projects"), F.sum("_taps").alias("taps")
    )


INVALID = "invalid"


def status_label() -> F.Column:
    """Canonical status; NULL is the column default Backlog; anything else is invalid."""
    return (
        F.when(F.col("source_status").isNull(), F.lit(schemas.BACKLOG))
        .otherwise(F.coalesce(canonical("source_status", schemas.STATUS_LABELS), F.lit(INVALID)))
    )


def backlog_status_summary(projects: DataFrame) -> DataFrame:
    rows = projects.select("province", status_label().alias("status"))
    return rows.groupBy("province", "status").agg(F.count(F.lit(1)).alias("project_count"))


def completions_by_month(projects: DataFrame) -> DataFrame:
    done = projects.where(is_label("source_status", schemas.COMPLETE) & F.col("date_of_completion").isNotNull())
    month = F.trunc("date_of_completion", "month").alias("month")
    return done.groupBy(month, "improvement").agg(F.count(F.lit(1)).alias("completed"))


def province_backlog(projects: DataFrame, price_list: DataFrame) -> DataFrame:
    """Per province: projects, completed projects and the priced cost (0 when none priced)."""
    per_group = projects.groupBy("province", "improvement").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(is_label("source_status", schemas.COMPLETE), 1)).alias("_done"),
    )
    priced = per_group.join(prices(price_list), "improvement", "left")
    return priced.groupBy("province").agg(
        F.sum("_n").alias("projects"),
        F.sum("_done").alias("completed"),
        F.coalesce(F.sum(F.col("_n") * F.col("unit_cost_usd")), F.lit(0)).alias("cost_usd"),
    )


def province_programme_summary(province_shares: DataFrame, projects: DataFrame, price_list: DataFrame) -> DataFrame:
    """Province river and well shares beside the province's backlog size, progress and cost."""
    backlog = province_backlog(projects, price_list)
    joined = province_shares.join(backlog, province_shares["province_name"] == backlog["province"], "left")
    return joined.select(
        "province_name", "river", "well",
        F.coalesce(F.col("projects"), F.lit(0)).cast("long").alias("projects"),
        F.coalesce(F.col("completed"), F.lit(0)).cast("long").alias("completed"),
        F.coalesce(F.col("cost_usd"), F.lit(0)).cast("long").alias("cost_usd"),
    )


# Reference SQL (DuckDB).
UV_FILTER_PROJECTS_SQL = "SELECT * FROM backlog_projects WHERE lower(improvement) LIKE '%uv filter%'"
UV_FILTER_COUNT_SQL = f"SELECT count(*) AS project_count FROM ({UV_FILTER_PROJECTS_SQL})"
DRILL_PROJECTS_BY_PROVINCE_SQL = """
SELECT province, count(*) AS project_count, improvement FROM backlog_projects
WHERE lower(improvement) LIKE '%drill well%' GROUP BY province, improvement
"""
IMPROVEMENT_COST_SQL = """
SELECT improvement, count(*) * 350 AS cost_usd FROM backlog_projects
WHERE improvement = 'Diagnose local infrastructure' GROUP BY improvement
"""
TOTAL_UPGRADE_COST_SQL = """
SELECT CAST(coalesce(sum(c.unit_cost_usd), 0) AS BIGINT) AS total_cost_usd,
       count(c.unit_cost_usd) AS priced_projects, count(*) - count(c.unit_cost_usd) AS unpriced_projects
FROM backlog_projects p LEFT JOIN infrastructure_cost c ON p.improvement = c.improvement
"""
RANK_DRILL_PROJECTS_SQL = """
SELECT p.project_id, p.town, p.province, p.source_type, p.improvement, s.number_of_people_served,
       rank() OVER (PARTITION BY p.province ORDER BY s.number_of_people_served ASC NULLS FIRST) AS people_rank
FROM backlog_projects p JOIN water_sources s ON p.source_id = s.source_id
WHERE lower(trim(p.improvement)) = 'drill well'
ORDER BY p.province DESC NULLS LAST, s.number_of_people_served ASC NULLS FIRST
"""
COST_BY_PROVINCE_SQL = """
SELECT g.province, g.improvement, g.project_count, c.unit_cost_usd, g.project_count * c.unit_cost_usd AS cost_usd
FROM (SELECT province, improvement, count(*) AS project_count FROM backlog_projects GROUP BY 1, 2) g
LEFT JOIN infrastructure_cost c ON g.improvement = c.improvement
"""
TAPS_TO_INSTALL_SQL = r"""
SELECT province, town, count(*) AS tap_projects,
       sum(CAST(regexp_extract(lower(trim(improvement)), '^install ([0-9]+) taps nearby$', 1) AS BIGINT)) AS taps
FROM backlog_projects WHERE regexp_matches(lower(trim(improvement)), '^install ([0-9]+) taps nearby$')
GROUP BY 1, 2
"""
BACKLOG_STATUS_SUMMARY_SQL = """
SELECT province,
  CASE WHEN source_status IS NULL THEN 'Backlog'
       WHEN lower(trim(source_status)) = 'backlog' THEN 'Backlog'
       WHEN lower(trim(source_status)) = 'in progress' THEN 'In progress'
       WHEN lower(trim(source_status)) = 'complete' THEN 'Complete'
       ELSE 'invalid' END AS status,
  count(*) AS project_count
FROM backlog_projects GROUP BY 1, 2
"""
COMPLETIONS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', date_of_completion) AS DATE) AS month, improvement, count(*) AS completed
FROM backlog_projects
WHERE lower(trim(source_status)) = 'complete' AND date_of_completion IS NOT NULL GROUP BY 1, 2
"""


def _province_programme_sql() -> str:
    shares = PROVINCE_SOURCE_MIX_SQL.replace("ORDER BY province_name", "")
    return f"""
WITH b AS (
  SELECT p.province, count(*) AS projects,
         count(CASE WHEN lower(trim(p.source_status)) = 'complete' THEN 1 END) AS completed,
         coalesce(sum(c.unit_cost_usd), 0) AS cost_usd
  FROM backlog_projects p LEFT JOIN infrastructure_cost c ON p.improvement = c.improvement
  GROUP BY 1
)
SELECT s.province_name, s.river, s.well, coalesce(b.projects, 0) AS projects,
       coalesce(b.completed, 0) AS completed, CAST(coalesce(b.cost_usd, 0) AS BIGINT) AS cost_usd
FROM ({shares}) s LEFT JOIN b ON s.province_name = b.province
"""


PROVINCE_PROGRAMME_SUMMARY_SQL = _province_programme_sql()
