"""Runnable jobs: each takes a SparkSession and the folder holding the survey tables.

These are the entry points a scheduler calls. Each reads the tables it
needs from `data_dir` (one Parquet file per table, named after it) and
returns the result as a DataFrame; jobs that write keep their tables under
the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspring.plans import (
    access,
    approximate,
    audits,
    backlog_reports,
    database,
    first_visits,
    models,
    programme,
    programme_effects,
    project_table,
    projects,
    relational,
    source_changes,
    source_repairs,
    survey_coverage,
    survey_quality,
    work_plans,
)
from wellspring.session import database_folder, project_folder, workspace
from wellspring.sources import loaders
from wellspring.sources.tables import Survey, read_table, table_path, write_table


def _survey(spark: SparkSession, data_dir: str) -> Survey:
    return Survey(spark, data_dir)


# First visits and the combined table.

def first_visit_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_visits.first_visit_locations(_survey(spark, data_dir))


def first_visit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_visits.first_visit_sources(_survey(spark, data_dir))


def first_visit_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_visits.first_visit_queues(_survey(spark, data_dir))


def combined_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_visits.combined_analysis(
        _survey(spark, data_dir), workspace(spark, "combined_analysis") + "/combined_analysis"
    )


def pollution_with_first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_visits.pollution_with_first_visits(_survey(spark, data_dir))


# Access shares.

def province_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.province_source_mix(_survey(spark, data_dir))


def town_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.town_source_mix(_survey(spark, data_dir))


def _town_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shares kept in the session's database, which need no visits; computed where there is none."""
    root = database_folder(spark)
    stored = database.stored_town_shares(spark, root) if root else None
    return access.town_source_mix(_survey(spark, data_dir)) if stored is None else stored.orderBy("town_name")


def towns_by_river_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.towns_by_river_share(_town_shares(spark, data_dir))


def broken_tap_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.broken_tap_ratio(_town_shares(spark, data_dir))


def town_dirty_well_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.town_dirty_well_mix(_survey(spark, data_dir))


def towns_by_shared_tap_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.towns_by_shared_tap_share(_town_shares(spark, data_dir))


def province_towns_by_river_share(spark: SparkSession, data_dir: str, province: str = "Ombrae") -> DataFrame:
    return access.province_towns_by_river_share(_town_shares(spark, data_dir), province)


def province_max_river_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.province_max_river_share(_town_shares(spark, data_dir))


def town_home_tap_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.town_home_tap_access(_town_shares(spark, data_dir))


def provinces_all_towns_below(spark: SparkSession, data_dir: str, threshold: int = 50) -> DataFrame:
    return access.provinces_all_towns_below(_town_shares(spark, data_dir), threshold)


def province_people_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.province_people_totals(_survey(spark, data_dir))


def town_people_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.town_people_totals(_survey(spark, data_dir))


def province_mix_by_location_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.province_mix_by_location_type(_survey(spark, data_dir))


def quarterly_province_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.quarterly_province_mix(_survey(spark, data_dir))


# Recommendations and the project table.

def sources_to_improve(spark: SparkSession, data_dir: str) -> DataFrame:
    return projects.sources_to_improve(_survey(spark, data_dir))


def recommend_improvement(spark: SparkSession, data_dir: str, inclusive_queue: bool = False) -> DataFrame:
    return projects.recommend_improvement(_survey(spark, data_dir), inclusive_queue)


def project_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add every recommendation to the project table as a new project; returns the added rows."""
    root = project_folder(spark, "project_backlog")
    return projects.project_backlog(_survey(spark, data_dir), f"{root}/projects", f"{root}/quarantine")


def refresh_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add recommendations the project table does not hold yet; returns the added rows."""
    survey = _survey(spark, data_dir)
    root = project_folder(spark, "refresh_backlog")
    return projects.refresh_backlog(survey, survey.projects, f"{root}/projects", f"{root}/quarantine")


def record_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    survey = _survey(spark, data_dir)
    root = project_folder(spark, "record_progress")
    return projects.record_progress(survey.stored_projects, survey.reports, f"{root}/projects", f"{root}/quarantine")


def maintain_project_table(spark: SparkSession, data_dir: str, inclusive_queue: bool = False) -> DataFrame:
    """Carry source changes, new recommendations and progress reports into the project table; returns all of it."""
    root = project_folder(spark, "maintain_project_table")
    return project_table.maintain_project_table(
        _survey(spark, data_dir), f"{root}/projects", f"{root}/quarantine", inclusive_queue
    )


def rejected_progress_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    survey = _survey(spark, data_dir)
    return projects.rejected_progress_reports(survey.projects, survey.reports)


# Backlog reports.

def uv_filter_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return backlog_reports.uv_filter_projects(_survey(spark, data_dir).projects)


def uv_filter_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return backlog_reports.uv_filter_count(_survey(spark, data_dir).projects)


def drill_projects_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return backlog_reports.drill_projects_by_province(_survey(spark, data_dir).projects)


def improvement_cost(
    spark: SparkSession, data_dir: str, action: str = "Diagnose local infrastructure", unit_cost: int = 350
) -> DataFrame:
    return backlog_reports.improvement_cost(_survey(spark, data_dir).projects, action, unit_cost)


def total_upgrade_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    survey = _survey(spark, data_dir)
    return backlog_reports.total_upgrade_cost(survey.projects, survey.prices)


def rank_drill_projects(spark: SparkSession, data_dir: str, descending: bool = False) -> DataFrame:
    """Drilling projects ranked by people served: fewest first, or greatest need first with `descending`."""
    survey = _survey(spark, data_dir)
    return backlog_reports.rank_drill_projects(survey.projects, survey.sources, descending)


def cost_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    survey = _survey(spark, data_dir)
    return backlog_reports.cost_by_province(survey.projects, survey.prices)


def taps_to_install(spark: SparkSession, data_dir: str) -> DataFrame:
    return backlog_reports.taps_to_install(_survey(spark, data_dir).projects)


def backlog_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return backlog_reports.backlog_status_summary(_survey(spark, data_dir).projects)


def completions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return backlog_reports.completions_by_month(_survey(spark, data_dir).projects)


def province_programme_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    survey = _survey(spark, data_dir)
    shares = access.to_shares(access.group_sums(survey, access.PROVINCE), access.PROVINCE, access.TYPES)
    return backlog_reports.province_programme_summary(shares, survey.projects, survey.prices)


def costed_work_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    survey = _survey(spark, data_dir)
    return work_plans.costed_work_plan(survey.projects, survey.sources, survey.prices)


def need_against_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return work_plans.need_against_plan(_survey(spark, data_dir))


def outdated_tap_counts(spark: SparkSession, data_dir: str, inclusive_queue: bool = False) -> DataFrame:
    survey = _survey(spark, data_dir)
    return work_plans.outdated_tap_counts(survey.visits, survey.sources, inclusive_queue)


def suggest_project_sources(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    survey = _survey(spark, data_dir)
    return source_repairs.suggest_project_sources(survey.projects, survey.sources, max_distance)


# The lasting database.

def survey_database(spark: SparkSession, data_dir: str, name: str = database.DATABASE) -> DataFrame:
    """Build the survey's database where the session keeps it, else in a fresh folder; returns its relations."""
    root = database_folder(spark) or workspace(spark, "survey_database")
    return database.build_database(_survey(spark, data_dir), root, name)


# Checks and diagnostics.

def check_project_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_quality.check_project_keys(_survey(spark, data_dir).projects)


def check_project_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_quality.check_project_not_null(_survey(spark, data_dir).projects)


def check_project_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_quality.check_project_status(_survey(spark, data_dir).projects)


def check_project_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_quality.check_project_widths(_survey(spark, data_dir).projects)


def check_project_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    survey = _survey(spark, data_dir)
    return survey_quality.check_project_sources(survey.projects, survey.sources)


def check_visit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_quality.check_visit_references(_survey(spark, data_dir).visits)


def orphan_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_quality.orphan_visits(_survey(spark, data_dir))


def duplicate_first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_quality.duplicate_first_visits(_survey(spark, data_dir).visits)


def source_visit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    survey = _survey(spark, data_dir)
    return survey_quality.source_visit_history(survey.sources, survey.visits)


def location_visit_lookup(spark: SparkSession, data_dir: str, location_id: str = "TaLe999999999") -> DataFrame:
    return survey_quality.location_visit_lookup(_survey(spark, data_dir), location_id)


def busiest_locations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return survey_quality.busiest_locations(_survey(spark, data_dir), k)


def shared_tap_queue_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_quality.shared_tap_queue_blocks(_survey(spark, data_dir))


def latest_pollution_result(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_quality.latest_pollution_result(_survey(spark, data_dir).pollution)


def untested_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_quality.untested_wells(_survey(spark, data_dir))


def well_contamination_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_quality.well_contamination_by_town(_survey(spark, data_dir))


def people_needing_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_quality.people_needing_improvement(_survey(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_quality.label_variants(_survey(spark, data_dir))


def town_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_quality.town_name_variants(_survey(spark, data_dir).locations)


# Source changes.

def retire_source_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the projects of retired sources; the changed table goes to a new location."""
    survey = _survey(spark, data_dir)
    changed = source_changes.retire_source_projects(survey.projects, survey.changes)
    return write_table(changed, workspace(spark, "retire_source_projects") + "/projects")


def rename_source_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry renamed source IDs into the projects; the changed table goes to a new location."""
    survey = _survey(spark, data_dir)
    changed = source_changes.rename_source_projects(survey.projects, survey.changes)
    return write_table(changed, workspace(spark, "rename_source_projects") + "/projects")


def resolve_source_id_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_changes.resolve_source_id_chains(_survey(spark, data_dir).changes)


# Loaders.

def load_survey_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    root = workspace(spark, "load_survey_locations")
    return loaders.load_survey_locations(
        spark, table_path(data_dir, "survey_locations"), f"{root}/survey_locations", f"{root}/quarantine"
    )


def load_water_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    root = workspace(spark, "load_water_sources")
    return loaders.load_water_sources(
        spark, table_path(data_dir, "water_sources"), f"{root}/water_sources", f"{root}/quarantine"
    )


def load_survey_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    root = workspace(spark, "load_survey_visits")
    return loaders.load_survey_visits(
        spark,
        table_path(data_dir, "survey_visits"),
        read_table(spark, data_dir, "survey_locations"),
        read_table(spark, data_dir, "water_sources"),
        f"{root}/survey_visits",
        f"{root}/quarantine",
    )


def load_well_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    root = workspace(spark, "load_well_pollution")
    return loaders.load_well_pollution(
        spark,
        table_path(data_dir, "well_pollution"),
        read_table(spark, data_dir, "water_sources"),
        f"{root}/well_pollution",
        f"{root}/quarantine",
    )


# Approximate summaries and models.

def approx_queue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_queue_quantiles(_survey(spark, data_dir))


def approx_distinct_sources_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_sources_by_town(_survey(spark, data_dir))


def heavy_hitter_locations(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    return approximate.heavy_hitter_locations(_survey(spark, data_dir), fraction)


def contamination_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.contamination_risk_model(_survey(spark, data_dir))


def people_served_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.people_served_imputation(_survey(spark, data_dir))


# Single relational operations over whole tables.

def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.scan_table(_survey(spark, data_dir))


def create_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.create_view(_survey(spark, data_dir))


def named_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.named_subquery(_survey(spark, data_dir))


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a typed project table in a new folder and insert the recommendations."""
    root = workspace(spark, "create_table")
    return relational.create_project_table(_survey(spark, data_dir), f"{root}/project_progress", f"{root}/quarantine")


def filter_equal_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.filter_equal_ci(_survey(spark, data_dir).projects)


def filter_not_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.filter_not_equal(_survey(spark, data_dir).pollution)


def filter_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.filter_threshold(_survey(spark, data_dir))


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.filter_in(_survey(spark, data_dir).sources)


def conditional_sum_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.conditional_sum_pivot(_survey(spark, data_dir))


def join_group_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.join_group_total(_survey(spark, data_dir), workspace(spark, "province_totals"))


def join_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.join_composite_key(_survey(spark, data_dir), workspace(spark, "town_totals"))


# Programme follow-up and survey audits.

def project_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    survey = _survey(spark, data_dir)
    return programme.project_status_history(survey.projects, survey.reports)


def stalled_projects(spark: SparkSession, data_dir: str, min_days: int = 90) -> DataFrame:
    survey = _survey(spark, data_dir)
    return programme.stalled_projects(survey.projects, survey.reports, min_days)


def town_improvement_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    survey = _survey(spark, data_dir)
    return programme.town_improvement_plan(survey.projects, survey.sources, survey.prices)


def town_access_now(spark: SparkSession, data_dir: str) -> DataFrame:
    return programme_effects.town_access_now(_survey(spark, data_dir))


def programme_burndown(spark: SparkSession, data_dir: str) -> DataFrame:
    survey = _survey(spark, data_dir)
    return programme_effects.programme_burndown(survey.projects, survey.reports)


def projects_without_need(spark: SparkSession, data_dir: str) -> DataFrame:
    return programme_effects.projects_without_need(_survey(spark, data_dir))


def account_for_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_coverage.account_for_sources(_survey(spark, data_dir))


def safe_water_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_coverage.safe_water_by_location(_survey(spark, data_dir))


def shared_tap_queue_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    survey = _survey(spark, data_dir)
    return survey_coverage.shared_tap_queue_hours(survey.visits, survey.sources)


def employee_visit_anomalies_by_source_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.employee_visit_anomalies_by_source_type(_survey(spark, data_dir))


def employee_visit_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.employee_visit_anomalies(_survey(spark, data_dir))
