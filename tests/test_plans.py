"""Physical plans: pushdown, pruning, no Python row UDFs, no Cartesian products, skew handling."""

from __future__ import annotations

import contextlib
import io

import pytest

from wellspring import jobs
from wellspring.plans import first_visits
from wellspring.sources.tables import Survey

READ_ONLY_JOBS = (
    "province_source_mix", "town_dirty_well_mix", "quarterly_province_mix", "first_visit_sources",
    "sources_to_improve", "recommend_improvement", "rejected_progress_reports", "total_upgrade_cost",
    "rank_drill_projects", "cost_by_province", "orphan_visits", "check_visit_references",
    "people_needing_improvement", "well_contamination_by_town", "untested_wells", "label_variants",
    "approx_queue_quantiles", "approx_distinct_sources_by_town", "busiest_locations",
    "project_status_history", "stalled_projects", "town_improvement_plan", "employee_visit_anomalies",
    "resolve_source_id_chains",
)


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_rows_or_cartesian_products(spark, data_root, name):
    plan = formatted(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.mark.parametrize("name", ["people_needing_improvement", "join_group_total", "province_people_totals"])
def test_no_task_joins_visits_and_makes_them_distinct(spark, data_root, name):
    plan = getattr(jobs, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().sparkPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    assert any("Join" in line for line in plan)
    for i, line in enumerate(plan):
        if "Aggregate(keys=[" in line and "record_id" in line.split("]")[0]:
            end = next((j for j in range(i + 1, len(plan)) if depth[j] <= depth[i]), len(plan))
            assert not any("Join" in below for below in plan[i + 1 : end])


def test_flagship_prunes_columns_and_pushes_the_first_visit_filter(spark, data_root):
    plan = formatted(jobs.province_source_mix(spark, f"{data_root}/sf0.01"))
    visit_scans = [s for s in plan.split("Scan parquet") if "survey_visits.parquet" in s.split("ReadSchema")[0]]
    assert visit_scans
    scan = visit_scans[0]
    assert "EqualTo(visit_count,1)" in scan
    schema = scan.split("ReadSchema:")[1].splitlines()[0]
    assert "assigned_employee_id" not in schema and "time_in_queue" not in schema
    assert "time_of_record" not in schema


def test_status_runs_sort_no_project_as_one_window(spark, data_root):
    plan = formatted(jobs.project_status_history(spark, f"{data_root}/sf0.01"))
    sections = plan.split("\n\n")
    windows = [sec for sec in sections if sec.split("\n")[0].endswith(") Window")]
    assert windows
    # The only windows run over per-range sizes (one row per range), never over reports.
    for sec in windows:
        inputs = sec.split("\n")[1]
        assert "_range" in inputs and "_size" in inputs and "project_id" not in inputs
