"""One project table shared by jobs: later runs see earlier results, and a stopped run changes nothing."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import edge_survey
from tests.compare import rows_of
from tests.conftest import scratch
from wellspring import jobs
from wellspring.session import PROJECTS_SETTING
from wellspring.plans import project_table, projects
from wellspring.sources import commits, kept_table
from wellspring.sources.tables import Survey


@pytest.fixture
def lasting(spark):
    root = scratch()
    spark.conf.set(PROJECTS_SETTING, root)
    yield root
    spark.conf.unset(PROJECTS_SETTING)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_second_upkeep_changes_nothing(spark, data_root, lasting, folder):
    data_dir = f"{data_root}/{folder}"
    first = rows_of(jobs.maintain_project_table(spark, data_dir))
    assert rows_of(jobs.maintain_project_table(spark, data_dir)) == first
    assert jobs.uv_filter_count(spark, data_dir).first()[0] == sum("uv filter" in (r[6] or "").lower() for r in first)


def test_copies_change_no_project_and_nothing_is_made_distinct(spark, monkeypatch):
    # S17 has no type or queue; a copy of every visit and source is added below.
    survey = Survey(spark, edge_survey.build(spark, sources=[*edge_survey.SOURCES, ("S17", None, None, "L1", None, "-")]))
    twice = survey.with_visits(survey.visits.union(survey.visits)).with_table(
        "water_sources", survey.sources.union(survey.sources)
    )
    recommend, plans = project_table.recommendations, []

    def noted(*args, **options):
        rows = recommend(*args, **options)
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return rows

    monkeypatch.setattr(project_table, "recommendations", noted)
    once, again = (
        rows_of(project_table.maintain_project_table(s, f"{root}/projects", f"{root}/quarantine"))
        for s, root in ((survey, scratch()), (twice, scratch()))
    )
    assert len(once) == 10 and again == once
    assert plans and not any("Aggregate" in plan for plan in plans)


def test_jobs_build_on_each_other(spark, data_root, lasting):
    data_dir = f"{data_root}/sf0.001"
    added = jobs.refresh_backlog(spark, data_dir).count()
    assert added > 0
    assert jobs.refresh_backlog(spark, data_dir).count() == 0
    before = jobs.record_progress(spark, data_dir).count()
    loaded = jobs.project_backlog(spark, data_dir).count()
    assert jobs.record_progress(spark, data_dir).count() == before + loaded


def test_stopped_load_adds_nothing(spark, data_root, lasting, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    want = jobs.refresh_backlog(spark, data_dir).count()
    other = scratch()
    spark.conf.set(PROJECTS_SETTING, other)
    # A stop after the rows are written and before their commit marker holds anything.
    kept = commits.write_once

    def stopped(df, path, unit, unit_id, by=()):
        if "/projects/" in path:
            df.write.partitionBy(*by).parquet(f"{path}/{unit}={unit_id}/attempt=stopped")
            os.makedirs(f"{path}/_commits/{unit}={unit_id}")
            raise KeyboardInterrupt
        return kept(df, path, unit, unit_id, by)

    monkeypatch.setattr("wellspring.sources.kept_table.write_once", stopped)
    with pytest.raises(KeyboardInterrupt):
        jobs.refresh_backlog(spark, data_dir)
    monkeypatch.undo()
    assert jobs.refresh_backlog(spark, data_dir).count() == want
    assert jobs.refresh_backlog(spark, data_dir).count() == 0


def written_rows(root):
    """Rows in each committed change to the projects under `root`."""
    files = glob.glob(f"{root}/projects/changes-*/change=*/**/*.parquet", recursive=True)
    counts = Counter()
    for file in files:
        counts[int(file.split("change=")[1].split("/")[0])] += pq.read_metadata(file).num_rows
    return counts


def test_jobs_write_only_what_they_change(spark, data_root, lasting, monkeypatch):
    monkeypatch.setattr(kept_table, "PART_SIZE", 50)
    monkeypatch.setattr(projects, "PART_SIZE", 50)
    data_dir = f"{data_root}/sf0.001"
    survey = Survey(spark, data_dir)
    added = jobs.refresh_backlog(spark, data_dir).count()
    assert written_rows(lasting) == {1: added}
    # Reports on two projects far apart: one stored, one just added.
    first, last = survey.stored_projects.agg(F.min("project_id"), F.max("project_id")).first()
    reports = survey.reports.limit(2).select(
        F.monotonically_increasing_id().alias("report_id"), F.lit(first).alias("project_id"), F.lit("Complete").alias("source_status"),
        F.lit(None).cast("date").alias("date_of_completion"), F.lit("made up").alias("comments"), "reported_at",
    )
    reports = reports.limit(1).union(reports.limit(1).withColumn("project_id", F.lit(last + 1)))
    before = rows_of(Survey(spark, data_dir).projects)
    after = rows_of(projects.record_progress(survey.stored_projects, reports, f"{lasting}/projects", f"{lasting}/quarantine"))
    assert {r[0] for r in set(after) - set(before)} == {first, last + 1} and len(after) == len(before)
    assert written_rows(lasting)[2] == sum(r[0] // 50 in (first // 50, (last + 1) // 50) for r in before)
    # A further load lands in parts that were replaced before.
    assert jobs.refresh_backlog(spark, data_dir).count() == 0
    loaded = jobs.project_backlog(spark, data_dir).count()
    assert Survey(spark, data_dir).projects.count() == len(before) + loaded


def test_inclusive_queue_gives_short_queues_a_tap(spark, data_root):
    data_dir = f"{data_root}/sf0.001"

    def single_taps(**options):
        return jobs.maintain_project_table(spark, data_dir, **options).where(
            "improvement = 'Install 1 taps nearby' and source_status = 'Backlog'"
        ).count()

    assert single_taps(inclusive_queue=True) > single_taps()
