"""Streaming jobs: files arrive in order in two stages, one re-delivered; the end state matches batch SQL."""

from __future__ import annotations

import datetime
import time

import pytest
from pyspark.sql import functions as F

from tests import edge_survey
from tests.compare import rows_of, sql_rows
from tests.conftest import duck, scratch
from wellspring.plans import access, projects
from wellspring.sources.tables import Survey, read_table
from wellspring.streaming import alerts, progress, visits


def arrive(spark, data_dir, table, pieces=4):
    """Slice a table in file order into `pieces` files; return a function delivering slice i."""
    rows = read_table(spark, data_dir, table).withColumn("_pos", F.monotonically_increasing_id()).checkpoint()
    bounds = rows.approxQuantile("_pos", [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None, *bounds, None]
    folder = scratch()

    def deliver(i, name=None):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("_pos") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("_pos") <= edges[i + 1])
        rows.where(cond).drop("_pos").coalesce(1).write.parquet(f"{folder}/{name or f's{i:03d}'}")
        time.sleep(0.02)

    return folder, deliver


def staged(deliver, run, pieces=4):
    """Two stages with a restart between them, then a copy of the first file arriving late."""
    for i in range(2):
        deliver(i)
    run()
    for i in range(2, pieces):
        deliver(i)
    run()
    deliver(0, name="late-copy")
    return run()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def test_ingest_visits(spark, data_dir):
    folder, deliver = arrive(spark, data_dir, "survey_visits")
    out = scratch()
    result = staged(deliver, lambda: visits.ingest_visits(spark, f"{folder}/*", f"{out}/t", f"{out}/c", files_per_batch=1))
    assert rows_of(result) == sql_rows(duck(data_dir), visits.INGEST_VISITS_SQL)


def test_daily_visits(spark, data_dir):
    folder, deliver = arrive(spark, data_dir, "survey_visits")
    out = scratch()
    locations = read_table(spark, data_dir, "survey_locations")
    result = staged(deliver, lambda: visits.daily_visits(spark, f"{folder}/*", locations, f"{out}/t", f"{out}/c", files_per_batch=1))
    assert rows_of(result) == sql_rows(duck(data_dir), visits.DAILY_VISITS_SQL)


def test_province_source_mix(spark, data_dir):
    folder, deliver = arrive(spark, data_dir, "survey_visits")
    out = scratch()
    survey = Survey(spark, data_dir)
    result = staged(
        deliver, lambda: visits.province_source_mix(spark, f"{folder}/*", survey, f"{out}/t", f"{out}/c", files_per_batch=1)
    )
    assert rows_of(result) == sql_rows(duck(data_dir), access.PROVINCE_SOURCE_MIX_SQL)


def test_recommendations(spark, data_dir):
    folder, deliver = arrive(spark, data_dir, "survey_visits")
    out = scratch()
    survey = Survey(spark, data_dir)
    result = staged(deliver, lambda: visits.recommendations(spark, f"{folder}/*", survey, f"{out}/t", f"{out}/c", files_per_batch=1))
    assert rows_of(result) == sql_rows(duck(data_dir), projects.FIRST_RECOMMENDATIONS_SQL)


def test_recommendations_take_copies_without_making_rows_distinct(spark, monkeypatch):
    # S05 is listed and visited twice, S17 has no type or queue, and every visit arrives twice.
    survey = Survey(spark, edge_survey.build(
        spark, sources=[*edge_survey.SOURCES, edge_survey.SOURCES[4], ("S17", None, None, "L1", None, "-")]
    ))
    arrivals, out, plans = scratch(), scratch(), []
    for name in ("first", "again"):
        survey.visits.write.parquet(f"{arrivals}/{name}")
    recommend = projects.recommendations

    def noted(*args, **options):
        rows = recommend(*args, **options)
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return rows

    monkeypatch.setattr(projects, "recommendations", noted)
    result = visits.recommendations(spark, f"{arrivals}/*", survey, f"{out}/t", f"{out}/c")
    assert sorted(result.collect(), key=lambda r: r["source_id"]) == [
        ("S02", "Diagnose local infrastructure", 2), ("S04", None, 4), ("S05", "Drill well", 5),
        ("S06", "Drill well", 6), ("S07", "Drill well", 7), ("S08", "Install RO filter", 8),
        ("S10", "Install UV filter", 10), ("S12", "Install 1 taps nearby", 12),
        ("S13", "Install 2 taps nearby", 13), ("S15", "Drill well", 15),
    ]
    assert plans and not any("Aggregate" in plan for plan in plans)


def test_progress_merge(spark, data_dir):
    folder, deliver = arrive(spark, data_dir, "progress_reports")
    out = scratch()
    stored = read_table(spark, data_dir, "backlog_projects")
    result = staged(
        deliver,
        lambda: progress.merge_progress(spark, f"{folder}/*", stored, f"{out}/u", f"{out}/q", f"{out}/c", files_per_batch=1),
    )
    assert rows_of(result) == sql_rows(duck(data_dir), projects.RECORD_PROGRESS_SQL)


def test_contamination_alerts(spark, data_dir):
    folder, deliver = arrive(spark, data_dir, "well_pollution")
    out = scratch()
    sources = read_table(spark, data_dir, "water_sources")
    result = staged(
        deliver, lambda: alerts.contamination_alerts(spark, f"{folder}/*", sources, f"{out}/t", f"{out}/c", files_per_batch=1)
    )
    want = sql_rows(duck(data_dir), alerts.CONTAMINATION_ALERTS_SQL)
    # The late copy of the first file repeats its contaminated tests, which count again.
    first = {r[0] for r in want}
    assert {r[0] for r in rows_of(result)} == first
    got = {r[0]: r[:3] for r in rows_of(result)}
    assert got == {r[0]: r[:3] for r in want}


def test_alerts_do_not_depend_on_arrival_order(spark):
    at = datetime.datetime(2023, 1, 1)
    rows = [("w1", at, 0, "Contaminated: smell", 1), ("w1", at, 0, "Contaminated: colour", 1)]
    for arrived in (rows, rows[::-1]):
        assert [r["result"] for r in alerts.merge_alerts(spark.createDataFrame(arrived, alerts.PARTIAL).coalesce(1)).collect()] == ["Contaminated: colour"]
