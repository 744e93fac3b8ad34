"""Streams that compact their per-batch results every two batches give the same end state."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.compare import rows_of, sql_rows
from tests.conftest import duck, scratch
from tests.test_streaming import arrive, staged
from wellspring.plans import access, projects
from wellspring.sources.tables import Survey, read_table
from wellspring.streaming import alerts, progress, visits
from wellspring.streaming.common import COMPACTED, UPTO, batch_folders, latest_compaction, read_batch_folders


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def compacted_upto(spark, path):
    assert os.path.isdir(f"{path}/{COMPACTED}")
    return latest_compaction(spark, path)


def test_daily_visits_with_compaction(spark, data_dir):
    folder, deliver = arrive(spark, data_dir, "survey_visits")
    out = scratch()
    locations = read_table(spark, data_dir, "survey_locations")
    result = staged(
        deliver,
        lambda: visits.daily_visits(spark, f"{folder}/*", locations, f"{out}/t", f"{out}/c", files_per_batch=1, compact_every=2),
    )
    assert rows_of(result) == sql_rows(duck(data_dir), visits.DAILY_VISITS_SQL)
    # Five batches: compactions after the second and the fourth; the fifth is read on top.
    assert compacted_upto(spark, f"{out}/t") == 3


def test_province_mix_with_compaction(spark, data_dir):
    folder, deliver = arrive(spark, data_dir, "survey_visits")
    out = scratch()
    survey = Survey(spark, data_dir)
    result = staged(
        deliver,
        lambda: visits.province_source_mix(spark, f"{folder}/*", survey, f"{out}/t", f"{out}/c", files_per_batch=1, compact_every=2),
    )
    assert rows_of(result) == sql_rows(duck(data_dir), access.PROVINCE_SOURCE_MIX_SQL)
    assert compacted_upto(spark, f"{out}/t") == 3


def test_recommendations_with_compaction(spark, data_dir):
    folder, deliver = arrive(spark, data_dir, "survey_visits")
    out = scratch()
    survey = Survey(spark, data_dir)
    result = staged(
        deliver,
        lambda: visits.recommendations(spark, f"{folder}/*", survey, f"{out}/t", f"{out}/c", files_per_batch=1, compact_every=2),
    )
    assert rows_of(result) == sql_rows(duck(data_dir), projects.FIRST_RECOMMENDATIONS_SQL)
    assert compacted_upto(spark, f"{out}/t") == 3


def test_progress_merge_with_compaction(spark, data_dir):
    folder, deliver = arrive(spark, data_dir, "progress_reports")
    out = scratch()
    stored = read_table(spark, data_dir, "backlog_projects")
    result = staged(
        deliver,
        lambda: progress.merge_progress(
            spark, f"{folder}/*", stored, f"{out}/u", f"{out}/q", f"{out}/c", files_per_batch=1, compact_every=2
        ),
    )
    assert rows_of(result) == sql_rows(duck(data_dir), projects.RECORD_PROGRESS_SQL)
    assert compacted_upto(spark, f"{out}/u") == 3


def test_alerts_with_compaction_match_uncompacted(spark, data_dir):
    sources = read_table(spark, data_dir, "water_sources")
    results = []
    for every in (2, 1000):
        folder, deliver = arrive(spark, data_dir, "well_pollution")
        out = scratch()
        results.append(rows_of(staged(
            deliver,
            lambda: alerts.contamination_alerts(
                spark, f"{folder}/*", sources, f"{out}/t", f"{out}/c", files_per_batch=1, compact_every=every
            ),
        )))
    assert results[0] == results[1]
    assert results[0]


def test_unfinished_compaction_is_never_read(spark):
    schema = T.StructType.fromDDL("k string, n long")

    def merge(parts):
        return parts.groupBy("k").agg(F.sum("n").alias("n"))

    path = f"{scratch()}/t"
    write = batch_folders(path, merge, schema, compact_every=2)
    for batch_id in range(5):
        write(spark.createDataFrame([("a", 1), ("b", batch_id)], schema), batch_id)
    # A made-up compaction attempt left without a commit marker, as a stop
    # in the middle of writing would leave it, holding wrong totals.
    unfinished = f"{path}/{COMPACTED}/{UPTO}=4/attempt=unfinished"
    spark.createDataFrame([("a", 1000)], schema).write.parquet(unfinished)
    got = {r["k"]: r["n"] for r in merge(read_batch_folders(spark, path, schema)).collect()}
    assert got == {"a": 5, "b": 10}
    assert latest_compaction(spark, path) == 3
    # The next compaction covers the same batches and is the one readers use.
    write(spark.createDataFrame([("a", 1)], schema), 5)
    assert latest_compaction(spark, path) == 5
    got = {r["k"]: r["n"] for r in merge(read_batch_folders(spark, path, schema)).collect()}
    assert got == {"a": 6, "b": 10}
