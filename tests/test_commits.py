"""Write-once units: reruns skip committed units, unfinished attempts are never read."""

from __future__ import annotations

from tests.conftest import scratch
from wellspring.sources.commits import is_committed, read_committed, write_once
from wellspring.sources.tables import read_table


def test_unfinished_attempt_is_ignored_and_committed_unit_kept(spark):
    path = scratch()
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert write_once(rows, path, "batch", 0)
    # A stop between writing data and writing the marker leaves an attempt with no marker.
    spark.createDataFrame([(9, "partial")], "k int, v string").write.parquet(f"{path}/batch=1/attempt=stopped")
    assert not is_committed(spark, path, "batch", 1)
    assert not write_once(spark.createDataFrame([(7, "again")], "k int, v string"), path, "batch", 0)
    got = sorted(tuple(r) for r in read_committed(spark, path, rows.schema, "batch").collect())
    assert got == [(1, "a", 0), (2, "b", 0)]
