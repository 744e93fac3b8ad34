"""Results do not depend on how many partitions Spark uses."""

from __future__ import annotations

import contextlib

from tests.compare import rows_of
from tests.conftest import scratch
from wellspring import jobs
from wellspring.plans import projects
from wellspring.sources.tables import Survey


@contextlib.contextmanager
def shuffle_partitions(spark, n: int):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_shares_and_backlog_ids_ignore_partitioning(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    results = []
    for n in (1, 5, 16):
        with shuffle_partitions(spark, n):
            shares = rows_of(jobs.town_source_mix(spark, data_dir))
            root = scratch()
            loaded = projects.project_backlog(Survey(spark, data_dir), f"{root}/p", f"{root}/q")
            results.append((shares, rows_of(loaded)))
    assert results[0] == results[1] == results[2]
