"""Contamination alerts from pollution tests as they stream in.

A test is contaminated when its result starts with `contaminated`. Each
micro-batch reduces its contaminated tests of known sources to one row per
source (earliest test, its result, and the number of contaminated tests);
the alert table combines those rows, so every source has exactly one alert
however many contaminated tests or re-deliveries arrive, and a restarted
batch replaces its own rows instead of adding alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring import schemas
from wellspring.functions.labels import canonical, folded
from wellspring.streaming.common import (
    COMPACT_EVERY,
    batch_folders,
    read_batch_folders,
    read_stream,
    run_available,
    start_batches,
)

PARTIAL = "source_id string, first_contaminated_at timestamp_ntz, severity int, result string, contaminated_tests long"


def _first_contamination(rows: DataFrame, date: str, severity: str, result: str, count: F.Column) -> DataFrame:
    """Per source: earliest contaminated test (ties to the worse result, then to the smallest text) and the test count."""
    earliest = F.min_by(F.struct(F.col(date), F.col(severity), F.col(result)), F.struct(F.col(date), -F.col(severity), F.col(result)))
    return rows.groupBy("source_id").agg(earliest.alias("_first"), count.alias("contaminated_tests")).select(
        "source_id",
        F.col("_first").getField(date).alias("first_contaminated_at"),
        F.col("_first").getField(severity).alias("severity"),
        F.col("_first").getField(result).alias("result"),
        "contaminated_tests",
    )


def contamination_alerts(
    spark: SparkSession,
    source: str,
    sources: DataFrame,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    known = sources.select("source_id").dropDuplicates(["source_id"])
    partial_schema = T.StructType.fromDDL(PARTIAL)

    def handle(batch: DataFrame, batch_id: int) -> None:
        bad = batch.where(folded("results").startswith("contaminated")).join(known, "source_id", "left_semi")
        label = canonical("results", schemas.RESULT_LABELS)
        rows = bad.select(
            "source_id",
            "date",
            F.when(label == schemas.CHEMICAL, 2).when(label == schemas.BIOLOGICAL, 1).otherwise(0).alias("severity"),
            F.coalesce(label, F.trim("results")).alias("result"),
        )
        partial = _first_contamination(rows, "date", "severity", "result", F.count(F.lit(1)))
        batch_folders(table_path, merge_alerts, partial_schema, compact_every)(partial, batch_id)

    stream = read_stream(spark, source, schemas.POLLUTION, files_per_batch)
    run_available(start_batches(stream, handle, checkpoint))
    return read_alerts(spark, table_path)


def merge_alerts(parts: DataFrame) -> DataFrame:
    return _first_contamination(
        parts, "first_contaminated_at", "severity", "result", F.sum("contaminated_tests").cast("long")
    )


def read_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    alerts = merge_alerts(read_batch_folders(spark, table_path, T.StructType.fromDDL(PARTIAL)))
    return alerts.select("source_id", "first_contaminated_at", "result", "contaminated_tests")


# Reference SQL (DuckDB) for the alert table after the whole stream.
CONTAMINATION_ALERTS_SQL = """
WITH c AS (
  SELECT source_id, date,
    CASE lower(trim(results)) WHEN 'contaminated: chemical' THEN 2 WHEN 'contaminated: biological' THEN 1 ELSE 0 END AS sev,
    CASE lower(trim(results)) WHEN 'contaminated: chemical' THEN 'Contaminated: Chemical'
         WHEN 'contaminated: biological' THEN 'Contaminated: Biological' ELSE trim(results) END AS result
  FROM well_pollution
  WHERE lower(trim(results)) LIKE 'contaminated%' AND source_id IN (SELECT source_id FROM water_sources)
)
SELECT source_id, first_contaminated_at, result, contaminated_tests FROM (
  SELECT source_id, date AS first_contaminated_at, result,
         count(*) OVER (PARTITION BY source_id) AS contaminated_tests,
         row_number() OVER (PARTITION BY source_id ORDER BY date, sev DESC) AS rn
  FROM c) WHERE rn = 1
"""
