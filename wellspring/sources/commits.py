"""Write-once units with commit markers: reruns without deleting anything.

A job that writes its output in units (one per micro-batch, one per merged
batch) writes each attempt into a fresh folder ``<unit>=<id>/attempt=<uuid>``
and then a marker ``_commits/<unit>=<id>`` naming that attempt. A unit that
already has a marker is skipped when it runs again, an attempt without a
marker (a stop in the middle of writing) is simply never read, and readers
see exactly one attempt per unit. Only a marker that can be read counts: a
stop while a marker is written leaves a folder without one, and the rerun
writes the unit and its marker again. Nothing is overwritten or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
ATTEMPT = "attempt"


def is_committed(spark: SparkSession, path: str, unit: str, unit_id: int) -> bool:
    marker = _read_if_there(lambda: spark.read.schema(f"{ATTEMPT} string").json(f"{path}/{COMMITS}/{unit}={unit_id}"))
    return marker is not None and not marker.where(F.col(ATTEMPT).isNotNull()).isEmpty()


def _read_if_there(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What `read` gives, or None where its path does not exist."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_once(df: DataFrame, path: str, unit: str, unit_id: int, by: tuple[str, ...] = ()) -> str | None:
    """Write `df` as unit `unit_id`, partitioned by the columns `by`; returns its folder, or None if the unit was committed before."""
    spark = df.sparkSession
    if is_committed(spark, path, unit, unit_id):
        return None
    attempt = uuid.uuid4().hex
    folder = f"{path}/{unit}={unit_id}/{ATTEMPT}={attempt}"
    df.write.mode("errorifexists").partitionBy(*by).parquet(folder)
    marker = spark.range(0, 1, 1, 1).select(F.lit(attempt).alias(ATTEMPT))
    marker.write.mode("append").json(f"{path}/{COMMITS}/{unit}={unit_id}")
    return folder


def read_committed(spark: SparkSession, path: str, schema: T.StructType, unit: str) -> DataFrame:
    """The committed attempt of every unit under `path`, with a `unit` column."""
    full = T.StructType([*schema.fields, T.StructField(unit, T.LongType()), T.StructField(ATTEMPT, T.StringType())])
    data = _read_if_there(lambda: spark.read.schema(full).parquet(path))
    commits = _read_if_there(lambda: spark.read.schema(f"{ATTEMPT} string, {unit} long").json(f"{path}/{COMMITS}"))
    if data is None or commits is None:
        return spark.createDataFrame([], full).drop(ATTEMPT)
    kept = data.join(commits, [unit, ATTEMPT], "left_semi")
    return kept.select(*schema.fieldNames(), unit)


def latest_unit(spark: SparkSession, path: str, unit: str) -> tuple[int, str] | None:
    """The greatest committed unit under `path` and the folder of its rows, or None."""
    commits = _read_if_there(lambda: spark.read.schema(f"{ATTEMPT} string, {unit} long").json(f"{path}/{COMMITS}"))
    if commits is None:
        return None
    row = commits.where(F.col(ATTEMPT).isNotNull()).orderBy(F.col(unit).desc()).first()
    return None if row is None else (row[unit], f"{path}/{unit}={row[unit]}/{ATTEMPT}={row[ATTEMPT]}")
