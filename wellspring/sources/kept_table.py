"""Tables that last between jobs: whole versions, and changes to parts of the newest one.

A version holds the complete table (see ``wellspring.sources.commits``); where
there is none yet, a stored table takes its place. Changes on top of it either
add rows or replace the rows of one range of IDs, so a job writes only what it
changes. A job stopped while writing leaves the table as it was; running it
again starts from that state, so nothing is lost or added twice. Old versions
stay on disk until someone removes them. One job may write a table at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.sources.commits import latest_unit, read_committed, write_once

CHANGE, PART, WHOLE = "change", "part", "whole"
#: IDs in one part of a table.
PART_SIZE = 100_000
VERSION = "version"


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The newest version of the table at `path`, or None where there is none yet."""
    found = latest_unit(spark, path, VERSION)
    return None if found is None else spark.read.schema(schema).parquet(found[1])


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Make `df` the table at `path` and return it read back; `df` may derive from the version before."""
    spark = df.sparkSession
    found = latest_unit(spark, path, VERSION)
    return spark.read.schema(df.schema).parquet(write_once(df, path, VERSION, found[0] + 1 if found else 1))


def _changes(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Where changes to the newest version go, and that version's folder (None: the stored table)."""
    found = latest_unit(spark, path, VERSION)
    return (f"{path}/changes-0", None) if found is None else (f"{path}/changes-{found[0]}", found[1])


def read_current(spark: SparkSession, path: str, stored: DataFrame, key: str) -> DataFrame:
    """The table at `path` with all its changes, and the part each row belongs to; `stored` is what it starts from."""
    changes_path, folder = _changes(spark, path)
    base = stored if folder is None else spark.read.schema(stored.schema).parquet(folder)
    base = base.withColumn(PART, F.floor(F.col(key) / PART_SIZE))
    if latest_unit(spark, changes_path, CHANGE) is None:
        return base
    schema = T.StructType([*stored.schema.fields, T.StructField(WHOLE, T.BooleanType()), T.StructField(PART, T.LongType())])
    changes = read_committed(spark, changes_path, schema, CHANGE)
    # One row per part: few enough to send to every task.
    replaced = F.broadcast(changes.where(WHOLE).groupBy(PART).agg(F.max(CHANGE).alias("since")))
    later = changes.join(replaced, PART, "left").where(F.col(CHANGE) >= F.coalesce("since", F.lit(0)))
    return base.join(replaced, PART, "left_anti").select(base.columns).unionByName(later.select(base.columns))


def _write_change(df: DataFrame, path: str, key: str, whole: bool) -> None:
    spark = df.sparkSession
    changes_path, _ = _changes(spark, path)
    found = latest_unit(spark, changes_path, CHANGE)
    rows = df.withColumn(WHOLE, F.lit(whole)).withColumn(PART, F.floor(F.col(key) / PART_SIZE))
    write_once(rows, changes_path, CHANGE, found[0] + 1 if found else 1, (WHOLE, PART))


def add_rows(df: DataFrame, path: str, key: str) -> None:
    """Add `df` to the table at `path`; only these rows are written."""
    _write_change(df, path, key, whole=False)


def replace_parts(df: DataFrame, path: str, key: str) -> None:
    """Put `df`, which holds all rows of some parts, in their place; other parts stay as they are."""
    _write_change(df, path, key, whole=True)
