"""Table rules as whole-table DataFrame operations.

Parquet tables accept no primary keys, check constraints, foreign keys or
identity columns, and do not enforce NOT NULL. Each declared rule becomes
an operation here: checks return the offending rows; changes return a new
DataFrame that the caller writes to a new location.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.functions.labels import in_labels


def assign_ids(
    df: DataFrame,
    order: Sequence[Column],
    start_after: int = 0,
    id_col: str = "id",
    ranges: int | None = None,
) -> DataFrame:
    """Number rows start_after+1, start_after+2, … in `order`, without a global sort task.

    Rows are range-partitioned on the order and sorted within each range;
    each row's position in its range and the range index are recorded and
    the result is checkpointed, because range bounds are sampled and a
    recomputation could move rows between ranges. The ID is then the row's
    position plus the sizes of all earlier ranges, from a table with one row
    per range (bounded by the partition count) that is broadcast.
    Rows equal in every ordered column get consecutive IDs in any order.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range", "_first", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_range").withColumn(
        id_col,
        (F.lit(start_after) + F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1).cast("long"),
    )
    return numbered.drop("_range", "_pos", "_first", "_offset")


def apply_defaults(
    df: DataFrame, schema: T.StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Shape rows to `schema`: missing columns take their default (else NULL), all cast."""
    defaults = dict(defaults or {})
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def check_primary_key(df: DataFrame, key: str, count_col: str = "occurrences") -> DataFrame:
    """Key values on more than one row, and one row for NULL keys if any."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return counts.where((F.col(count_col) > 1) | F.col(key).isNull())


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows missing a required value (an empty string is a value)."""
    return df.where(F.col(col).isNull())


def check_allowed_values(
    df: DataFrame, col: str, allowed: Sequence[str], trim: bool = False
) -> DataFrame:
    """Rows whose value is outside `allowed`, compared ignoring case; NULL passes."""
    return df.where(F.col(col).isNotNull() & ~in_labels(col, allowed, trim=trim))


def check_max_length(df: DataFrame, widths: Mapping[str, int], id_col: str) -> DataFrame:
    """One row per (row, column) whose text is longer than its declared width.

    Lengths count characters, white space included; NULL passes. One pass
    over the table: each row carries an array of its violations, exploded.
    """
    problems = F.array(*[
        F.when(
            F.char_length(F.col(c)) > w,
            F.struct(
                F.lit(c).alias("column_name"),
                F.char_length(F.col(c)).cast("int").alias("length"),
                F.lit(w).cast("int").alias("width"),
            ),
        )
        for c, w in widths.items()
    ])
    return (
        df.select(id_col, F.filter(problems, lambda p: p.isNotNull()).alias("_p"))
        .where(F.size("_p") > 0)
        .select(id_col, F.explode("_p").alias("_p"))
        .select(id_col, "_p.column_name", "_p.length", "_p.width")
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row exactly."""
    pk = parent_key or key
    parents = parent.select(F.col(pk).alias(key))
    return child.where(F.col(key).isNotNull()).join(parents, key, "left_anti").select(*child.columns)


def cascade_delete(child: DataFrame, deleted: DataFrame, key: str) -> DataFrame:
    """Drop child rows whose key is among the deleted parent keys."""
    return child.join(deleted.select(key), key, "left_anti").select(*child.columns)


def cascade_update(child: DataFrame, mapping: DataFrame, key: str, new_key: str) -> DataFrame:
    """Replace child keys by their new value where `mapping` (unique on `key`) has one."""
    m = mapping.select(F.col(key).alias("_old"), F.col(new_key).alias("_new"))
    joined = child.join(m, child[key] == m["_old"], "left")
    return joined.select(
        *[F.coalesce(F.col("_new"), child[c]).alias(c) if c == key else child[c] for c in child.columns]
    )


def first_broken_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule a row breaks, else NULL.

    Each rule is (name, condition that is true when the row breaks it); a
    NULL condition counts as not broken. Tag once, keep the tagged rows
    (checkpoint or write), then split valid from rejected rows.
    """
    reason = None
    for name, broken in rules:
        cond = F.coalesce(broken, F.lit(False))
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return reason
