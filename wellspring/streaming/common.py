"""Shared pieces of the streaming jobs.

Streams read files as they land in a folder (oldest first), a bounded
amount per micro-batch. Results that are aggregates are kept as
*per-batch partial results*: each micro-batch writes its own unit
``batch=<id>`` once, with a commit marker (``wellspring.sources.commits``);
a batch that runs again after a failure is skipped if committed and
otherwise written as a new attempt, and readers combine the committed
units. Together with the query checkpoint this gives exactly-once results
with no unbounded aggregation state; only record de-duplication keeps
state, because a copy may arrive however late.

So that reads do not grow with the stream's age, every `compact_every`
batches the writer folds the latest compacted unit and the committed batches
after it into a new compacted unit ``_compacted/upto=<id>`` (written once,
with its own marker) using the reader's own merge, which is associative and
keeps the partial schema. Readers take the latest committed compacted unit
and only the batches after it. Spark's file listing skips the underscore
folder, so batch reads never see compacted units.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wellspring.sources.commits import latest_unit, read_committed, write_once

BATCH = "batch"
COMPACTED = "_compacted"
UPTO = "upto"
# Batches between compactions of a stream's per-batch results.
COMPACT_EVERY = 100
#: Bytes of new files in one micro-batch.
BATCH_BYTES = 16 << 30


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Files under `path` (a folder or glob) as a stream, oldest first.

    A micro-batch takes about BATCH_BYTES of files, or `files_per_batch` files where given.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def batch_folders(
    path: str,
    merge: Callable[[DataFrame], DataFrame] | None = None,
    schema: T.StructType | None = None,
    compact_every: int = COMPACT_EVERY,
) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that writes each batch's result once under `path`.

    With a `merge` (and the partial `schema`), every `compact_every`-th batch
    also compacts the results written so far.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        write_once(df, path, BATCH, batch_id)
        if merge is not None and compact_every > 0 and (batch_id + 1) % compact_every == 0:
            compact_batches(df.sparkSession, path, schema or df.schema, merge, batch_id)

    return write


def latest_compaction(spark: SparkSession, path: str) -> int | None:
    """The last batch held by the newest committed compacted unit under `path`, if any."""
    newest = latest_unit(spark, f"{path}/{COMPACTED}", UPTO)
    return None if newest is None else newest[0]


def read_batch_folders(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Committed results under `path`: the newest compacted unit and every batch after it.

    Empty, with `schema` (and a batch column), before the first batch.
    """
    batches = read_committed(spark, path, schema, BATCH)
    upto = latest_compaction(spark, path)
    if upto is None:
        return batches
    base = read_committed(spark, f"{path}/{COMPACTED}", schema, UPTO).where(F.col(UPTO) == upto)
    return base.select(*schema.fieldNames(), F.col(UPTO).alias(BATCH)).unionByName(
        batches.where(F.col(BATCH) > upto)
    )


def compact_batches(
    spark: SparkSession, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], upto: int
) -> None:
    """Fold the committed results up to batch `upto` into one compacted unit, written once.

    Batches commit in order, so every batch up to `upto` is committed when
    batch `upto` is; a compaction stopped midway leaves an unmarked attempt
    that no reader sees, and the next compaction covers its batches.
    """
    parts = read_batch_folders(spark, path, schema).where(F.col(BATCH) <= upto)
    folded = merge(parts).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    write_once(folded, f"{path}/{COMPACTED}", UPTO, upto)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now through `handler`, one micro-batch at a time."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(availableNow=True).start()
