"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wellspring.session import workspace
from wellspring.sources.tables import table_path, write_table


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder, with the schema its files declare."""
    return spark.read.parquet(table_path(data_dir, name))


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to the cluster's shared folder and read it back.

    Later steps start from the files, so a lost executor costs a reread and
    not the work that led to them.
    """
    return write_table(df, workspace(df.sparkSession, label))


def text_groups(batch: pa.RecordBatch, column: str = "text", size: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Runs of consecutive texts of about `size` characters: (index of the first, texts); null reads as empty.

    Work that keeps a list of words for each text stays within bounded memory.
    """
    first, group, held = 0, [], 0
    for i, value in enumerate(batch.column(column)):
        text = value.as_py() or ""
        if group and held + len(text) > size:
            yield first, group
            first, group, held = i, [], 0
        group.append(text)
        held += len(text)
    if group:
        yield first, group


def released(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """`work`, after which the Python worker gives its free memory back to the machine.

    Spark keeps workers for later tasks; what they once needed would otherwise stay taken.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return run
