"""Progress reports as a stream, merged into the project table.

Each micro-batch of reports is checked against the project table; rejected
reports go to a quarantine, and the batch's latest valid report per project
is kept as that batch's partial result. The current project table is the
stored table with, for each project, the latest of those reports by
reported_at (ties to the greater report_id), so a late report never
overrides a later one. A report delivered twice is dropped by its report_id,
so it changes nothing and is quarantined once at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring import schemas
from wellspring.operators.latest import pick_per_key
from wellspring.plans.projects import apply_reports, tag_reports, winning_reports
from wellspring.streaming.common import (
    COMPACT_EVERY,
    batch_folders,
    read_batch_folders,
    read_stream,
    run_available,
    start_batches,
)

WINNERS = (
    "project_id long, source_status string, date_of_completion date, comments string, "
    "reported_at timestamp_ntz, report_id long"
)


def merge_progress(
    spark: SparkSession,
    source: str,
    projects: DataFrame,
    updates_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Merge arriving reports; return the project table as it stands after them."""
    winners_schema = T.StructType.fromDDL(WINNERS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = tag_reports(projects, batch).persist()
        batch_folders(quarantine_path)(tagged.where(F.col("reason").isNotNull()), batch_id)
        write = batch_folders(updates_path, merge_winners, winners_schema, compact_every)
        write(winning_reports(tagged.where(F.col("reason").isNull())), batch_id)
        tagged.unpersist()

    stream = read_stream(spark, source, schemas.REPORTS, files_per_batch).dropDuplicates(["report_id"])
    run_available(start_batches(stream, handle, checkpoint))
    return current_projects(spark, projects, updates_path)


def merge_winners(parts: DataFrame) -> DataFrame:
    """Per project, the latest of the winning reports (ties to the greatest report_id)."""
    return pick_per_key(
        parts,
        ["project_id"],
        [F.col("reported_at"), F.col("report_id")],
        ["source_status", "date_of_completion", "comments", "reported_at", "report_id"],
    )


def current_projects(spark: SparkSession, projects: DataFrame, updates_path: str) -> DataFrame:
    parts = read_batch_folders(spark, updates_path, T.StructType.fromDDL(WINNERS))
    return apply_reports(projects, merge_winners(parts))
