"""Visit records as a stream: ingest, daily counts, province shares, recommendations.

Visit files arrive in arrival order; some records arrive up to months after
they were recorded and some are delivered twice. Copies are dropped by
record_id with streaming de-duplication state, with no watermark, because a
copy can arrive however late and no record is dropped for lateness. Each
micro-batch of new records is then reduced to a small partial result
(per-day-and-province counts, per-province sums, per-recommendation first
record) joined to the fixed survey tables as an ordinary batch job, so the
adaptive executor and the skew handling of the batch plans apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring import schemas
from wellspring.operators.shares import TOTAL, to_shares
from wellspring.plans import access, projects
from wellspring.session import workspace
from wellspring.sources.tables import Survey, write_table
from wellspring.streaming.common import (
    COMPACT_EVERY,
    batch_folders,
    read_batch_folders,
    read_stream,
    run_available,
    start_batches,
)


def new_records(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The visit stream with re-delivered records dropped."""
    return read_stream(spark, source, schemas.VISITS, files_per_batch).dropDuplicates(["record_id"])


def ingest_visits(spark: SparkSession, source: str, table_path: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Append each new distinct record to the visit table (exactly once, restartable)."""
    query = (
        new_records(spark, source, files_per_batch)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_path)
    )
    run_available(query)
    return spark.read.schema(schemas.VISITS).parquet(table_path)


DAILY = "day date, province_name string, visits long, first_visits long"


def daily_visits(
    spark: SparkSession,
    source: str,
    locations: DataFrame,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Visits and first visits per day and province, kept current as records arrive."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_location = batch.groupBy(F.to_date("time_of_record").alias("day"), "location_id").agg(
            F.count(F.lit(1)).alias("visits"),
            F.count(F.when(F.col("visit_count") == 1, 1)).alias("first_visits"),
        )
        located = per_location.join(locations.select("location_id", "province_name"), "location_id")
        located = located.where(F.col("province_name").isNotNull())
        partial = located.groupBy("day", "province_name").agg(
            F.sum("visits").alias("visits"), F.sum("first_visits").alias("first_visits")
        )
        batch_folders(table_path, merge_daily, _schema(DAILY), compact_every)(partial, batch_id)

    run_available(start_batches(new_records(spark, source, files_per_batch), handle, checkpoint))
    return read_daily_visits(spark, table_path)


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def merge_daily(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day", "province_name").agg(
        F.sum("visits").cast("long").alias("visits"), F.sum("first_visits").cast("long").alias("first_visits")
    )


def read_daily_visits(spark: SparkSession, table_path: str) -> DataFrame:
    return merge_daily(read_batch_folders(spark, table_path, _schema(DAILY)))


def province_source_mix(
    spark: SparkSession,
    source: str,
    survey: Survey,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Province source-type shares, kept current as visit records arrive.

    Each batch adds its new first visits' per-province sums (people of each
    source kind and in total); the shares are computed from the summed parts.
    Pollution tests are counted once per run, not in every batch.
    """
    tests = write_table(access.pollution_counts(survey), workspace(spark, "pollution-counts"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = access.group_sums(survey.with_visits(batch), access.PROVINCE, tests=tests)
        batch_folders(table_path, merge_province_sums, _schema(SUMS), compact_every)(partial, batch_id)

    run_available(start_batches(new_records(spark, source, files_per_batch), handle, checkpoint))
    return read_province_source_mix(spark, table_path)


SUMS = "province_name string, " + ", ".join(f"{t} long" for t in (*schemas.SOURCE_TYPES, TOTAL))


def merge_province_sums(parts: DataFrame) -> DataFrame:
    return parts.groupBy("province_name").agg(*[F.sum(c).alias(c) for c in (*schemas.SOURCE_TYPES, TOTAL)])


def read_province_source_mix(spark: SparkSession, table_path: str) -> DataFrame:
    sums = merge_province_sums(read_batch_folders(spark, table_path, _schema(SUMS)))
    return to_shares(sums, access.PROVINCE, schemas.SOURCE_TYPES)


RECOMMENDED = "source_id string, improvement string, first_record_id long"


def recommendations(
    spark: SparkSession,
    source: str,
    survey: Survey,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Each (source, action) recommended once, with the smallest record_id that yields it.

    Each source's different pollution results are listed once per run, not in every batch.
    Copies of a visit or source stay in, as they cannot change the smallest record_id.
    """
    results = survey.pollution.select("source_id", "results").distinct()
    prepared = survey.with_table("well_pollution", write_table(results, workspace(spark, "pollution-results")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        recs = projects.recommendations(prepared.with_visits(batch), copies=True)
        partial = recs.groupBy("source_id", "improvement").agg(F.min("record_id").alias("first_record_id"))
        batch_folders(table_path, merge_recommendations, _schema(RECOMMENDED), compact_every)(partial, batch_id)

    stream = read_stream(spark, source, schemas.VISITS, files_per_batch)
    run_available(start_batches(stream, handle, checkpoint))
    return read_recommendations(spark, table_path)


def merge_recommendations(parts: DataFrame) -> DataFrame:
    return parts.groupBy("source_id", "improvement").agg(F.min("first_record_id").alias("first_record_id"))


def read_recommendations(spark: SparkSession, table_path: str) -> DataFrame:
    return merge_recommendations(read_batch_folders(spark, table_path, _schema(RECOMMENDED)))


# Reference SQL (DuckDB) for the state after the whole stream.
INGEST_VISITS_SQL = "SELECT DISTINCT * FROM survey_visits"

DAILY_VISITS_SQL = """
SELECT CAST(v.time_of_record AS DATE) AS day, l.province_name, count(*) AS visits,
       count(CASE WHEN v.visit_count = 1 THEN 1 END) AS first_visits
FROM (SELECT DISTINCT * FROM survey_visits) v JOIN survey_locations l ON v.location_id = l.location_id
WHERE l.province_name IS NOT NULL GROUP BY 1, 2
"""
