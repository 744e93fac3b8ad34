"""The survey's lasting database: tables, views and stored town shares for later sessions.

A build writes its tables once under a shared folder and records where they
lie. Any session can open the newest build by its folder: the relations then
have names in the session's catalog, whether or not that catalog outlives the
session. Views are evaluated on each read, so they show rows added since;
the town shares stay as they are until someone asks for new ones.

Visits and sources lie in the same number of buckets by source, so joining
them shuffles neither. Within a bucket visits are sorted by location and have a
Bloom filter on it, so looking up one location skips most of the table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.plans.access import TOWN_SOURCE_MIX_SQL, town_shares
from wellspring.plans.first_visits import COMBINED_ROWS_SQL
from wellspring.plans.projects import CANDIDATES_SQL
from wellspring.sources.commits import latest_unit, write_once
from wellspring.sources.tables import Survey

DATABASE = "water_services"
BUILD = "build"
#: The database's tables and the survey tables they hold.
TABLES = {
    "location": "survey_locations",
    "water_source": "water_sources",
    "visits": "survey_visits",
    "well_pollution": "well_pollution",
    "infrastructure_cost": "infrastructure_cost",
    "project_progress": "backlog_projects",
}
SHARES = "town_aggregates"
#: How the rows of a table lie in buckets by source: the order within each.
BUCKETED = {"visits": "location_id", "water_source": "source_id"}
#: Small groups of rows, each with its own Bloom filter, are skipped more often.
LOOKUP_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.bloom.filter.enabled#location_id": "true",
    "parquet.bloom.filter.expected.ndv#location_id": "100000",
}

#: First visits with their place, source and queue, once for each pollution test of the source.
COMBINED_VIEW_SQL = """
SELECT l.province_name, l.town_name, l.location_id, l.location_type, l.address, s.type_of_water_source, s.source_id,
       s.number_of_people_served, v.record_id, v.time_in_queue, v.time_of_record, p.results
FROM {database}.visits v
JOIN {database}.water_source s ON s.source_id = v.source_id
JOIN {database}.location l ON l.location_id = v.location_id
LEFT JOIN {database}.well_pollution p ON p.source_id = v.source_id
WHERE v.visit_count = 1
"""
IMPROVE_VIEW_SQL = """
SELECT * FROM {database}.combined_analysis_table
WHERE lower(trim(results)) <> 'clean'
   OR lower(trim(type_of_water_source)) IN ('river', 'tap_in_home_broken')
   OR (lower(trim(type_of_water_source)) = 'shared_tap' AND time_in_queue >= 30)
"""
VIEWS = {"combined_analysis_table": COMBINED_VIEW_SQL, "sources_to_improve": IMPROVE_VIEW_SQL}

CATALOG_SCHEMA = "relation string, folder string, columns string, buckets int"


def _write(rows: DataFrame, root: str, database: str, relation: str, buckets: int = 0) -> tuple:
    """Write a table to a folder of its own; returns its row of the build's record."""
    folder, writer = f"{root}/{relation}-{uuid.uuid4().hex[:12]}", rows.write.format("parquet")
    if not buckets:
        writer.save(folder)
    else:
        # Only tables can be written in buckets; the name goes again, the files stay.
        name = f"{database}.{relation}_{uuid.uuid4().hex[:12]}"
        options = LOOKUP_OPTIONS if relation == "visits" else {}
        writer.bucketBy(buckets, "source_id").sortBy(BUCKETED[relation]).options(**options).option("path", folder).saveAsTable(name)
        rows.sparkSession.sql(f"DROP TABLE {name}")
    return relation, folder, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), buckets


def _record(spark: SparkSession, root: str, tables: list[tuple]) -> None:
    """Make these tables the newest build; a build that stops before this is never read."""
    found = latest_unit(spark, root, BUILD)
    write_once(spark.createDataFrame(tables, CATALOG_SCHEMA).coalesce(1), root, BUILD, found[0] + 1 if found else 1)


def _newest(spark: SparkSession, root: str) -> list[tuple]:
    found = latest_unit(spark, root, BUILD)
    return [] if found is None else [tuple(row) for row in spark.read.schema(CATALOG_SCHEMA).parquet(found[1]).collect()]


def open_database(spark: SparkSession, root: str, database: str = DATABASE) -> bool:
    """Name the relations of the newest build under `root` in this session's catalog; False where there is none."""
    tables = _newest(spark, root)
    if not tables:
        return False
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    for relation, folder, columns, buckets in tables:
        name = f"{database}.{relation}"
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} holds rows of its own and was not made by a build")
            spark.sql(f"DROP TABLE {name}")
        clustered = f"CLUSTERED BY (source_id) SORTED BY ({BUCKETED[relation]}) INTO {buckets} BUCKETS" if buckets else ""
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {clustered} LOCATION '{folder}'")
    for view, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {query.format(database=database)}")
    return True


def build_database(survey: Survey, root: str, database: str = DATABASE, buckets: int | None = None) -> DataFrame:
    """Write all tables and the town shares, open them, and count the rows of each relation.

    Building again makes a new build; sessions that hold the old one keep reading it until they open the new one.
    """
    spark = survey.spark
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    tables = []
    for relation, source in TABLES.items():
        rows = survey.projects if source == "backlog_projects" else survey.table(source)
        if relation in BUCKETED:
            rows = rows.repartition(buckets, "source_id")
        # Copies of a visit record are equal in all columns; the buckets' shuffle already brings them together.
        tables.append(_write(rows.distinct() if relation == "visits" else rows, root, database, relation, buckets if relation in BUCKETED else 0))
    _record(spark, root, [*tables, _write(town_shares(survey).coalesce(1), root, database, SHARES)])
    open_database(spark, root, database)
    kinds = {**dict.fromkeys([*TABLES, SHARES], "table"), **dict.fromkeys(VIEWS, "view")}
    count = lambda relation, kind: spark.table(f"{database}.{relation}").agg(F.lit(relation).alias("relation"), F.lit(kind).alias("kind"), F.count("*").alias("row_count"))
    return reduce(DataFrame.union, [count(*x) for x in kinds.items()])


def stored_survey(spark: SparkSession, database: str = DATABASE) -> Survey:
    """The survey as the open database holds it, rows added since the build included."""
    return reduce(lambda survey, names: survey.with_table(names[1], spark.table(f"{database}.{names[0]}")), TABLES.items(), Survey(spark, ""))


def refresh_town_shares(spark: SparkSession, root: str, database: str = DATABASE) -> DataFrame:
    """Compute the town shares again from the open database's tables and keep them for all later reports."""
    shares = _write(town_shares(stored_survey(spark, database)).coalesce(1), root, database, SHARES)
    _record(spark, root, [shares if table[0] == SHARES else table for table in _newest(spark, root)])
    open_database(spark, root, database)
    return spark.table(f"{database}.{SHARES}")


def stored_town_shares(spark: SparkSession, root: str) -> DataFrame | None:
    """The town shares of the newest build under `root`, or None where there is none."""
    folders = [folder for relation, folder, _, _ in _newest(spark, root) if relation == SHARES]
    return spark.read.parquet(folders[0]) if folders else None


# Reference SQL (DuckDB).
SURVEY_DATABASE_SQL = f"""
SELECT 'location' AS relation, 'table' AS kind, count(*) AS row_count FROM survey_locations
UNION ALL SELECT 'water_source', 'table', count(*) FROM water_sources
UNION ALL SELECT 'visits', 'table', count(DISTINCT record_id) FROM survey_visits
UNION ALL SELECT 'well_pollution', 'table', count(*) FROM well_pollution
UNION ALL SELECT 'infrastructure_cost', 'table', count(*) FROM infrastructure_cost
UNION ALL SELECT 'project_progress', 'table', count(*) FROM backlog_projects
UNION ALL SELECT 'town_aggregates', 'table', count(*) FROM ({TOWN_SOURCE_MIX_SQL})
UNION ALL SELECT 'combined_analysis_table', 'view', count(*) FROM ({COMBINED_ROWS_SQL})
UNION ALL SELECT 'sources_to_improve', 'view', count(*) FROM ({CANDIDATES_SQL})
"""
