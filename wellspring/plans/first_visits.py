"""First visits: where each source was first seen, and what was found there.

A first visit is a visit record numbered 1. The visit table may deliver a
record twice (identical copies under one record_id), so first visits are
distinct records. Visits are joined to locations and sources on their
exact IDs, and optionally to pollution tests, each test repeating the row.

Physical plan: visits and sources are made distinct before they are joined.
A distinct over the joined rows would need no shuffle of its own, but then one
task would hold its rows in the join's sorts, in the distinct and in the next
join's sort at once. Joined last, sources and pollution tests share one order
by source_id. The join to locations is where skew lives (one market block can
be the site of a large part of all sources), so it goes through
``join_dimension`` with the crowded locations split off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.operators.joins import heavy_keys, join_dimension
from wellspring.sources.tables import Survey, write_table


def crowded_locations(survey: Survey) -> list:
    """Locations holding a large part of all visit records (a bounded list)."""
    return survey.memo("crowded_locations", lambda: heavy_keys(survey.visits.select("location_id"), "location_id"))


def first_visit_records(
    survey: Survey, columns=("record_id", "location_id", "source_id", "visit_count"), copies: bool = False
) -> DataFrame:
    """Distinct first-visit records (copies of a record_id count once, or stay with `copies`).

    Copies of a record are identical rows, so a keys-only ``distinct`` over
    the selected columns (record_id among them) keeps one per record and
    plans as a hash aggregate with map-side combine.
    """
    cols = list(dict.fromkeys(["record_id", *columns]))
    records = survey.visits.where(F.col("visit_count") == 1).select(*cols)
    return records if copies else records.distinct()


def with_sources(survey: Survey, visits: DataFrame, copies: bool = False) -> DataFrame:
    """Visits with their water source; those to unknown sources drop out.

    A source listed twice counts once, or repeats its visits with `copies`.
    """
    return visits.join(survey.sources if copies else survey.sources.distinct(), "source_id")


def first_visits_with_sources(
    survey: Survey,
    visit_columns=("record_id", "location_id", "source_id", "visit_count", "time_in_queue", "time_of_record"),
    copies: bool = False,
) -> DataFrame:
    """Distinct first-visit records joined to their water source (unknown sources dropped).

    With `copies`, visits and sources that are listed twice repeat their rows.
    """
    visits = first_visit_records(survey, ("location_id", "source_id", *visit_columns), copies)
    return with_sources(survey, visits, copies)


def locate(
    survey: Survey, rows: DataFrame, location_columns, how: str = "inner", distinct: bool = False
) -> DataFrame:
    """Join rows to the listed location columns, splitting crowded locations off.

    With `distinct`, equal rows count once.
    """
    cols = list(dict.fromkeys(["location_id", *location_columns]))
    places = survey.locations.select(*cols)
    return join_dimension(rows, places, "location_id", how, crowded_locations(survey), distinct=distinct)


def first_visit_locations(survey: Survey) -> DataFrame:
    rows = first_visit_records(survey).withColumn("visit_location_id", F.col("location_id"))
    located = locate(survey, rows, ["province_name", "town_name"])
    return located.select("province_name", "town_name", "location_id", "visit_location_id", "visit_count")


def first_visit_sources(survey: Survey) -> DataFrame:
    rows = first_visits_with_sources(survey, ("visit_count",)).withColumn("visit_location_id", F.col("location_id"))
    located = locate(survey, rows, ["province_name", "town_name"])
    return located.select(
        "province_name", "town_name", "location_id", "visit_location_id", "visit_count",
        "type_of_water_source", "source_id", "number_of_people_served",
    )


def first_visit_queues(survey: Survey) -> DataFrame:
    rows = first_visits_with_sources(survey, ("time_in_queue",))
    located = locate(survey, rows, ["province_name", "town_name", "location_type"])
    return located.select(
        "province_name", "town_name", "type_of_water_source", "source_id",
        "location_type", "time_in_queue", "number_of_people_served",
    )


def with_tests(survey: Survey, visits: DataFrame, copies: bool = False) -> DataFrame:
    """Visits with their source, each pollution test of it repeating the row.

    A source without tests keeps one row with NULL results.
    """
    tests = survey.pollution.select("source_id", "results")
    return with_sources(survey, visits, copies).join(tests, "source_id", "left")


def tested_first_visits(survey: Survey, copies: bool = False) -> DataFrame:
    """Distinct first visits with their source and its pollution tests.

    With `copies`, visits and sources that are listed twice repeat their rows.
    Results that repeated rows cannot change then need no shuffle to make them distinct.
    """
    visits = first_visit_records(survey, ("location_id", "source_id", "time_in_queue"), copies)
    return with_tests(survey, visits, copies)


def combined_rows(survey: Survey, location_columns=("province_name", "town_name", "location_type")) -> DataFrame:
    """The combined first-visit rows: location, source, queue and any pollution result."""
    visits = first_visit_records(survey, ("location_id", "source_id", "time_in_queue"))
    return with_tests(survey, locate(survey, visits, location_columns))


COMBINED_COLUMNS = (
    "province_name", "town_name", "type_of_water_source", "source_id", "location_type",
    "time_in_queue", "results", "visit_source_id", "number_of_people_served",
)


def combined_analysis(survey: Survey, path: str) -> DataFrame:
    """Build the combined first-visit table, save it at `path` and return it from there."""
    rows = combined_rows(survey).withColumn("visit_source_id", F.col("source_id"))
    return write_table(rows.select(*COMBINED_COLUMNS), path)


def pollution_with_first_visits(survey: Survey) -> DataFrame:
    """Every pollution test, with where its source was first visited (NULL when never)."""
    located = locate(
        survey, first_visits_with_sources(survey, ("time_in_queue",)), ["province_name", "town_name"]
    ).select(
        "source_id", F.col("source_id").alias("visit_source_id"), "province_name", "town_name",
        "type_of_water_source", "time_in_queue",
    )
    tests = survey.pollution.select("source_id", "results")
    # Tests of unknown sources may share one placeholder ID.
    joined = join_dimension(tests, located, "source_id", "left", heavy_keys(tests, "source_id"))
    return joined.select(
        F.col("source_id").alias("pollution_source_id"), "results", "visit_source_id", "province_name",
        "town_name", "type_of_water_source", "time_in_queue",
    )


# Reference SQL (DuckDB) for the first-visit results, over the tables by name.
FIRST_VISITS_SQL = "SELECT DISTINCT * FROM survey_visits WHERE visit_count = 1"

FIRST_VISIT_LOCATIONS_SQL = f"""
SELECT l.province_name, l.town_name, l.location_id, v.location_id AS visit_location_id, v.visit_count
FROM ({FIRST_VISITS_SQL}) v JOIN survey_locations l ON v.location_id = l.location_id
"""

FIRST_VISIT_SOURCES_SQL = f"""
SELECT l.province_name, l.town_name, l.location_id, v.location_id AS visit_location_id, v.visit_count,
       s.type_of_water_source, s.source_id, s.number_of_people_served
FROM ({FIRST_VISITS_SQL}) v
JOIN survey_locations l ON v.location_id = l.location_id
JOIN water_sources s ON v.source_id = s.source_id
"""

FIRST_VISIT_QUEUES_SQL = f"""
SELECT l.province_name, l.town_name, s.type_of_water_source, s.source_id, l.location_type,
       v.time_in_queue, s.number_of_people_served
FROM ({FIRST_VISITS_SQL}) v
JOIN survey_locations l ON v.location_id = l.location_id
JOIN water_sources s ON v.source_id = s.source_id
"""

COMBINED_ROWS_SQL = f"""
SELECT l.province_name, l.town_name, l.location_type, l.address, s.type_of_water_source,
       lower(trim(s.type_of_water_source)) AS kind, s.source_id, s.number_of_people_served,
       v.record_id, v.time_in_queue, v.time_of_record, p.results
FROM ({FIRST_VISITS_SQL}) v
JOIN survey_locations l ON v.location_id = l.location_id
JOIN water_sources s ON v.source_id = s.source_id
LEFT JOIN well_pollution p ON p.source_id = v.source_id
"""

COMBINED_ANALYSIS_SQL = f"""
SELECT province_name, town_name, type_of_water_source, source_id, location_type, time_in_queue,
       results, source_id AS visit_source_id, number_of_people_served
FROM ({COMBINED_ROWS_SQL})
"""

POLLUTION_WITH_FIRST_VISITS_SQL = f"""
SELECT p.source_id AS pollution_source_id, p.results, f.source_id AS visit_source_id,
       f.province_name, f.town_name, f.type_of_water_source, f.time_in_queue
FROM well_pollution p
LEFT JOIN ({FIRST_VISIT_SOURCES_SQL.replace('s.number_of_people_served', 's.number_of_people_served, v.time_in_queue')}) f
  ON p.source_id = f.source_id
"""
