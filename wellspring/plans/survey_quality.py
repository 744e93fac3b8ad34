"""Checks and diagnostics over the survey and project tables.

Visit rows that share a record_id are identical copies, so one record is
kept with a keys-only ``distinct`` (a hash aggregate with map-side combine).

The project table's declared rules (key, required source, allowed status,
widths, source reference) are checked table-wide; the survey tables are
checked for repeated or conflicting records, missing first visits, orphan
references and label or name spellings that would split groups. Other
reports here look at one source, well or location at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring import schemas
from wellspring.functions.labels import canonical, folded, is_label, source_type
from wellspring.functions.rules import is_polluted, needs_work
from wellspring.operators.integrity import (
    check_allowed_values,
    check_foreign_key,
    check_max_length,
    check_not_null,
    check_primary_key,
)
from wellspring.operators.joins import join_dimension
from wellspring.operators.latest import pick_per_key
from wellspring.plans.first_visits import crowded_locations, first_visit_records, locate
from wellspring.sources.tables import Survey

# Project table rules.


def check_project_keys(projects: DataFrame) -> DataFrame:
    return check_primary_key(projects, "project_id")


def check_project_not_null(projects: DataFrame) -> DataFrame:
    return check_not_null(projects, "source_id")


def check_project_status(projects: DataFrame) -> DataFrame:
    bad = check_allowed_values(projects, "source_status", schemas.STATUS_LABELS, trim=False)
    return bad.select("project_id", "source_status")


def check_project_widths(projects: DataFrame) -> DataFrame:
    return check_max_length(projects, schemas.PROJECT_WIDTHS, "project_id")


def check_project_sources(projects: DataFrame, sources: DataFrame) -> DataFrame:
    return check_foreign_key(projects, sources, "source_id").select("project_id", "source_id")


# Visit table checks.


def check_visit_references(visits: DataFrame) -> DataFrame:
    """Repeated record IDs (identical or conflicting copies) and sources without a first visit."""
    # Only the rows of repeated records are compared in full.
    repeated = visits.groupBy("record_id").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)
    whole = F.struct(*[F.col(c) for c in visits.columns])
    copies = visits.join(repeated.select(F.col("record_id").alias("_id")), F.col("record_id").eqNullSafe(F.col("_id")), "left_semi")
    per_record = copies.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("count"), F.min(whole).alias("_lo"), F.max(whole).alias("_hi")
    )
    records = per_record.select(
        F.when(F.col("_lo").eqNullSafe(F.col("_hi")), F.lit("repeated_record"))
        .otherwise(F.lit("conflicting_copies")).alias("problem"),
        "record_id",
        F.lit(None).cast("string").alias("source_id"),
        "count",
    )
    per_source = (
        visits.groupBy("source_id", "record_id")
        .agg(F.max((F.col("visit_count") == 1).cast("int")).alias("_first"))
        .groupBy("source_id")
        .agg(F.count(F.lit(1)).alias("count"), F.max("_first").alias("_first"))
    )
    missing = per_source.where(F.coalesce(F.col("_first"), F.lit(0)) == 0).select(
        F.lit("no_first_visit").alias("problem"), F.lit(None).cast("long").alias("record_id"), "source_id", "count"
    )
    return records.unionByName(missing)


def orphan_visits(survey: Survey) -> DataFrame:
    """Distinct visit records whose location or source does not exist."""
    records = survey.visits.select("record_id", "location_id", "source_id").distinct()
    known_locations = survey.locations.select("location_id", F.lit(True).alias("_loc"))
    known_sources = survey.sources.select("source_id", F.lit(True).alias("_src"))
    flagged = join_dimension(records, known_locations, "location_id", "left", crowded_locations(survey))
    flagged = flagged.join(known_sources, "source_id", "left")
    out = flagged.select(
        "record_id", "location_id", "source_id",
        F.col("_loc").isNull().alias("missing_location"),
        F.col("_src").isNull().alias("missing_source"),
    )
    return out.where(F.col("missing_location") | F.col("missing_source"))


def duplicate_first_visits(visits: DataFrame) -> DataFrame:
    records = visits.where(F.col("visit_count") == 1).select("source_id", "record_id").dropDuplicates(
        ["source_id", "record_id"]
    )
    per_source = records.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("first_visits"), F.min("record_id").alias("first_record_id")
    )
    return per_source.where(F.col("first_visits") >= 2)


def source_visit_history(sources: DataFrame, visits: DataFrame) -> DataFrame:
    records = visits.select("record_id", "source_id", "time_of_record", "visit_count").distinct()
    per_source = records.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("time_of_record").alias("first_seen"),
        F.max("time_of_record").alias("last_seen"),
        F.max("visit_count").alias("max_visit_count"),
        F.max((F.col("visit_count") == 1).cast("int")).alias("_first"),
    )
    joined = sources.select("source_id").join(per_source, "source_id", "left")
    return joined.select(
        "source_id",
        F.coalesce(F.col("visits"), F.lit(0)).cast("long").alias("visits"),
        "first_seen", "last_seen", "max_visit_count",
        (F.coalesce(F.col("_first"), F.lit(0)) == 1).alias("has_first_visit"),
    )


def location_visit_lookup(survey: Survey, location_id: str = "TaLe999999999") -> DataFrame:
    """Every distinct visit record at one location, with its source and the location."""
    records = survey.visits.where(F.col("location_id") == location_id).distinct()
    place = survey.locations.where(F.col("location_id") == location_id).select(
        "location_id", "address", "province_name", "town_name"
    )
    # Locations are unique on location_id, so the filtered side holds at most one row.
    with_place = records.join(F.broadcast(place), "location_id", "left")
    with_source = with_place.join(survey.sources.select("source_id", "type_of_water_source"), "source_id", "left")
    return with_source.select(
        "record_id", "visit_count", "time_of_record", "time_in_queue", "source_id",
        "type_of_water_source", "address", "province_name", "town_name",
    )


def busiest_locations(survey: Survey, k: int = 10) -> DataFrame:
    """The k known locations with the most distinct visit records (ties to smaller location_id)."""
    records = survey.visits.select("location_id", "record_id").dropDuplicates(["location_id", "record_id"])
    counts = records.groupBy("location_id").agg(F.count(F.lit(1)).alias("visits"))
    places = survey.locations.select("location_id", "province_name", "town_name")
    known = counts.join(places, "location_id")
    top = known.orderBy(F.col("visits").desc(), F.col("location_id").asc()).limit(k)
    order = Window.orderBy(F.col("visits").desc(), F.col("location_id").asc())
    return top.select(
        "location_id", "province_name", "town_name", "visits", F.row_number().over(order).cast("int").alias("rank")
    )


def shared_tap_queue_blocks(survey: Survey) -> DataFrame:
    """Shared-tap first visits per province and 30-minute queue block, with people served."""
    rows = first_visit_records(survey, ("location_id", "source_id", "time_in_queue"))
    taps = rows.where(F.col("time_in_queue").isNotNull()).join(
        survey.sources.where(source_type() == "shared_tap").select("source_id", "number_of_people_served"),
        "source_id",
    )
    block = F.floor(F.col("time_in_queue") / schemas.QUEUE_BLOCK_MINUTES).cast("int").alias("block")
    per_location = taps.groupBy("location_id", block).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("number_of_people_served").alias("people")
    )
    located = per_location.join(survey.locations.select("location_id", "province_name"), "location_id")
    located = located.where(F.col("province_name").isNotNull())
    return located.groupBy("province_name", "block").agg(
        F.sum("visits").alias("visits"), F.sum("people").cast("long").alias("people")
    )


# Wells and pollution.

SEVERITY = {schemas.CLEAN: 1, schemas.BIOLOGICAL: 2, schemas.CHEMICAL: 3}


def usable_tests(pollution: DataFrame) -> DataFrame:
    """Tests whose result matches a label; results in canonical spelling with a severity."""
    label = canonical("results", schemas.RESULT_LABELS)
    severity = F.when(label == schemas.CHEMICAL, 3).when(label == schemas.BIOLOGICAL, 2).when(label == schemas.CLEAN, 1)
    return pollution.select("source_id", "date", label.alias("result"), severity.alias("severity")).where(
        F.col("result").isNotNull()
    )


def latest_pollution_result(pollution: DataFrame) -> DataFrame:
    """Per tested source, its latest usable result; on a tied date the worst result wins."""
    tests = usable_tests(pollution)
    latest = F.max_by(F.struct("result", "date"), F.struct("date", "severity")).alias("_latest")
    per_source = tests.groupBy("source_id").agg(latest, F.count(F.lit(1)).alias("tests"))
    return per_source.select(
        "source_id", F.col("_latest.result").alias("result"), F.col("_latest.date").alias("tested_at"), "tests"
    )


def first_visited_wells(survey: Survey) -> DataFrame:
    """Wells with a first visit at a known location; place from the smallest such record_id."""
    wells = survey.sources.where(source_type() == "well").select("source_id", "number_of_people_served")
    visits = first_visit_records(survey, ("location_id", "source_id")).join(wells, "source_id")
    located = locate(survey, visits, ["province_name", "town_name"])
    return pick_per_key(
        located, ["source_id"], [F.col("record_id")],
        ["province_name", "town_name", "number_of_people_served"], latest=False,
    )


def untested_wells(survey: Survey) -> DataFrame:
    tested = survey.pollution.where(F.col("results").isNotNull()).select("source_id")
    return first_visited_wells(survey).join(tested, "source_id", "left_anti").select(
        "source_id", "province_name", "town_name", "number_of_people_served"
    )


def well_contamination_by_town(survey: Survey) -> DataFrame:
    wells = first_visited_wells(survey).where(
        F.col("province_name").isNotNull() & F.col("town_name").isNotNull()
    )
    latest = latest_pollution_result(survey.pollution).select("source_id", "result")
    rows = wells.join(latest, "source_id", "left")
    r = F.col("result")
    return rows.groupBy("province_name", "town_name").agg(
        F.count(F.lit(1)).alias("wells"),
        F.count(F.when(r.isNull(), 1)).alias("untested"),
        F.count(F.when(r == schemas.CLEAN, 1)).alias("clean"),
        F.count(F.when(r == schemas.BIOLOGICAL, 1)).alias("biological"),
        F.count(F.when(r == schemas.CHEMICAL, 1)).alias("chemical"),
    )


def people_needing_improvement(survey: Survey) -> DataFrame:
    """Per province: sources and people served, and those of sources that need work.

    Each source counts once, in the province of its first visit with the
    smallest record_id; it needs work when any of its first visits qualifies,
    or any pollution test. Copies of a record change nothing.
    """
    visits = survey.visits.where(F.col("visit_count") == 1).select(
        "record_id", "source_id", "location_id", "time_in_queue"
    )
    polluted = survey.pollution.where(is_polluted()).groupBy("source_id").agg(F.max("results").alias("results"))
    rows = locate(survey, visits, ["province_name"]).join(survey.sources, "source_id").join(polluted, "source_id", "left")
    per_source = rows.groupBy("source_id").agg(
        F.min_by("province_name", "record_id").alias("province_name"),
        F.max(needs_work().cast("int")).alias("_needs"),
        F.max("number_of_people_served").alias("people"),
    )
    kept = per_source.where(F.col("province_name").isNotNull())
    needing = F.col("_needs") == 1
    return kept.groupBy("province_name").agg(
        F.count(F.lit(1)).alias("sources"),
        F.sum("people").cast("long").alias("people"),
        F.count(F.when(needing, 1)).alias("needing_sources"),
        F.sum(F.when(needing, F.col("people"))).cast("long").alias("needing_people"),
    )


# Label and name spellings.

LABELLED_COLUMNS = (
    ("water_sources", "type_of_water_source", schemas.SOURCE_TYPES),
    ("well_pollution", "results", schemas.RESULT_LABELS),
    ("backlog_projects", "source_status", schemas.STATUS_LABELS),
    ("progress_reports", "source_status", schemas.STATUS_LABELS),
    ("source_changes", "change_type", schemas.CHANGE_TYPES),
)


def label_variants(survey: Survey) -> DataFrame:
    """Stored label spellings that are not exactly canonical, with what they would map to."""
    parts = []
    for table, column, labels in LABELLED_COLUMNS:
        values = survey.table(table).where(F.col(column).isNotNull() & ~F.col(column).isin(list(labels)))
        counts = values.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            "value", "rows", canonical("value", labels).alias("canonical"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def town_name_variants(locations: DataFrame) -> DataFrame:
    named = locations.where(F.col("province_name").isNotNull() & F.col("town_name").isNotNull())
    spellings = named.groupBy("province_name", "town_name").agg(F.count(F.lit(1)).alias("locations"))
    same_town = Window.partitionBy(folded("province_name"), folded("town_name"))
    return spellings.withColumn("_n", F.count(F.lit(1)).over(same_town)).where(F.col("_n") >= 2).drop("_n")


# Reference SQL (DuckDB).
CHECK_PROJECT_KEYS_SQL = """
SELECT project_id, count(*) AS occurrences FROM backlog_projects GROUP BY project_id
HAVING count(*) > 1 OR project_id IS NULL
"""
CHECK_PROJECT_NOT_NULL_SQL = "SELECT * FROM backlog_projects WHERE source_id IS NULL"
CHECK_PROJECT_STATUS_SQL = """
SELECT project_id, source_status FROM backlog_projects
WHERE source_status IS NOT NULL AND lower(source_status) NOT IN ('backlog', 'in progress', 'complete')
"""
CHECK_PROJECT_WIDTHS_SQL = " UNION ALL ".join(
    f"SELECT project_id, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length, {w} AS width "
    f"FROM backlog_projects WHERE length({c}) > {w}"
    for c, w in schemas.PROJECT_WIDTHS.items()
)
CHECK_PROJECT_SOURCES_SQL = """
SELECT project_id, source_id FROM backlog_projects p
WHERE source_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM water_sources s WHERE s.source_id = p.source_id)
"""
CHECK_VISIT_REFERENCES_SQL = """
SELECT CASE WHEN count(DISTINCT v) = 1 THEN 'repeated_record' ELSE 'conflicting_copies' END AS problem,
       record_id, CAST(NULL AS VARCHAR) AS source_id, count(*) AS count
FROM (SELECT record_id, survey_visits AS v FROM survey_visits) GROUP BY record_id HAVING count(*) > 1
UNION ALL
SELECT 'no_first_visit', CAST(NULL AS BIGINT), source_id, count(DISTINCT record_id)
FROM survey_visits GROUP BY source_id HAVING max(CASE WHEN visit_count = 1 THEN 1 ELSE 0 END) = 0
"""
ORPHAN_VISITS_SQL = """
SELECT DISTINCT v.record_id, v.location_id, v.source_id,
       l.location_id IS NULL AS missing_location, s.source_id IS NULL AS missing_source
FROM survey_visits v
LEFT JOIN survey_locations l ON v.location_id = l.location_id
LEFT JOIN water_sources s ON v.source_id = s.source_id
WHERE l.location_id IS NULL OR s.source_id IS NULL
"""
DUPLICATE_FIRST_VISITS_SQL = """
SELECT source_id, count(DISTINCT record_id) AS first_visits, min(record_id) AS first_record_id
FROM survey_visits WHERE visit_count = 1 GROUP BY source_id HAVING count(DISTINCT record_id) >= 2
"""
SOURCE_VISIT_HISTORY_SQL = """
SELECT s.source_id, count(DISTINCT v.record_id) AS visits, min(v.time_of_record) AS first_seen,
       max(v.time_of_record) AS last_seen, max(v.visit_count) AS max_visit_count,
       coalesce(bool_or(v.visit_count = 1), false) AS has_first_visit
FROM water_sources s LEFT JOIN survey_visits v ON v.source_id = s.source_id GROUP BY s.source_id
"""
LOCATION_VISIT_LOOKUP_SQL = """
SELECT DISTINCT v.record_id, v.visit_count, v.time_of_record, v.time_in_queue, v.source_id,
       s.type_of_water_source, l.address, l.province_name, l.town_name
FROM survey_visits v
LEFT JOIN water_sources s ON v.source_id = s.source_id
LEFT JOIN survey_locations l ON v.location_id = l.location_id
WHERE v.location_id = 'TaLe999999999'
"""
BUSIEST_LOCATIONS_SQL = """
SELECT location_id, province_name, town_name, visits,
       CAST(row_number() OVER (ORDER BY visits DESC, location_id) AS INTEGER) AS rank
FROM (SELECT v.location_id, l.province_name, l.town_name, count(DISTINCT v.record_id) AS visits
      FROM survey_visits v JOIN survey_locations l ON v.location_id = l.location_id
      GROUP BY 1, 2, 3)
ORDER BY visits DESC, location_id LIMIT 10
"""
SHARED_TAP_QUEUE_BLOCKS_SQL = """
SELECT l.province_name, CAST(v.time_in_queue // 30 AS INTEGER) AS block, count(*) AS visits,
       CAST(sum(s.number_of_people_served) AS BIGINT) AS people
FROM (SELECT DISTINCT * FROM survey_visits WHERE visit_count = 1) v
JOIN survey_locations l ON v.location_id = l.location_id
JOIN water_sources s ON v.source_id = s.source_id
WHERE lower(trim(s.type_of_water_source)) = 'shared_tap' AND v.time_in_queue IS NOT NULL
  AND l.province_name IS NOT NULL
GROUP BY 1, 2
"""
_USABLE_TESTS = """
SELECT source_id, date,
  CASE lower(trim(results)) WHEN 'clean' THEN 'Clean' WHEN 'contaminated: biological' THEN 'Contaminated: Biological'
       WHEN 'contaminated: chemical' THEN 'Contaminated: Chemical' END AS result,
  CASE lower(trim(results)) WHEN 'clean' THEN 1 WHEN 'contaminated: biological' THEN 2
       WHEN 'contaminated: chemical' THEN 3 END AS severity
FROM well_pollution WHERE lower(trim(results)) IN ('clean', 'contaminated: biological', 'contaminated: chemical')
"""
LATEST_POLLUTION_RESULT_SQL = f"""
SELECT source_id, result, date AS tested_at, tests FROM (
  SELECT *, count(*) OVER (PARTITION BY source_id) AS tests,
         row_number() OVER (PARTITION BY source_id ORDER BY date DESC, severity DESC) AS rn
  FROM ({_USABLE_TESTS})) WHERE rn = 1
"""
_FIRST_VISITED_WELLS = """
SELECT source_id, province_name, town_name, number_of_people_served FROM (
  SELECT s.source_id, l.province_name, l.town_name, s.number_of_people_served,
         row_number() OVER (PARTITION BY s.source_id ORDER BY v.record_id) AS rn
  FROM survey_visits v JOIN survey_locations l ON v.location_id = l.location_id
  JOIN water_sources s ON v.source_id = s.source_id
  WHERE v.visit_count = 1 AND lower(trim(s.type_of_water_source)) = 'well') WHERE rn = 1
"""
UNTESTED_WELLS_SQL = f"""
SELECT * FROM ({_FIRST_VISITED_WELLS}) w
WHERE NOT EXISTS (SELECT 1 FROM well_pollution p WHERE p.source_id = w.source_id AND p.results IS NOT NULL)
"""
WELL_CONTAMINATION_BY_TOWN_SQL = f"""
SELECT w.province_name, w.town_name, count(*) AS wells, count(*) - count(r.result) AS untested,
       count(CASE WHEN r.result = 'Clean' THEN 1 END) AS clean,
       count(CASE WHEN r.result = 'Contaminated: Biological' THEN 1 END) AS biological,
       count(CASE WHEN r.result = 'Contaminated: Chemical' THEN 1 END) AS chemical
FROM ({_FIRST_VISITED_WELLS}) w LEFT JOIN ({LATEST_POLLUTION_RESULT_SQL}) r ON w.source_id = r.source_id
WHERE w.province_name IS NOT NULL AND w.town_name IS NOT NULL
GROUP BY 1, 2
"""
PEOPLE_NEEDING_IMPROVEMENT_SQL = """
WITH fv AS (SELECT DISTINCT * FROM survey_visits WHERE visit_count = 1),
rows AS (
  SELECT s.source_id, v.record_id, l.province_name, s.number_of_people_served AS people,
    CASE WHEN (p.results IS NOT NULL AND lower(trim(p.results)) <> 'clean')
           OR lower(trim(s.type_of_water_source)) IN ('river', 'tap_in_home_broken')
           OR (lower(trim(s.type_of_water_source)) = 'shared_tap' AND v.time_in_queue >= 30) THEN 1 ELSE 0 END AS needs
  FROM fv v JOIN survey_locations l ON v.location_id = l.location_id
  JOIN water_sources s ON v.source_id = s.source_id
  LEFT JOIN well_pollution p ON p.source_id = v.source_id
), per_source AS (
  SELECT source_id, arg_min(province_name, record_id) AS province_name, max(needs) AS needs, any_value(people) AS people
  FROM rows GROUP BY source_id
)
SELECT province_name, count(*) AS sources, CAST(sum(people) AS BIGINT) AS people,
       count(CASE WHEN needs = 1 THEN 1 END) AS needing_sources,
       CAST(sum(CASE WHEN needs = 1 THEN people END) AS BIGINT) AS needing_people
FROM per_source WHERE province_name IS NOT NULL GROUP BY 1
"""
LABEL_VARIANTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows, "
    "CASE " + " ".join(f"WHEN lower(trim({c})) = '{lab.lower()}' THEN '{lab}'" for lab in labels) + " END AS canonical "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(lab) for lab in labels)}) GROUP BY {c}"
    for t, c, labels in LABELLED_COLUMNS
)
TOWN_NAME_VARIANTS_SQL = """
SELECT province_name, town_name, locations FROM (
  SELECT province_name, town_name, count(*) AS locations,
         count(*) OVER (PARTITION BY lower(trim(province_name)), lower(trim(town_name))) AS spellings
  FROM survey_locations WHERE province_name IS NOT NULL AND town_name IS NOT NULL
  GROUP BY province_name, town_name) WHERE spellings >= 2
"""
