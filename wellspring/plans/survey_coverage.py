"""How the survey counts its sources, who lives near safe water, and when people queue.

- ``account_for_sources`` tells for every water source whether the town
  reports count it once, repeatedly or not at all, and why.
- ``safe_water_by_location`` sets the people without safe water beside the
  safe sources at the same place.
- ``shared_tap_queue_hours`` averages shared-tap queues by weekday and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring import schemas
from wellspring.functions.labels import in_labels, is_label, source_type
from wellspring.operators.joins import join_dimension
from wellspring.plans.first_visits import crowded_locations, first_visit_records
from wellspring.sources.tables import Survey


def _people(times: Column) -> Column:
    """People served, each source's counted `times` over; 0 where nobody is counted."""
    return F.coalesce(F.sum(F.col("number_of_people_served").cast("long") * times), F.lit(0)).cast("long")


def account_for_sources(survey: Survey) -> DataFrame:
    """Per kind of source and outcome: the sources, their people, and the people the town reports count.

    The reports count a source once for each first visit at a place with a
    province and a town, and each time again for every pollution test.
    """
    named = F.col("province_name").isNotNull() & F.col("town_name").isNotNull()
    places = survey.locations.select("location_id", named.alias("named"))
    records = first_visit_records(survey, ("source_id", "location_id"))
    firsts = join_dimension(records, places, "location_id", "left", crowded_locations(survey)).groupBy("source_id").agg(
        F.count("named").alias("known"), F.count_if("named").alias("counted")
    )
    visited = survey.visits.select("source_id").distinct().withColumn("visited", F.lit(True))
    tests = survey.pollution.groupBy("source_id").agg(F.count(F.lit(1)).alias("tests"))
    times = F.coalesce(F.col("counted") * F.coalesce("tests", F.lit(1)), F.lit(0))
    outcome = (
        F.when(F.col("visited").isNull(), "never visited")
        .when(F.col("known").isNull(), "no first visit")
        .when(F.col("known") == 0, "unknown location")
        .when(F.col("counted") == 0, "unnamed place")
        .when(times > 1, "counted repeatedly")
        .otherwise("counted once")
    )
    joined = survey.sources.join(visited, "source_id", "left").join(firsts, "source_id", "left").join(tests, "source_id", "left")
    return joined.groupBy(source_type().alias("source_type"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("sources"), _people(F.lit(1)).alias("people"), _people(times).alias("counted_people")
    )


def safe_water_by_location(survey: Survey) -> DataFrame:
    """Per location with sources: its safe sources, and its people by whether their own source is safe.

    A source is judged by its kind and its latest readable test, where
    contamination wins among tests of one time. An untested well is unknown.
    Sources are summed by location before the locations join, so a crowded
    one is a single row there.
    """
    contaminated = ~is_label("results", schemas.CLEAN)
    tests = survey.pollution.where(in_labels("results", schemas.RESULT_LABELS)).groupBy("source_id").agg(
        F.max(F.struct("date", contaminated.alias("contaminated"))).alias("latest")
    )
    polluted = F.col("latest.contaminated")
    kind = source_type()
    safety = (
        F.when(kind.isin("river", "tap_in_home_broken") | F.coalesce(polluted, F.lit(False)), "unsafe")
        .when(kind.isin("tap_in_home", "shared_tap") | ((kind == "well") & ~polluted), "safe")
        .otherwise("unknown")
    )
    visits = survey.visits.where(F.col("visit_count") == 1).select("source_id", "location_id")
    # The join leaves each source's rows together, so distinct needs no further exchange.
    judged = visits.join(survey.sources, "source_id").distinct().join(tests, "source_id", "left").withColumn("safety", safety)

    def people(which: str) -> Column:
        return _people(F.when(F.col("safety") == which, 1).otherwise(0)).alias(f"{which}_people")

    totals = judged.groupBy("location_id").agg(
        F.count_if(F.col("safety") == "safe").alias("safe_sources"), people("safe"), people("unsafe"), people("unknown")
    )
    return survey.locations.join(totals, "location_id").select(
        "location_id", "province_name", "town_name", "address", "safe_sources", "safe_people", "unsafe_people", "unknown_people"
    )


def shared_tap_queue_hours(visits: DataFrame, sources: DataFrame) -> DataFrame:
    """Visits to shared taps and their average queue, by weekday (1 for Monday) and hour of the day in UTC.

    All visits with a queue time count, first and later ones, copies once.
    """
    taps = sources.where(source_type() == "shared_tap").select("source_id")
    queued = visits.where(F.col("time_in_queue").isNotNull()).select("record_id", "source_id", "time_in_queue", "time_of_record")
    return queued.join(taps, "source_id").distinct().groupBy(
        (F.weekday("time_of_record") + 1).alias("weekday"), F.hour("time_of_record").alias("hour")
    ).agg(F.count(F.lit(1)).alias("visits"), F.avg("time_in_queue").alias("average_queue"))


# Reference SQL (DuckDB).
ACCOUNT_FOR_SOURCES_SQL = """
WITH firsts AS (
  SELECT v.source_id, count(*) AS n, count(l.location_id) AS known,
         count(*) FILTER (l.province_name IS NOT NULL AND l.town_name IS NOT NULL) AS named
  FROM (SELECT DISTINCT record_id, source_id, location_id FROM survey_visits WHERE visit_count = 1) v
  LEFT JOIN survey_locations l USING (location_id) GROUP BY 1
), judged AS (
  SELECT lower(trim(s.type_of_water_source)) AS source_type, s.number_of_people_served AS people,
         coalesce(f.named, 0) * coalesce(p.tests, 1) AS times,
         CASE WHEN s.source_id NOT IN (SELECT source_id FROM survey_visits) THEN 'never visited'
              WHEN f.n IS NULL THEN 'no first visit' WHEN f.known = 0 THEN 'unknown location'
              WHEN f.named = 0 THEN 'unnamed place' WHEN times > 1 THEN 'counted repeatedly'
              ELSE 'counted once' END AS outcome
  FROM water_sources s LEFT JOIN firsts f USING (source_id)
  LEFT JOIN (SELECT source_id, count(*) AS tests FROM well_pollution GROUP BY 1) p USING (source_id)
)
SELECT source_type, outcome, count(*), CAST(coalesce(sum(people), 0) AS BIGINT),
       CAST(coalesce(sum(people * times), 0) AS BIGINT)
FROM judged GROUP BY 1, 2
"""

SAFE_WATER_BY_LOCATION_SQL = """
WITH tests AS (
  SELECT source_id, lower(trim(results)) AS result FROM well_pollution
  WHERE lower(trim(results)) IN ('clean', 'contaminated: biological', 'contaminated: chemical')
  QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY date DESC, result DESC) = 1
), judged AS (
  SELECT v.location_id, s.number_of_people_served AS people,
         CASE WHEN lower(trim(type_of_water_source)) IN ('river', 'tap_in_home_broken') OR t.result <> 'clean' THEN 'unsafe'
              WHEN lower(trim(type_of_water_source)) IN ('tap_in_home', 'shared_tap') THEN 'safe'
              WHEN lower(trim(type_of_water_source)) = 'well' AND t.result = 'clean' THEN 'safe'
              ELSE 'unknown' END AS safety
  FROM (SELECT DISTINCT location_id, source_id FROM survey_visits WHERE visit_count = 1) v
  JOIN water_sources s USING (source_id) LEFT JOIN tests t USING (source_id)
)
SELECT l.location_id, l.province_name, l.town_name, l.address, count(*) FILTER (safety = 'safe'),
       CAST(coalesce(sum(people) FILTER (safety = 'safe'), 0) AS BIGINT),
       CAST(coalesce(sum(people) FILTER (safety = 'unsafe'), 0) AS BIGINT),
       CAST(coalesce(sum(people) FILTER (safety = 'unknown'), 0) AS BIGINT)
FROM survey_locations l JOIN judged j USING (location_id) GROUP BY 1, 2, 3, 4
"""

SHARED_TAP_QUEUE_HOURS_SQL = """
SELECT isodow(time_of_record) AS weekday, hour(time_of_record) AS hour, count(*) AS visits, avg(time_in_queue) AS average_queue
FROM (SELECT DISTINCT * FROM survey_visits) v JOIN water_sources s USING (source_id)
WHERE lower(trim(s.type_of_water_source)) = 'shared_tap' AND time_in_queue IS NOT NULL
GROUP BY 1, 2
"""
