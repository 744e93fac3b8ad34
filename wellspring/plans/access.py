"""Access shares: who depends on which kind of water source, by province and town.

A share is the whole-number percentage of a group's people served by one
kind of source (river, shared tap, home tap, broken home tap, well), over
the combined first-visit rows, where every pollution test of a source
repeats its row. Types are compared trimmed and lower-cased; rows of an
unlisted type still count towards the group total; groups with a NULL key
are dropped.

Physical plan: pollution tests are first counted per source, so a source
with k tests weighs k times instead of being joined k times. First visits
are summed per location (map-side combine collapses a crowded location to
one row per task), those per-location sums are joined to locations (one row
each, no skew) and rolled up to the report's groups. Every share report is
then a tiny table; the town shares can be kept as a snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring import schemas
from wellspring.functions.arithmetic import rounded_percent
from wellspring.functions.labels import folded, is_label, source_type
from wellspring.functions.rules import is_polluted
from wellspring.operators.shares import TOTAL, category_sums, roll_up, to_shares
from wellspring.plans.first_visits import COMBINED_ROWS_SQL, first_visits_with_sources
from wellspring.sources.tables import Survey, snapshot

TYPES = schemas.SOURCE_TYPES
PROVINCE = ["province_name"]
TOWN = ["province_name", "town_name"]


def pollution_counts(survey: Survey) -> DataFrame:
    """Per source: its pollution tests, and those whose result is present and not clean."""
    return survey.pollution.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("_tests"),
        F.count(F.when(is_polluted("results"), 1)).alias("_dirty"),
    )


def weighted_first_visits(
    survey: Survey, visit_columns: Sequence[str] = (), tests: DataFrame | None = None
) -> DataFrame:
    """First visits with their source kind and weights, plus any `visit_columns`.

    weight is the people served times the number of combined rows the visit
    makes (its pollution tests, or 1); dirty_weight counts only the tests
    whose result is present and not clean. Copies of a record are removed by
    a distinct over the selected columns, so only the visit columns a report
    uses are named: every other column stays out of the scan. `tests` are the
    ``pollution_counts`` where a caller has them ready.
    """
    tests = pollution_counts(survey) if tests is None else tests
    rows = first_visits_with_sources(survey, tuple(visit_columns)).join(tests, "source_id", "left")
    people = F.col("number_of_people_served").cast("long")
    return rows.select(
        "location_id",
        *visit_columns,
        source_type().alias("kind"),
        (people * F.coalesce(F.col("_tests"), F.lit(1))).alias("weight"),
        (people * F.coalesce(F.col("_dirty"), F.lit(0))).alias("dirty_weight"),
    )


def group_sums(
    survey: Survey,
    groups: Sequence[str],
    period: Column | None = None,
    dirty_wells: bool = False,
    period_columns: Sequence[str] = ("time_of_record",),
    tests: DataFrame | None = None,
) -> DataFrame:
    """Per group: people of each source kind and the total, over the combined rows.

    `groups` are location columns; `period`, when given, is an expression
    over the visit columns `period_columns` (such as the quarter of
    time_of_record) added as a `period` key.
    """
    facts = weighted_first_visits(survey, period_columns if period is not None else (), tests)
    keys = ["location_id"]
    if period is not None:
        facts = facts.withColumn("period", period)
        keys.append("period")
    numerators = {"well": F.col("dirty_weight")} if dirty_wells else None
    per_location = category_sums(facts, keys, F.col("kind"), F.col("weight"), TYPES, numerators)
    located = per_location.join(survey.locations.select("location_id", *groups), "location_id")
    for g in groups:
        located = located.where(F.col(g).isNotNull())
    out_keys = [*groups, *(["period"] if period is not None else [])]
    return roll_up(located, out_keys, [*TYPES, TOTAL])


def province_source_mix(survey: Survey) -> DataFrame:
    return to_shares(group_sums(survey, PROVINCE), PROVINCE, TYPES).orderBy("province_name")


def town_shares(survey: Survey, dirty_wells: bool = False) -> DataFrame:
    return to_shares(group_sums(survey, TOWN, dirty_wells=dirty_wells), TOWN, TYPES)


def town_source_mix(survey: Survey) -> DataFrame:
    """Town shares, kept as a snapshot for the town reports, ordered by town name."""
    return snapshot(town_shares(survey)).orderBy("town_name")


def towns_by_river_share(towns: DataFrame) -> DataFrame:
    return towns.orderBy(F.col("river").desc_nulls_last())


def broken_tap_ratio(towns: DataFrame) -> DataFrame:
    """Broken home taps as a percentage of all home taps, from the rounded shares."""
    b, w = F.col("tap_in_home_broken"), F.col("tap_in_home")
    return towns.select(*TOWN, rounded_percent(b, b + w).alias("pct_broken_taps"))


def town_dirty_well_mix(survey: Survey) -> DataFrame:
    return town_shares(survey, dirty_wells=True)


def towns_by_shared_tap_share(towns: DataFrame, skip_town: str = "Rural") -> DataFrame:
    kept = towns.where(~is_label("town_name", skip_town))
    return kept.orderBy(F.col("shared_tap").desc_nulls_last())


def province_towns_by_river_share(towns: DataFrame, province: str = "Ombrae") -> DataFrame:
    chosen = towns.where(folded("province_name") == province.strip().lower())
    return chosen.orderBy(F.col("river").desc_nulls_last())


def province_max_river_share(towns: DataFrame) -> DataFrame:
    return towns.groupBy("province_name").agg(F.max("river").alias("max_river"))


def town_home_tap_access(towns: DataFrame) -> DataFrame:
    home = (F.col("tap_in_home") + F.col("tap_in_home_broken")).alias("home_taps")
    return towns.select(*TOWN, home).orderBy("province_name")


def provinces_all_towns_below(towns: DataFrame, threshold: int = 50) -> DataFrame:
    """Provinces where every town's home-tap share is known and strictly below `threshold`."""
    home = F.col("tap_in_home") + F.col("tap_in_home_broken")
    per_province = towns.groupBy("province_name").agg(
        F.max(home).alias("max_home_taps"),
        F.count(F.lit(1)).alias("_towns"),
        F.count(F.when(home < threshold, 1)).alias("_below"),
    )
    return per_province.where(F.col("_towns") == F.col("_below")).select("province_name", "max_home_taps")


def province_people_totals(survey: Survey) -> DataFrame:
    return group_sums(survey, PROVINCE).select("province_name", F.col(TOTAL).alias("total_ppl_serv"))


def town_people_totals(survey: Survey) -> DataFrame:
    return group_sums(survey, TOWN).select(*TOWN, F.col(TOTAL).alias("total_ppl_serv"))


def province_mix_by_location_type(survey: Survey) -> DataFrame:
    keys = ["province_name", "location_type"]
    return to_shares(group_sums(survey, keys), keys, TYPES)


def quarterly_province_mix(survey: Survey) -> DataFrame:
    quarter = F.date_trunc("quarter", F.col("time_of_record")).cast("date")
    sums = group_sums(survey, PROVINCE, period=quarter).withColumnRenamed("period", "quarter")
    return to_shares(sums, ["province_name", "quarter"], TYPES)


# Reference SQL (DuckDB). Shares use exact integer arithmetic: for
# non-negative a and b > 0, round-half-up of 100a/b is (200a + b) // 2b.

def _share(col: str, total: str = "t") -> str:
    return f"CASE WHEN {total} = 0 THEN NULL ELSE CAST((200 * {col} + {total}) // (2 * {total}) AS BIGINT) END"


def _sums(keys: str, well: str = "number_of_people_served", where: str = "") -> str:
    cases = ",\n".join(
        f"SUM(CASE WHEN kind = '{t}' THEN {'number_of_people_served' if t != 'well' else well} ELSE 0 END) AS {t}"
        for t in TYPES
    )
    return f"SELECT {keys}, {cases}, SUM(number_of_people_served) AS t FROM ({COMBINED_ROWS_SQL}) {where} GROUP BY {keys}"


def _shares_sql(keys: str, not_null: Sequence[str], well: str = "number_of_people_served", order: str = "") -> str:
    where = "WHERE " + " AND ".join(f"{k} IS NOT NULL" for k in not_null)
    cols = ", ".join(f"{_share(t)} AS {t}" for t in TYPES)
    return f"SELECT {keys}, {cols} FROM ({_sums(keys, well, where)}) {order}"


PROVINCE_SOURCE_MIX_SQL = _shares_sql("province_name", ["province_name"], order="ORDER BY province_name")
TOWN_SOURCE_MIX_SQL = _shares_sql("province_name, town_name", ["province_name", "town_name"])
TOWN_DIRTY_WELL_MIX_SQL = _shares_sql(
    "province_name, town_name", ["province_name", "town_name"],
    well="CASE WHEN results IS NOT NULL AND lower(trim(results)) <> 'clean' THEN number_of_people_served ELSE 0 END",
)
PROVINCE_MIX_BY_LOCATION_TYPE_SQL = _shares_sql("province_name, location_type", ["province_name", "location_type"])
QUARTERLY_PROVINCE_MIX_SQL = _shares_sql(
    "province_name, quarter", ["province_name"]
).replace(
    f"FROM ({COMBINED_ROWS_SQL})",
    f"FROM (SELECT *, CAST(date_trunc('quarter', time_of_record) AS DATE) AS quarter FROM ({COMBINED_ROWS_SQL}))",
)
TOWNS_BY_RIVER_SHARE_SQL = f"SELECT * FROM ({TOWN_SOURCE_MIX_SQL}) ORDER BY river DESC NULLS LAST"
BROKEN_TAP_RATIO_SQL = f"""
SELECT province_name, town_name,
  CASE WHEN tap_in_home_broken + tap_in_home = 0 THEN NULL
       ELSE CAST((200 * tap_in_home_broken + tap_in_home_broken + tap_in_home)
                 // (2 * (tap_in_home_broken + tap_in_home)) AS BIGINT) END AS pct_broken_taps
FROM ({TOWN_SOURCE_MIX_SQL})
"""
TOWNS_BY_SHARED_TAP_SHARE_SQL = f"""
SELECT * FROM ({TOWN_SOURCE_MIX_SQL}) WHERE lower(trim(town_name)) <> 'rural' ORDER BY shared_tap DESC NULLS LAST
"""
PROVINCE_TOWNS_BY_RIVER_SHARE_SQL = f"""
SELECT * FROM ({TOWN_SOURCE_MIX_SQL}) WHERE lower(trim(province_name)) = 'ombrae' ORDER BY river DESC NULLS LAST
"""
PROVINCE_MAX_RIVER_SHARE_SQL = f"SELECT province_name, max(river) AS max_river FROM ({TOWN_SOURCE_MIX_SQL}) GROUP BY 1"
TOWN_HOME_TAP_ACCESS_SQL = f"""
SELECT province_name, town_name, tap_in_home + tap_in_home_broken AS home_taps
FROM ({TOWN_SOURCE_MIX_SQL}) ORDER BY province_name
"""
PROVINCES_ALL_TOWNS_BELOW_SQL = f"""
SELECT province_name, max(tap_in_home + tap_in_home_broken) AS max_home_taps
FROM ({TOWN_SOURCE_MIX_SQL}) GROUP BY 1
HAVING count(*) = count(CASE WHEN tap_in_home + tap_in_home_broken < 50 THEN 1 END)
"""
PROVINCE_PEOPLE_TOTALS_SQL = f"""
SELECT province_name, CAST(SUM(number_of_people_served) AS BIGINT) AS total_ppl_serv
FROM ({COMBINED_ROWS_SQL}) WHERE province_name IS NOT NULL GROUP BY 1
"""
TOWN_PEOPLE_TOTALS_SQL = f"""
SELECT province_name, town_name, CAST(SUM(number_of_people_served) AS BIGINT) AS total_ppl_serv
FROM ({COMBINED_ROWS_SQL}) WHERE province_name IS NOT NULL AND town_name IS NOT NULL GROUP BY 1, 2
"""
