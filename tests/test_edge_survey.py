"""The small edge survey: shares, ratios, actions, backlog and reports worked out by hand."""

from __future__ import annotations

import pytest

from tests import edge_survey
from tests.compare import ordered_rows, rows_of
from tests.conftest import scratch
from wellspring import jobs, schemas
from wellspring.functions.rules import improvement
from wellspring.plans import access, audits, backlog_reports, projects
from wellspring.sources.tables import Survey

SHARES = ["river", "shared_tap", "tap_in_home", "tap_in_home_broken", "well"]


@pytest.fixture(scope="module")
def folder(spark):
    return edge_survey.build(spark)


@pytest.fixture(scope="module")
def backlog(spark, folder):
    root = scratch()
    return projects.project_backlog(Survey(spark, folder), f"{root}/projects", f"{root}/quarantine").checkpoint()


def shares_by(df, keys):
    return {tuple(r[k] for k in keys): tuple(r[s] for s in SHARES) for r in df.collect()}


def test_combined_rows(spark, folder):
    rows = jobs.combined_analysis(spark, folder).collect()
    assert len(rows) == 15
    assert sum(r["results"] is not None for r in rows) == 3


def test_province_shares(spark, folder):
    got = ordered_rows(jobs.province_source_mix(spark, folder))
    assert got == [("North", 39, 33, 9, 13, 6), ("South", 6, 33, 28, 0, 33)]


def test_town_shares_keep_same_named_towns_apart(spark, folder):
    got = shares_by(jobs.town_source_mix(spark, folder), ["province_name", "town_name"])
    assert got == {
        ("North", "Rural"): (88, 0, 0, 0, 13),
        ("North", "Twin"): (0, 60, 17, 23, 0),
        ("South", "Port"): (10, 40, 50, 0, 0),
        ("South", "Twin"): (0, 25, 0, 0, 75),
    }


def test_town_shares_snapshot_is_sorted_by_town(spark, folder):
    names = [r["town_name"] for r in jobs.town_source_mix(spark, folder).collect()]
    assert names == sorted(names)


def test_town_derived_reports(spark, folder):
    ratio = {(r[0], r[1]): r[2] for r in jobs.broken_tap_ratio(spark, folder).collect()}
    assert ratio == {("North", "Rural"): None, ("North", "Twin"): 58, ("South", "Port"): 0, ("South", "Twin"): None}
    dirty = shares_by(jobs.town_dirty_well_mix(spark, folder), ["province_name", "town_name"])
    assert {k: v[4] for k, v in dirty.items()} == {
        ("North", "Rural"): 13, ("North", "Twin"): 0, ("South", "Port"): 0, ("South", "Twin"): 25
    }
    home = {(r[0], r[1]): r[2] for r in jobs.town_home_tap_access(spark, folder).collect()}
    assert home == {("North", "Rural"): 0, ("North", "Twin"): 40, ("South", "Port"): 50, ("South", "Twin"): 0}
    assert rows_of(jobs.province_max_river_share(spark, folder)) == [("North", 88), ("South", 10)]
    assert rows_of(jobs.provinces_all_towns_below(spark, folder)) == [("North", 40)]
    river = [r["river"] for r in jobs.towns_by_river_share(spark, folder).collect()]
    assert river == sorted(river, reverse=True)
    shared = jobs.towns_by_shared_tap_share(spark, folder).collect()
    assert [r["town_name"] for r in shared][0] == "Twin" and "Rural" not in [r["town_name"] for r in shared]


def test_actions_follow_the_rules(spark, folder):
    recs = {r["source_id"]: r["improvement"] for r in jobs.recommend_improvement(spark, folder).collect()}
    assert recs == {
        "S02": schemas.DIAGNOSE,
        "S04": None,
        "S05": schemas.DRILL_WELL,
        "S06": schemas.DRILL_WELL,
        "S07": schemas.DRILL_WELL,
        "S08": schemas.INSTALL_RO,
        "S10": schemas.INSTALL_UV,
        "S12": "Install 1 taps nearby",
        "S13": "Install 2 taps nearby",
        "S15": schemas.DRILL_WELL,
    }


def test_backlog_ids_and_defaults(backlog):
    rows = ordered_rows(backlog.orderBy("project_id").select("project_id", "source_id", "source_status"))
    sources = ["S02", "S04", "S05", "S06", "S07", "S08", "S10", "S12", "S13", "S15"]
    assert rows == [(i + 1, s, "Backlog") for i, s in enumerate(sources)]


def test_backlog_reports(spark, folder, backlog):
    prices = Survey(spark, folder).prices
    assert ordered_rows(backlog_reports.uv_filter_count(backlog)) == [(1,)]
    assert rows_of(backlog_reports.drill_projects_by_province(backlog)) == [
        ("North", 3, "Drill well"), ("South", 1, "Drill well")
    ]
    assert ordered_rows(backlog_reports.improvement_cost(backlog)) == [(schemas.DIAGNOSE, 350)]
    assert ordered_rows(backlog_reports.total_upgrade_cost(backlog, prices)) == [(34350, 5, 5)]
    ranked = ordered_rows(
        backlog_reports.rank_drill_projects(backlog, Survey(spark, folder).sources).select(
            "province", "number_of_people_served", "people_rank"
        )
    )
    assert ranked == [("South", 50, 1), ("North", 100, 1), ("North", 100, 1), ("North", 500, 3)]


def test_null_province_leaves_the_shares(spark):
    locations = [(*loc[:2], None, *loc[3:]) if loc[0] == "L4" else loc for loc in edge_survey.LOCATIONS]
    folder = edge_survey.build(spark, locations=locations)
    assert len(jobs.combined_analysis(spark, folder).collect()) == 15
    assert [r[0] for r in jobs.province_source_mix(spark, folder).collect()] == ["North", "South"]
    towns = shares_by(jobs.town_source_mix(spark, folder), ["province_name", "town_name"])
    assert ("South", "Port") not in towns and (None, "Port") not in towns


def test_unlisted_type_counts_only_in_the_total(spark):
    sources = [(*s[:1], "lake", *s[2:]) if s[0] == "S14" else s for s in edge_survey.SOURCES]
    folder = edge_survey.build(spark, sources=sources)
    towns = shares_by(jobs.town_source_mix(spark, folder), ["province_name", "town_name"])
    assert towns[("South", "Port")] == (10, 40, 0, 0, 0)


def test_repeated_pollution_rows_multiply(spark):
    extra = [("S10", edge_survey.T0, "made-up test", 1.0, 0.0, schemas.BIOLOGICAL)]
    folder = edge_survey.build(spark, extra_pollution=extra)
    assert len(jobs.combined_analysis(spark, folder).collect()) == 16
    root = scratch()
    loaded = projects.project_backlog(Survey(spark, folder), f"{root}/p", f"{root}/q")
    assert loaded.count() == 11


def test_no_visits_gives_empty_results_with_schemas(spark):
    folder = edge_survey.build(spark, no_visits=True)
    assert jobs.combined_analysis(spark, folder).count() == 0
    mix = jobs.province_source_mix(spark, folder)
    assert mix.count() == 0 and mix.columns == ["province_name", *SHARES]
    assert jobs.town_source_mix(spark, folder).count() == 0
    root = scratch()
    loaded = projects.project_backlog(Survey(spark, folder), f"{root}/p", f"{root}/q")
    assert loaded.count() == 0 and loaded.columns == list(schemas.PROJECT_COLUMNS)


def test_inclusive_queue_option_gives_one_tap(spark):
    df = spark.createDataFrame([("shared_tap", None, 30)], "type_of_water_source string, results string, time_in_queue int")
    assert df.select(improvement(inclusive_queue=True)).first()[0] == "Install 1 taps nearby"
    assert df.select(improvement()).first()[0] is None


def test_snapshot_ignores_later_input_changes(spark):
    folder = edge_survey.build(spark)
    survey = Survey(spark, folder)
    snap = access.town_source_mix(survey)
    before = rows_of(snap)
    spark.createDataFrame([("S01", "river", 10_000)], schemas.SOURCES).write.mode("overwrite").parquet(
        f"{folder}/water_sources.parquet"
    )
    assert rows_of(snap) == before


def test_queue_audit_counts_copies_once(spark):
    # Made-up taps at one location: four queue 10 minutes and one 200; S25 has no queue.
    taps = [(f"S2{i}", " Shared_tap", 10, "L4", queue, "-") for i, queue in enumerate([10, 10, 10, 10, 200, None])]
    survey = Survey(spark, edge_survey.build(spark, sources=taps))
    twice = survey.with_visits(survey.visits.union(survey.visits)).with_table(
        "water_sources", survey.sources.union(survey.sources)
    )
    for tables in (survey, twice):
        assert rows_of(audits.employee_visit_anomalies_by_source_type(tables)) == [
            (5, 7, "L4", "S24", "shared_tap", 200, 10.0, 0.0, 6, 1)
        ]
