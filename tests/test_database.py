"""The lasting database: found by later sessions, current views, stored shares, joins without a shuffle."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from tests.conftest import duck, scratch
from wellspring import jobs
from wellspring.plans.database import SURVEY_DATABASE_SQL, build_database, open_database, refresh_town_shares
from wellspring.session import DATABASE_SETTING
from wellspring.sources.tables import Survey


@pytest.fixture(scope="module")
def built(spark, data_root):
    root = scratch()
    rows = build_database(Survey(spark, f"{data_root}/sf0.001"), root, "first_db", buckets=4).collect()
    return root, rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_relations_and_counts(spark, data_root, folder):
    rows = build_database(Survey(spark, f"{data_root}/{folder}"), scratch(), f"counted_{folder.replace('.', '_')}", buckets=3).collect()
    assert sorted(map(tuple, rows)) == sorted(duck(f"{data_root}/{folder}").execute(SURVEY_DATABASE_SQL).fetchall())


def test_later_sessions_find_it(spark, built):
    root, rows = built
    later = spark.newSession()
    assert later.table("first_db.combined_analysis_table").count() == dict((r[0], r[2]) for r in rows)["combined_analysis_table"]
    # A catalog that never heard of the database learns it from the folder.
    assert open_database(later, root, "second_db") and later.table("second_db.visits").count() == later.table("first_db.visits").count()
    assert not open_database(later, scratch(), "third_db")


def test_views_show_added_rows_and_shares_wait(spark, data_root):
    root = scratch()
    build_database(Survey(spark, f"{data_root}/sf0.001"), root, "growing_db", buckets=2)
    view, shares = spark.table("growing_db.combined_analysis_table"), spark.table("growing_db.town_aggregates")
    before, towns = view.count(), shares.count()
    spark.sql("INSERT INTO growing_db.location SELECT 'XxYy000000001', 'a', 'New province', 'New town', 'Urban'")
    spark.sql("INSERT INTO growing_db.water_source SELECT 'XxYy1', 'river', 10")
    spark.sql("INSERT INTO growing_db.visits SELECT -1, 'XxYy000000001', 'XxYy1', 1, 5, timestamp'2023-01-01', 1")
    assert spark.table("growing_db.combined_analysis_table").count() == before + 1
    assert spark.newSession().table("growing_db.sources_to_improve").where("town_name = 'New town'").count() == 1
    assert spark.table("growing_db.town_aggregates").count() == towns
    assert refresh_town_shares(spark, root, "growing_db").count() == towns + 1


def test_town_reports_read_no_visits(spark, data_root, built):
    data_dir = f"{data_root}/sf0.001"
    want = jobs.town_home_tap_access(spark, data_dir).collect()
    session = spark.newSession()
    session.conf.set(DATABASE_SETTING, built[0])
    report = jobs.town_home_tap_access(session, data_dir)
    assert sorted(report.collect()) == sorted(want)
    assert all("town_aggregates" in path for path in report.inputFiles())


def test_visits_join_sources_without_a_shuffle(spark, built):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined = session.table("first_db.visits").join(session.table("first_db.water_source"), "source_id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


def test_visits_lie_in_order_of_location(built):
    files = glob.glob(f"{built[0]}/visits-*/*.parquet")
    assert len(files) == 4
    for file in files:
        places = pq.read_table(file)["location_id"].to_pylist()
        assert places == sorted(places)
