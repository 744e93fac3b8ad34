"""Queries with no reference SQL: brute-force checks, accuracy bounds and held-out accuracy."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.conftest import duck, scratch
from wellspring import jobs, schemas
from wellspring.plans import models, projects, relational, survey_quality
from wellspring.plans.source_changes import resolve_source_id_chains
from wellspring.sources.kept_table import read_current, read_latest
from wellspring.sources.tables import Survey


def brute_chains(changes):
    """Follow each source's last change in plain Python."""
    last = {}
    for change_id, source_id, new_id, kind, at in sorted(set(changes), key=lambda r: (r[4], r[0])):
        last[source_id] = (kind.strip().lower(), new_id)
    out = {}
    for start in last:
        at, hops, seen = start, 0, {start}
        while True:
            if at not in last or last[at][0] not in ("renamed", "retired") or (
                last[at][0] == "renamed" and last[at][1] is None
            ):
                out[start] = (at, hops, "current")
                break
            kind, new_id = last[at]
            if kind == "retired":
                out[start] = (None, hops + 1, "retired")
                break
            if new_id in seen:
                out[start] = (None, hops + 1, "loop")
                break
            seen.add(new_id)
            at, hops = new_id, hops + 1
    return out


def test_resolve_chains_on_made_up_changes(spark):
    import datetime

    t = datetime.datetime(2023, 1, 1)
    d = datetime.timedelta(days=1)
    # Made-up changes: a chain A->B->C, a retirement at the end of D->E, a loop F<->G,
    # a later change overriding an earlier one (H), and a copy of one change.
    rows = [
        (1, "A", "B", "renamed", t), (2, "B", "C", "renamed", t + d), (3, "D", "E", "renamed", t),
        (4, "E", None, " Retired", t + d), (5, "F", "G", "renamed", t), (6, "G", "F", "renamed", t),
        (7, "H", None, "retired", t), (8, "H", "I", "renamed", t + d), (8, "H", "I", "renamed", t + d),
    ]
    df = spark.createDataFrame(rows, "change_id long, source_id string, new_source_id string, change_type string, changed_at timestamp_ntz")
    got = {r[0]: (r[1], r[2], r[3]) for r in resolve_source_id_chains(df).collect()}
    assert got == brute_chains(rows)
    assert got["A"] == ("C", 2, "current") and got["D"] == (None, 2, "retired") and got["F"][2] == "loop"


def test_resolve_long_chains_loops_and_shared_targets(spark):
    import datetime
    import random

    t = datetime.datetime(2023, 1, 1)
    rows = []

    def change(source, new, kind="renamed"):
        rows.append((len(rows) + 1, source, new, kind, t))

    # Made-up rename graphs: one long chain ending in a retirement, a lead-in
    # to a five-node loop, a self-loop, fifty sources renamed into one ID,
    # a rename without a new ID and an unknown change type.
    for i in range(36):
        change(f"L{i}", f"L{i + 1}")
    change("L36", None, "retired")
    for i in range(6):
        change(f"T{i}", f"T{i + 1}")
    for i in range(5):
        change(f"R{i}", f"R{(i + 1) % 5}")
    change("T6", "R2")
    change("S", "S")
    for i in range(50):
        change(f"M{i}", "HUB")
    change("HUB", "L30")
    change("N", None)
    change("U", "V", "split")
    # Random graphs where every source has one edge, so most end in loops.
    rng = random.Random(7)
    for i in range(120):
        kind = rng.choice(["renamed"] * 8 + ["retired", "noted"])
        change(f"G{i}", f"G{rng.randrange(160)}", kind)
    df = spark.createDataFrame(
        rows, "change_id long, source_id string, new_source_id string, change_type string, changed_at timestamp_ntz"
    )
    got = {r[0]: (r[1], r[2], r[3]) for r in resolve_source_id_chains(df).collect()}
    want = brute_chains(rows)
    assert got == want
    assert got["L0"] == (None, 37, "retired") and got["T0"] == (None, 12, "loop") and got["S"] == (None, 1, "loop")
    assert got["M3"] == (None, 9, "retired")


def test_resolve_chains_on_the_tables(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = duck(data_dir).execute("SELECT * FROM source_changes").fetchall()
    got = {r[0]: (r[1], r[2], r[3]) for r in jobs.resolve_source_id_chains(spark, data_dir).collect()}
    assert got == brute_chains(rows)


def test_queue_quantiles_within_rank_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    queues = duck(data_dir).execute("""
        SELECT l.province_name, l.town_name, v.time_in_queue
        FROM (SELECT DISTINCT * FROM survey_visits WHERE visit_count = 1) v
        JOIN survey_locations l ON v.location_id = l.location_id
        JOIN water_sources s ON v.source_id = s.source_id
        WHERE lower(trim(s.type_of_water_source)) = 'shared_tap' AND v.time_in_queue IS NOT NULL
          AND l.province_name IS NOT NULL AND l.town_name IS NOT NULL""").fetchall()
    towns = {}
    for p, t, q in queues:
        towns.setdefault((p, t), []).append(q)
    got = {(r[0], r[1]): r for r in jobs.approx_queue_quantiles(spark, data_dir).collect()}
    assert set(got) == set(towns)
    for key, values in towns.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row["visits"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9)):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert any(abs(r - q * n) <= max(0.01 * n, 1) for r in ranks)


def test_distinct_sources_within_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = dict(((p, t), n) for p, t, n in duck(data_dir).execute("""
        SELECT l.province_name, l.town_name, count(DISTINCT v.source_id)
        FROM survey_visits v JOIN survey_locations l ON v.location_id = l.location_id
        WHERE l.province_name IS NOT NULL AND l.town_name IS NOT NULL GROUP BY 1, 2""").fetchall())
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_sources_by_town(spark, data_dir).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_created_table_and_quarantine_hold_every_recommendation(spark, data_root):
    survey, root = Survey(spark, f"{data_root}/sf0.001"), scratch()
    made = relational.create_project_table(survey, f"{root}/projects", f"{root}/quarantine").count()
    rejected = spark.read.parquet(f"{root}/quarantine")
    assert rejected.where("reason is null").isEmpty()
    assert made + rejected.count() == projects.recommendations(survey, keep=()).count()


def test_copies_of_one_record_count_once(spark):
    # Made-up copies of record 5 that disagree on the visit number.
    visits = spark.createDataFrame([(5, "L", "S", 2, 1, None, 1), (5, "L", "S", 3, 1, None, 1)], schemas.VISITS)
    found = {r["problem"]: r["count"] for r in survey_quality.check_visit_references(visits).collect()}
    assert found == {"conflicting_copies": 2, "no_first_visit": 1}


def test_jobs_offer_the_other_readings(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    usual, inclusive = (jobs.recommend_improvement(spark, data_dir, inclusive_queue=x) for x in (False, True))
    count = lambda rows, condition: rows.where(condition).count()
    # Taps queued for exactly 30 minutes have an action in the second reading only.
    gained = count(inclusive, "improvement = 'Install 1 taps nearby'") - count(usual, "improvement = 'Install 1 taps nearby'")
    assert gained == count(usual, "improvement is null") - count(inclusive, "improvement is null") > 0
    first = jobs.rank_drill_projects(spark, data_dir, descending=True).where("people_rank = 1").groupBy("province").agg(F.max("number_of_people_served").alias("top"))
    most = jobs.rank_drill_projects(spark, data_dir).groupBy("province").agg(F.max("number_of_people_served").alias("most"))
    assert first.join(most, "province").where("top <> most").isEmpty()


def test_heavy_hitter_locations_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    con = duck(data_dir)
    n = con.execute("SELECT count(*) FROM survey_visits").fetchall()[0][0]
    counts = dict(con.execute("SELECT location_id, count(*) FROM survey_visits GROUP BY 1").fetchall())
    f = 0.01
    got = {r[0]: r[1] for r in jobs.heavy_hitter_locations(spark, data_dir).collect()}
    assert got == {loc: c for loc, c in counts.items() if c >= f * n}
    assert got


def test_refresh_backlog_adds_nothing_on_rerun(spark, data_root):
    survey = Survey(spark, f"{data_root}/sf0.001")
    root = scratch()
    table, quarantine = f"{root}/projects", f"{root}/quarantine"
    first = projects.refresh_backlog(survey, survey.projects, table, quarantine)
    added = first.count()
    assert added > 0
    ids = [r[0] for r in first.select("project_id").orderBy("project_id").collect()]
    top = survey.projects.agg(F.max("project_id")).first()[0]
    assert ids == list(range(top + 1, top + 1 + added))
    current = lambda: read_current(spark, table, survey.stored_projects, "project_id").select(*schemas.PROJECT_COLUMNS)
    held = current()
    assert held.count() == survey.projects.count() + added
    assert projects.refresh_backlog(survey, held, table, quarantine).count() == 0
    assert rows_of(current()) == rows_of(held)


def test_refresh_backlog_pairs_match_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    survey = Survey(spark, data_dir)
    recs = {(r[0], r[1]) for r in projects.recommend_improvement(survey).select("source_id", "improvement").collect()}
    held = {(r[0], (r[1] or "").strip().lower() if r[1] is not None else None)
            for r in survey.projects.select("source_id", "improvement").collect()}
    want = {(s, i) for s, i in recs if (s, i.strip().lower() if i is not None else None) not in held}
    root = scratch()
    got = projects.refresh_backlog(survey, survey.projects, f"{root}/p", f"{root}/q")
    quarantined = read_latest(spark, f"{root}/q", schemas.PROJECTS).count()
    assert {(r[0], r[1]) for r in got.select("source_id", "improvement").collect()} <= want
    assert got.count() + quarantined == len(want)


def test_people_imputation_beats_a_global_median(spark, data_root):
    survey = Survey(spark, f"{data_root}/sf0.01")
    rows = models.sources_with_places(survey).where(F.col("number_of_people_served").isNotNull())
    rows = rows.withColumn("_held", F.rand(17) < 0.2).checkpoint()
    truth = rows.where("_held").select("source_id", F.col("number_of_people_served").alias("truth"))
    masked = rows.withColumn(
        "number_of_people_served", F.when(F.col("_held"), F.lit(None)).otherwise(F.col("number_of_people_served"))
    ).drop("_held")
    est = models.impute_people(masked).join(truth, "source_id")
    median = rows.where(~F.col("_held")).agg(F.percentile_approx("number_of_people_served", 0.5)).first()[0]
    scores = est.agg(
        F.avg(F.abs(F.col("estimated_people") - F.col("truth"))).alias("model"),
        F.avg(F.abs(F.lit(median) - F.col("truth"))).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert scores["n"] == truth.count()
    assert scores["model"] < scores["baseline"]


def test_risk_model_scores_every_untested_well(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scored = jobs.contamination_risk_model(spark, data_dir)
    survey = Survey(spark, data_dir)
    wells = survey.sources.where("lower(trim(type_of_water_source)) = 'well'")
    untested = wells.join(survey.pollution.where("results is not null"), "source_id", "left_anti")
    assert {r[0] for r in jobs.untested_wells(spark, data_dir).select("source_id").collect()} <= {r[0] for r in scored.select("source_id").collect()}
    assert scored.count() == 174
    assert scored.where((F.col("contamination_risk") < 0) | (F.col("contamination_risk") > 1)).count() == 0
    assert {r[0] for r in scored.select("source_id").collect()} == {r[0] for r in untested.select("source_id").collect()}


def test_risk_model_held_out_calibration(spark, data_root):
    """On held-out tested wells the model is better calibrated than the base rate and ranks bad wells first."""
    survey = Survey(spark, f"{data_root}/sf0.01")
    rows = models.well_features(survey).where(F.col("label").isNotNull()).checkpoint()
    train, test = rows.randomSplit([0.7, 0.3], seed=5)
    model = models.fit_risk_model(train)
    scored = models.score_wells(model, train, test)
    base = train.agg(F.avg("label")).first()[0]
    brier = scored.agg(
        F.avg((F.col("risk") - F.col("label")) ** 2).alias("model"),
        F.avg((F.lit(base) - F.col("label")) ** 2).alias("base"),
    ).first()
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(scored)
    assert brier["model"] < brier["base"]
    assert auc >= 0.8
