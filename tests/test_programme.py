"""Status runs against a plain-Python walk over made-up reports, hot project included; empty inputs."""

from __future__ import annotations

import datetime
import random

from wellspring.plans.programme import project_status_history, stalled_projects

PROJECT_SCHEMA = "project_id long, source_id string"
REPORT_SCHEMA = (
    "report_id long, project_id long, source_status string, date_of_completion date, "
    "comments string, reported_at timestamp_ntz"
)


def brute_history(projects, reports):
    known = {p[0] for p in projects}
    canon = {"backlog": "Backlog", "in progress": "In progress", "complete": "Complete"}
    by_project = {}
    for r in set(reports):
        report_id, project_id, status, _, _, at = r
        label = canon.get((status or "").strip().lower())
        if project_id in known and label:
            by_project.setdefault(project_id, []).append((at, report_id, label))
    out = set()
    for project_id, rows in by_project.items():
        rows.sort()
        runs = []
        for at, _, label in rows:
            if runs and runs[-1][0] == label:
                runs[-1][2] += 1
            else:
                runs.append([label, at, 1])
        for i, (label, entered, n) in enumerate(runs):
            left = runs[i + 1][1] if i + 1 < len(runs) else None
            days = (left.date() - entered.date()).days if left else None
            out.add((project_id, i + 1, label, entered, left, days, n))
    return out


def test_status_runs_match_a_plain_walk(spark):
    rng = random.Random(11)
    t0 = datetime.datetime(2024, 1, 1, 8)
    projects = [(p, f"S{p}") for p in range(1, 31)]
    # Made-up reports: project 7 holds most of them; statuses vary in spelling,
    # some are invalid or NULL, some reports are repeated copies, some share a
    # timestamp (ties go to the greater report_id), and some name unknown projects.
    statuses = ["Backlog", " in progress", "COMPLETE", "In Progress", "done", None]
    reports = []
    for report_id in range(1, 901):
        project_id = 7 if rng.random() < 0.6 else rng.randrange(1, 35)
        at = t0 + datetime.timedelta(hours=rng.randrange(0, 2000))
        reports.append((report_id, project_id, rng.choice(statuses), None, None, at))
    reports += reports[:25]
    reports.append((901, None, "Backlog", None, None, t0))
    p_df = spark.createDataFrame(projects, PROJECT_SCHEMA)
    r_df = spark.createDataFrame(reports, REPORT_SCHEMA)
    got = {tuple(r) for r in project_status_history(p_df, r_df).collect()}
    want = brute_history(projects, reports)
    assert got == want
    assert max(r[1] for r in got if r[0] == 7) > 50


def test_no_valid_reports_give_no_runs_and_nothing_stalled(spark):
    projects = spark.createDataFrame(
        [(1, "S1", "a", "t", "p", "well", "Drill well", "Backlog", None, None)],
        "project_id long, source_id string, address string, town string, province string, source_type string, "
        "improvement string, source_status string, date_of_completion date, comments string",
    )
    # Made-up reports that all fail: an unknown project and an invalid status.
    reports = spark.createDataFrame(
        [(1, 9, "Backlog", None, None, datetime.datetime(2024, 1, 1)),
         (2, 1, "paused", None, None, datetime.datetime(2024, 2, 1))],
        REPORT_SCHEMA,
    )
    assert project_status_history(projects, reports).count() == 0
    assert stalled_projects(projects, reports).count() == 0
