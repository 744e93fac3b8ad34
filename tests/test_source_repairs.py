"""Suggested source IDs against comparing every pair, and how few known IDs are compared."""

from __future__ import annotations

import random

from wellspring.plans.source_repairs import spelling_keys, suggest_project_sources


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_comparing_every_pair(spark):
    rnd = random.Random(7)
    # Made-up IDs: short ones with many near neighbours, an empty one, one beyond the basic plane, a long one.
    known = sorted({"".join(rnd.choices("abō0", k=rnd.randint(1, 6))) for _ in range(150)} | {"", "a😀b", "x" * 60})
    unknown = sorted({"".join(rnd.choices("abō01", k=rnd.randint(1, 8))) for _ in range(60)} - set(known)) + ["a😀😀", "x" * 58, "far from all others"]
    projects = [(i, x) for i, x in enumerate([*unknown, *unknown[:5], *known[:5], None])]
    got = suggest_project_sources(
        spark.createDataFrame(projects, "project_id long, source_id string"),
        spark.createDataFrame([(x,) for x in known], "source_id string"),
    )
    expected = set()
    for i, x in projects:
        if x not in known:
            near = {y: edits(x, y) for y in known} if x is not None else {}
            best = [y for y in near if near[y] == min(near.values()) <= 2]
            expected |= {(i, x, y, near[y], len(best)) for y in best} or {(i, x, None, None, 0)}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_known_ids_unlike_all_unknown_ones_are_not_compared(spark):
    known = spark.range(20_000).selectExpr("format_string('KiRu%010d', id * 7919) AS source_id")
    unknown = spelling_keys(spark.createDataFrame([("KiRv0000007919",), ("QqQq9999999999",)], "source_id string"), "source_id", 2)
    keys = spelling_keys(known, "known", 2, among=unknown)
    assert keys.where("known = 'KiRu0000007919'").count() > 0
    # A hundred keys for each ID would make two million.
    assert keys.count() < 20_000
