"""A small made-up survey that reaches every boundary of the rules.

Sixteen sources over five locations (two towns called Twin in different
provinces): a 23/40 rounding case, queues of 29, 30, 59 and 60 minutes, an
untested well, clean and polluted wells, rank ties, and a well that was
never visited. All names, addresses and counts are invented for the tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from tests.conftest import scratch
from wellspring import schemas

LOCATIONS = [
    ("L1", "1 Alpha Rd", "North", "Twin", "Urban"),
    ("L2", "2 Beta Rd", "South", "Twin", "Urban"),
    ("L3", "3 Gamma Rd", "North", "Rural", "Rural"),
    ("L4", "4 Delta Rd", "South", "Port", "Urban"),
    ("L5", "5 Empty Rd", "South", "Ghost", "Urban"),
]

# source, type, people, location, queue, pollution result ("-" for none)
SOURCES = [
    ("S01", "tap_in_home", 170, "L1", 0, "-"),
    ("S02", "tap_in_home_broken", 230, "L1", 0, "-"),
    ("S03", "shared_tap", 300, "L1", 29, "-"),
    ("S04", "shared_tap", 300, "L1", 30, "-"),
    ("S05", "river", 100, "L3", 0, "-"),
    ("S06", "river", 100, "L3", 0, "-"),
    ("S07", "river", 500, "L3", 0, "-"),
    ("S08", "well", 100, "L3", 45, schemas.CHEMICAL),
    ("S09", "well", 100, "L2", 0, schemas.CLEAN),
    ("S10", "well", 100, "L2", 0, schemas.BIOLOGICAL),
    ("S11", "well", 100, "L2", 0, "-"),
    ("S12", "shared_tap", 100, "L2", 59, "-"),
    ("S13", "shared_tap", 200, "L4", 60, "-"),
    ("S14", "tap_in_home", 250, "L4", 0, "-"),
    ("S15", "river", 50, "L4", 0, "-"),
    ("S16", "well", 999, None, None, schemas.CHEMICAL),
]

PRICES = [("Drill well", 8500), ("Install UV and RO filter", 4200), ("Diagnose local infrastructure", 350)]

T0 = datetime.datetime(2022, 3, 1, 9, 0)


def build(
    spark: SparkSession,
    locations=None,
    sources=None,
    extra_pollution=(),
    no_visits: bool = False,
) -> str:
    """Write the survey tables to a new folder and return it."""
    folder = scratch()
    locations = locations or LOCATIONS
    sources = sources or SOURCES
    visits, pollution = [], []
    rid = 1
    for sid, _, _, loc, queue, result in sources:
        if loc is not None:
            visits.append((rid, loc, sid, 1, queue, T0 + datetime.timedelta(days=rid), 7))
            rid += 1
        if result != "-":
            pollution.append((sid, T0, "made-up test", 1.0, 0.0, result))
    visits.append((rid, "L1", "S03", 2, 120, T0 + datetime.timedelta(days=40), 8))
    pollution.extend(extra_pollution)
    tables = {
        "survey_locations": locations,
        "water_sources": [(s[0], s[1], s[2]) for s in sources],
        "survey_visits": [] if no_visits else visits,
        "well_pollution": pollution,
        "infrastructure_cost": PRICES,
        "backlog_projects": [],
        "progress_reports": [],
        "source_changes": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder
