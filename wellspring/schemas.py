"""Declared schemas, value domains and column rules of the survey tables."""

from __future__ import annotations

from pyspark.sql import types as T

LOCATIONS = T.StructType([
    T.StructField("location_id", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("province_name", T.StringType()),
    T.StructField("town_name", T.StringType()),
    T.StructField("location_type", T.StringType()),
])

SOURCES = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("type_of_water_source", T.StringType()),
    T.StructField("number_of_people_served", T.IntegerType()),
])

VISITS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("location_id", T.StringType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("visit_count", T.IntegerType()),
    T.StructField("time_in_queue", T.IntegerType()),
    T.StructField("time_of_record", T.TimestampNTZType()),
    T.StructField("assigned_employee_id", T.IntegerType()),
])

POLLUTION = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("description", T.StringType()),
    T.StructField("pollutant_ppm", T.DoubleType()),
    T.StructField("biological", T.DoubleType()),
    T.StructField("results", T.StringType()),
])

WELL_SITES = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("depth_m", T.DoubleType()),
    T.StructField("latrine_distance_m", T.DoubleType()),
    T.StructField("year_built", T.IntegerType()),
])

PRICES = T.StructType([
    T.StructField("improvement", T.StringType()),
    T.StructField("unit_cost_usd", T.LongType()),
])

PROJECTS = T.StructType([
    T.StructField("project_id", T.LongType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("town", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("improvement", T.StringType()),
    T.StructField("source_status", T.StringType()),
    T.StructField("date_of_completion", T.DateType()),
    T.StructField("comments", T.StringType()),
])

REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("source_status", T.StringType()),
    T.StructField("date_of_completion", T.DateType()),
    T.StructField("comments", T.StringType()),
    T.StructField("reported_at", T.TimestampNTZType()),
])

CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("new_source_id", T.StringType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
])

# Table name -> declared schema, as the survey delivers them.
TABLES = {
    "survey_locations": LOCATIONS,
    "water_sources": SOURCES,
    "survey_visits": VISITS,
    "well_pollution": POLLUTION,
    "infrastructure_cost": PRICES,
    "backlog_projects": PROJECTS,
    "progress_reports": REPORTS,
    "source_changes": CHANGES,
}

# The five kinds of water source, in report column order.
SOURCE_TYPES = ("river", "shared_tap", "tap_in_home", "tap_in_home_broken", "well")

# Pollution test outcomes, in their stored spelling.
CLEAN = "Clean"
BIOLOGICAL = "Contaminated: Biological"
CHEMICAL = "Contaminated: Chemical"
RESULT_LABELS = (CLEAN, BIOLOGICAL, CHEMICAL)

# Project statuses; the first is the column default.
BACKLOG = "Backlog"
IN_PROGRESS = "In progress"
COMPLETE = "Complete"
STATUS_LABELS = (BACKLOG, IN_PROGRESS, COMPLETE)

# Kinds of change to a source ID.
RENAMED = "renamed"
RETIRED = "retired"
CHANGE_TYPES = (RENAMED, RETIRED)

# Improvement actions the survey rules prescribe.
INSTALL_UV = "Install UV filter"
INSTALL_RO = "Install RO filter"
DRILL_WELL = "Drill well"
DIAGNOSE = "Diagnose local infrastructure"
TAPS_PREFIX = "Install "
TAPS_SUFFIX = " taps nearby"

# Minutes of queue that make one block for the shared-tap rules.
QUEUE_BLOCK_MINUTES = 30

# Declared character widths of the project table's text columns.
PROJECT_WIDTHS = {
    "source_id": 20,
    "address": 50,
    "town": 30,
    "province": 30,
    "source_type": 50,
    "improvement": 50,
    "source_status": 50,
}

PROJECT_COLUMNS = tuple(f.name for f in PROJECTS.fields)
