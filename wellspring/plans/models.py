"""Models over the survey: contamination risk of untested wells, missing head counts.

Both train and score with Spark (Spark ML's distributed logistic
regression; grouped medians with map-side partial aggregation) so they
grow with the survey instead of passing rows through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring import schemas
from wellspring.functions.labels import source_type
from wellspring.operators.latest import pick_per_key
from wellspring.plans.first_visits import first_visit_records, locate
from wellspring.plans.survey_quality import latest_pollution_result
from wellspring.sources.tables import Survey

# Weight, in tested wells, of the province-wide rate when smoothing a town's rate.
TOWN_RATE_PRIOR = 20.0
#: Measures of a well's site, and whether each is known.
SITE_FEATURES = ["depth", "latrine", "age", "depth_known", "latrine_known", "age_known"]


def well_features(survey: Survey) -> DataFrame:
    """One row per well: site, place, head count, queue and latest usable result.

    The place is that of the first visit. It may be unknown, as may anything
    about the site; such a well is scored from what remains.
    """
    wells = survey.sources.where(source_type() == "well").select("source_id", "number_of_people_served")
    visits = first_visit_records(survey, ("location_id", "source_id", "time_in_queue")).join(wells, "source_id")
    located = locate(survey, visits, ["province_name", "town_name", "location_type"], "left")
    first = pick_per_key(
        located, ["source_id"], [F.col("record_id")],
        ["province_name", "town_name", "location_type", "time_in_queue", "number_of_people_served"],
        latest=False,
    )
    latest = latest_pollution_result(survey.pollution).select("source_id", "result")
    # A depth of 0 stands for one that was not measured.
    sites = survey.well_sites.dropDuplicates(["source_id"]).withColumn("depth_m", F.when(F.col("depth_m") > 0, F.col("depth_m")))
    places = wells.select("source_id").distinct().join(first, "source_id", "left")
    rows = places.join(latest, "source_id", "left").join(sites, "source_id", "left")
    measures = {"depth": F.log1p("depth_m"), "latrine": F.log1p(F.greatest("latrine_distance_m", F.lit(0.0))), "age": (2020 - F.col("year_built")) / 10.0}
    return rows.select(
        *[F.coalesce(value, F.lit(0.0)).alias(name) for name, value in measures.items()],
        *[value.isNotNull().cast("double").alias(f"{name}_known") for name, value in measures.items()],
        "source_id", "province_name", "town_name",
        F.lower(F.trim(F.coalesce("location_type", F.lit("unknown")))).alias("location_type"),
        F.log1p(F.coalesce(F.col("number_of_people_served"), F.lit(0)).cast("double")).alias("log_people"),
        F.coalesce(F.col("time_in_queue"), F.lit(0)).cast("double").alias("queue"),
        F.when(F.col("result").isNull(), F.lit(None).cast("double"))
        .when(F.col("result") == schemas.CLEAN, 0.0).otherwise(1.0).alias("label"),
    )


def with_town_rates(rows: DataFrame, training: DataFrame, own: bool = False) -> DataFrame:
    """Add the smoothed contamination rate of each well's town among `training` wells.

    With `own`, `rows` are training wells themselves, and each is left out of
    its own town's rate, so that the rate does not give its label away.
    """
    province = training.groupBy("province_name").agg(F.avg("label").alias("_p_rate"))
    town = training.groupBy("province_name", "town_name").agg(
        F.sum("label").alias("_bad"), F.count(F.lit(1)).alias("_tested")
    )
    overall = training.agg(F.avg("label")).first()[0] or 0.0
    out = rows.join(province, "province_name", "left").join(town, ["province_name", "town_name"], "left")
    prior = F.coalesce(F.col("_p_rate"), F.lit(overall))
    if own:
        out = out.withColumn("_bad", F.col("_bad") - F.col("label")).withColumn("_tested", F.col("_tested") - 1)
    rate = (F.coalesce(F.col("_bad"), F.lit(0.0)) + F.lit(TOWN_RATE_PRIOR) * prior) / (
        F.coalesce(F.col("_tested"), F.lit(0)) + F.lit(TOWN_RATE_PRIOR)
    )
    return out.withColumn("town_rate", rate).drop("_p_rate", "_bad", "_tested")


def risk_pipeline() -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in ("province_name", "location_type")
    ]
    encoder = OneHotEncoder(inputCols=["province_name_ix", "location_type_ix"], outputCols=["province_oh", "type_oh"])
    features = VectorAssembler(
        inputCols=["town_rate", "log_people", "queue", "province_oh", "type_oh", *SITE_FEATURES], outputCol="features"
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, features, model])


def fit_risk_model(training: DataFrame):
    return risk_pipeline().fit(with_town_rates(training, training, own=True))


def score_wells(model, training: DataFrame, wells: DataFrame) -> DataFrame:
    scored = model.transform(with_town_rates(wells, training))
    return scored.withColumn("risk", F.get(vector_to_array(F.col("probability")), 1))


def contamination_risk_model(survey: Survey) -> DataFrame:
    """Contamination risk of each untested well, learned from the sites and places of tested wells."""
    rows = well_features(survey).checkpoint(eager=True)
    tested = rows.where(F.col("label").isNotNull())
    untested = rows.where(F.col("label").isNull())
    model = fit_risk_model(tested)
    scored = score_wells(model, tested, untested)
    return scored.select(
        "source_id", "province_name", "town_name", F.round("risk", 6).alias("contamination_risk"),
        F.round("town_rate", 6).alias("town_contamination_rate"),
    )


# Missing head counts.

BASES = ("town_type", "province_type", "type")


def source_places(survey: Survey) -> DataFrame:
    """Each source with the province and town of its first visit with the smallest record_id."""
    visits = first_visit_records(survey, ("location_id", "source_id"))
    located = locate(survey, visits, ["province_name", "town_name"])
    return pick_per_key(located, ["source_id"], [F.col("record_id")], ["province_name", "town_name"], latest=False)


def median_people(known: DataFrame, keys) -> DataFrame:
    return known.groupBy(*keys).agg(
        F.percentile_approx("number_of_people_served", 0.5, 10000).alias("_median"),
        F.count(F.lit(1)).alias("_support"),
    )


def impute_people(sources: DataFrame, min_support: int = 3) -> DataFrame:
    """Estimate NULL head counts from the median of known ones with the same place and type.

    `sources` has source_id, province_name, town_name, kind and
    number_of_people_served. The estimate uses the same town and type when
    at least `min_support` sources there have a count, else the same
    province and type under the same condition, else the type alone.
    """
    known = sources.where(F.col("number_of_people_served").isNotNull())
    levels = [
        ("town_type", ["province_name", "town_name", "kind"]),
        ("province_type", ["province_name", "kind"]),
        ("type", ["kind"]),
    ]
    missing = sources.where(F.col("number_of_people_served").isNull())
    estimate, basis = None, None
    for name, keys in levels:
        least = 1 if name == "type" else min_support
        med = median_people(known, keys).where(F.col("_support") >= least).select(
            *keys, F.col("_median").alias(f"_m_{name}")
        )
        missing = missing.join(med, keys, "left")
        m = F.col(f"_m_{name}")
        estimate = m if estimate is None else F.coalesce(estimate, m)
        basis = F.when(m.isNotNull(), F.lit(name)) if basis is None else basis.when(m.isNotNull(), F.lit(name))
    return missing.select(
        "source_id", "province_name", "town_name", F.col("kind").alias("type_of_water_source"),
        estimate.cast("int").alias("estimated_people"), basis.alias("basis"),
    )


def sources_with_places(survey: Survey) -> DataFrame:
    places = source_places(survey)
    return survey.sources.join(places, "source_id", "left").select(
        "source_id", "province_name", "town_name", source_type().alias("kind"), "number_of_people_served"
    )


def people_served_imputation(survey: Survey) -> DataFrame:
    return impute_people(sources_with_places(survey))
