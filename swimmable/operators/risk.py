"""Predict from field readings whether a visit's laboratory result will exceed the limit."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swimmable.labels import LAKE, OUTSTANDING
from swimmable.operators.joins import lookup_join
from swimmable.operators.samples import standard_site_type
from swimmable.workspace import cached, materialize

TURBIDITY = "turbidity"
TEMPERATURE = "water temperature"

# Smoothing strength: a station's history outweighs the network prior above this many visits.
PRIOR_VISITS = 3

FEATURES = (
    "log_turbidity",
    "celsius",
    "has_celsius",
    "year_sine",
    "year_cosine",
    "usual_log_result",
    "usual_log_turbidity",
    "unfamiliar",
    "unfamiliar_lake",
    "unfamiliar_outstanding",
)


def build_labelled_visits(results: DataFrame, analyte: str, limit: float) -> DataFrame:
    """Return one row per station and date with both the analyte and turbidity measured.

    The ``exceeded`` label is true when the highest analyte result is above ``limit``.
    """
    pivot_columns = {
        "result": analyte.lower(),
        "turbidity": TURBIDITY,
        "temperature": TEMPERATURE,
    }
    parameter = F.col("parameter_name")
    value = F.col("result_value")
    return (
        results.withColumn("parameter_name", F.lower(parameter))
        .filter(parameter.isin(*pivot_columns.values()))
        .groupBy("station_id", "date_sampled")
        .agg(
            *(
                F.max(F.when(parameter == name, value)).alias(alias)
                for alias, name in pivot_columns.items()
            )
        )
        .dropna(subset=["result", "turbidity"])
        .withColumn("exceeded", F.col("result") > limit)
    )


def with_features(
    visits: DataFrame,
    sites: DataFrame,
    station_units: DataFrame,
    split_date: date,
    max_celsius: float,
) -> DataFrame:
    """Add ``FEATURES`` and flag the visits before ``split_date`` as ``training``.

    To prevent target leakage, each station's smoothed means use only its training visits and
    exclude the current visit (leave-one-out).
    """
    transformed = materialize(
        visits.withColumns(
            {
                "training": F.col("date_sampled") < split_date,
                "log_result": F.log1p("result"),
                "log_turbidity": F.log1p("turbidity"),
            }
        )
    )
    profiles = materialize(
        _build_station_profiles(transformed.filter("training"), sites, station_units)
    )
    joined = lookup_join(
        transformed, profiles, ["station_id"], "left", spread_by=["date_sampled"]
    )

    training_flag = F.col("training").cast("int")
    weight = 1 / (F.col("n_visits") - training_flag + PRIOR_VISITS)
    angle = F.dayofyear("date_sampled") * (math.tau / 365.25)

    def smoothed_mean(name: str) -> Column:
        return (F.col(f"total_{name}") - training_flag * F.col(name)) * weight

    return joined.fillna(0, profiles.drop("station_id").columns).withColumns(
        {
            "celsius": F.least(
                F.coalesce("temperature", F.lit(0.0)), F.lit(max_celsius)
            ),
            "has_celsius": F.isnotnull("temperature").cast("double"),
            "year_sine": F.sin(angle),
            "year_cosine": F.cos(angle),
            "usual_log_result": smoothed_mean("log_result"),
            "usual_log_turbidity": smoothed_mean("log_turbidity"),
            "unfamiliar": weight,
            "unfamiliar_lake": weight * F.col("lake"),
            "unfamiliar_outstanding": weight * F.col("outstanding"),
        }
    )


def fit(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression on ``FEATURES`` for ``risk``, the probability of ``exceeded``."""
    examples = training.selectExpr(
        *FEATURES, "double(exceeded) AS label", "1D AS weight"
    )
    # A weak prior for each class keeps the fit defined if the data is empty or lacks a class.
    prior = training.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in FEATURES),
        "double(id) AS label",
        "0.001D AS weight",
    )
    # With so few features, reweighted least squares needs far fewer passes than gradient methods.
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        predictionCol="risk",
        regParam=1e-5,
        tol=1e-3,
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    with cached(examples.unionByName(prior)) as weighted_examples:
        return Pipeline(stages=[assembler, regression]).fit(weighted_examples)


def evaluate(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row comparing the model's mean squared error and ROC AUC with two baselines.

    One baseline always predicts the training exceedance rate; the other ranks by turbidity alone.
    """
    label = F.col("exceeded").cast("double")
    base_rate = training.agg(F.avg(label)).first()[0]
    labelled = scored.withColumn("label", label)

    def compute_roc_auc(score_col: str) -> Column:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, numBins=0)
        return F.when(F.min(label) < F.max(label), evaluator.evaluate(labelled))

    return scored.agg(
        F.count("*").alias("n_visits"),
        F.avg((label - F.col("risk")) ** 2).alias("squared_error"),
        F.avg((label - F.lit(base_rate)) ** 2).alias("constant_squared_error"),
        compute_roc_auc("risk").alias("roc_area"),
        compute_roc_auc("turbidity").alias("turbidity_roc_area"),
    )


def _build_station_profiles(
    training: DataFrame, sites: DataFrame, station_units: DataFrame
) -> DataFrame:
    """Return each station's training totals and its 0/1 lake and outstanding-water flags."""
    training_totals = training.groupBy("station_id").agg(
        F.count("*").alias("n_visits"),
        F.sum("log_result").alias("total_log_result"),
        F.sum("log_turbidity").alias("total_log_turbidity"),
    )
    lake_flags = sites.groupBy("station_id").agg(
        F.bool_or(standard_site_type("station_type") == LAKE).cast("int").alias("lake")
    )
    orw_flags = station_units.groupBy("station_id").agg(
        F.bool_or(F.col("orw") == OUTSTANDING).cast("int").alias("outstanding")
    )
    return training_totals.join(lake_flags, "station_id", "full").join(
        orw_flags, "station_id", "full"
    )
