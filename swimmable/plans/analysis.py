"""Water quality statistics and models that supplement the assessment verdicts."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swimmable.functions.results import is_analyte, is_positive, is_usable, is_valid
from swimmable.functions.seasons import in_period
from swimmable.functions.text import censored_side, number_or_bound
from swimmable.operators import (
    censored,
    clusters,
    deliveries,
    outliers,
    risk,
    statistics,
    trends,
)
from swimmable.plans.inputs import read_samples, read_station_results
from swimmable.rules import DEFAULT_RULES, Rules
from swimmable.sources.csv_files import write_csv
from swimmable.sources.tables import LAB_DELIVERIES, SITES, STATION_UNITS
from swimmable.workspace import resolve_output_folder


def approx_result_percentiles(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the median and 90th percentile of each unit's results in each season."""
    return statistics.estimate_percentiles(read_samples(spark, data_dir, rules))


def approx_monitoring_coverage(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the number of distinct stations and station visits, by year and overall."""
    results = read_station_results(spark, data_dir, rules)
    return statistics.estimate_coverage(results.filter(F.isnotnull("date_sampled")))


def unit_trends(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each unit's seasonal Kendall trend, comparing the same month across years."""
    results = read_station_results(spark, data_dir, rules).filter(
        is_analyte(rules) & is_valid() & in_period("date_sampled", rules.history)
    )
    return trends.compute_unit_trends(results, STATION_UNITS.read(spark, data_dir))


def iterative_outlier_screen(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Screen each station's results for data entry errors, removing outliers until none remain."""
    results = read_station_results(spark, data_dir, rules)
    return outliers.screen_outliers(results.filter(is_analyte(rules) & is_positive()))


def censored_geometric_means(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate station geometric means from lab deliveries, including censored results like <10."""
    lab_records = LAB_DELIVERIES.read(spark, data_dir).filter(
        F.isnotnull("measurement_id")
    )
    current_records = deliveries.latest(lab_records).filter(
        (F.col("change_kind") == deliveries.UPSERT)
        & F.isnotnull("station_id")
        & is_usable(rules)
        & is_analyte(rules)
    )
    results = current_records.withColumns(
        {"value": number_or_bound("result_text"), "side": censored_side("result_text")}
    )
    return censored.fit_censored_lognormal(results.filter(is_positive("value")))


def indicator_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    indicators: tuple[str, ...] = ("turbidity", "enterococci", "fecal coliform"),
) -> DataFrame:
    """Regress the analyte on each indicator measured on the same day, per station."""
    results = read_station_results(spark, data_dir, rules).filter(
        is_positive() & F.isnotnull("date_sampled")
    )
    return statistics.regress_on_indicators(results, rules.parameter, indicators)


def exceedance_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    limit: float = 410.0,
    split: date = date(2022, 4, 1),
    max_celsius: float = 40.0,
) -> DataFrame:
    """Train a model on field readings to predict whether a visit's result exceeds ``limit``.

    The model is trained on visits before ``split`` and saved to ``model``. The saved model
    scores the later visits, which are returned, and ``report`` compares it with two baselines.
    Water temperatures above ``max_celsius`` are treated as entry errors and capped at that value.
    """
    results = read_station_results(spark, data_dir, rules).filter(
        is_valid() & in_period("date_sampled", rules.history)
    )
    visits = risk.with_features(
        risk.build_labelled_visits(results, rules.parameter, limit),
        SITES.read(spark, data_dir),
        STATION_UNITS.read(spark, data_dir),
        split,
        max_celsius,
    )
    training = visits.filter("training")
    holdout = visits.filter("NOT training")

    folder = resolve_output_folder(spark, output_dir, "risk-model")
    model_path = (folder / "model").path
    risk.fit(training).write().overwrite().save(model_path)
    predictions = PipelineModel.load(model_path).transform(holdout)
    predictions = (folder / "predictions").store(
        predictions.select(
            "station_id", "date_sampled", "turbidity", "exceeded", "risk"
        )
    )
    write_csv(risk.evaluate(predictions, training), folder / "report")
    return predictions.drop("turbidity")


def station_season_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    n_clusters: int = 3,
) -> DataFrame:
    """Cluster stations by seasonal profile to distinguish summer peaks from winter peaks.

    Each quarter's geometric mean is expressed as a ratio to the station's baseline level. Cluster
    centroids are written to ``centres`` as base-10 logarithms of these ratios.
    """
    results = read_station_results(spark, data_dir, rules).filter(
        is_analyte(rules) & is_positive() & in_period("date_sampled", rules.history)
    )
    stations = clusters.k_means(
        clusters.compute_quarterly_profiles(results), clusters.QUARTERS, n_clusters
    )
    centroids = stations.groupBy("cluster_num").agg(
        F.count("*").alias("n_stations"),
        *(
            F.avg(quarter).alias(f"{quarter}_log_ratio")
            for quarter in clusters.QUARTERS
        ),
    )
    write_csv(
        centroids, resolve_output_folder(spark, output_dir, "clusters") / "centres"
    )
    ratios = (f"pow(10, {quarter}) AS {quarter}_ratio" for quarter in clusters.QUARTERS)
    return stations.selectExpr("station_id", *ratios, "cluster_num")
