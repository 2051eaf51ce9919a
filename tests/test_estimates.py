"""Tests for approximate and iterative statistics against brute-force reference implementations."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import defaultdict
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest

from swimmable import DEFAULT_RULES
from swimmable.operators import censored, clusters, outliers, what_if
from swimmable.plans import analysis, exceedance
from swimmable.plans.exceedance_sql import INDIVIDUAL_SAMPLE_ASSESSMENT
from swimmable.plans.inputs_sql import POSITIVE_RESULT, SAMPLES, USABLE_E_COLI
from tests.compare import assert_rows, fetch_sql_rows
from tests.made_up import make_delivery, make_df, write_tables

RESULT_SCHEMA = "station_id string, value double, side int"


def group_by_first_column(rows) -> dict:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest[0] if len(rest) == 1 else tuple(rest))
    return groups


def reference_sigma_clip(values: list[float]) -> tuple:
    retained = values
    for n_passes in itertools.count():
        logs = [math.log10(value) for value in retained]
        mean, threshold = statistics.fmean(logs), 3 * statistics.stdev(logs) + 1e-6
        inliers = [
            value for value in retained if abs(math.log10(value) - mean) <= threshold
        ]
        if inliers == retained:
            return (
                len(values),
                len(values) - len(retained),
                n_passes,
                min(retained),
                max(retained),
                10**mean,
            )
        retained = inliers


@pytest.mark.usefixtures("either_scale")
def test_removes_outliers_iteratively(spark):
    rng = random.Random(0)
    stations = {
        "layered": [rng.uniform(90, 110) for _ in range(200)] + [1e3, 1e9, 1e40, 1e-3],
        "stuck": [126.0] * 30,
        "stuck but one": [126.0] * 30 + [127.0],
        "clean": [rng.uniform(1, 100) for _ in range(12)],
        "too few": [1.0] * 10 + [1e9],
    }
    rows = [(name, value) for name, values in stations.items() for value in values]
    screened_df = outliers.screen_outliers(
        make_df(spark, "station_id string, result_value double", rows)
    )
    del stations["too few"]
    assert reference_sigma_clip(stations["layered"])[2] >= 3
    assert_rows(
        screened_df,
        [(name, *reference_sigma_clip(values)) for name, values in stations.items()],
    )


def test_outlier_screen_matches_reference_on_edge_case_data(spark, awkward_dir):
    results_sql = f"""
        SELECT station_id, result_value FROM measurements
        WHERE {USABLE_E_COLI} AND {POSITIVE_RESULT} AND station_id IS NOT NULL
    """
    stations = group_by_first_column(fetch_sql_rows(results_sql, awkward_dir))
    expected = [
        (name, *reference_sigma_clip(values))
        for name, values in stations.items()
        if len(values) >= 12
    ]
    assert_rows(analysis.iterative_outlier_screen(spark, awkward_dir), expected)


def reference_impute(results: list[tuple[float, int]]) -> tuple:
    """Compute the maximum-likelihood estimate by expectation-maximization (slow but simple)."""
    logs = [(math.log(value), side) for value, side in results]
    mean = statistics.fmean(x for x, _ in logs)
    sd = statistics.pstdev(x for x, _ in logs)
    while True:
        moment1 = moment2 = 0.0
        for (x, side), occurrences in group_by_first_column(
            (entry, None) for entry in logs
        ).items():
            z = (x - mean) / sd
            weight = len(occurrences) / len(logs)
            if side:
                tail_prob = math.erfc(side * z / math.sqrt(2)) / 2
                tail_mean = side * statistics.NormalDist().pdf(z) / tail_prob
                moment1 = moment1 + weight * tail_mean
                moment2 = moment2 + weight * (1 + z * tail_mean)
            else:
                moment1 = moment1 + weight * z
                moment2 = moment2 + weight * z * z
        mean = mean + sd * moment1
        sd = sd * math.sqrt(moment2 - moment1**2)
        if abs(moment1) + abs(moment2 - 1) < 1e-11:
            sides = [side for _, side in results]
            return len(sides), sides.count(-1), sides.count(1), math.exp(mean), sd


@pytest.mark.usefixtures("either_scale")
def test_censored_estimates_maximize_likelihood(spark):
    rng = random.Random(0)
    samples = [rng.lognormvariate(4, 2) for _ in range(300)]
    uncensored = [(10.0, 0), (10.1, 0), (10.2, 0)]
    stations = {
        "exact": [(value, 0) for value in samples[:8]],
        "both ends": [
            (min(max(v, 10.0), 2419.6), (v > 2419.6) - (v < 10)) for v in samples
        ],
        "mostly below": uncensored + [(2.0, -1)] * 60,
        "bounds that say little": uncensored + [(1e6, -1)] * 5 + [(0.001, 1)] * 5,
        "bounds that contradict": uncensored + [(0.001, -1)] * 5 + [(1e6, 1)] * 2,
    }
    ineligible = {
        "too few": uncensored + [(2.0, -1)] * 4,
        "too alike": uncensored[:2] * 4 + [(2.0, -1)],
    }
    rows = [
        (name, *result)
        for name, results in (stations | ineligible).items()
        for result in results
    ]
    estimates_df = censored.fit_censored_lognormal(make_df(spark, RESULT_SCHEMA, rows))
    expected = [
        (name, *reference_impute(results)) for name, results in stations.items()
    ]
    assert expected[0][4] == pytest.approx(statistics.geometric_mean(samples[:8]))
    assert_rows(estimates_df, expected, tolerance=1e-7)


def test_censored_estimate_converges_on_nearly_equal_values(spark):
    uncensored = [1e6 + 0.001, 1e6 + 0.002, 1e6 + 0.004]
    rows = [("S1", value, 0) for value in uncensored] + [("S1", 2.0, 1)] * 5
    (row,) = censored.fit_censored_lognormal(
        make_df(spark, RESULT_SCHEMA, rows)
    ).collect()
    assert row.geomean == pytest.approx(
        statistics.geometric_mean(uncensored), rel=1e-12
    )
    assert row.log_sd / statistics.pstdev(map(math.log, uncensored)) == pytest.approx(
        1, rel=1e-3
    )


def test_censored_means_use_latest_delivery_per_measurement(spark, tmp_path):
    texts = [
        "10",
        " 20.5 ",
        "30",
        "40",
        "50",
        "<10",
        " <2",
        ">99",
        "0",
        "<0",
        "< 5",
        "1e2",
        None,
    ]
    rows = [make_delivery(i, i, result_text=text) for i, text in enumerate(texts)]
    rows += [
        rows[0],
        make_delivery(100, 3, hour=1, result_text="45", date_text="not a date"),
        make_delivery(101, 4, hour=-1, result_text="5000"),
        make_delivery(102, 50, result_text="7"),
        make_delivery(103, 50, change_kind="HOLD"),
        make_delivery(104, None, result_text="8"),
    ]
    valid_results = [
        (10, 0),
        (20.5, 0),
        (30, 0),
        (45, 0),
        (50, 0),
        (10, -1),
        (2, -1),
        (99, 1),
    ]
    result_df = analysis.censored_geometric_means(
        spark, write_tables(tmp_path, lab_deliveries=rows)
    )
    assert_rows(result_df, [("S1", *reference_impute(valid_results))], tolerance=1e-7)


def test_normal_tail_has_full_precision():
    z = np.linspace(-37, 8, 901)
    expected_cdf = np.array([math.erfc(-value / math.sqrt(2)) / 2 for value in z])
    log_cdf, hazard = censored._normal_tail(z)
    assert np.exp(log_cdf) == pytest.approx(expected_cdf, rel=1e-12, abs=0)
    assert hazard * expected_cdf == pytest.approx(
        np.exp(-(z**2) / 2) / math.sqrt(math.tau), rel=1e-12
    )


def binomial_tail(n: int, k: int, failing_rate: Fraction) -> float:
    if k in (0, n):
        return k / n

    def log_pmf(count: int) -> float:
        log_comb = (
            math.lgamma(n + 1) - math.lgamma(count + 1) - math.lgamma(n - count + 1)
        )
        return log_comb + count * math.log(k / n) + (n - count) * math.log1p(-k / n)

    tail_counts = range(
        max(math.ceil(n * failing_rate), k - 30_000), min(n, k + 30_000) + 1
    )
    return sum(math.exp(log_pmf(count)) for count in tail_counts)


@pytest.mark.parametrize("failing_rate", [Fraction(1, 4), Fraction(7, 100)])
def test_failure_probabilities_match_binomial_tails(spark, failing_rate):
    counts = [(n, k) for n in (8, 9, 11, 100) for k in range(n + 1)]
    counts += [
        (n, n // 4 + offset)
        for n in (4000, 4004, 90_000)
        for offset in (-999, -40, -1, 0, 25)
    ]
    counts += [(10**7, k) for k in (1, 699_000, 2_499_000, 2_500_000, 10**7 - 1)]
    schema = (
        "au string, season string, site_type string, orw string,"
        " n_sample bigint, n_exceed bigint, exceed_rate double, assessment string"
    )
    rates = [{"n_sample": n, "n_exceed": k, "exceed_rate": k / n} for n, k in counts]
    rules = replace(DEFAULT_RULES, failing_rate=float(failing_rate))
    for row in what_if.with_failure_probability(
        make_df(spark, schema, rates), rules
    ).collect():
        expected = binomial_tail(row.n_sample, row.n_exceed, failing_rate)
        # The reference sum itself loses precision when the log-factorials are large.
        tolerance = (
            0 if row.n_exceed in (0, row.n_sample) else 1e-12 + row.n_sample * 1e-14
        )
        assert 0 <= row.fail_probability <= 1
        assert abs(row.fail_probability - expected) <= tolerance


def test_every_assessed_pairing_has_failure_probability(spark, awkward_dir):
    expected = [
        (*pairing, n, k, verdict, binomial_tail(n, k, Fraction(1, 4)))
        for *pairing, n, k, _, verdict in fetch_sql_rows(
            INDIVIDUAL_SAMPLE_ASSESSMENT, awkward_dir
        )
        if verdict != "UNASSESSED"
    ]
    assert_rows(exceedance.bootstrap_failure_probability(spark, awkward_dir), expected)


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values_sql = f"SELECT au, season, list_sort(list(result_value)) FROM ({SAMPLES}) GROUP BY ALL"
    sorted_values = {
        (au, season): values
        for au, season, values in fetch_sql_rows(values_sql, data_dir)
    }
    estimates = analysis.approx_result_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(sorted_values)
    for au, season, n, p50, p90 in estimates:
        values = sorted_values[au, season]
        assert n == len(values) and p50 <= p90
        for estimate, q in ((p50, 0.5), (p90, 0.9)):
            min_rank = math.floor((q - 0.01) * n)
            max_rank = math.ceil((q + 0.01) * n)
            assert estimate in values[max(min_rank - 1, 0) : max_rank]


def test_approx_coverage_is_within_two_percent_of_exact_counts(spark, data_dir):
    exact_sql = """
        SELECT year(date_sampled) AS sample_year, count(*), count(DISTINCT station_id),
            count(DISTINCT (station_id, date_sampled))
        FROM measurements
        WHERE lower(usability) = 'use' AND station_id IS NOT NULL AND date_sampled IS NOT NULL
        GROUP BY ROLLUP (sample_year)
    """
    exact_counts = {
        year: counts for year, *counts in fetch_sql_rows(exact_sql, data_dir)
    }
    estimates = analysis.approx_monitoring_coverage(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for year, n_rows, *distinct_counts in estimates:
        assert n_rows == exact_counts[year][0]
        assert distinct_counts == pytest.approx(exact_counts[year][1:], rel=0.02)


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        np.var(points[labels == k], axis=0).sum() * (labels == k).sum()
        for k in set(labels)
    )


def run_clustering(spark, points) -> tuple[np.ndarray, np.ndarray]:
    rows = clusters.k_means(
        make_df(spark, "x double, y double", points), ["x", "y"], 3
    ).collect()
    matrix = np.array(rows)
    return matrix[:, :2], matrix[:, 2].astype(int)


@pytest.mark.parametrize("seed", range(3))
def test_clustering_finds_global_optimum(spark, seed):
    points, labels = run_clustering(
        spark, np.random.default_rng(seed).standard_t(2, (8, 2)).tolist()
    )
    assignments = map(np.array, itertools.product(range(3), repeat=len(points)))
    assert within_cluster_sum_of_squares(points, labels) == pytest.approx(
        min(within_cluster_sum_of_squares(points, a) for a in assignments)
    )


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    assert set(run_clustering(spark, [(0.0, 0.0)] * 5)[1]) == {0}
    assert set(run_clustering(spark, [(0.0, 0.0)] * 5 + [(1.0, 0.0)])[1]) == {0, 1}
    assert set(
        run_clustering(spark, [(0.0, 0.0)] * 50 + [(1e-4, 0.0), (900.0, 0.0)])[1]
    ) == {0, 1, 2}
    assert set(
        run_clustering(spark, [(0.5, 0.0), (0.5 + 1e-8, 0.0), (0.5, 1e-12)])[1]
    ) == {0, 1, 2}


def test_clustering_runs_to_convergence(spark):
    points, labels = run_clustering(
        spark, np.random.default_rng(0).normal(size=(3000, 2)).tolist()
    )
    assert (squared_distances(points, labels).argmin(axis=1) == labels).all()


def test_clusters_stations_by_quarterly_ratios(spark, data_dir, tmp_path):
    quarterly_sql = f"""
        SELECT station_id, avg(log10(result_value)) FROM measurements
        WHERE {USABLE_E_COLI} AND {POSITIVE_RESULT} AND station_id IS NOT NULL
            AND year(date_sampled) BETWEEN 2015 AND 2024
        GROUP BY station_id, quarter(date_sampled) HAVING count(*) >= 3
        ORDER BY quarter(date_sampled)
    """
    expected = [
        (
            station,
            *(10 ** (log_mean - statistics.fmean(log_means)) for log_mean in log_means),
        )
        for station, log_means in group_by_first_column(
            fetch_sql_rows(quarterly_sql, data_dir)
        ).items()
        if len(log_means) == 4
    ]
    result_df = analysis.station_season_clusters(
        spark, data_dir, output_dir=str(tmp_path)
    )
    assert_rows(result_df.drop("cluster_num"), expected)

    matrix = np.array(result_df.drop("station_id").collect())
    points = np.log10(matrix[:, :4])
    labels = matrix[:, 4].astype(int)
    assert (squared_distances(points, labels).argmin(axis=1) == labels).mean() >= 0.99
    centroids_df = spark.read.csv(
        str(tmp_path / "centres"), header=True, inferSchema=True
    )
    points_by_cluster = {k: points[labels == k] for k in set(labels.tolist())}
    assert_rows(
        centroids_df,
        [
            (k, len(members), *members.mean(axis=0))
            for k, members in points_by_cluster.items()
        ],
    )
