"""Tests for the correctness and shuffle cost of exact medians over groups of any size."""

from __future__ import annotations

from swimmable.operators.trends import compute_lower_medians
from tests.compare import assert_rows
from tests.scale import collect_task_metrics

N_ROWS = 30_000


def test_non_skewed_groups_are_ranked_without_pre_aggregation(spark):
    input_df = spark.range(N_ROWS).selectExpr(
        "id div 10 AS key", "double(id % 10) AS level"
    )
    expected = [(key, 4.0) for key in range(N_ROWS // 10)]
    metrics = collect_task_metrics(
        spark,
        lambda: assert_rows(
            compute_lower_medians(input_df, ["key"], "level"), expected
        ),
    )
    assert metrics.rows_shuffled < 1.1 * N_ROWS


def test_ties_yield_one_median_in_skewed_and_non_skewed_groups(spark):
    input_df = spark.range(N_ROWS).selectExpr(
        "if(id < 9, 1, NULL) AS key", "double(id % 3) AS level"
    )
    assert_rows(
        compute_lower_medians(input_df, ["key"], "level"), [(1, 1.0), (None, 1.0)]
    )
