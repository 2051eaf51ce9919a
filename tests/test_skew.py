"""Tests that skew-safe joins and windows match the standard ones and spread hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from swimmable.operators import joins, windows
from swimmable.operators.skew import find_hot_keys
from swimmable.workspace import materialize
from tests.compare import assert_rows
from tests.made_up import make_df

N_FACTS = 30_000


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table: one third key 0, one third null keys, the rest spread over many keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return spark.range(N_FACTS).selectExpr("id", key_expr, "id % 7 AS amount")


@pytest.fixture
def fixed_partitions(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def max_partition_fraction(rows) -> float:
    counts_df = rows.groupBy(F.spark_partition_id(), "key").count()
    return counts_df.agg(F.max("count")).first()[0] / N_FACTS


def test_only_frequent_keys_are_detected_as_hot(facts):
    hot_keys = find_hot_keys(facts, ["key"])
    assert_rows(
        facts.filter(hot_keys.matches).select("key").distinct(), [(0,), (None,)]
    )
    assert not find_hot_keys(facts, ["id"])
    assert not find_hot_keys(facts.limit(0), ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_standard_join(spark, facts, how):
    lookup_df = make_df(
        spark, "key bigint, label string", [(0, "a"), (0, "b"), (2, "c"), (999, "d")]
    )
    salted_df = joins.salted_join(facts, lookup_df, ["key"], how, spread_by=["id"])
    assert_rows(
        salted_df, facts.join(lookup_df, "key", how).select(salted_df.columns).collect()
    )


@pytest.mark.usefixtures("fixed_partitions")
def test_lookup_join_splits_hot_keys_when_too_large_to_broadcast(facts):
    lookup_df = materialize(facts.select("key").distinct())
    joined_df = joins.lookup_join(facts, lookup_df, ["key"], spread_by=["id"])
    assert joined_df.count() == N_FACTS
    assert max_partition_fraction(joined_df) < 0.2


def test_broadcast_requires_known_small_size(spark):
    small_df = materialize(spark.range(10))
    assert joins.fits_broadcast(small_df)
    assert not joins.fits_broadcast(spark.range(10**9))
    assert not joins.fits_broadcast(
        spark.sparkContext.parallelize([(1,)]).toDF("id int")
    )


def test_group_totals_match_standard_window(facts):
    actual_df = windows.with_group_totals(
        facts, find_hot_keys(facts, ["key"]), {"total": F.sum("amount")}
    )
    expected_df = facts.withColumn(
        "total", F.sum("amount").over(Window.partitionBy("key"))
    )
    assert_rows(actual_df, expected_df.collect())


@pytest.mark.usefixtures("fixed_partitions")
def test_running_sums_match_standard_window_and_split_hot_keys(facts):
    order_by = [F.desc("id")]
    actual_df = windows.with_running_sums(
        facts, find_hot_keys(facts, ["key"]), order_by, {"so_far": F.col("amount")}
    )
    running_sum = F.sum("amount").over(Window.partitionBy("key").orderBy(*order_by))
    assert_rows(actual_df, facts.withColumn("so_far", running_sum).collect())
    assert max_partition_fraction(actual_df.rdd.toDF(actual_df.schema)) < 0.25
