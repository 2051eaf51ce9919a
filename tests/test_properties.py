"""Invariants that verdicts must satisfy for any input samples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from swimmable import DEFAULT_RULES
from swimmable.operators import assessment
from swimmable.plans.inputs import read_samples


def collect_verdicts(samples) -> dict[tuple, str]:
    rows = assessment.verdicts(samples, DEFAULT_RULES).collect()
    return {(*row[:4], row.method): row.assessment for row in rows}


@pytest.fixture(scope="module")
def samples(spark, awkward_dir):
    return read_samples(spark, awkward_dir, DEFAULT_RULES)


@pytest.fixture(scope="module")
def baseline(samples):
    verdicts = collect_verdicts(samples)
    assert set(verdicts.values()) == {"ATTAIN", "FAIL", "UNASSESSED"}
    return verdicts


def test_verdicts_are_independent_of_row_order_and_partitioning(samples, baseline):
    shuffled_df = samples.repartition(7, "measurement_id").sortWithinPartitions(
        F.rand(1)
    )
    assert collect_verdicts(shuffled_df) == baseline


def test_increasing_results_preserves_failures(samples, baseline):
    scaled_verdicts = collect_verdicts(
        samples.withColumn("result_value", F.col("result_value") * 1.5)
    )
    assert scaled_verdicts.keys() == baseline.keys()
    assert all(
        scaled_verdicts[key] == "FAIL"
        for key, verdict in baseline.items()
        if verdict == "FAIL"
    )


def test_adding_unit_preserves_existing_verdicts(samples, baseline):
    new_unit_df = samples.withColumns(
        {"au": F.lit("another"), "result_value": F.lit(9999.0)}
    )
    verdicts = collect_verdicts(samples.unionByName(new_unit_df))
    assert {key: verdicts[key] for key in verdicts if key[0] != "another"} == baseline
