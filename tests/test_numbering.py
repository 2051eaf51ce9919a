"""Row numbering matches a global sort, using balanced range partitions and a single scan."""

from __future__ import annotations

import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from swimmable.operators.numbering import number_rows
from swimmable.plans import review
from swimmable.workspace import materialize
from tests.made_up import make_df
from tests.scale import collect_task_metrics

N_ROWS = 60_000
NAMES = ["b", "B", "é", "Ｗ", "\U0001f30a", "", "b ", 'a "quoted"\\', None]


def count_by_keys(rows, *keys):
    return materialize(rows.groupBy(*keys).agg(F.count("*").alias("n_rows")))


def reference_row_numbers(rows) -> list[tuple]:
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    return [(row_number, *row) for row_number, row in enumerate(sorted_rows, start=1)]


@pytest.mark.usefixtures("at_scale")
def test_rows_are_numbered_in_code_point_order_with_nulls_last(spark):
    rows = [(name,) for name in NAMES] * 50
    numbered_df = number_rows(make_df(spark, "name string", rows), ["name"])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.collect() == reference_row_numbers(rows)


@pytest.mark.usefixtures("at_scale")
def test_accepts_group_counts_at_different_granularities(spark):
    choice = random.Random(0).choice
    areas = [0.5, 12.0, float("inf"), None]
    rows = [(choice(NAMES), choice([1, 2, 3, None]), choice(areas)) for _ in range(600)]
    df = make_df(spark, "name string, day int, area double", rows)
    is_daily_grain = F.col("name").isNull() | (F.col("name") > "b")
    counts = [
        count_by_keys(df.filter(is_daily_grain), "name", "day"),
        count_by_keys(df.filter(~is_daily_grain), "name"),
    ]
    numbered_df = number_rows(df, df.columns, counts)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.collect() == reference_row_numbers(rows)


def test_empty_input_returns_no_rows(spark):
    df = make_df(spark, "name string, day int", [])
    assert number_rows(df, df.columns, [count_by_keys(df, "name")]).collect() == []


def test_skewed_group_is_split_across_partitions(spark):
    df = spark.range(N_ROWS).selectExpr("if(id % 4 > 0, 250, id % 500) AS unit", "id")
    numbered_df = number_rows(df, df.columns, [count_by_keys(df, "unit")])
    partitions = numbered_df.rdd.glom().collect()
    assert max(map(len, partitions)) < 0.4 * N_ROWS
    assert [
        row for partition in partitions for row in partition
    ] == reference_row_numbers(df.collect())


def test_rows_are_read_and_shuffled_once_with_precomputed_counts(spark):
    df = materialize(spark.range(N_ROWS).selectExpr("id % 500 AS unit", "id"))
    counts = [count_by_keys(df, "unit")]
    metrics = collect_task_metrics(
        spark, lambda: materialize(number_rows(df, df.columns, counts))
    )
    assert N_ROWS <= metrics.rows_read < 1.1 * N_ROWS
    assert N_ROWS <= metrics.rows_shuffled < 1.1 * N_ROWS


@pytest.fixture(scope="module")
def padded_dir(small_dir, tmp_path_factory) -> Path:
    """Pad a copy of the small dataset with another analyte so full scans dominate rows read."""
    data_dir = tmp_path_factory.mktemp("padded")
    for name in ("sites", "station_units", "prior_listings"):
        shutil.copyfile(
            Path(small_dir, f"{name}.parquet"), data_dir / f"{name}.parquet"
        )
    original = pq.read_table(Path(small_dir, "measurements.parquet"))
    columns = dict(zip(original.column_names, original.columns, strict=True))
    columns["parameter_name"] = pa.repeat("Turbidity", len(original))
    id_columns = (pc.add(original["measurement_id"], i << 40) for i in range(1, 30))
    padding = [
        pa.table(columns | {"measurement_id": ids}, original.schema)
        for ids in id_columns
    ]
    pq.write_table(
        pa.concat_tables([original, *padding]), data_dir / "measurements.parquet"
    )
    return data_dir


@pytest.mark.parametrize(
    "job",
    [review.review_extract_is, review.review_extract_gm],
    ids=lambda job: job.__name__,
)
def test_extract_scans_measurements_twice(spark, padded_dir, job):
    n_measurements = pq.read_metadata(padded_dir / "measurements.parquet").num_rows
    metrics = collect_task_metrics(spark, lambda: job(spark, str(padded_dir)))
    assert round(metrics.rows_read / n_measurements) == 2


def test_range_assignment_avoids_interpreted_higher_order_functions(spark, capsys):
    df = spark.range(N_ROWS).selectExpr("id % 500 AS unit", "id")
    numbered_df = number_rows(df, df.columns, [count_by_keys(df, "unit")])
    numbered_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.collect() == reference_row_numbers(df.collect())
