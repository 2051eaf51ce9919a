"""Tests for the exceedance risk model, evaluated on holdout visits."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from swimmable.operators import risk
from swimmable.plans.analysis import exceedance_risk_model
from swimmable.plans.inputs_sql import VALID_RESULT
from tests.compare import assert_rows, fetch_sql_rows
from tests.made_up import make_measurement, write_tables

SPLIT_DATE = date(2022, 4, 1)

VISITS = f"""
SELECT station_id, date_sampled,
    max(result_value) FILTER (lower(parameter_name) = 'escherichia coli') > 410 AS exceeded,
    max(result_value) FILTER (lower(parameter_name) = 'turbidity') AS turbidity
FROM measurements
WHERE lower(usability) = 'use' AND station_id IS NOT NULL AND {VALID_RESULT}
    AND year(date_sampled) BETWEEN 2015 AND 2024
GROUP BY station_id, date_sampled
HAVING exceeded IS NOT NULL AND turbidity IS NOT NULL
"""


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def make_visit(visit_id: int, day: date, result: float, turbidity: float) -> list[dict]:
    station = f"S{visit_id % 3}"
    return [
        make_measurement(2 * visit_id, station, day, result),
        make_measurement(
            2 * visit_id + 1, station, day, turbidity, parameter_name="Turbidity"
        ),
    ]


def test_model_outperforms_both_baselines_and_reports_metrics(
    spark, medium_dir, tmp_path
):
    visits = pd.DataFrame(
        fetch_sql_rows(VISITS, medium_dir),
        columns=["station_id", "date_sampled", "high", "turbidity"],
    )
    training = visits[visits.date_sampled < SPLIT_DATE]
    holdout = visits[visits.date_sampled >= SPLIT_DATE]
    scored = exceedance_risk_model(
        spark, medium_dir, output_dir=str(tmp_path)
    ).toPandas()
    joined = holdout.merge(
        scored, on=["station_id", "date_sampled"], validate="one_to_one"
    )
    assert len(joined) == len(holdout) == len(scored)
    assert (joined.exceeded == joined.high).all() and joined.risk.between(0, 1).all()

    metrics = {
        "n_visits": len(joined),
        "squared_error": ((joined.risk - joined.high) ** 2).mean(),
        "constant_squared_error": ((training.high.mean() - joined.high) ** 2).mean(),
        "roc_area": roc_area(joined.risk, joined.high),
        "turbidity_roc_area": roc_area(joined.turbidity, joined.high),
    }
    assert metrics["squared_error"] < metrics["constant_squared_error"]
    assert metrics["roc_area"] > metrics["turbidity_roc_area"]
    (report_path,) = (tmp_path / "report").glob("*.csv")
    assert pd.read_csv(report_path).iloc[0].to_dict() == pytest.approx(
        metrics, abs=1e-9
    )


def test_roc_auc_is_exact_for_many_distinct_scores(spark):
    probabilities, noise, draws = np.random.default_rng(0).random((3, 50_000))
    scored_pdf = pd.DataFrame(
        {"risk": probabilities, "turbidity": noise, "exceeded": draws < probabilities}
    )
    scored_df = spark.createDataFrame(pa.table(scored_pdf))
    report = risk.evaluate(scored_df, scored_df).first()
    expected = [
        roc_area(scored_pdf[score_col], scored_pdf.exceeded)
        for score_col in ("risk", "turbidity")
    ]
    assert [report.roc_area, report.turbidity_roc_area] == pytest.approx(
        expected, abs=1e-10
    )


def test_holdout_lab_results_do_not_leak_into_predictions(spark, tmp_path):
    def predict_risks(holdout_result: float) -> list:
        rng, rows = random.Random(0), []
        for visit_id in range(120):
            day = SPLIT_DATE + timedelta(visit_id - 90)
            turbidity = rng.uniform(1, 60)
            result = turbidity * rng.uniform(5, 25)
            rows += make_visit(
                visit_id, day, result if day < SPLIT_DATE else holdout_result, turbidity
            )
        data_dir = write_tables(tmp_path / str(holdout_result), measurements=rows)
        return exceedance_risk_model(spark, data_dir).drop("exceeded")

    assert_rows(predict_risks(1.0), predict_risks(9999.0).collect(), tolerance=1e-6)


@pytest.mark.parametrize("n_earlier", [0, 4], ids=["no history", "no exceedance"])
def test_predicts_risk_with_little_or_no_training_data(spark, tmp_path, n_earlier):
    rows = [
        row
        for n in range(n_earlier + 1)
        for row in make_visit(n, SPLIT_DATE - timedelta(n), 0.0, 0.0)
    ]
    (prediction,) = exceedance_risk_model(
        spark, write_tables(tmp_path, measurements=rows)
    ).collect()
    assert 0 <= prediction.risk <= 0.5
