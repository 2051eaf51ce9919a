"""Screen each station's results for data entry errors using iterative three-sigma clipping."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimmable.operators.group_fit import Iteration, fit_groups

MIN_VALUES = 12
MAX_DEVIATIONS = 3

# Prevents floating-point error from clipping values at a station whose results are constant.
BOUND_TOLERANCE = 1e-6


def screen_outliers(results: DataFrame) -> DataFrame:
    """Sigma-clip the logarithms of each station's positive results until no outliers remain."""
    points = results.groupBy("station_id", "result_value").agg(
        F.count("*").alias("weight")
    )
    initial_state = {
        "n_values": F.sum("weight"),
        "n_removed": F.lit(0).cast("bigint"),
        "n_rounds": F.lit(0),
        "min_kept": F.min("result_value"),
        "max_kept": F.max("result_value"),
        "centre": F.avg(F.log10("result_value")),
        "low": F.lit(-np.inf),
        "high": F.lit(np.inf),
    }
    fitted = fit_groups(
        points,
        "station_id",
        initial_state,
        F.col("n_values") >= MIN_VALUES,
        _CLIPPING_ITERATION,
    )
    return fitted.selectExpr(
        "station_id",
        "n_values",
        "n_removed",
        "n_rounds",
        "min_kept",
        "max_kept",
        "greatest(min_kept, least(max_kept, pow(10, centre))) AS geomean_kept",
    )


def _compute_clipping_terms(points: pd.DataFrame) -> pd.DataFrame:
    log_value = np.log10(points.result_value)
    in_bounds = log_value.between(points.low, points.high)
    weight = points.weight * in_bounds.astype(float)
    deviation = log_value - points.centre
    inlier_value = points.result_value.where(in_bounds)
    return pd.DataFrame(
        {
            "n_kept": weight,
            "offsets": weight * deviation,
            "squares": weight * deviation**2,
            "smallest": inlier_value,
            "largest": inlier_value,
        }
    )


def _tighten_bounds(stations: pd.DataFrame) -> pd.DataFrame:
    """Tighten each station's bounds. They never widen, so clipped values stay excluded."""
    shift = stations.offsets / stations.n_kept
    variance = (stations.squares - stations.offsets * shift).clip(lower=0) / (
        stations.n_kept - 1
    )
    mean = stations.centre + shift
    margin = MAX_DEVIATIONS * np.sqrt(variance) + BOUND_TOLERANCE
    low = np.maximum(stations.low, mean - margin)
    high = np.minimum(stations.high, mean + margin)
    has_outliers = (np.log10(stations.smallest) < low) | (
        np.log10(stations.largest) > high
    )
    return stations.assign(
        n_removed=stations.n_values - stations.n_kept.astype("int64"),
        n_rounds=stations.n_rounds + has_outliers,
        min_kept=stations.smallest,
        max_kept=stations.largest,
        centre=mean,
        low=low,
        high=high,
        done=~has_outliers,
    )


_CLIPPING_ITERATION = Iteration(
    _compute_clipping_terms,
    {
        "n_kept": "sum",
        "offsets": "sum",
        "squares": "sum",
        "smallest": "min",
        "largest": "max",
    },
    _tighten_bounds,
)
