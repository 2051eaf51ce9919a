"""Maximum likelihood estimation of a log-normal distribution from censored results.

The log-likelihood is concave in mean / sd and 1 / sd (Olsen, 1978), so Newton's method with step
halving converges to its unique maximum. Each step is computed on log values standardized by the
current estimate, which keeps it numerically stable even when the values are tightly clustered.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimmable.operators.group_fit import Iteration, fit_groups

MIN_VALUES = 8
MIN_DISTINCT_EXACT = 3

# Converged when the step is within this many standard deviations, or within rounding error.
_TOLERANCE = 1e-10
_ROUNDING_TOLERANCE = 1e-14

# Midpoint quadrature nodes that evaluate the normal tail to double precision.
_QUADRATURE_STEP = 0.5
_QUADRATURE_NODES = _QUADRATURE_STEP * (np.arange(13) + 0.5)


def fit_censored_lognormal(results_df: DataFrame) -> DataFrame:
    """Estimate each station's ``geomean`` and ``log_sd`` from positive, possibly censored values.

    ``side`` is 0 for an exact result, -1 for a left-censored result (below the value) and 1 for
    a right-censored result (above the value).
    """
    points = results_df.groupBy("station_id", "value", "side").agg(
        F.count("*").alias("weight")
    )
    initial_state = {
        "n_values": F.sum("weight"),
        "n_below": F.expr("sum(if(side < 0, weight, 0))"),
        "n_above": F.expr("sum(if(side > 0, weight, 0))"),
        "n_distinct_exact": F.expr("count_if(side = 0)"),
        "log_mean": F.expr("sum(weight * ln(value)) / sum(weight)"),
        "log_sd": F.expr("stddev_pop(ln(value))"),
        "best_fit": F.lit(-np.inf),
        "slide": F.lit(0.0),
        "stretch": F.lit(0.0),
    }
    has_enough_data = (F.col("n_values") >= MIN_VALUES) & (
        F.col("n_distinct_exact") >= MIN_DISTINCT_EXACT
    )
    return fit_groups(
        points, "station_id", initial_state, has_enough_data, _NEWTON_ITERATION
    ).selectExpr(
        "station_id",
        "n_values",
        "n_below",
        "n_above",
        "exp(log_mean) AS geomean",
        "log_sd",
    )


def _get_trial_params(state: pd.DataFrame) -> tuple[pd.Series, pd.Series]:
    """Return the trial log mean and sd, which map each z-score to (1 + stretch) * z - slide."""
    log_sd = state.log_sd / (1 + state.stretch)
    return state.log_mean + state.slide * log_sd, log_sd


def _scaled_erfc(x: np.ndarray) -> np.ndarray:
    """Compute exp(x^2) erfc(x) for x >= 0 without underflow (Matta and Reichel, 1971)."""
    series = (
        np.exp(-(_QUADRATURE_NODES**2)) / (_QUADRATURE_NODES**2 + x[:, None] ** 2)
    ).sum(axis=1)
    clipped = np.minimum(x, math.pi / _QUADRATURE_STEP)
    pole_term = np.where(
        x == clipped,
        2 * np.exp(clipped**2) / (1 + np.exp(math.tau * clipped / _QUADRATURE_STEP)),
        0,
    )
    return 2 * _QUADRATURE_STEP / math.pi * x * series + pole_term


def _normal_tail(z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the standard normal log CDF and the inverse Mills ratio (PDF / CDF) at z."""
    scaled_tail = _scaled_erfc(np.abs(z) / math.sqrt(2)) / 2
    decay = np.exp(-(z**2) / 2)
    return (
        np.where(z < 0, np.log(scaled_tail) - z**2 / 2, np.log1p(-scaled_tail * decay)),
        np.where(z < 0, 1 / scaled_tail, decay / (1 - scaled_tail * decay))
        / math.sqrt(math.tau),
    )


def _compute_likelihood_terms(points: pd.DataFrame) -> pd.DataFrame:
    """Compute each point's log-likelihood and its gradient and curvature in z at the trial estimate."""
    log_mean, log_sd = _get_trial_params(points)
    z = (np.log(points.value) - log_mean) / log_sd
    signed_z = -points.side * z
    is_exact = (points.side == 0).to_numpy()
    log_cdf, hazard = np.zeros((2, len(points)))
    log_cdf[~is_exact], hazard[~is_exact] = _normal_tail(signed_z.to_numpy()[~is_exact])

    log_likelihood = (
        np.where(is_exact, -(z**2) / 2 - np.log(log_sd), log_cdf) * points.weight
    )
    gradient = np.where(is_exact, -z, -points.side * hazard) * points.weight
    curvature = (
        np.where(is_exact, 1.0, np.clip(hazard * (hazard + signed_z), 0, 1))
        * points.weight
    )
    return pd.DataFrame(
        {
            "fit": log_likelihood,
            "slope": gradient,
            "slope_z": gradient * z,
            "bend": curvature,
            "bend_z": curvature * z,
            "bend_zz": curvature * z**2,
        }
    )


def _take_newton_step(stations: pd.DataFrame) -> pd.DataFrame:
    """Run one iteration of Newton's method for each station.

    If the log-likelihood did not decrease, accept the trial estimate and compute a new step.
    Otherwise halve the previous step.
    """
    n_exact = stations.n_values - stations.n_below - stations.n_above
    scale_gradient = stations.slope_z + n_exact
    scale_curvature = stations.bend_zz + n_exact
    determinant = stations.bend * scale_curvature - stations.bend_z**2
    location_step = (
        stations.bend_z * scale_gradient - scale_curvature * stations.slope
    ) / determinant
    scale_step = (
        stations.bend * scale_gradient - stations.bend_z * stations.slope
    ) / determinant
    # Damp the step so the standard deviation at most doubles, which also keeps it positive.
    damping = np.maximum(1, -2 * scale_step)

    log_mean, log_sd = _get_trial_params(stations)
    is_accepted = (
        stations.fit >= stations.best_fit - _ROUNDING_TOLERANCE * stations.fit.abs()
    )
    updated = stations.assign(
        best_fit=stations.fit.where(is_accepted, stations.best_fit),
        log_mean=log_mean.where(is_accepted, stations.log_mean),
        log_sd=log_sd.where(is_accepted, stations.log_sd),
        slide=(location_step / damping).where(is_accepted, stations.slide / 2),
        stretch=(scale_step / damping).where(is_accepted, stations.stretch / 2),
    )
    tolerance = (
        _TOLERANCE + _ROUNDING_TOLERANCE * updated.log_mean.abs() / updated.log_sd
    )
    step_size = np.hypot(updated.slide, updated.stretch)
    if len(diverged_ids := updated.station_id[~np.isfinite(step_size)]):
        raise ArithmeticError(
            f"the estimate for station {diverged_ids.iloc[0]} has no finite step"
        )
    return updated.assign(done=step_size <= tolerance)


_NEWTON_ITERATION = Iteration(
    _compute_likelihood_terms,
    dict.fromkeys(["fit", "slope", "slope_z", "bend", "bend_z", "bend_zz"], "sum"),
    _take_newton_step,
)
