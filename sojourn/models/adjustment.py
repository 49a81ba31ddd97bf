"""Seasonal adjustment fitted on both partial and complete years.

The model is value = level(year) x factor(month), fitted to match the marginal totals of every year
and calendar month. Iterative proportional fitting would converge, but slowly when partial years
outweigh the complete ones. The fit maximizes a likelihood that is concave in the log factors, so
damped Newton's method converges from any starting point, usually within a few iterations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.figures import sum_of_common_months, sum_of_months
from sojourn.models.common import positive_series
from sojourn.operators.series import explode_months
from sojourn.rules import MONTHS
from sojourn.schemas import FACT_KEY, HISTORY_KEY

# Relative convergence tolerance, for both the error in the monthly totals and the factor updates.
TOLERANCE = 1e-11
# Iteration limit, far above what any input needs. Reaching it raises instead of returning a fit.
STEP_LIMIT = 10_000


def seasonal_adjustment(facts: DataFrame) -> DataFrame:
    """Return each value with its year's `level`, its month's `factor` and its `adjusted` value.

    Only histories with a complete year are included. For fitting, each history is collected into
    one row with an array element per year.
    """
    histories = (
        positive_series(facts)
        .filter(F.array_max("figures").isNotNull())
        .groupBy(*HISTORY_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("year", "figures"))).alias("years"),
            F.count(sum_of_months("figures", MONTHS)).alias("complete_years"),
        )
        .filter(F.col("complete_years") > 0)
    )
    fit_udf = F.arrow_udf(_fit_factors, "array<double>")
    fitted_years = (
        histories.withColumn("factors", fit_udf("years.figures"))
        .select(*HISTORY_KEY, "factors", F.inline("years"))
        .withColumn(
            "level",
            sum_of_common_months("figures", "factors")
            / sum_of_common_months("factors", "figures"),
        )
    )
    factor = F.col("factors")[F.col("slot")]
    return explode_months(fitted_years).select(
        *FACT_KEY,
        "value",
        "level",
        factor.alias("factor"),
        (F.col("value") / factor).alias("adjusted"),
    )


def _fit_factors(histories):
    """Fit twelve seasonal factors per history, vectorized over histories of equal length."""
    lengths = histories.value_lengths().to_numpy()
    figures = (
        histories.flatten()
        .flatten()
        .fill_null(0)
        .to_numpy()
        .reshape(-1, 12)
        .astype(float)
    )
    offsets = np.cumsum(lengths) - lengths
    factors = np.empty((len(lengths), 12))
    for length in np.unique(lengths):
        mask = lengths == length
        factors[mask] = _balanced_factors(
            figures[offsets[mask, None] + np.arange(length)]
        )
    return pa.FixedSizeListArray.from_arrays(factors.ravel(), 12).cast(
        pa.list_(pa.float64())
    )


def _balanced_factors(figures: np.ndarray) -> np.ndarray:
    """Fit seasonal factors to a (histories, years, months) array, where 0 marks a missing month."""
    is_complete = (figures > 0).all(axis=2, keepdims=True)
    factors = (figures * is_complete).sum(axis=1)
    active = np.arange(len(figures))
    for _ in range(STEP_LIMIT):
        observed = figures[active]
        shares = (observed > 0) * factors[active, None]
        shares /= shares.sum(axis=2, keepdims=True)
        fitted = shares * observed.sum(axis=2, keepdims=True)
        error = np.abs(fitted.sum(axis=1) / observed.sum(axis=1) - 1).max(axis=1)

        grads = observed.transpose(0, 2, 1) @ shares
        step = _newton_step(
            fitted.transpose(0, 2, 1) @ shares, grads - grads.transpose(0, 2, 1)
        )
        step_range = np.ptp(step, axis=1)
        # The curvature changes by at most e^step_range along the step, so this damping is safe.
        damping = np.log1p(step_range) / np.maximum(step_range, np.finfo(float).tiny)
        updated = factors[active] * np.exp(damping[:, None] * step)
        factors[active] = updated / updated.mean(axis=1, keepdims=True)
        active = active[~(np.maximum(error, step_range) <= TOLERANCE)]
        if not active.size:
            return factors
    raise ArithmeticError(
        f"no seasonal factors were found for {figures[active[0]].tolist()}"
    )


def _newton_step(weights: np.ndarray, grads: np.ndarray) -> np.ndarray:
    """Solve for each month's Newton step from pairwise Hessian `weights` and gradient terms.

    Uses Gaussian elimination and keeps both inputs as pairwise terms, never as a difference of
    totals (after Grassmann, Taksar and Heyman, 1985). This stays numerically stable even when the
    values differ widely in magnitude.
    """
    weights, grads = (matrix.transpose(1, 2, 0).copy() for matrix in (weights, grads))
    step = np.zeros_like(weights[0])
    for pivot in range(11, 0, -1):
        total_weight = weights[pivot, :pivot].sum(axis=0)
        step[pivot] = grads[pivot, :pivot].sum(axis=0) / total_weight
        weights[pivot, :pivot] /= total_weight
        update = grads[:pivot, pivot, None] * weights[pivot, :pivot]
        grads[:pivot, :pivot] += update - update.transpose(1, 0, 2)
        weights[:pivot, :pivot] += weights[:pivot, pivot, None] * weights[pivot, :pivot]
    for month in range(1, 12):
        step[month] += (weights[month, :month] * step[:month]).sum(axis=0)
    return step.T
