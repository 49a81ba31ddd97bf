"""Shared helpers for the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.figures import monthly_array
from sojourn.operators.ordering import exact_medians
from sojourn.operators.series import build_monthly_series
from sojourn.schemas import SERIES_KEY


def positive_series(facts: DataFrame) -> DataFrame:
    """Build monthly series with non-positive `figures` set to null, for ratio-based models."""
    positive_values = monthly_array("if(figures[{slot}] > 0, figures[{slot}], NULL)")
    return build_monthly_series(facts).select(
        *SERIES_KEY, positive_values.alias("figures")
    )


def median_errors(
    df: DataFrame, actual_col: str, **estimates: Column
) -> dict[str, Column]:
    """Return each estimate's exact median relative error over rows with a non-null `actual_col`."""
    actual = F.col(actual_col)
    errors = [
        (F.abs(estimate - actual) / actual).alias(name)
        for name, estimate in estimates.items()
    ]
    unpivoted = df.select(*errors).unpivot([], list(estimates), "estimate", "error")
    medians = exact_medians(unpivoted, ["estimate"], "error")
    return {
        name: medians.filter(F.col("estimate") == name).select("median").scalar()
        for name in estimates
    }
