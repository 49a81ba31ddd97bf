"""Expressions for a year's values as a twelve-element array, with null for missing months."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sojourn.functions.months import mask_of
from sojourn.functions.periods import is_annual
from sojourn.rules import ANNUAL_MONTH, MONTHS


def sum_where(condition: Column) -> Column:
    """Aggregate: sum `value` over rows matching `condition`; null if no rows match."""
    return F.sum(F.when(condition, F.col("value")))


def monthly_array(template: str) -> Column:
    """Build a twelve-element array from a SQL `template` using `{month}` or zero-based `{slot}`."""
    expressions = [template.format(month=month, slot=month - 1) for month in MONTHS]
    return F.expr(f"array({', '.join(expressions)})")


def monthly_sums(column: str = "value") -> Column:
    """Aggregate: sum `column` by calendar month into a twelve-element array."""
    return monthly_array(f"sum(if(month = {{month}}, {column}, NULL))")


def summed_figures() -> Column:
    """Aggregate: sum the `figures` arrays of multiple series element-wise."""
    return monthly_array("sum(figures[{slot}])")


def max_annual_value() -> Column:
    """Aggregate: return the maximum annual value, so duplicates are not double-counted."""
    return F.max(F.when(is_annual(), F.col("value")))


def duplicate_period_mask() -> Column:
    """Aggregate: build a bitmask of the monthly and annual periods that have more than one row."""
    bits = [
        f"if(count_if(month = {month}) > 1, {mask_of([month])}, 0)"
        for month in (*MONTHS, ANNUAL_MONTH)
    ]
    return F.expr(" + ".join(bits))


def sum_of_months(values_col: str, months: Iterable[int]) -> Column:
    """Sum the array `values_col` over the given `months`; null if any of them is missing."""
    return F.expr(" + ".join(f"{values_col}[{month - 1}]" for month in months))


def sum_of_common_months(values_col: str, other_col: str) -> Column:
    """Sum the array `values_col` over the months that are non-null in the array `other_col`."""
    template = (
        f"if({other_col}[{{slot}}] IS NULL, 0, coalesce({values_col}[{{slot}}], 0))"
    )
    return F.expr(" + ".join(template.format(slot=month - 1) for month in MONTHS))


def empty_figures() -> Column:
    """Return an all-null `figures` array for a series with no monthly values."""
    return F.array_repeat(F.lit(None).cast("long"), len(MONTHS))
