"""Series: one fixed-size row holding all values of a destination, definition, market and year.

Series-level rules are applied to these rows rather than through a window over the monthly rows.
Partial aggregation runs before the shuffle, so only about a thirteenth of the rows are shuffled,
and a series remains one row no matter how many duplicates it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.figures import (
    monthly_sums,
    empty_figures,
    sum_where,
    summed_figures,
)
from sojourn.functions.months import mask_of, month_mask
from sojourn.functions.periods import is_annual, is_monthly, is_yearly
from sojourn.rules import ANNUAL_MONTH, FULL_YEAR_MONTH, MONTHS, TOTAL_MARKET
from sojourn.schemas import HISTORY_KEY, SERIES_KEY


def aggregate_series(
    df: DataFrame, key_columns: Sequence[str] = SERIES_KEY, **aggregates: Column
) -> DataFrame:
    """Aggregate `df` to one row per series, summing duplicates and adding any extra `aggregates`.

    `figures` holds the twelve monthly values (null where missing), `months` the bitmask of months
    present and `monthly_sum` their sum. `annual` and `full_year` are the values of months 13 and
    99. `total` is used for tiering: it sums the reported periods and includes the annual value only
    if there are no monthly values. Spark prunes any unused columns.
    """
    annual = sum_where(is_annual())
    reported_sum = sum_where(~is_yearly())
    annual_fallback = F.when(month_mask() == 0, annual)
    return df.groupBy(*key_columns).agg(
        monthly_sums().alias("figures"),
        month_mask().alias("months"),
        sum_where(is_monthly()).alias("monthly_sum"),
        annual.alias("annual"),
        sum_where(F.col("month") == FULL_YEAR_MONTH).alias("full_year"),
        F.coalesce(reported_sum + annual_fallback, reported_sum, annual_fallback).alias(
            "total"
        ),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )


def combine_partial_series(partial_series: DataFrame) -> DataFrame:
    """Merge partial series that share a key, flagging overlapping periods as `repeated`."""
    periods = {month: f"figures[{month - 1}]" for month in MONTHS} | {
        ANNUAL_MONTH: "annual"
    }
    overlap_bits = [
        f"if(count({value}) > 1, {mask_of([month])}, 0)"
        for month, value in periods.items()
    ]
    return partial_series.groupBy(*SERIES_KEY).agg(
        summed_figures().alias("figures"),
        F.bit_or("months").alias("months"),
        *[F.sum(name).alias(name) for name in ("monthly_sum", "annual", "full_year")],
        F.coalesce(F.sum("monthly_sum"), F.sum("annual")).alias("total"),
        F.bit_or("repeated")
        .bitwiseOR(F.expr(" + ".join(overlap_bits)))
        .alias("repeated"),
    )


def build_monthly_series(facts: DataFrame) -> DataFrame:
    """Aggregate the calendar-month facts into series."""
    return aggregate_series(facts.filter(is_monthly()))


def filter_total_market(facts: DataFrame) -> DataFrame:
    """Return only total-market rows, so that sums do not double-count guests."""
    return facts.filter(F.col("market") == TOTAL_MARKET)


def get_yearly_values(facts: DataFrame) -> DataFrame:
    """Return each series' full-year `value`, falling back to the annual value as `estimated`."""
    return aggregate_series(facts.filter(is_yearly())).select(
        *SERIES_KEY,
        F.coalesce("full_year", "annual").alias("value"),
        F.col("full_year").isNull().alias("estimated"),
    )


def previous_year_value(column: str) -> Column:
    """Return a series' `column` for the previous calendar year. Expects one row per year."""
    window = Window.partitionBy(*HISTORY_KEY).orderBy("year")
    return F.when(
        F.lag("year").over(window) + 1 == F.col("year"), F.lag(column).over(window)
    )


def with_previous_year(series: DataFrame) -> DataFrame:
    """Add the previous year's values and month bitmask as `earlier` and `earlier_months`."""
    return series.withColumns(
        {
            "earlier": F.coalesce(previous_year_value("figures"), empty_figures()),
            "earlier_months": F.zeroifnull(previous_year_value("months")),
        }
    )


def explode_months(series: DataFrame, array_column: str = "figures") -> DataFrame:
    """Explode `array_column` into one row per non-null month, with `slot`, `month` and `value`."""
    return (
        series.select("*", F.posexplode(array_column).alias("slot", "value"))
        .filter(F.col("value").isNotNull())
        .withColumn("month", (F.col("slot") + 1).cast("long"))
    )
