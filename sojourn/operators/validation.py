"""Validation rules for the series in a batch, and conversion of series back to rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.figures import empty_figures, duplicate_period_mask
from sojourn.functions.months import has_month, is_complete, is_unbroken
from sojourn.functions.periods import period_date
from sojourn.operators.keyed import join_lookup
from sojourn.operators.series import aggregate_series
from sojourn.rules import ANNUAL_MONTH, FULL_YEAR_MONTH
from sojourn.schemas import SERIES_KEY


def observed_series(
    observations: DataFrame, key_columns: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Aggregate valid observations into series, with a `repeated` bitmask of duplicate periods."""
    return aggregate_series(observations, key_columns, repeated=duplicate_period_mask())


def filter_continuous_series(series: DataFrame) -> DataFrame:
    """Return the series with consecutive months from January, setting `annual` to null.

    A gap drops the whole series, since its sum would not be comparable with another year's.
    Missing trailing months are treated as late-arriving data.
    """
    return series.filter(is_unbroken(F.col("months"))).withColumn(
        "annual", F.lit(None).cast("long")
    )


def get_monthly_destinations(series: DataFrame) -> DataFrame:
    """Return the destinations that have a continuous series in any year, market or definition."""
    return filter_continuous_series(series).select("destination").distinct()


def get_annual_fallback(series: DataFrame) -> DataFrame:
    """Return annual-only series for the destinations that have no continuous series.

    This is evaluated over all of `series`, so the result depends on the years that a batch covers.
    """
    estimates = series.filter(F.col("annual").isNotNull()).withColumns(
        {
            "figures": empty_figures(),
            "months": F.lit(0),
            "monthly_sum": F.lit(None).cast("long"),
            "total": F.col("annual"),
        }
    )
    return join_lookup(
        estimates, get_monthly_destinations(series), ["destination"], "left_anti"
    )


def filter_valid_series(series: DataFrame) -> DataFrame:
    """Return the continuous series, plus annual values for destinations that have none."""
    return filter_continuous_series(series).unionByName(
        get_annual_fallback(series).select(*series.columns)
    )


def with_full_years(series: DataFrame) -> DataFrame:
    """Set the `full_year` sum for series with all twelve months, and thus four complete seasons."""
    full_year = F.when(is_complete(F.col("months")), F.col("monthly_sum"))
    return series.withColumn("full_year", full_year)


def period_values() -> Column:
    """Return a series' values as one array: twelve months, the annual value and the full year."""
    return F.concat("figures", F.array("annual", "full_year"))


def explode_series(series: DataFrame) -> DataFrame:
    """Explode each series into one row per non-null period, with `month`, `value` and `date`."""
    month = F.when(F.col("slot") < ANNUAL_MONTH, F.col("slot") + 1).otherwise(
        FULL_YEAR_MONTH
    )
    return (
        series.select("*", F.posexplode(period_values()).alias("slot", "value"))
        .filter(F.col("value").isNotNull())
        .withColumn("month", month.cast("long"))
        .withColumn("date", period_date())
        .drop("figures")
    )


def get_non_duplicate_rows(series: DataFrame) -> DataFrame:
    """Return rows for the periods observed exactly once, plus the full-year sums."""
    return explode_series(series).filter(~_is_duplicate())


def get_duplicate_rows(series: DataFrame) -> DataFrame:
    """Return one row per period observed more than once, without its summed `value`."""
    return (
        explode_series(series.filter(F.col("repeated") != 0))
        .filter(_is_duplicate())
        .drop("value")
    )


def _is_duplicate() -> Column:
    return has_month(F.col("repeated"), F.col("slot") + 1)
