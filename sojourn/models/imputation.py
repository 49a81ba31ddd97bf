"""Impute the missing months that cause the continuity rule to drop a series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.figures import monthly_array, max_annual_value, sum_of_months
from sojourn.functions.measures import array_median
from sojourn.functions.months import (
    first_gap,
    has_month,
    is_complete,
    last_month,
    month_count,
)
from sojourn.functions.periods import is_monthly
from sojourn.models.common import median_errors
from sojourn.operators.keyed import join_lookup
from sojourn.operators.series import explode_months, aggregate_series
from sojourn.rules import MONTHS
from sojourn.schemas import FACT_KEY, SERIES_KEY
from sojourn.storage.scratch import materialize


def gap_imputation(valid_facts: DataFrame) -> DataFrame:
    """Return an `estimate` for each missing month before a series' last reported month.

    The estimate is the series' level times the month's seasonal factor. When exactly one month is
    missing, `implied` is the annual total minus the monthly sum; it is used only to evaluate
    estimates, never to compute them. `series_mean` is the naive baseline.
    """
    series = aggregate_series(
        valid_facts,
        logs=monthly_array("avg(if(month = {month}, ln(greatest(value, 1)), NULL))"),
        stated=max_annual_value(),
        series_mean=F.avg(F.when(is_monthly(), F.col("value"))),
    )
    mask = F.col("months")
    remainder = F.col("stated") - F.col("monthly_sum")
    implied = F.when(
        (month_count(mask) == len(MONTHS) - 1) & (remainder > 0), remainder
    )
    series = materialize(
        series.select(
            *SERIES_KEY, "months", "logs", implied.alias("implied"), "series_mean"
        )
    )
    complete_series = series.filter(is_complete(mask))
    series_with_gaps = _with_patterns(
        series.filter(first_gap(mask).isNotNull()), complete_series
    )
    level = array_median(
        F.zip_with(
            "logs", "pattern", lambda log_value, log_factor: log_value - log_factor
        )
    )
    return (
        explode_months(series_with_gaps.withColumn("level", level), "pattern")
        .filter(~has_month(mask, F.col("month")) & (F.col("month") < last_month(mask)))
        .select(
            *FACT_KEY,
            "implied",
            F.exp(F.col("level") + F.col("value")).alias("estimate"),
            "series_mean",
        )
    )


def imputation_errors(estimates: DataFrame) -> DataFrame:
    """Return the median relative error of the estimates and the series mean against `implied`."""
    errors = median_errors(
        estimates,
        "implied",
        error=F.col("estimate"),
        error_of_series_mean=F.col("series_mean"),
    )
    return estimates.agg(F.count("implied").alias("months_checked")).withColumns(errors)


def _with_patterns(
    series_with_gaps: DataFrame, complete_series: DataFrame
) -> DataFrame:
    """Add a seasonal `pattern` of mean-centered monthly log values, derived from complete series.

    Prefer the city's own pattern for that year. Otherwise, fall back to that year's all-city
    pattern plus the city's average deviation from it, where available. A year with no complete
    series uses the median pattern across years.
    """
    with_mean = complete_series.withColumn(
        "mean", sum_of_months("logs", MONTHS) / len(MONTHS)
    )
    city_year_patterns = materialize(
        with_mean.groupBy("destination", "year").agg(
            monthly_array("avg(logs[{slot}] - mean)").alias("own")
        )
    )
    year_patterns = city_year_patterns.groupBy("year").agg(
        monthly_array("avg(own[{slot}])").alias("common")
    )
    city_effects = (
        join_lookup(city_year_patterns, year_patterns, ["year"])
        .groupBy("destination")
        .agg(monthly_array("avg(own[{slot}] - common[{slot}])").alias("habit"))
    )
    median_pattern = year_patterns.agg(monthly_array("median(common[{slot}])")).scalar()
    fallback_pattern = monthly_array(
        "coalesce(common[{slot}], 0) + coalesce(habit[{slot}], 0)"
    )
    df = join_lookup(series_with_gaps, city_year_patterns, ["destination", "year"])
    df = join_lookup(
        join_lookup(df, year_patterns, ["year"]), city_effects, ["destination"]
    )
    df = df.withColumn("common", F.coalesce("common", median_pattern))
    return df.withColumn("pattern", F.coalesce("own", fallback_pattern))
