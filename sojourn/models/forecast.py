"""Monthly forecasts for next year, and nowcasts of this year's total from its first months.

Both use medians in log space and remove the changes common to all cities. This makes them robust to
data entry errors and to the years in which travel collapsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.figures import sum_of_months
from sojourn.functions.measures import tier_of
from sojourn.models.common import median_errors, positive_series
from sojourn.operators.keyed import join_lookup
from sojourn.operators.ordering import exact_medians
from sojourn.operators.series import (
    explode_months,
    filter_total_market,
    previous_year_value,
)
from sojourn.rules import MONTHS, TierRule
from sojourn.storage.scratch import materialize

CITY_KEYS = ("destination", "definition")

# Drift is estimated only from months whose median year-over-year log change is within this bound.
ORDINARY_CHANGE = 0.1
# Strength of mean reversion towards the city's level in other years, and the cap on that
# adjustment: a larger difference indicates a level shift rather than a temporary fluctuation.
LEVEL_REVERSION = 0.5
MAX_REVERSION = 0.05
RECENT_YEARS = 3


def monthly_forecast(facts: DataFrame, year: int) -> DataFrame:
    """Return a `forecast`, based only on earlier years, and the `actual` for each month of `year`.

    Only cities with a complete previous year are included. Each `year_ago` value is corrected for
    its deviation from the city's typical seasonality and level, then scaled by typical growth.
    """
    series = materialize(
        positive_series(filter_total_market(facts).filter(F.col("year") <= year))
    )
    history = series.filter(F.col("year") < year)
    common_changes = materialize(_common_changes(history))
    stable_months = common_changes.filter(F.abs("change") < ORDINARY_CHANGE)
    drift = F.zeroifnull(stable_months.agg(F.median("change")).scalar())

    recent_offset = F.avg(F.when(F.col("year") >= year - RECENT_YEARS, F.col("offset")))
    corrections = (
        _base_year_deviations(history, common_changes, year - 1)
        .groupBy(*CITY_KEYS, "month", "year_ago")
        .agg(
            F.median(F.col("departure") - F.col("offset")).alias("shape"),
            _clamp(LEVEL_REVERSION * recent_offset, MAX_REVERSION).alias("level"),
        )
    )
    actuals = series.filter(F.col("year") == year).select(*CITY_KEYS, "figures")
    return corrections.join(actuals, list(CITY_KEYS), "left").select(
        *CITY_KEYS,
        "month",
        F.col("figures")[F.col("month") - 1].alias("actual"),
        (F.col("year_ago") * F.exp(F.col("shape") + F.col("level") + drift)).alias(
            "forecast"
        ),
        "year_ago",
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the median relative error of the forecast and of a seasonal naive baseline."""
    errors = median_errors(
        forecasts,
        "actual",
        error=F.col("forecast"),
        error_of_repeating=F.col("year_ago"),
    )
    return forecasts.agg(F.count("actual").alias("months_checked")).withColumns(errors)


def full_year_nowcast(
    facts: DataFrame, year: int, rule: TierRule, known_months: int = 4
) -> DataFrame:
    """Predict the total and tier for `year` from `known`, the sum of its first months.

    The rest of the year is estimated as a multiple of that sum: the ratio in a typical year,
    adjusted by how the city's complete years deviate from the all-city median for those years.
    """
    ytd = sum_of_months("figures", MONTHS[:known_months])
    remainder = sum_of_months("figures", MONTHS[known_months:])
    series = positive_series(filter_total_market(facts).filter(F.col("year") <= year))
    totals = materialize(
        series.select(*CITY_KEYS, "year", ytd.alias("known"), remainder.alias("rest"))
    )

    log_ratio = F.log(F.col("rest") / F.col("known"))
    history = totals.filter((F.col("year") < year) & log_ratio.isNotNull())
    yearly_medians = exact_medians(
        history.withColumn("multiple", log_ratio), ["year"], "multiple"
    )
    yearly_medians = materialize(yearly_medians.withColumnRenamed("median", "common"))
    pro_rata_log_ratio = F.log(F.lit((len(MONTHS) - known_months) / known_months))
    base_log_ratio = F.coalesce(
        yearly_medians.agg(F.median("common")).scalar(), pro_rata_log_ratio
    )
    city_effects = (
        join_lookup(history, yearly_medians, ["year"])
        .groupBy("destination")
        .agg(F.median(log_ratio - F.col("common")).alias("own"))
    )
    predicted = F.col("known") * (1 + F.exp(base_log_ratio + F.zeroifnull("own")))
    current_totals = totals.filter((F.col("year") == year) & F.col("known").isNotNull())
    return (
        current_totals.join(city_effects, "destination", "left")
        .select(
            *CITY_KEYS,
            "known",
            (F.col("known") + F.col("rest")).alias("actual"),
            predicted.alias("predicted"),
        )
        .withColumn("predicted_category", tier_of(F.col("predicted"), rule))
    )


def nowcast_errors(
    nowcasts: DataFrame, rule: TierRule, known_months: int = 4
) -> DataFrame:
    """Return tier accuracy and the median relative error of the nowcast and a pro rata baseline."""
    actual = F.col("actual")
    tier_matches = F.col("predicted_category") == tier_of(actual, rule)
    pro_rata = F.col("known") / known_months * len(MONTHS)
    errors = median_errors(
        nowcasts, "actual", error=F.col("predicted"), error_pro_rata=pro_rata
    )
    metrics = nowcasts.filter(actual.isNotNull()).agg(
        F.count("*").alias("years_checked"),
        F.avg(tier_matches.cast("int")).alias("tier_accuracy"),
    )
    return metrics.withColumns(errors).select("years_checked", *errors, "tier_accuracy")


def _common_changes(history: DataFrame) -> DataFrame:
    """Return the median year-over-year log `change` across cities for each year and month."""
    monthly = explode_months(
        history.withColumn("earlier", previous_year_value("figures"))
    )
    change = F.log(F.col("value") / F.col("earlier")[F.col("slot")])
    medians = exact_medians(
        monthly.withColumn("change", change), ["year", "month"], "change"
    )
    return medians.withColumnRenamed("median", "change")


def _base_year_deviations(
    history: DataFrame, common_changes: DataFrame, base_year: int
) -> DataFrame:
    """Compute each value's log deviation from the same month of a complete `base_year`.

    `departure` is the deviation net of the common changes since the value's year. `offset` is the
    city's median `departure` in that year.
    """
    later_years = (
        Window.partitionBy("month")
        .orderBy("year")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    shifts = common_changes.withColumn(
        "shift", F.zeroifnull(F.sum("change").over(later_years))
    )
    is_complete_base = (F.col("year") == base_year) & sum_of_months(
        "figures", MONTHS
    ).isNotNull()
    bases = history.filter(is_complete_base).select(
        *CITY_KEYS, F.col("figures").alias("base")
    )
    return (
        join_lookup(
            explode_months(history.join(bases, list(CITY_KEYS))),
            shifts,
            ["year", "month"],
        )
        .withColumn("year_ago", F.col("base")[F.col("slot")])
        .withColumn(
            "departure", F.log(F.col("value") / F.col("year_ago")) + F.col("shift")
        )
        .repartition(*CITY_KEYS)
        .withColumn(
            "offset", F.median("departure").over(Window.partitionBy(*CITY_KEYS, "year"))
        )
    )


def _clamp(value: Column, limit: float) -> Column:
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))
