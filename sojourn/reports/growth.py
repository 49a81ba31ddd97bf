"""Year-over-year growth metrics by city and market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.figures import sum_of_common_months, sum_of_months
from sojourn.functions.measures import growth_rate, ratio
from sojourn.functions.months import is_complete, last_month, month_count
from sojourn.operators import series
from sojourn.rules import MONTHS, SEASONS
from sojourn.schemas import FACT_KEY, HISTORY_KEY, SERIES_KEY

# The last year before the COVID-19 travel downturn.
BASELINE_YEAR = 2019


def yearly_figures(facts: DataFrame) -> DataFrame:
    """Return one value per series from its preferred `basis`, with `growth` between full years."""
    basis = (
        F.when(F.col("full_year").isNotNull(), "full_year")
        .when(F.col("annual").isNotNull(), "annual")
        .otherwise("partial")
    )
    value = F.coalesce("whole", "monthly_sum")
    yearly = series.aggregate_series(facts).withColumn(
        "whole", F.coalesce("full_year", "annual")
    )
    return yearly.filter(value.isNotNull()).select(
        *SERIES_KEY,
        basis.alias("basis"),
        month_count(F.col("months")).alias("months"),
        value.alias("value"),
        growth_rate(F.col("whole"), series.previous_year_value("whole")).alias(
            "growth"
        ),
    )


def year_to_date_growth(facts: DataFrame) -> DataFrame:
    """Compute year-to-date growth against exactly the same months of the previous year."""
    month_mask = F.col("months")
    is_comparable = month_mask.bitwiseAND(F.col("earlier_months")) == month_mask
    return (
        series.with_previous_year(series.build_monthly_series(facts))
        .select(
            *SERIES_KEY,
            month_count(month_mask).alias("months"),
            last_month(month_mask).alias("last_month"),
            F.col("monthly_sum").alias("value"),
            F.when(is_comparable, sum_of_common_months("earlier", "figures")).alias(
                "previous_value"
            ),
        )
        .withColumn("growth", growth_rate(F.col("value"), F.col("previous_value")))
    )


def monthly_trend(facts: DataFrame) -> DataFrame:
    """Return each monthly value with its year-over-year growth and trailing twelve-month total."""
    with_previous = series.with_previous_year(series.build_monthly_series(facts))
    monthly = series.explode_months(
        with_previous.withColumn("two_years", F.concat("earlier", "figures"))
    )
    year_ago = F.col("earlier")[F.col("slot")]
    trailing_total = F.expr(
        " + ".join(f"two_years[slot + {offset}]" for offset in MONTHS)
    )
    return monthly.select(
        *FACT_KEY,
        "value",
        year_ago.alias("year_ago"),
        growth_rate(F.col("value"), year_ago).alias("growth"),
        trailing_total.alias("trailing_year"),
    )


def season_totals(facts: DataFrame) -> DataFrame:
    """Compute each complete season's total, share of a complete year and year-over-year growth."""
    season_structs = [
        F.struct(
            F.lit(season).alias("season"),
            sum_of_months("figures", months).alias("value"),
            sum_of_months("earlier", months).alias("year_ago"),
        )
        for season, months in SEASONS.items()
    ]
    full_year_total = F.when(is_complete(F.col("months")), F.col("monthly_sum"))
    return (
        series.with_previous_year(series.build_monthly_series(facts))
        .select(
            *SERIES_KEY,
            full_year_total.alias("whole_year"),
            F.inline(F.array(*season_structs)),
        )
        .filter(F.col("value").isNotNull())
        .select(
            *SERIES_KEY,
            "season",
            "value",
            ratio(F.col("value"), F.col("whole_year")).alias("year_share"),
            growth_rate(F.col("value"), F.col("year_ago")).alias("growth"),
        )
    )


def recovery_index(facts: DataFrame, baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Index each later year to `baseline_year` (= 100), with the first year back at that level."""
    year, value = F.col("year"), F.col("value")
    running_window = Window.partitionBy(*HISTORY_KEY).orderBy("year")
    recovery_year = F.min(F.when(value >= F.col("baseline"), year)).over(running_window)
    return (
        series.get_yearly_values(facts.filter(year >= baseline_year))
        .withColumn(
            "baseline", F.max(F.when(year == baseline_year, value)).over(running_window)
        )
        .filter((year > baseline_year) & (F.col("baseline") > 0))
        .select(
            *SERIES_KEY,
            "value",
            "baseline",
            (100.0 * value / F.col("baseline")).alias("recovery"),
            recovery_year.alias("regained_in"),
        )
    )
