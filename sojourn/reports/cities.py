"""City-level metrics: tourism intensity, length of stay and seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.figures import monthly_sums, sum_of_common_months, summed_figures
from sojourn.functions.measures import indicator, ratio
from sojourn.functions.months import is_complete
from sojourn.functions.periods import is_annual, is_monthly
from sojourn.operators import series
from sojourn.operators.keyed import join_lookup
from sojourn.rules import ARRIVALS, BED_NIGHTS, POPULATION_DEFINITIONS
from sojourn.schemas import CITY_YEAR_KEY, POPULATION_KEY, SERIES_KEY


def tourism_intensity(facts: DataFrame, population: DataFrame) -> DataFrame:
    """Compute yearly bed nights and arrivals per resident, using the population as of each year."""
    population_history = (
        population.filter(F.col("population") > 0)
        .groupBy(*POPULATION_KEY)
        .agg(F.max("population").alias("population"))
        .groupBy("destination", F.col("definition").alias("counted_for"))
        .agg(F.collect_list(F.struct("year", "population")).alias("by_year"))
    )
    population_definition = F.coalesce(
        *[
            F.when(indicator() == code, name)
            for code, name in POPULATION_DEFINITIONS.items()
        ]
    )
    yearly = (
        series.get_yearly_values(series.filter_total_market(facts))
        .withColumn("counted_for", population_definition)
        .filter(F.col("counted_for").isNotNull())
    )
    latest = F.array_max(
        F.filter("by_year", lambda entry: entry["year"] <= F.col("year"))
    )
    return (
        join_lookup(yearly, population_history, ["destination", "counted_for"])
        .withColumn("latest", latest)
        .select(
            *CITY_YEAR_KEY,
            "value",
            F.col("latest.year").alias("population_year"),
            "latest.population",
            (F.col("value") / F.col("latest.population")).alias("per_resident"),
        )
    )


def length_of_stay(facts: DataFrame) -> DataFrame:
    """Compute bed nights per arrival over months that have both, falling back to annual values."""
    df = facts.filter(
        indicator().isin(BED_NIGHTS, ARRIVALS) & (is_monthly() | is_annual())
    )
    metrics = {"nights": BED_NIGHTS, "arrivals": ARRIVALS}
    df = df.withColumns(
        {
            metric: F.when(indicator() == code, F.col("value"))
            for metric, code in metrics.items()
        }
    )
    variant = F.expr("substring(definition, 2)").alias("variant")
    yearly = df.groupBy("destination", variant, "market", "year").agg(
        *[monthly_sums(metric).alias(f"monthly_{metric}") for metric in metrics],
        *[
            F.sum(F.when(is_annual(), F.col(metric))).alias(f"annual_{metric}")
            for metric in metrics
        ],
    )
    paired_months = F.zip_with("monthly_nights", "monthly_arrivals", lambda x, y: x + y)

    def resolve_total(metric: str, other_metric: str) -> Column:
        common_sum = sum_of_common_months(
            f"monthly_{metric}", f"monthly_{other_metric}"
        )
        return (
            F.when(F.col("months") > 0, common_sum)
            .otherwise(F.col(f"annual_{metric}"))
            .alias(metric)
        )

    return (
        yearly.withColumn("months", F.size(F.array_compact(paired_months)).cast("long"))
        .select(
            "destination",
            "variant",
            "market",
            "year",
            "months",
            resolve_total("nights", "arrivals"),
            resolve_total("arrivals", "nights"),
        )
        .dropna(subset=list(metrics))
        .withColumn("stay", ratio(F.col("nights"), F.col("arrivals")))
    )


def seasonality(facts: DataFrame) -> DataFrame:
    """Compute the peak month, low month and Gini coefficient of each complete year."""
    peak = F.array_max("figures")
    low = F.array_min("figures")
    total = F.col("monthly_sum")
    # Sum all pairwise differences via the gaps between consecutive sorted values: the nth gap
    # contributes to each of the n * (12 - n) pairs that span it.
    weighted_gaps = [
        f"{n * (12 - n)}D * (ranked[{n}] - ranked[{n - 1}])" for n in range(1, 12)
    ]
    return (
        series.build_monthly_series(facts)
        .filter(is_complete(F.col("months")) & (low >= 0) & (total > 0))
        .withColumn("ranked", F.sort_array("figures"))
        .select(
            *SERIES_KEY,
            total.alias("total"),
            F.array_position("figures", peak).alias("peak_month"),
            F.array_position("figures", low).alias("low_month"),
            (peak / total).alias("peak_share"),
            (F.expr(" + ".join(weighted_gaps)) / total / 12).alias("gini"),
        )
    )


def annual_to_monthly(facts: DataFrame) -> DataFrame:
    """Allocate annual-only totals to months using the seasonal profile of fully reported cities."""
    yearly = series.aggregate_series(series.filter_total_market(facts)).withColumn(
        "indicator", indicator()
    )
    seasonal_profiles = (
        yearly.filter(is_complete(F.col("months")))
        .groupBy("year", "indicator")
        .agg(
            summed_figures().alias("pattern"), F.sum("monthly_sum").alias("pattern_sum")
        )
        .filter(F.col("pattern_sum") > 0)
    )
    annual_only = yearly.filter((F.col("months") == 0) & F.col("annual").isNotNull())
    with_profile = join_lookup(
        annual_only, seasonal_profiles, ["year", "indicator"], "inner"
    )
    share = F.col("value") / F.col("pattern_sum")
    return series.explode_months(with_profile, "pattern").select(
        *CITY_YEAR_KEY,
        "month",
        "annual",
        share.alias("share"),
        (F.col("annual") * share).alias("estimate"),
    )
