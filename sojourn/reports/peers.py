"""Peer comparisons of cities by size tier, market ranking and country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.figures import sum_of_common_months, sum_where
from sojourn.functions.measures import growth_rate, indicator, ratio, tier_of
from sojourn.operators import series
from sojourn.operators.keyed import join_lookup, get_latest_per_key
from sojourn.operators.ordering import exact_medians, running_totals
from sojourn.rules import TierRule
from sojourn.schemas import CITY_YEAR_KEY, HISTORY_KEY, SERIES_KEY
from sojourn.storage.scratch import materialize

UNKNOWN_COUNTRY = "Unknown"
ALL = "All"


def tier_benchmark(facts: DataFrame, rule: TierRule) -> DataFrame:
    """Compare each city's like-for-like growth with the overall and median growth of its tier."""
    tier_key = ("year", "city_category", "indicator")
    totals = facts.filter(F.col("market") == rule.market)
    with_previous = series.with_previous_year(series.build_monthly_series(totals))
    city_growth = materialize(
        with_previous.select(
            *CITY_YEAR_KEY,
            tier_of(F.col("monthly_sum"), rule).alias("city_category"),
            sum_of_common_months("figures", "earlier").alias("value"),
            sum_of_common_months("earlier", "figures").alias("previous_value"),
            indicator().alias("indicator"),
        )
        .filter(F.col("previous_value") > 0)
        .withColumn("growth", growth_rate(F.col("value"), F.col("previous_value")))
    )
    tier_growth = city_growth.groupBy(*tier_key).agg(
        F.count("*").alias("peers"),
        growth_rate(F.sum("value"), F.sum("previous_value")).alias("tier_growth"),
    )
    tier_stats = tier_growth.join(
        exact_medians(city_growth, tier_key, "growth"), list(tier_key)
    )
    return (
        join_lookup(city_growth, tier_stats, tier_key)
        .select(
            *city_growth.columns,
            "peers",
            "tier_growth",
            F.col("median").alias("tier_median"),
        )
        .drop("indicator")
    )


def tier_transitions(facts: DataFrame, rule: TierRule) -> DataFrame:
    """Return tier changes between consecutive full years, with the years spent in the old tier."""
    window = Window.partitionBy(*HISTORY_KEY).orderBy("year")
    is_upper_tier = F.col("value") >= rule.threshold
    tier_changed = is_upper_tier != (F.col("previous_value") >= rule.threshold)
    tier_start = F.when(F.coalesce(tier_changed, F.lit(True)), F.col("year"))
    previous_tier_start = F.max(tier_start).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        series.get_yearly_values(facts.filter(F.col("market") == rule.market))
        .withColumn("previous_value", series.previous_year_value("value"))
        .select(
            *CITY_YEAR_KEY,
            "value",
            "previous_value",
            F.when(is_upper_tier, "promoted").otherwise("relegated").alias("move"),
            (F.col("year") - previous_tier_start).alias("years_before"),
        )
        .filter(tier_changed)
    )


def city_ranking(facts: DataFrame) -> DataFrame:
    """Compute each city's rank and share per market, indicator and year.

    The total market's group contains every city, so this avoids sorting any group in a single task.
    """
    group_key = ("market", "year", "indicator")
    yearly = materialize(
        series.get_yearly_values(facts).withColumn("indicator", indicator())
    )
    value_counts = yearly.groupBy(*group_key, "value").agg(
        F.count("*").alias("cities"), F.sum("value").alias("guests")
    )
    cumulative = running_totals(
        value_counts, group_key, [F.desc("value")], "cities", "guests"
    )
    ranked = join_lookup(yearly, cumulative, (*group_key, "value")).select(
        *SERIES_KEY,
        "value",
        (F.col("cities_before") + 1).alias("rank"),
        F.col("cities_total").alias("league_size"),
        ratio(F.col("value"), F.col("guests_total")).alias("share"),
    )
    return ranked.withColumn("previous_rank", series.previous_year_value("rank"))


def country_rollup(facts: DataFrame, geo_cache: DataFrame, rule: TierRule) -> DataFrame:
    """Sum yearly values by country and tier with all subtotals. Count a city once per indicator."""
    yearly = series.get_yearly_values(facts.filter(F.col("market") == rule.market))
    cities = get_latest_per_key(
        yearly.withColumn("indicator", indicator()),
        ("destination", "indicator", "year"),
        "definition",
        "value",
        "estimated",
    )
    enriched = cities.join(geo_cache, "destination", "left").withColumns(
        {
            "country": F.when(F.col("country") != "", F.col("country")).otherwise(
                UNKNOWN_COUNTRY
            ),
            "city_category": tier_of(F.col("value"), rule),
        }
    )
    levels = [["country", "city_category"], ["country"], ["city_category"], []]
    grouped = enriched.groupingSets(
        [["indicator", "year", *level] for level in levels],
        "indicator",
        "year",
        *levels[0],
    )
    totals = grouped.agg(
        F.lit(["country_tier", "country", "tier", "all"])[F.grouping_id()].alias(
            "level"
        ),
        F.count("*").alias("destinations"),
        F.sum("value").alias("value"),
        F.zeroifnull(sum_where(F.col("estimated"))).alias("estimated_value"),
    )
    return totals.fillna(ALL, levels[0]).select(
        "indicator",
        "year",
        "level",
        *levels[0],
        "destinations",
        "value",
        "estimated_value",
    )
