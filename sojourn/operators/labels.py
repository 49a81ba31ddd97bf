"""Size tier and season labels used to slice the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.measures import tier_of
from sojourn.functions.months import month_count, season_label
from sojourn.operators.keyed import (
    join_lookup,
    join_sparse_lookup,
    choose_join_strategy,
)
from sojourn.rules import TierRule
from sojourn.schemas import CITY_YEAR_KEY


def get_premier_cities(series: DataFrame, rule: TierRule) -> DataFrame:
    """Return the upper-tier (destination, definition, year) keys with their `city_category`.

    Partial years are not annualized, and the same threshold applies to arrivals and bed nights.
    """
    meets_threshold = (F.col("market") == rule.market) & (
        F.col("total") >= rule.threshold
    )
    return series.filter(meets_threshold).select(
        *CITY_YEAR_KEY, F.lit(rule.upper).alias("city_category")
    )


def with_tiers(
    series: DataFrame, rule: TierRule, premier_df: DataFrame | None = None
) -> DataFrame:
    """Add `city_category` to the series of every market, based on the city's total.

    If `premier_df` (the materialized result of `get_premier_cities`) is given, no totals are
    needed, so individual fact rows can be labelled too.
    """
    if premier_df is None:
        tiered_df = join_lookup(series, get_premier_cities(series, rule), CITY_YEAR_KEY)
    else:
        tiered_df = join_sparse_lookup(
            series, premier_df, CITY_YEAR_KEY, "left", choose_join_strategy(premier_df)
        )
    return tiered_df.fillna({"city_category": rule.lower})


def with_seasons(df: DataFrame) -> DataFrame:
    """Add each row's `season` if its series' `months` column covers the entire season."""
    return df.withColumn("season", season_label(F.col("months")))


def city_tiers(series: DataFrame, rule: TierRule) -> DataFrame:
    """Return the tier, total and month count for each destination, definition and year."""
    is_tier_market = F.col("market") == rule.market
    cities = series.groupBy(*CITY_YEAR_KEY).agg(
        F.max(F.when(is_tier_market, F.col("total"))).alias("total"),
        F.max(F.when(is_tier_market, month_count(F.col("months"))).otherwise(0)).alias(
            "months"
        ),
    )
    return cities.withColumn("city_category", tier_of(F.col("total"), rule))
