"""Origin market metrics, per city and aggregated across cities."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.figures import sum_of_common_months
from sojourn.functions.measures import growth_rate, indicator, ratio
from sojourn.functions.months import has_month
from sojourn.functions.periods import is_monthly
from sojourn.operators import series
from sojourn.operators.keyed import join_lookup, with_join_hint
from sojourn.operators.ordering import running_totals
from sojourn.rules import TOTAL_MARKET
from sojourn.schemas import CITY_YEAR_KEY, SERIES_KEY
from sojourn.storage.scratch import materialize

CORE_SHARE = Fraction(4, 5)
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A HyperLogLog sketch with 2^14 buckets uses at most 16 KB and has a standard error below 1%.
SKETCH_BITS = 14
# Maximum rank error of an approximate quantile, as a fraction of the group's row count.
QUANTILE_ERROR = 0.001


def top_markets(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` origin markets per city and year, with their share of the city's total."""
    rank_window = Window.partitionBy(*CITY_YEAR_KEY).orderBy(F.desc("value"), "market")
    # Spark also applies the row_number limit before the shuffle, so this scales to many markets.
    ranked = (
        _get_origin_market_values(facts)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
    )
    totals = series.get_yearly_values(series.filter_total_market(facts))
    totals = totals.select(*CITY_YEAR_KEY, F.col("value").alias("total"))
    return ranked.join(totals, list(CITY_YEAR_KEY), "left").select(
        *CITY_YEAR_KEY,
        F.col("position").cast("long"),
        "market",
        "value",
        ratio(F.col("value"), F.col("total")).alias("share"),
    )


def market_concentration(
    facts: DataFrame, core_share: Fraction = CORE_SHARE
) -> DataFrame:
    """Compute each city's Herfindahl index and the number of markets needed for `core_share`."""
    value_counts = (
        _get_origin_market_values(facts)
        .groupBy(*CITY_YEAR_KEY, "value")
        .agg(F.count("*").alias("markets"), F.sum("value").alias("guests"))
    )
    cumulative = running_totals(
        value_counts, CITY_YEAR_KEY, [F.desc("value")], "guests"
    )
    # Both expressions use ceiling division in exact arithmetic.
    numerator, denominator = core_share.as_integer_ratio()
    target_sql = f"(CAST(guests_total AS DECIMAL(20)) * {numerator} + {denominator - 1}) DIV {denominator}"
    markets_needed = F.expr(
        f"(greatest({target_sql} - guests_before, 0) + value - 1) DIV value"
    )
    share = F.col("value") / F.col("guests_total")
    return cumulative.groupBy(*CITY_YEAR_KEY).agg(
        F.sum("markets").alias("markets"),
        F.sum("guests").alias("markets_sum"),
        F.max(share).alias("top_share"),
        F.sum(F.col("markets") * share * share).alias("concentration"),
        F.sum(F.least(markets_needed, "markets")).alias("core_markets"),
    )


def market_growth(facts: DataFrame) -> DataFrame:
    """Compute year-over-year growth per market and month, over cities that reported both years."""
    # Both windows reuse this shuffle; each city and market has one row per definition and year.
    monthly_series = series.build_monthly_series(facts).repartition(
        "destination", "market"
    )
    with_previous = series.with_previous_year(monthly_series).withColumns(
        {
            "indicator": indicator(),
            "paired": F.col("months").bitwiseAND(F.col("earlier_months")),
        }
    )
    # Count each city only under its first definition to avoid shuffling every monthly value.
    city_year_window = Window.partitionBy("destination", "market", "indicator", "year")
    definition_window = city_year_window.orderBy("definition")
    counted_mask = F.bit_or("paired").over(
        definition_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    year_ago = F.col("earlier")[F.col("slot")]
    return (
        series.explode_months(
            with_previous.withColumn("counted", F.zeroifnull(counted_mask))
        )
        .filter(year_ago.isNotNull())
        .groupBy("market", "indicator", "year", "month")
        .agg(
            F.count_if(~has_month(F.col("counted"), F.col("month"))).alias(
                "destinations"
            ),
            F.sum("value").alias("value"),
            F.sum(year_ago).alias("previous_value"),
            F.count_if(F.col("value") > year_ago).alias("rising"),
        )
        .withColumn("growth", growth_rate(F.col("value"), F.col("previous_value")))
    )


def growth_decomposition(facts: DataFrame) -> DataFrame:
    """Decompose each city's year-over-year growth on common months into three shift-share factors.

    `trend_factor` is the growth across all cities, `mix_factor` is the overall growth of the city's
    origin markets relative to that trend, and `city_factor` is its own effect within those markets.
    """
    origins = series.build_monthly_series(facts.filter(F.col("market") != TOTAL_MARKET))
    current = sum_of_common_months("figures", "earlier")
    previous = sum_of_common_months("earlier", "figures")
    comparable = materialize(
        series.with_previous_year(origins)
        .select(*SERIES_KEY, current.alias("later"), previous.alias("earlier"))
        .filter((F.col("later") > 0) & (F.col("earlier") > 0))
        .withColumn("indicator", indicator())
    )
    trend_key = ("indicator", "year")
    market_key = ("market", "indicator", "year")
    growth_factor = F.sum(F.col("later").cast("double")) / F.sum(
        F.col("earlier").cast("double")
    )
    market_factors = materialize(
        comparable.groupBy(*market_key).agg(growth_factor.alias("rise"))
    )
    city_totals = (
        join_lookup(comparable, with_join_hint(market_factors), market_key)
        .groupBy(*CITY_YEAR_KEY, "indicator")
        .agg(
            F.count("*").alias("markets"),
            F.sum("later").alias("value"),
            F.sum("earlier").alias("previous_value"),
            F.sum(F.col("earlier") * F.col("rise")).alias("expected"),
        )
    )
    trends = materialize(
        comparable.groupBy(*trend_key).agg(growth_factor.alias("trend_factor"))
    )
    return join_lookup(city_totals, trends, trend_key).select(
        *CITY_YEAR_KEY,
        "markets",
        "value",
        "previous_value",
        "expected",
        "trend_factor",
        (F.col("expected") / (F.col("previous_value") * F.col("trend_factor"))).alias(
            "mix_factor"
        ),
        (F.col("value") / F.col("expected")).alias("city_factor"),
    )


def reach_sketches(facts: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of the cities visited, per market and year."""
    # Hash the destination first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("destination"), SKETCH_BITS)
    return (
        facts.filter(F.col("value") > 0)
        .groupBy("market", "year")
        .agg(sketch.alias("sketch"))
    )


def market_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each market's distinct city count, per year and across `all` years."""
    periods = F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("market", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("destinations"))
    )


def size_quantiles(facts: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the monthly rows per market, indicator and year."""
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), int(1 / QUANTILE_ERROR)
    )
    aggregated = (
        facts.filter(is_monthly())
        .groupBy("market", indicator().alias("indicator"), "year")
        .agg(F.count("*").alias("row_count"), estimates.alias("estimates"))
    )
    quantile_columns = {
        name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)
    }
    return aggregated.withColumns(quantile_columns).drop("estimates")


def _get_origin_market_values(facts: DataFrame) -> DataFrame:
    origins = facts.filter(F.col("market") != TOTAL_MARKET)
    return series.get_yearly_values(origins).filter(F.col("value") > 0)
