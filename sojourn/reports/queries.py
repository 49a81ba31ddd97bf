"""Report entry points: named queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sojourn.operators import code_lists, labels
from sojourn.reports import cities, growth, markets, peers, places
from sojourn.rules import DEFAULTS, Settings
from sojourn.sources.extract import Extract
from sojourn.sources.inputs import Inputs, read_stored_facts
from sojourn.storage.warehouse import Warehouse


def city_tiers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each city's size tier and underlying total per definition and year of the extract."""
    return labels.city_tiers(Extract(spark, folder, settings).totals, settings.tiers)


def yearly_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Return one value per series and year, with year-over-year growth."""
    return growth.yearly_figures(read_stored_facts(spark, folder))


def year_to_date_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute year-to-date growth against the same months of the previous year."""
    return growth.year_to_date_growth(read_stored_facts(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each month's year-over-year growth and trailing twelve-month total."""
    return growth.monthly_trend(read_stored_facts(spark, folder))


def season_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each complete season's total and year-over-year growth."""
    return growth.season_totals(read_stored_facts(spark, folder))


def recovery_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each city and market with its 2019 baseline."""
    return growth.recovery_index(read_stored_facts(spark, folder))


def tourism_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly bed nights and arrivals per resident."""
    read = Inputs(spark, folder).read
    return cities.tourism_intensity(read("stored_facts"), read("stored_population"))


def length_of_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bed nights per arrival for each city, market and year."""
    return cities.length_of_stay(read_stored_facts(spark, folder))


def seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how unevenly each complete year's total is distributed across months."""
    return cities.seasonality(read_stored_facts(spark, folder))


def annual_to_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly values for cities that only report annual totals."""
    return cities.annual_to_monthly(read_stored_facts(spark, folder))


def tier_benchmark(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each city's growth with that of its size tier."""
    return peers.tier_benchmark(read_stored_facts(spark, folder), settings.tiers)


def tier_transitions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cities that moved up or down a size tier."""
    return peers.tier_transitions(read_stored_facts(spark, folder), settings.tiers)


def city_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank cities within each market, indicator and year."""
    return peers.city_ranking(read_stored_facts(spark, folder))


def country_rollup(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate yearly bed nights and arrivals by country and tier, with subtotals."""
    read = Inputs(spark, folder).read
    return peers.country_rollup(read("stored_facts"), read("geo_cache"), settings.tiers)


def top_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's ten largest origin markets per year."""
    return markets.top_markets(read_stored_facts(spark, folder))


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each city's origin market concentration."""
    return markets.market_concentration(read_stored_facts(spark, folder))


def market_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute year-over-year growth per origin market and month, across all cities."""
    return markets.market_growth(read_stored_facts(spark, folder))


def growth_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each city's growth into overall trend, market mix and city-specific factors."""
    return markets.growth_decomposition(read_stored_facts(spark, folder))


def approx_market_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each market's distinct city count from stored HyperLogLog sketches."""
    sketches = markets.reach_sketches(read_stored_facts(spark, folder))
    return markets.market_reach(
        Warehouse.temporary(spark).publish("reach_sketches", sketches)
    )


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of monthly values per market, indicator and year."""
    return markets.size_quantiles(read_stored_facts(spark, folder))


def nearby_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Find each city's three nearest neighbours within 50 km."""
    return places.nearby_cities(Inputs(spark, folder).read("geo_cache"))


def city_regions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster nearby cities into regions, with their bed nights in the last full year."""
    read = Inputs(spark, folder).read
    return places.city_regions(
        read("geo_cache"), read("stored_facts"), settings.last_whole_year
    )


def destination_lineage(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group the codes that refer to the same city through renames and shared labels."""
    pages = Inputs(spark, folder).read("code_lists")
    entries = code_lists.listed_entries(pages, settings, code_lists.DESTINATION)
    return places.destination_lineage(entries)
