"""Steps that add seasons, tiers and full-year totals to valid observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.months import is_complete, season_count
from sojourn.functions.periods import is_yearly
from sojourn.operators import labels, series, validation
from sojourn.rules import DEFAULTS, Settings
from sojourn.schemas import OBSERVATION_COLUMNS, SERIES_KEY
from sojourn.sources.extract import Extract


def complete_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid monthly rows, labelled with their season if all three of its months exist."""
    extract = Extract(spark, folder)
    df = labels.with_seasons(
        extract.rows_of(validation.filter_continuous_series(extract.observed))
    )
    return df.select(*OBSERVATION_COLUMNS, "season")


def season_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the complete `seasons` per valid series, omitting series that have none."""
    continuous_df = validation.filter_continuous_series(
        series.aggregate_series(Extract(spark, folder).usable)
    )
    counts_df = continuous_df.select(
        *SERIES_KEY, season_count(F.col("months")).alias("seasons")
    )
    return counts_df.filter(F.col("seasons") > 0)


def complete_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly rows of series with four complete seasons."""
    extract = Extract(spark, folder)
    complete_df = validation.filter_continuous_series(extract.observed).filter(
        is_complete(F.col("months"))
    )
    return extract.rows_of(complete_df).select(*OBSERVATION_COLUMNS)


def yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `total` of each valid series: a full year, a partial year or an annual value."""
    return Extract(spark, folder).totals.select(*SERIES_KEY, "total")


def premier_cities(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each (destination, definition, year) whose total meets the upper-tier threshold."""
    return labels.get_premier_cities(
        Extract(spark, folder, settings).totals, settings.tiers
    )


def city_tier(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the valid observations for all markets, labelled with their city's tier."""
    extract = Extract(spark, folder, settings)
    df = extract.rows_of(labels.with_tiers(extract.valid, settings.tiers))
    return df.select(*OBSERVATION_COLUMNS, "city_category")


def full_year_totals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the total and tier of each series with twelve valid months."""
    tiered_df = labels.with_tiers(
        Extract(spark, folder, settings).valid, settings.tiers
    )
    complete_df = validation.with_full_years(tiered_df).filter(
        F.col("full_year").isNotNull()
    )
    return complete_df.select(
        *SERIES_KEY, "city_category", F.col("full_year").alias("value")
    )


def full_year_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reported annual and computed full-year rows with their date and season."""
    extract = Extract(spark, folder)
    yearly_df = extract.rows_of(validation.with_full_years(extract.valid)).filter(
        is_yearly()
    )
    return labels.with_seasons(yearly_df).select(*OBSERVATION_COLUMNS, "date", "season")


def with_full_years(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the labelled observations and full-year rows, i.e. the facts without geo columns."""
    extract = Extract(spark, folder, settings)
    tiered_df = labels.with_tiers(
        validation.with_full_years(extract.valid), settings.tiers
    )
    df = labels.with_seasons(extract.rows_of(tiered_df))
    return df.select(*OBSERVATION_COLUMNS, "date", "city_category", "season")
