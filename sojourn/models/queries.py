"""Named queries that run the models on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sojourn.models import adjustment, breaks, jobs, profiles
from sojourn.plans.preview import preview_result
from sojourn.rules import DEFAULTS, Settings
from sojourn.sources.inputs import read_stored_facts


def seasonal_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seasonally adjusted monthly values."""
    return adjustment.seasonal_adjustment(read_stored_facts(spark, folder))


def similar_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's five nearest neighbours by seasonal profile."""
    return profiles.similar_cities(read_stored_facts(spark, folder))


def seasonal_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each city to one of four clusters based on its seasonal profile."""
    return preview_result(jobs.cluster_cities, spark, folder)


def monthly_forecast(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each month of the last complete year from prior years, alongside the actuals."""
    return preview_result(jobs.forecast_months, spark, folder, settings)


def full_year_nowcast(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Nowcast the total and tier of the last complete year from its first four months."""
    return preview_result(jobs.nowcast_years, spark, folder, settings)


def gap_imputation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute the missing months that leave gaps in the extract's time series."""
    return preview_result(jobs.impute_gaps, spark, folder, settings)


def series_break_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month and magnitude of each permanent level shift in a city's series."""
    return breaks.series_breaks(read_stored_facts(spark, folder))
