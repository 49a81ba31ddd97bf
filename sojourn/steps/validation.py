"""Steps that decode and filter the flat extract into valid observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions import periods
from sojourn.functions.measures import parse_decimal
from sojourn.functions.months import has_months
from sojourn.operators import decoding, series, validation
from sojourn.rules import MAX_MEASURE_VALUE
from sojourn.schemas import EXTRACT, OBSERVATION_COLUMNS
from sojourn.sources.extract import Extract


def typed_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extract with year and month cast to integers, or null if unparseable."""
    return decoding.cast_period_columns(Extract(spark, folder).raw)


def period_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed extract with a `date` column representing each row's period."""
    return typed_periods(spark, folder).withColumn("date", periods.period_date())


def known_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extract rows whose destination and market are both in the code lists."""
    return decoding.filter_known_codes(Extract(spark, folder).labelled).select(
        *EXTRACT.names
    )


def decode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows with known codes, mapped to labels. Other columns remain strings."""
    return decoding.filter_known_codes(Extract(spark, folder).labelled).select(
        *OBSERVATION_COLUMNS
    )


def split_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly rows and non-null annual rows, each tagged with its `grain`."""
    df = Extract(spark, folder).decoded.filter(
        periods.is_monthly() | F.col("value").isNotNull()
    )
    grain = F.when(periods.is_annual(), "annual").otherwise("monthly")
    return df.select(*OBSERVATION_COLUMNS, grain.alias("grain"))


def coerce_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly rows with `value` parsed as a number, or null if invalid or out of range."""
    monthly_df = Extract(spark, folder).decoded.filter(periods.is_monthly())
    parsed_value = parse_decimal(F.col("value"))
    valid_value = F.when(F.abs(parsed_value) < MAX_MEASURE_VALUE, parsed_value)
    return monthly_df.withColumn("value", valid_value).select(*OBSERVATION_COLUMNS)


def integer_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Return all usable monthly and annual rows, with `value` as an integer."""
    return Extract(spark, folder).usable


def positive_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly rows with a positive value, before truncation to an integer."""
    return coerce_measure(spark, folder).filter(F.col("value") > 0)


def january_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the usable monthly rows of series that include January."""
    extract = Extract(spark, folder)
    january_series_df = extract.observed.filter(has_months(F.col("months"), [1]))
    return (
        extract.rows_of(january_series_df)
        .filter(periods.is_monthly())
        .select(*OBSERVATION_COLUMNS)
    )


def continuous_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly rows of series that start in January and have no gaps."""
    extract = Extract(spark, folder)
    continuous_df = validation.filter_continuous_series(extract.observed)
    return extract.rows_of(continuous_df).select(*OBSERVATION_COLUMNS)


def monthly_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the destinations that have a continuous series and so need no annual fallback."""
    return validation.get_monthly_destinations(
        series.aggregate_series(Extract(spark, folder).usable)
    )


def annual_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the annual rows of destinations that have no continuous monthly series."""
    extract = Extract(spark, folder)
    fallback_df = validation.get_annual_fallback(extract.observed)
    return extract.rows_of(fallback_df).select(*OBSERVATION_COLUMNS)
