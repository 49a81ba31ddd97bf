"""Named queries that run the audits on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sojourn.audits import extract, facts, places
from sojourn.operators.code_lists import DESTINATION, code_table, labels_of
from sojourn.plans.preview import preview_result
from sojourn.rules import DEFAULTS, Settings
from sojourn.sources.extract import Extract
from sojourn.sources.inputs import Inputs, read_stored_facts


def series_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each series in the extract against the continuity rules and report its first gap."""
    return extract.series_verdicts(Extract(spark, folder).decoded)


def unknown_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extract's unknown codes with affected row counts and suggested corrections."""
    source = Extract(spark, folder)
    return extract.unknown_codes(source.inputs.read("raw_observations"), source.codes)


def repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate extract keys that a rebuild would double-count and a merge would reject."""
    return extract.repeated_keys(Extract(spark, folder).decoded)


def annual_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the source's annual values with the sum of their twelve monthly values."""
    return extract.annual_reconciliation(Extract(spark, folder).usable)


def fallback_window_effect(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which cities fall back to annual values in a rebuild and in a refresh."""
    decoded = Extract(spark, folder, settings).decoded
    return extract.fallback_window_effect(
        decoded, settings.all_years, settings.fact_years
    )


def source_store_diff(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return values that were revised, added or removed at the source since they were loaded."""
    valid_series = Extract(spark, folder, settings).valid
    return extract.source_store_diff(
        valid_series, read_stored_facts(spark, folder), settings.fact_years
    )


def outlier_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored monthly values that are outliers for their year, e.g. from a misplaced digit."""
    return facts.outlier_months(read_stored_facts(spark, folder))


def yearly_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored series whose yearly rows are inconsistent with their monthly rows."""
    return facts.yearly_row_audit(read_stored_facts(spark, folder))


def market_sum_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each city's stored total with the sum of its origin markets."""
    return facts.market_sum_audit(read_stored_facts(spark, folder))


def reporting_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's reporting lag and number of missing months."""
    return facts.reporting_delay(read_stored_facts(spark, folder))


def ordered_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's bed-night definitions with their sort positions and year ranges."""
    return facts.ordered_definitions(read_stored_facts(spark, folder))


def geo_cache_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return cached locations that no longer match the gazetteer."""
    read = Inputs(spark, folder).read
    return places.geo_cache_drift(
        read("geo_cache"), read("place_aliases"), read("gazetteer")
    )


def alias_suggestions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest search aliases for cities in the code list that have no gazetteer match."""
    read = Inputs(spark, folder).read
    cities = labels_of(
        code_table(read("code_lists"), settings, DESTINATION), DESTINATION
    )
    return places.alias_suggestions(cities, read("place_aliases"), read("gazetteer"))
