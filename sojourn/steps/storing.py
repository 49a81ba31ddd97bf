"""Steps that read and write the three stored tables, each run against a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sojourn.operators import geography
from sojourn.plans import loads, repairs
from sojourn.plans.preview import preview_tables
from sojourn.sources.inputs import Inputs


def geo_cache_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full geo cache, or an empty DataFrame if it does not exist yet."""
    return geography.normalize_geo_cache(
        Inputs(spark, folder).working_copy().geo_cache.read()
    )


def facts_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the two fact table columns used to derive population scopes."""
    return (
        Inputs(spark, folder)
        .working_copy()
        .facts.read()
        .select("destination", "definition")
    )


def write_geo_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode the stored destinations missing from the cache and return the saved cache."""
    cache = preview_tables(repairs.complete_geo_cache, spark, folder).geo_cache
    return geography.normalize_geo_cache(cache.read())


def write_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the entire fact table, partitioned by year, and read it back."""
    return preview_tables(repairs.compact_facts, spark, folder).facts.read()


def write_population(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the entire population table and read it back."""
    return preview_tables(repairs.compact_population, spark, folder).population.read()


def merge_population(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the landed values for all years into the population table and read it back."""
    return preview_tables(loads.backfill_population, spark, folder).population.read()
