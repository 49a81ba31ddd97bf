"""Geocoding steps that add country and coordinates to valid observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sojourn.operators import geography
from sojourn.schemas import OBSERVATION_COLUMNS
from sojourn.sources.extract import Extract
from sojourn.sources.inputs import Inputs


def country_from_address(spark: SparkSession, folder: str) -> DataFrame:
    """Return each gazetteer entry with the country parsed from the end of its address."""
    return geography.parse_gazetteer(Inputs(spark, folder).read("gazetteer"))


def geo_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid observations with geo columns from the cache only."""
    extract = Extract(spark, folder)
    return _get_geocoded_observations(
        extract, geography.normalize_geo_cache(extract.inputs.read("geo_cache"))
    )


def geo_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the destinations of valid observations that have no country in the cache."""
    return _find_cache_misses(Extract(spark, folder))


def geo_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode each cache miss using the gazetteer."""
    return _geocode_cache_misses(Extract(spark, folder))


def geo_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid observations with geo columns from the gazetteer, falling back to the cache."""
    extract = Extract(spark, folder)
    places = geography.coalesce_places(
        extract.inputs.read("geo_cache"), _geocode_cache_misses(extract)
    )
    return _get_geocoded_observations(extract, places)


def geo_cache_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return the geo cache after upserting the geocoded cache misses."""
    extract = Extract(spark, folder)
    return geography.upsert_geo_cache(
        extract.inputs.read("geo_cache"), _geocode_cache_misses(extract)
    )


def _find_cache_misses(extract: Extract) -> DataFrame:
    return geography.find_cache_misses(extract.valid, extract.inputs.read("geo_cache"))


def _geocode_cache_misses(extract: Extract) -> DataFrame:
    aliases_df = extract.inputs.read("place_aliases")
    gazetteer_df = extract.inputs.read("gazetteer")
    return geography.geocode_destinations(
        _find_cache_misses(extract), aliases_df, gazetteer_df
    )


def _get_geocoded_observations(extract: Extract, places: DataFrame) -> DataFrame:
    df = extract.rows_of(geography.with_geo_columns(extract.valid, places))
    return df.select(*OBSERVATION_COLUMNS, *geography.PLACE_COLUMNS)
