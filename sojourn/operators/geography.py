"""Enrich destinations with country and coordinates from a gazetteer-backed geocoding cache."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.places import country_from_address, coordinates_nan_to_null
from sojourn.operators.keyed import join_lookup
from sojourn.operators.merge import replace_rows

PLACE_COLUMNS = ("country", "latitude", "longitude")


def normalize_geo_cache(cache: DataFrame) -> DataFrame:
    """Replace NaN coordinates in the cache with null."""
    return cache.withColumns(coordinates_nan_to_null())


def parse_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Extract the country and coordinates for each search `query`."""
    country = country_from_address(F.col("display_name"))
    places = gazetteer.withColumns({"country": country, **coordinates_nan_to_null()})
    return places.select("query", *PLACE_COLUMNS)


def find_cache_misses(df: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the distinct destinations in `df` that have no cached country.

    Failed lookups are cached without a country, so they are retried on every run.
    """
    hits = cache.filter(F.col("country").isNotNull())
    return df.select("destination").distinct().join(hits, "destination", "left_anti")


def with_search_query(destinations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the search `query`: the destination's alias, falling back to its name."""
    aliased_df = destinations.join(aliases, "destination", "left")
    return aliased_df.withColumn("query", F.coalesce("query", "destination"))


def geocode_destinations(
    destinations: DataFrame, aliases: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Geocode distinct destinations. Unmatched ones get a null country and coordinates."""
    queries = with_search_query(destinations, aliases)
    return join_lookup(queries, parse_gazetteer(gazetteer), ["query"]).drop("query")


def upsert_geo_cache(cache: DataFrame, lookups: DataFrame) -> DataFrame:
    """Upsert `lookups` into the cache. Each replaces the entire row, even if the lookup failed."""
    return replace_rows(normalize_geo_cache(cache), lookups, ["destination"])


def backfill_geo_columns(
    df: DataFrame, places: DataFrame, how: str = "left"
) -> DataFrame:
    """Overwrite each country and coordinate column with its value in `places`, where non-null."""
    updates = places.withColumnsRenamed(
        {name: f"better_{name}" for name in PLACE_COLUMNS}
    )
    joined_df = join_lookup(
        df.withColumns(coordinates_nan_to_null()), updates, ["destination"], how
    )
    coalesced_cols = {
        name: F.coalesce(f"better_{name}", name) for name in PLACE_COLUMNS
    }
    return joined_df.withColumns(coalesced_cols).select(*df.columns)


def coalesce_places(cache: DataFrame, lookups: DataFrame) -> DataFrame:
    """Combine the cache with new `lookups`, keeping the cached values where a lookup failed."""
    return backfill_geo_columns(cache, lookups, "full")


def with_geo_columns(df: DataFrame, places: DataFrame) -> DataFrame:
    """Add the country and coordinates of each row's destination; null where they are unknown."""
    return join_lookup(df, places, ["destination"])
