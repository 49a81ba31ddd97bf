"""Audits of the geocoding cache and the search aliases used to look up cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.places import great_circle_km
from sojourn.operators.geography import parse_gazetteer, with_search_query
from sojourn.operators.keyed import join_lookup
from sojourn.operators.spelling import match_within_one_edit
from sojourn.storage.scratch import materialize


def geo_cache_drift(
    cache: DataFrame, aliases: DataFrame, gazetteer: DataFrame, tolerance_km: float = 50
) -> DataFrame:
    """Return cache hits whose gazetteer match is in another country or over `tolerance_km` away."""
    cache_hits = with_search_query(cache.filter(F.col("country").isNotNull()), aliases)
    locations = parse_gazetteer(gazetteer).toDF(
        "query", "found_country", "found_latitude", "found_longitude"
    )
    distance = great_circle_km(
        F.col("latitude"),
        F.col("longitude"),
        F.col("found_latitude"),
        F.col("found_longitude"),
    )
    comparison = join_lookup(cache_hits, locations, ["query"], "inner").select(
        "destination",
        F.col("country").alias("cached_country"),
        "found_country",
        distance.alias("distance_km"),
    )
    country_mismatch = F.col("cached_country") != F.col("found_country")
    return comparison.filter(country_mismatch | (F.col("distance_km") > tolerance_km))


def alias_suggestions(
    cities: DataFrame, aliases: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Suggest the closest gazetteer query by edit distance for each unmatched `destination`."""
    searches = with_search_query(cities.select("destination").distinct(), aliases)
    failed_lookups = join_lookup(searches, gazetteer, ["query"], "left_anti")
    unmatched = materialize(
        failed_lookups.select("destination", _simplified("destination").alias("text"))
    )
    vocabulary = gazetteer.groupBy(_simplified("query").alias("word")).agg(
        F.min("query").alias("query"), F.count("*").alias("queries")
    )
    best_matches = (
        join_lookup(
            match_within_one_edit(unmatched, vocabulary), vocabulary, ["word"], "inner"
        )
        .groupBy("text")
        .agg(
            F.min_by("query", F.struct("edits", "query")).alias("suggestion"),
            F.min("edits").alias("edits"),
            F.sum("queries").alias("candidates"),
        )
    )
    return (
        join_lookup(unmatched, best_matches, ["text"])
        .drop("text")
        .fillna({"candidates": 0})
    )


def _simplified(column_name: str) -> Column:
    return F.regexp_replace(F.lower(F.trim(column_name)), r" \(city\)\z", "")
