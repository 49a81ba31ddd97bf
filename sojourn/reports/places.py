"""Relationships between cities: nearest neighbours, regional clusters and city code lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.periods import is_monthly
from sojourn.functions.places import (
    arc_km,
    chord_km,
    has_valid_coordinates,
    cartesian_position_km,
)
from sojourn.operators.components import with_component
from sojourn.operators.keyed import join_lookup
from sojourn.operators.neighbours import KnnSearchConfig, nearest_neighbours
from sojourn.operators.population import filter_bednight_rows
from sojourn.operators.proximity import with_proximity_groups
from sojourn.operators.series import filter_total_market
from sojourn.storage.scratch import materialize

# 0.1 mm: well above floating-point error and well below the precision of the coordinates.
RESOLUTION_KM = 1e-7


def nearby_cities(geo_cache: DataFrame, k: int = 3, radius_km: float = 50) -> DataFrame:
    """Find each city's `k` nearest neighbours within `radius_km`, by great-circle distance."""
    knn_config = KnnSearchConfig(
        k, 3, within=chord_km(radius_km), resolution=RESOLUTION_KM
    )
    points = _get_city_positions(geo_cache).withColumnRenamed("destination", "name")
    return nearest_neighbours(points, knn_config).select(
        F.col("name").alias("destination"),
        "position",
        "neighbour",
        arc_km(F.col("distance")).alias("distance_km"),
    )


def city_regions(
    geo_cache: DataFrame, facts: DataFrame, year: int, link_km: float = 15
) -> DataFrame:
    """Cluster cities by single linkage within `link_km`, with each region's bed nights in `year`."""
    bed_nights = (
        filter_bednight_rows(filter_total_market(facts))
        .filter(is_monthly() & (F.col("year") == year))
        .groupBy("destination")
        .agg(F.sum("value").alias("nights"))
    )
    cities = with_proximity_groups(
        _get_city_positions(geo_cache), chord_km(link_km)
    ).drop("vector")
    regions = (
        cities.join(bed_nights, "destination", "left")
        .groupBy("component")
        .agg(
            F.min("destination").alias("region"),
            F.count("*").alias("cities"),
            F.zeroifnull(F.sum("nights")).alias("nights"),
        )
    )
    return join_lookup(cities, regions, ["component"]).drop("component")


def destination_lineage(entries: DataFrame) -> DataFrame:
    """Assign each city code a `lineage`: its connected component of codes with shared labels."""
    code_labels = materialize(
        entries.groupBy("code", "label").agg(F.max("position").alias("position"))
    )
    # Linking each code to its label's minimum code connects them without generating all pairs.
    min_codes = code_labels.groupBy("label").agg(F.min("code").alias("other"))
    edges = join_lookup(code_labels, min_codes, ["label"], "inner").filter(
        F.col("code") != F.col("other")
    )
    components = with_component(
        code_labels, "code", edges.select(F.col("code").alias("node"), "other")
    )
    lineages = components.groupBy("component").agg(
        F.min("code").alias("lineage"),
        F.count_distinct("code").alias("codes"),
        F.count_distinct("label").alias("labels"),
        F.max_by("label", "position").alias("latest_label"),
    )
    codes = components.select("code", "component").distinct()
    return join_lookup(codes, lineages, ["component"]).drop("component")


def _get_city_positions(geo_cache: DataFrame) -> DataFrame:
    return geo_cache.filter(has_valid_coordinates()).select(
        "destination", cartesian_position_km().alias("vector")
    )
