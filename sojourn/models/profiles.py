"""Seasonal city profiles, with nearest-neighbour search and k-means clustering."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sojourn.functions.figures import monthly_array, sum_of_months, summed_figures
from sojourn.models.common import positive_series
from sojourn.operators.neighbours import KnnSearchConfig, nearest_neighbours
from sojourn.operators.population import filter_bednight_rows
from sojourn.operators.series import filter_total_market
from sojourn.rules import MONTHS, SEASONS
from sojourn.storage.scratch import materialize

# Searching cells up to half the distance bound gives about 98% nearest-neighbour recall.
SEARCH_REACH = 0.5

# K-means has converged once at most this fraction of the profiles would be reassigned.
CONVERGENCE_THRESHOLD = 0.005

# Distances within this tolerance are floating-point error from averaging.
PROFILE_TOLERANCE = 1e-12

Centres = Mapping[int, Sequence[float]]


def seasonal_profiles(facts: DataFrame) -> DataFrame:
    """Sum each city's monthly bed nights over complete years (`figures`) and normalize (`profile`)."""
    total = sum_of_months("figures", MONTHS)
    return (
        positive_series(filter_bednight_rows(filter_total_market(facts)))
        .filter(total.isNotNull())
        .groupBy("destination")
        .agg(summed_figures().alias("figures"), F.sum(total).alias("total"))
        .select(
            "destination",
            "figures",
            monthly_array("figures[{slot}] / total").alias("profile"),
        )
    )


def similar_cities(
    facts: DataFrame, num_peers: int = 5, reach: float = SEARCH_REACH
) -> DataFrame:
    """Find each city's `num_peers` nearest neighbours by profile. A `reach` of 1 is exact."""
    points = materialize(seasonal_profiles(facts).select("destination", "profile"))
    search_config = KnnSearchConfig(num_peers, len(MONTHS), reach=reach)
    neighbours = nearest_neighbours(points.toDF("name", "vector"), search_config)
    return neighbours.toDF("destination", "position", "peer", "distance")


def seasonal_clusters(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group cities into four k-means clusters and return the assignments and mean profiles.

    Clusters are initialized from the cities' peak seasons, so the result is never worse than that
    baseline and needs no random seed.
    """
    season_totals = F.array(
        *[sum_of_months("figures", months) for months in SEASONS.values()]
    )
    peak_index = F.array_position(season_totals, F.array_max(season_totals)) - 1
    profiles = materialize(
        seasonal_profiles(facts).withColumn("peak", peak_index).drop("figures")
    )

    cluster, centres = _k_means(profiles, F.col("peak"), len(SEASONS))
    clustered_df = profiles.withColumn("cluster", cluster)
    assigned_centre = F.filter(
        _distances(centres), lambda x: x["cluster"] == F.col("cluster")
    )[0]
    assignments = clustered_df.select(
        "destination",
        F.lit(list(SEASONS))[F.col("peak")].alias("peak_season"),
        "cluster",
        assigned_centre["distance"].alias("distance"),
    )
    cluster_summary = clustered_df.groupBy("cluster").agg(
        F.count("*").alias("cities"), _mean_profile()
    )
    return assignments, cluster_summary


def _k_means(profiles: DataFrame, cluster: Column, k: int) -> tuple[Column, Centres]:
    """Refine the `cluster` assignment until convergence and return it with the cluster means.

    Each iteration is a single aggregation that collects k rows to the driver.
    """
    cluster_stats = _summarize_clusters(profiles, cluster, cluster)
    while True:
        means = {row["cluster"]: row["profile"] for row in cluster_stats}
        centres = _reseed_empty_cluster(profiles, means, k)
        if not centres:
            return cluster, means
        nearest_cluster = _nearest_centre(centres)["cluster"]
        cluster_stats = _summarize_clusters(profiles, nearest_cluster, cluster)
        num_moved, num_cities = (
            sum(row[name] for row in cluster_stats) for name in ("moved", "cities")
        )
        if (
            len(centres) == len(means)
            and num_moved <= CONVERGENCE_THRESHOLD * num_cities
        ):
            return cluster, means
        cluster = nearest_cluster


def _summarize_clusters(
    profiles: DataFrame, cluster: Column, previous: Column
) -> list[Row]:
    assignments = profiles.select(
        "profile", cluster.alias("cluster"), previous.alias("previous")
    )
    num_moved = F.count_if(F.col("cluster") != F.col("previous"))
    groups = assignments.groupBy("cluster")
    return groups.agg(
        F.count("*").alias("cities"), num_moved.alias("moved"), _mean_profile()
    ).collect()


def _reseed_empty_cluster(profiles: DataFrame, centres: Centres, k: int) -> Centres:
    """Reseed one empty cluster, if any, with the profile farthest from its nearest centre."""
    if len(centres) in (0, k):
        return centres
    distances = profiles.select(
        _nearest_centre(centres)["distance"].alias("distance"), "profile"
    )
    farthest = distances.orderBy(F.desc("distance"), "profile").first()
    if farthest["distance"] <= PROFILE_TOLERANCE:
        return centres
    return {**centres, min(set(range(k)) - set(centres)): farthest["profile"]}


def _mean_profile() -> Column:
    return monthly_array("avg(profile[{slot}])").alias("profile")


def _distances(centres: Centres) -> Column:
    """Build an array of the Euclidean `distance` from the row's profile to each `cluster` centre."""

    def compute_distance(cluster: Column, centre: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centre, lambda share, mean: F.pow(share - mean, 2)
        )
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        return F.struct(
            distance.alias("distance"), cluster.cast("long").alias("cluster")
        )

    centre_map = F.from_json(F.lit(json.dumps(centres)), "map<string, array<double>>")
    return F.zip_with(
        F.map_keys(centre_map), F.map_values(centre_map), compute_distance
    )


def _nearest_centre(centres: Centres) -> Column:
    return F.array_min(_distances(centres))
