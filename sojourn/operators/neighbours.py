"""K-nearest-neighbour search without an all-pairs comparison.

Space is recursively split at quartiles until no cell holds more than a fixed number of points, so
dense regions get more cells instead of larger ones. A point's own cell gives an upper bound on the
distance to its k-th neighbour, and only cells within that bound are searched. Cells that receive
many queries are salted to limit the number of queries per group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sojourn.operators.keyed import join_lookup
from sojourn.storage.scratch import materialize

_ROOT = 1
_FANOUT = 4
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class KnnSearchConfig:
    """Settings for finding the `k` nearest points in `dimensions` dimensions, up to `within` away.

    The search is exact when `reach` is 1. A lower value searches only cells within that fraction of
    the distance bound, which saves most of the work in high dimensions with little loss of recall.
    Distances are rounded to `resolution` for ranking, so floating-point error does not break ties.
    """

    k: int
    dimensions: int
    within: float = math.inf
    reach: float = 1.0
    resolution: float = 0.0
    cell_size: int = 512
    party_size: int = 4096


def nearest_neighbours(points: DataFrame, config: KnnSearchConfig) -> DataFrame:
    """Return the nearest neighbours of each point, given its unique `name` and its `vector`.

    Each row has a rank (`position`), a `neighbour` and the Euclidean `distance`. Ties are broken
    by neighbour name.
    """
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("name"))
    candidates = (
        points.withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= config.k + 1)
        .drop("copy")
    )
    cells, levels = _partition_into_cells(candidates, config)

    queries = cells.withColumn("bound", F.lit(float(config.within)))
    if levels:
        queries = materialize(
            _route_queries_to_cells(_with_tight_bounds(queries, config), levels, config)
        )
    matches = _search_cells(queries, cells, config).union(
        _get_excess_duplicate_neighbours(points, cells, config.k)
    )

    distance = F.col("distance")
    sort_key = F.rint(distance / config.resolution) if config.resolution else distance
    position = F.row_number().over(
        Window.partitionBy("name").orderBy(sort_key, "neighbour")
    )
    return (
        matches.withColumn("position", position)
        .where(F.col("position") <= config.k)
        .select("name", F.col("position").cast("long"), "neighbour", "distance")
    )


def _get_excess_duplicate_neighbours(
    points: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return neighbours for points beyond the first k + 1 sharing a vector, without a search."""
    names_by_vector = candidates.groupBy("vector").agg(
        F.sort_array(F.collect_list("name")).alias("first")
    )
    duplicates = join_lookup(
        points, names_by_vector.where(F.size("first") > k), ["vector"], "inner"
    )
    return duplicates.where(F.col("name") > F.get("first", k)).select(
        "name",
        F.explode(F.slice("first", 1, k)).alias("neighbour"),
        F.lit(0.0).alias("distance"),
    )


def _partition_into_cells(
    points: DataFrame, config: KnnSearchConfig
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their `cell`, and the `axis` and `cuts` of each level's splits."""
    cells = materialize(points.withColumn("cell", F.lit(_ROOT).cast("long")))
    quartiles = [
        F.percentile_approx(F.col("vector")[axis], [0.25, 0.5, 0.75], 200)
        for axis in range(config.dimensions)
    ]
    # Points on a split boundary are hashed to either side, so equal coordinates are spread out too.
    child_index = F.expr(
        """size(filter(cuts, cut -> cut < vector[axis]))
        + pmod(xxhash64(name, cell), size(filter(cuts, cut -> cut = vector[axis])) + 1)"""
    )
    levels = []
    while True:
        oversized_cells = (
            cells.groupBy("cell")
            .agg(F.count("*").alias("size"), F.array(*quartiles).alias("quartiles"))
            .where(F.col("size") > config.cell_size)
        )
        if oversized_cells.isEmpty():
            return cells, levels
        iqrs = F.transform("quartiles", lambda q: q[2] - q[0])
        split_axis = (F.array_position(iqrs, F.array_max(iqrs)) - 1).cast("int")
        splits = oversized_cells.withColumns(
            {"axis": split_axis, "cuts": F.get("quartiles", split_axis)}
        )
        levels.append(materialize(splits.select("cell", "axis", "cuts")))
        next_cell = F.when(F.col("cuts").isNull(), F.col("cell")).otherwise(
            F.col("cell") * _FANOUT + child_index
        )
        with_splits = join_lookup(cells, levels[-1], ["cell"])
        cells = materialize(
            with_splits.select("name", "vector", next_cell.alias("cell"))
        )


def _route_queries_to_cells(
    queries: DataFrame, levels: list[DataFrame], config: KnnSearchConfig
) -> DataFrame:
    """Route each query point down the tree to every leaf cell within its search radius.

    `gaps` holds the distance from the point to the cell along each axis.
    """
    routed = queries.withColumns(
        {
            "cell": F.lit(_ROOT).cast("long"),
            "gaps": F.array_repeat(F.lit(0.0), config.dimensions),
        }
    )
    children = F.expr(f"if(cuts IS NULL, NULL, sequence(0, {_FANOUT - 1}))")
    axis_distances = F.expr("""transform(gaps, (gap, along) -> if(
            along = axis,
            greatest(gap, get(cuts, child - 1) - vector[along], vector[along] - get(cuts, child)),
            gap))""")
    cell_distance = F.expr(
        "sqrt(aggregate(gaps, 0D, (total, gap) -> total + gap * gap))"
    )
    for splits in levels:
        next_cell = F.coalesce(F.col("cell") * _FANOUT + F.col("child"), F.col("cell"))
        routed = (
            join_lookup(routed, splits, ["cell"])
            .withColumn("child", F.explode_outer(children))
            .select(
                "name",
                "vector",
                "bound",
                next_cell.alias("cell"),
                axis_distances.alias("gaps"),
            )
            .where(cell_distance <= F.col("bound") * config.reach)
        )
    return routed.drop("gaps")


def _with_tight_bounds(queries: DataFrame, config: KnnSearchConfig) -> DataFrame:
    def tighten_bounds(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        return cell_pdf.assign(
            bound=_distance_upper_bounds(
                _pairwise_distances(cell_pdf, cell_pdf), cell_pdf, config
            )
        )

    return queries.groupBy("cell").applyInPandas(tighten_bounds, queries.schema)


def _search_cells(
    queries: DataFrame, cells: DataFrame, config: KnnSearchConfig
) -> DataFrame:
    """Return each query's k nearest points in each cell it was routed to, including ties."""

    def find_nearest(query_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        matches = []
        for start in range(
            0, len(query_pdf) if len(cell_pdf) else 0, _QUERY_BATCH_SIZE
        ):
            batch = query_pdf.iloc[start : start + _QUERY_BATCH_SIZE]
            distances = _pairwise_distances(batch, cell_pdf)
            in_range = np.isfinite(distances) & (
                distances <= _distance_upper_bounds(distances, batch, config)[:, None]
            )
            query_idx, point_idx = np.nonzero(in_range)
            names = batch["name"].to_numpy()[query_idx]
            neighbours = cell_pdf["name"].to_numpy()[point_idx]
            matches.append(
                pd.DataFrame(
                    {
                        "name": names,
                        "neighbour": neighbours,
                        "distance": distances[in_range],
                    }
                )
            )
        return pd.concat(matches) if matches else pd.DataFrame()

    num_salts = F.ceil(F.count("*") / config.party_size)
    salt_counts = queries.groupBy("cell").agg(num_salts.alias("parties"))

    def group_by_salted_cell(points: DataFrame, salt: Column):
        aliased_columns = [F.col(name).alias(name) for name in points.columns]
        salted = join_lookup(points, salt_counts, ["cell"], "inner").select(
            *aliased_columns, salt.alias("party")
        )
        return salted.groupBy("cell", "party")

    return (
        group_by_salted_cell(queries, F.pmod(F.xxhash64("name"), F.col("parties")))
        .cogroup(
            group_by_salted_cell(
                cells, F.explode(F.sequence(F.lit(0), F.col("parties") - 1))
            )
        )
        .applyInPandas(find_nearest, "name string, neighbour string, distance double")
    )


def _pairwise_distances(query_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> np.ndarray:
    """Return the query-to-point distance matrix, with self-distances set to infinity."""
    origins = np.stack(query_pdf["vector"])
    targets = np.stack(cell_pdf["vector"])
    squared_distances = sum(
        np.subtract.outer(*coords) ** 2 for coords in zip(origins.T, targets.T)
    )
    self_idx = pd.Index(cell_pdf["name"]).get_indexer(query_pdf["name"])
    squared_distances[self_idx >= 0, self_idx[self_idx >= 0]] = np.inf
    return np.sqrt(squared_distances)


def _distance_upper_bounds(
    distances: np.ndarray, query_pdf: pd.DataFrame, config: KnnSearchConfig
) -> np.ndarray:
    """Return each query's distance bound, tightened by its k-th smallest distance if available."""
    bounds = query_pdf["bound"].to_numpy()
    if distances.shape[1] < config.k:
        return bounds
    kth_distance = np.partition(distances, config.k - 1, axis=1)[:, config.k - 1]
    return np.minimum(bounds, kth_distance + config.resolution)
