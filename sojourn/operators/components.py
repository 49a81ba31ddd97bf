"""Connected components by iterative graph contraction.

Each iteration finds the components within each edge partition and merges their nodes. Roots are
chosen by a hash that is reseeded every iteration, so even a long chain shrinks by a constant factor
and the iteration count is logarithmic in its length (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.operators.keyed import join_lookup
from sojourn.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given edges with string columns `node` and `other`.

    A component's ID is an arbitrary one of its nodes.
    """
    components = None
    for seed in count():
        local_roots = materialize(_find_partition_components(edges, seed))
        priority = F.struct(F.xxhash64("root", F.lit(seed)), "root")
        roots = local_roots.groupBy("node").agg(
            F.min_by("root", priority).alias("component")
        )
        components = (
            materialize(_replace_with_root(components, "component", roots))
            if seed
            else roots
        )
        contracted_edges = _replace_with_root(
            _replace_with_root(local_roots, "node", roots), "root", roots
        )
        remaining_edges = contracted_edges.where(F.col("node") != F.col("root"))
        edges = materialize(
            remaining_edges.select("node", F.col("root").alias("other")).distinct()
        )
        if edges.isEmpty():
            return components


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the `component` of the node in `node_col`. An isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    return join_lookup(df, components, [node_col]).withColumn(
        "component", F.coalesce("component", node_col)
    )


def _replace_with_root(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace the node in `node_col` with its root, if it has one."""
    joined_df = join_lookup(df, roots.toDF(node_col, "leader"), [node_col])
    return joined_df.withColumn(node_col, F.coalesce("leader", node_col)).select(
        *df.columns
    )


def _find_partition_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` with its local component `root` for every partition it occurs in."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    # Rebalancing co-locates a node's edges but splits partitions skewed by high-degree nodes.
    return (
        bidirectional_edges.hint("rebalance", "node")
        .withColumns(
            {
                f"{name}_rank": F.xxhash64(name, F.lit(seed))
                for name in ("node", "other")
            }
        )
        .mapInPandas(_compute_component_roots, "node string, root string")
    )


def _compute_component_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    frames = list(batches)
    if not frames:
        return
    edges = pd.concat(frames)
    endpoints = np.concatenate([edges["node"], edges["other"]])
    ranks = np.concatenate([edges["node_rank"], edges["other_rank"]])
    nodes = pd.Index(endpoints[np.argsort(ranks)]).unique()
    left, right = np.split(nodes.get_indexer(endpoints), 2)

    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        lower, higher = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, higher, lower)
        while (root[root] != root).any():
            root = root[root]
    yield pd.DataFrame({"node": nodes, "root": nodes[root]})
