"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards. Each (block, shard) pair is a tile,
scored by matrix multiplication and reduced to the top `k` per query by partial selection. Tile
results are merged by tree aggregation, so no task holds more than one tile or a few top-k lists.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.llm import arrays
from sojourn.llm.frames import explode_range

_LONG = np.iinfo(np.int64)
# Integer sums below this limit are exact in floating point.
_FLOAT_EXACT_LIMIT = 2.0**52
_QUERIES_PER_PRODUCT = 128
# Scores are stored as bitwise complements so that an ascending sort puts the highest first.
_TOP_K_SCHEMA = "query_id long, best array<struct<complement: long, vec_id: long>>"


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Return `floor(scale * x)` per component; null if any input is null or non-finite."""
    values = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    all_finite = F.forall(
        values, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own: bool = True,
    vec_id: str = "vec_id",
    vector: str = "vector",
    tile_rows: int = 4096,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Vectors contain integers, and the score is their exact inner product, clamped to the long range.
    Ties go to the smaller id. With `exclude_own`, candidates with the query's id are excluded.

    Rows with a null id, vector or component are dropped, and other columns are ignored. Shorter
    vectors are zero-padded. Duplicate candidates are ranked separately. Queries are deduplicated,
    and different vectors with the same query id share one result list.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    queries = _filter_valid_vectors(queries, vec_id, vector).distinct()
    candidates = _filter_valid_vectors(candidates, vec_id, vector)
    num_blocks, num_shards = (
        max(1, math.ceil(df.count() / tile_rows)) for df in (queries, candidates)
    )

    def search(query_block: pa.Table, candidate_shard: pa.Table) -> pa.Table:
        return _search_tile(query_block, candidate_shard, k, exclude_own)

    # Duplicate rows hash to the same shard, so collapse them to one row with a count to avoid skew.
    candidate_counts_df = candidates.groupBy("id", "vector").agg(
        F.count("*").alias("copies")
    )
    top_k_df = (
        _group_by_tile(queries, ("block", num_blocks), ("shard", num_shards))
        .cogroup(
            _group_by_tile(
                candidate_counts_df, ("shard", num_shards), ("block", num_blocks)
            )
        )
        .applyInArrow(search, f"{_TOP_K_SCHEMA}, shard int")
    )
    while num_shards > 1:
        num_shards = math.ceil(num_shards / fan_in)
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        parent_shard = (F.col("shard") % num_shards).alias("shard")
        top_k_df = top_k_df.groupBy("query_id", parent_shard).agg(merged.alias("best"))
    return top_k_df.select("query_id", F.posexplode("best")).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        F.col("col.vec_id").alias("vec_id"),
        F.bitwise_not("col.complement").alias("score"),
    )


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    typed_df = df.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(vector).cast("array<long>").alias("vector"),
    )
    return typed_df.filter(F.isnotnull("id") & F.forall("vector", F.isnotnull))


def _group_by_tile(
    df: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
):
    """Hash-partition `df` along `hash_axis`, replicate along `replica_axis` and group by tile."""
    partition_id = F.pmod(F.xxhash64("id", "vector"), F.lit(hash_axis[1])).cast("int")
    tiled_df = df.select(
        "*",
        partition_id.alias(hash_axis[0]),
        explode_range(F.lit(replica_axis[1])).alias(replica_axis[0]),
    )
    return tiled_df.groupBy("block", "shard")


def _search_tile(
    queries: pa.Table, shard: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    shard = shard.sort_by("id")
    shard = shard.take(np.repeat(np.arange(len(shard)), np.minimum(shard["copies"], k)))
    query_ids = queries["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    query_matrix = _matrix(queries["vector"])
    candidate_matrix = _matrix(shard["vector"])
    num_dims = min(query_matrix.shape[1], candidate_matrix.shape[1])

    matches = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(queries) if len(shard) else 0, _QUERIES_PER_PRODUCT):
        chunk = slice(offset, offset + _QUERIES_PER_PRODUCT)
        scores = _inner_products(
            query_matrix[chunk, :num_dims], candidate_matrix[:, :num_dims]
        )
        if exclude_own:
            scores[query_ids[chunk, None] == candidate_ids] = _LONG.min
        row, column = _select_top_k(scores, min(k, len(shard)))
        matches.append(
            np.stack([candidate_ids[column], ~scores[row, column], offset + row])
        )
    matches = np.concatenate(matches, axis=1)
    vec_id, complement, query_idx = matches[:, np.lexsort(matches)]
    top_matches = arrays.struct_array(complement=complement, vec_id=vec_id)
    top_k_lists = arrays.list_array(
        top_matches, np.bincount(query_idx, minlength=len(queries))
    )
    return pa.table(
        {"query_id": query_ids, "best": top_k_lists, "shard": queries["shard"]}
    )


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute inner products in float64 where exact, falling back to arbitrary-precision ints."""
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    products = left_float @ right_float.T
    inexact = (
        np.outer(
            np.linalg.norm(left_float, axis=1), np.linalg.norm(right_float, axis=1)
        )
        >= _FLOAT_EXACT_LIMIT
    )
    products[inexact] = 0
    scores = products.astype(np.int64)
    for row, column in np.argwhere(inexact):
        exact = left[row].astype(object) @ right[column].astype(object)
        scores[row, column] = min(max(exact, -_LONG.max), _LONG.max)
    return scores


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top `k` scores without sorting; ties go to lower columns."""
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > cutoff
    is_tied = (scores == cutoff) & (cutoff > _LONG.min)
    remaining = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining))
    )
