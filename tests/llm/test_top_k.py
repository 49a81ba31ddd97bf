"""Test that exact top-k search matches a full sort of the scores, regardless of tiling."""

from __future__ import annotations

import math
import random

import pytest

from sojourn.llm import queries, statements
from sojourn.llm.top_k import quantize, top_k
from tests.llm.support import (
    assert_matches_sql,
    create_dataframe,
    with_colliding_columns,
)
from tests.support import rows, get_sample_folder

VECTORS_SCHEMA = "vec_id long, vector array<long>"
MAX_INT64 = 2**63 - 1


def brute_force_top_k(query_vectors, candidates, k):
    results = []
    for query_id, query in query_vectors:
        scores = [
            (
                max(
                    -MAX_INT64,
                    min(MAX_INT64, -sum(a * b for a, b in zip(query, vector))),
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_ranked = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_ranked
        ]
    return sorted(results)


@pytest.mark.parametrize(("tile_rows", "fan_in"), [(4096, 32), (7, 3)])
def test_ties_and_duplicates_match_brute_force(spark, tile_rows, fan_in):
    rng = random.Random(1)
    candidates = [(vec_id, rng.choices([-1, 0, 1], k=3)) for vec_id in range(-20, 60)]
    query_vectors = candidates[::5]
    candidates = candidates + [(3, [1, 1, 1])] * 9
    result_df = top_k(
        with_colliding_columns(
            create_dataframe(spark, VECTORS_SCHEMA, query_vectors * 2), "id", "shard"
        ),
        with_colliding_columns(
            create_dataframe(spark, VECTORS_SCHEMA, candidates), "copies", "block"
        ),
        5,
        tile_rows=tile_rows,
        fan_in=fan_in,
    )
    assert rows(result_df) == brute_force_top_k(query_vectors, candidates, 5)


def test_scores_are_exact_beyond_float_precision(spark):
    vectors = [
        (1, [2**31, 1]),
        (2, [2**31, 2]),
        (3, [2**31, 3]),
        (4, [2**62]),
        (5, [-(2**62)]),
    ]
    df = create_dataframe(spark, VECTORS_SCHEMA, vectors)
    assert rows(top_k(df, df, 9)) == brute_force_top_k(vectors, vectors, 9)


def test_skips_invalid_rows_and_pads_short_vectors(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [5]), (3, [])]
    df = create_dataframe(
        spark, VECTORS_SCHEMA, [*valid_rows, (None, [9]), (4, None), (5, [1, None])]
    )
    assert rows(top_k(df, df, 5, tile_rows=1)) == brute_force_top_k(
        valid_rows, valid_rows, 5
    )
    assert rows(top_k(df, df, 1, exclude_own=False))[0] == (1, 1, 1, 14)


def test_returns_no_rows_without_queries_or_other_candidates(spark):
    empty_df = create_dataframe(spark, VECTORS_SCHEMA, [])
    single_row_df = create_dataframe(spark, VECTORS_SCHEMA, [(1, [1])])
    for queries_df, candidates_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert rows(top_k(queries_df, candidates_df, 5)) == []


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[-0.001, 0.5], [], [math.nan], [-math.inf], [1.0, None], None]
    df = create_dataframe(
        spark, "n int, embedding array<float>", list(enumerate(vectors))
    )
    actual = [vector for _, vector in rows(df.select("n", quantize("embedding")))]
    assert actual == [[-1, 128], [], None, None, None, None]


def test_query_matches_reference_sql(spark):
    folder = get_sample_folder("sf0.01")
    assert_matches_sql(
        queries.exact_top_k(spark, folder), statements.EXACT_TOP_K, folder
    )
