"""Test the operators that split large groups against brute force, using multi-partition inputs."""

from __future__ import annotations

import math
import random
import statistics
from itertools import combinations, groupby, pairwise, product

import pytest
from pyspark.sql import functions as F
from sojourn.operators.components import connected_components
from sojourn.operators.neighbours import KnnSearchConfig, nearest_neighbours
from sojourn.operators.proximity import with_proximity_groups
from sojourn.operators.spelling import match_within_one_edit
from tests.support import rows


@pytest.fixture
def chance():
    return random.Random(7)


def create_points_df(spark, vectors):
    points = {
        f"p{i:04d}": [float(x) for x in vector] for i, vector in enumerate(vectors)
    }
    return points, spark.createDataFrame(
        list(points.items()), "name string, vector array<double>"
    )


def to_member_sets(members):
    by_group = groupby(sorted(members, key=lambda pair: pair[1]), lambda pair: pair[1])
    return {frozenset(name for name, _ in group) for _, group in by_group}


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def test_connected_components_handles_long_chains_and_hubs(
    spark, many_partitions, chance
):
    edges = [
        *pairwise(f"chain{i:04d}" for i in range(300)),
        *[("hub", f"spoke{i}") for i in range(200)],
        *[
            (f"n{chance.randrange(200)}", f"n{chance.randrange(200)}")
            for _ in range(120)
        ],
        ("loop", "loop"),
    ]
    actual = rows(
        connected_components(spark.createDataFrame(edges, "node string, other string"))
    )
    assert to_member_sets(actual) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("within", [math.inf, 1.5])
def test_nearest_neighbours_are_exact_with_dense_clusters_duplicates_and_ties(
    spark, chance, within
):
    points, points_df = create_points_df(
        spark,
        [
            *[[chance.uniform(-20, 20) for _ in range(3)] for _ in range(100)],
            *[[chance.gauss(3, 1e-4) for _ in range(3)] for _ in range(100)],
            *[[1, 1, 0]] * 100,
            *product(range(7), range(7), [0]),
        ],
    )
    expected = []
    for name, vector in points.items():
        neighbours = sorted(
            (math.dist(vector, points[other]), other)
            for other in points
            if other != name
        )
        expected += [
            (name, rank, other)
            for rank, (distance, other) in enumerate(neighbours[:3], 1)
            if distance <= within
        ]

    actual = rows(
        nearest_neighbours(
            points_df, KnnSearchConfig(3, 3, within=within, cell_size=32, party_size=9)
        )
    )
    assert [row[:3] for row in actual] == expected
    assert [row[3] for row in actual] == pytest.approx(
        [math.dist(points[a], points[b]) for a, _, b in expected]
    )


def test_reduced_search_radius_maintains_high_recall(spark, chance):
    points, points_df = create_points_df(
        spark, [[chance.gauss(0, 1) for _ in range(12)] for _ in range(900)]
    )
    kth_distances = {
        name: sorted(math.dist(vector, other) for other in points.values())[5]
        for name, vector in points.items()
    }
    config = KnnSearchConfig(5, 12, reach=0.5, cell_size=64, party_size=200)
    actual = rows(nearest_neighbours(points_df, config), "name", "distance")
    assert len(actual) == 5 * len(points)
    assert (
        statistics.mean(
            distance <= kth_distances[name] + 1e-12 for name, distance in actual
        )
        > 0.95
    )


def test_proximity_groups_are_exact_when_representative_points_are_inconclusive(
    spark, chance
):
    def generate_cluster(x, y):
        return [[chance.gauss(x, 0.01), chance.gauss(y, 0.01), 0.1] for _ in range(60)]

    connected = [
        *generate_cluster(0.1, 0.2),
        *generate_cluster(1.5, 0.2),
        [0.55, 0.2, 0.1],
    ]
    disconnected = [*generate_cluster(0.2, -9.5), *generate_cluster(1.45, -9.5)]
    scattered = [
        [chance.uniform(5, 15), chance.uniform(-5, 5), chance.random()]
        for _ in range(120)
    ]
    points, points_df = create_points_df(
        spark, [*connected, *disconnected, *scattered, *[[-7, -7, -7]] * 50]
    )

    edges = [
        (a, b)
        for a, b in combinations(points, 2)
        if math.dist(points[a], points[b]) <= 1
    ]
    actual = rows(
        with_proximity_groups(points_df, 1.0, witnesses=2), "name", "component"
    )
    assert to_member_sets(actual) == find_connected_components(points, edges)


def test_match_within_one_edit_agrees_with_all_pairs_levenshtein(spark):
    words = [
        ("".join(letters),)
        for length in range(5)
        for letters in product("a😀é", repeat=length)
    ]
    texts_df = spark.createDataFrame(words * 2, ["text"])
    dictionary_df = spark.createDataFrame(words, ["word"])
    pairs_df = spark.createDataFrame(
        [(*a, *b) for a, b in product(words, words)], ["text", "word"]
    )
    expected_df = pairs_df.withColumn("edits", F.levenshtein("text", "word")).filter(
        "edits <= 1"
    )
    assert rows(match_within_one_edit(texts_df, dictionary_df)) == rows(expected_df)
