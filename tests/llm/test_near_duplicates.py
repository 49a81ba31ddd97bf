"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from sojourn.llm import census, queries, weighted_sets
from sojourn.llm.arrays import mix64
from sojourn.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_colliding_columns_preserved,
    create_dataframe,
    generate_random_words,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import rows, get_sample_folder


def count_shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_clusters(docs):
    """Return each document's id paired with the smallest id in its cluster."""
    bags = {text: count_shingles(text) for _, text in docs}
    doc_frequencies = Counter(shingle for bag in bags.values() for shingle in bag)
    idf = {
        shingle: 1 - math.log(n, 1 + len(bags)) / 2
        for shingle, n in doc_frequencies.items()
    }
    weights = {
        text: sum(n * idf[shingle] for shingle, n in bag.items())
        for text, bag in bags.items()
    }
    clusters = {text: {text} for text in bags}
    for a, b in combinations(bags, 2):
        common = bags[a].keys() & bags[b].keys()
        overlap = sum(
            min(bags[a][shingle], bags[b][shingle]) * idf[shingle] for shingle in common
        )
        if common and overlap >= 0.8 * (weights[a] + weights[b] - overlap):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (n, min(m for m, other in docs if other in clusters[text])) for n, text in docs
    )


def build_weighted_terms(*weights):
    return weighted_sets.make_terms(mix64(np.arange(1, len(weights) + 1)), weights, 1.7)


@pytest.mark.parametrize(
    ("a", "b"),
    [((1, 1, 1), (1, 1, 1)), ((9, 1, 4), (1, 9, 4)), ((5,) * 600, (4,) * 500)],
)
def test_signature_match_rate_approximates_weighted_jaccard(a, b):
    overlap = sum(map(min, a, b))
    signature_a, signature_b = (
        weighted_sets.signature(build_weighted_terms(*weights), 3000)
        for weights in (a, b)
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(
        overlap / (sum(a + b) - overlap), abs=0.03
    )
    assert weighted_sets.weighted_intersections(
        [build_weighted_terms(*a)], [build_weighted_terms(*b)]
    ) == pytest.approx(1.7 * overlap)


@pytest.mark.parametrize(
    "rule",
    [SimilarityConfig(), SimilarityConfig(bands=12, band_rows=1, block_shingles=3000)],
)
def test_clusters_and_transitive_chains_near_threshold_match_brute_force(
    spark, monkeypatch, rule
):
    monkeypatch.setattr(census, "RECORDS_PER_BUCKET", 5000)
    rng, texts = random.Random(4), []
    for _ in range(4):
        variants = [generate_random_words(rng, 150)]
        for _ in range(30):
            variant = list(rng.choice(variants))
            for word in generate_random_words(rng, rng.randint(0, 4)):
                variant[rng.randrange(len(variant))] = word
            variants.append(variant)
        texts += variants
    source_words = generate_random_words(rng, 700)
    repeated_phrase = generate_random_words(rng, 20)
    texts += [
        source_words[start : start + 120] for start in range(0, 500, 9) if start % 108
    ]
    texts += [repeated_phrase * repeats for repeats in (1, 2, 10, 11, 30)]
    rng.shuffle(texts)
    docs = list(enumerate(" ".join(words) for words in texts))

    expected = brute_force_clusters(docs)
    assert 20 < len({class_id for _, class_id in expected}) < len(docs) / 2
    actual = near_duplicate_classes(create_dataframe(spark, DOCS_SCHEMA, docs), rule)
    assert rows(actual, "doc_id", "class_id") == expected


@pytest.mark.parametrize("direct_buckets", [census.DIRECT_BUCKETS, 3])
def test_skewed_near_duplicate_group_forms_one_cluster(
    spark, monkeypatch, direct_buckets
):
    monkeypatch.setattr(census, "RECORDS_PER_BUCKET", 5000)
    monkeypatch.setattr(census, "DIRECT_BUCKETS", direct_buckets)
    rng = random.Random(6)
    original = generate_random_words(rng, 100)
    shared_prefix = generate_random_words(rng, 75)
    texts = [
        original,
        *[[*original[:i], f"edit{i}", *original[i + 1 :]] for i in range(99)],
    ]
    texts += [shared_prefix + generate_random_words(rng, 25) for _ in range(200)]
    docs = create_dataframe(
        spark, DOCS_SCHEMA, list(enumerate(" ".join(words) for words in texts))
    )
    expected = [(doc_id, 0 if doc_id < 100 else doc_id) for doc_id in range(300)]
    assert rows(near_duplicate_classes(docs), "doc_id", "class_id") == expected


@pytest.fixture(scope="module")
def odd_docs(spark):
    words = generate_random_words(random.Random(5), 400_000)
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        *[(4, "Two words")] * 2,
        (5, "two, WORDS."),
        (None, "two words"),
        (6, "words two"),
        (6, "another text under the same id"),
        (None, "without any id"),
        (8, " ".join(words)),
        (7, " ".join(words[:-9000])),
        (9, " ".join(words[:200_000])),
    ]
    return with_colliding_columns(
        create_dataframe(spark, DOCS_SCHEMA, docs), "identity", "component", "copies"
    )


def test_clusters_edge_case_documents(odd_docs):
    assert rows(near_duplicate_classes(odd_docs)) == [
        (None, None, 1),
        (None, 4, 4),
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 1),
        *[(4, 4, 4)] * 2,
        (5, 4, 4),
        *[(6, 6, 1)] * 2,
        (7, 7, 2),
        (8, 7, 2),
        (9, 9, 1),
    ]


def test_keeps_exactly_one_row_per_cluster(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    deduplicated = deduplicated.drop("text").collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [None, 1, 3, 4, 6, 6, 7, 9]
    )
    assert_colliding_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_near_duplicates(create_dataframe(spark, DOCS_SCHEMA, []))) == []


def test_query_matches_brute_force(spark):
    docs = [
        (row["doc_id"], row["text"]) for row in read_sample_rows("documents", "sf0.001")
    ]
    expected = brute_force_clusters(docs)
    assert len({class_id for _, class_id in expected}) < len({text for _, text in docs})
    actual = queries.minhash_near_dedup(spark, get_sample_folder("sf0.001"))
    assert rows(actual, "doc_id", "class_id") == expected
