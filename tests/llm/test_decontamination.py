"""Test that the prefix-filtered join finds the same n-grams as a brute-force search."""

from __future__ import annotations

import random
import re

import pytest

from sojourn.llm import decontamination, queries, statements
from sojourn.llm.decontamination import detect_contamination, decontaminate
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_colliding_columns_preserved,
    assert_matches_sql,
    assert_native_plan,
    create_dataframe,
    generate_random_words,
    with_colliding_columns,
)
from tests.support import rows, get_sample_folder

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return tuple(
        re.findall(
            WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
    )


def brute_force_contamination(text, items):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, words(item)) for item_id, item in items):
        size = min(len(item), 10)
        ngrams = {item[i : i + size] for i in range(len(item) - size + 1) if size}
        for start in range(len(doc_words) - size + 1):
            if doc_words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def assert_matches_brute_force(spark, docs, items):
    df = with_colliding_columns(
        create_dataframe(spark, DOCS_SCHEMA, docs), "n_words", "item_id"
    )
    actual = detect_contamination(
        df,
        with_colliding_columns(create_dataframe(spark, ITEMS_SCHEMA, items), "window"),
    ).collect()
    assert len(actual) == len(docs)
    assert_colliding_columns_preserved(actual)
    for row in actual:
        assert (row.n_words, row.hit_words, row.item_ids) == brute_force_contamination(
            row.text, items
        )
    return actual


@pytest.mark.parametrize("broadcast_bytes", [10**7, 0])
def test_two_word_vocabulary_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("sojourn.operators.keyed.BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(8)
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in (7, 8, 9, 10, 11, 16)]
    docs = [(n, " ".join(rng.choices("aAb", k=rng.randint(0, 60)))) for n in range(150)]
    actual = assert_matches_brute_force(spark, docs, items)
    assert 20 < sum(bool(row.hit_words) for row in actual) < 130


def test_edge_case_documents_and_items_match_brute_force(spark, monkeypatch):
    original_materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: assert_native_plan(df) or original_materialize(df),
    )
    twelve_words = "one two three four five six seven eight nine ten eleven twelve"
    filler = " ".join(generate_random_words(random.Random(9), 100_000))
    items = [
        *[(10, twelve_words)] * 2,
        (9, twelve_words.upper()),
        (9, "Émile"),
        (2, "x 2"),
        (3, "x x x"),
        (None, "nobody owns this item here"),
        (4, None),
        (5, " ... "),
    ]
    docs = [
        *[(1, "One_two, three-four\nfive six seven eight nine TEN!")] * 2,
        (1, "one two three four five six seven eight nine"),
        (2, "one two three four five and six seven eight nine ten"),
        (None, "émile Émile Émiles"),
        (3, "x x"),
        (4, "x x x x 2 x"),
        (5, "Nobody owns this item here."),
        (6, None),
        (7, ""),
        (8, f"{filler} {twelve_words}"),
    ]
    assert_matches_brute_force(spark, docs, items)
    clean = decontaminate(
        with_colliding_columns(create_dataframe(spark, DOCS_SCHEMA, docs)),
        create_dataframe(spark, ITEMS_SCHEMA, items),
    )
    assert rows(clean, "doc_id") == [(1,), (2,), (3,), (6,), (7,)]


def test_empty_tables(spark):
    docs = create_dataframe(spark, DOCS_SCHEMA, [(1, "a b")])
    items = create_dataframe(spark, ITEMS_SCHEMA, [(1, "a b")])
    assert rows(detect_contamination(docs, items.limit(0))) == [(1, "a b", 2, [], [])]
    assert rows(detect_contamination(docs.limit(0), items)) == []


def test_query_matches_reference_sql(spark):
    folder = get_sample_folder("sf0.01")
    actual = queries.benchmark_contamination(spark, folder)
    assert_native_plan(actual)
    assert_matches_sql(actual, statements.BENCHMARK_CONTAMINATION, folder)
