"""Test forward-backward against brute force, and language identification on held-out texts."""

from __future__ import annotations

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from sojourn.llm import queries
from sojourn.llm.chain import forward_backward
from sojourn.llm.language import identify_languages, train_language_model
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_colliding_columns_preserved,
    create_dataframe,
    generate_random_words,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import rows, get_sample_folder

LABELLED_SCHEMA = "lang string, text string"
ALPHABETS_BY_LANGUAGE = {"north": "aeikmnrst", "south": "aeolmnpué"}


def generate_text(language, count, seed=0):
    words = generate_random_words(
        random.Random(seed), count, ALPHABETS_BY_LANGUAGE[language]
    )
    return " ".join("ma" if i % 5 == 2 else word for i, word in enumerate(words))


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        (name, generate_text(name, 80, seed))
        for name in ALPHABETS_BY_LANGUAGE
        for seed in range(1, 40)
    ]
    edge_cases = [
        (None, generate_text("north", 50)),
        ("north", None),
        ("digits", "1 2 3"),
        *labelled[:3],
    ]
    docs = create_dataframe(spark, LABELLED_SCHEMA, labelled + edge_cases)
    return train_language_model(with_colliding_columns(docs, "label", "lot"))


@pytest.mark.parametrize("lengths", [[1], [6], [3, 1, 1, 6, 2, 5, 4, 6, 6, 3]])
def test_forward_backward_matches_brute_force(lengths):
    rng = np.random.default_rng(1)
    bounds = np.cumsum([0, *lengths])
    scores = rng.normal(0, 2, (3, bounds[-1]))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise(bounds):
        paths = np.array(list(product(range(3), repeat=end - start)))
        positions = np.arange(start, end)
        weights = np.exp(
            scores[paths, positions].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(
        scores, transitions, np.isin(np.arange(bounds[-1]), bounds)
    )
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_model_learns_to_prefer_same_language_transitions(model):
    assert model.languages == ["north", "south"]
    assert (
        model.transitions.diagonal().min() > model.transitions[[0, 1], [1, 0]].max() + 1
    )


def test_splits_code_switched_text_at_language_boundaries(spark, model):
    parts = [
        generate_text("north", 30),
        generate_text("south", 10),
        generate_text("north", 20),
    ]
    docs = create_dataframe(
        spark, DOCS_SCHEMA, [(1, "😀 other"), (2, "😀 " + ". ".join(parts))]
    ).coalesce(1)
    _, row = identify_languages(docs, model).collect()
    actual = [(span.lang, row.text[span.start : span.end]) for span in row.lang_spans]
    assert actual == list(zip(["north", "south", "north"], parts))
    assert (row.lang_pred, row.score) == ("north", pytest.approx(50 / 60, abs=0.02))


def test_classifies_edge_case_texts_without_truncation(spark, model):
    long_text = f"{generate_text('north', 200_000)} {generate_text('south', 300_000)}"
    texts = [
        None,
        "",
        "12 … \u0301",
        *[generate_text("south", 9).upper()] * 2,
        long_text,
        "語",
    ]
    docs = with_colliding_columns(
        create_dataframe(spark, DOCS_SCHEMA, list(enumerate(texts))), "score", "lang"
    )
    actual = (
        identify_languages(docs, model)
        .drop("text", "lang_spans")
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in actual[:3]] == [("und", 0)] * 3
    assert [row.lang_pred for row in actual[3:6]] == ["south"] * 3
    assert actual[5].score == pytest.approx(0.6, abs=0.02)
    assert actual[6].lang_pred in ALPHABETS_BY_LANGUAGE
    assert_colliding_columns_preserved(actual)
    assert rows(identify_languages(docs.limit(0), model)) == []


def test_model_without_labels_predicts_undetermined(spark):
    model = train_language_model(create_dataframe(spark, LABELLED_SCHEMA, []))
    actual = identify_languages(
        create_dataframe(spark, DOCS_SCHEMA, [(1, "some words")]), model
    )
    assert rows(actual, "lang_pred", "score", "lang_spans") == [("und", 0, [])]


def test_query_is_accurate_on_held_out_documents(spark):
    true_labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    actual = queries.language_id(spark, get_sample_folder("sf0.01")).collect()
    assert len(actual) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in actual
    )
    assert all(0 <= row.score <= 1 for row in actual)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in actual if row.held_out]
        )
        > 0.98
    )
