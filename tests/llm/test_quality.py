"""Test the quality classifier on held-out texts, and the size limits of its training sample."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from sojourn.llm import quality, queries, sampling
from sojourn.llm.quality import score_quality, train_quality_model
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_colliding_columns_preserved,
    create_dataframe,
    generate_random_words,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import rows, get_sample_folder

LABELS_SCHEMA = "doc_id long, quality int"


def generate_clean_text(seed, count=60):
    return " ".join(generate_random_words(random.Random(seed), count))


def generate_low_quality_text(seed, count=60):
    return generate_clean_text(seed, count).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, generate_clean_text(n) if n % 4 else generate_low_quality_text(n))
        for n in range(80)
    ] + [(80, None), (None, "x")]
    labels = [(n, int(n % 4 > 0)) for n in range(81)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (999, 0),
    ]
    return train_quality_model(
        with_colliding_columns(
            create_dataframe(spark, DOCS_SCHEMA, docs + docs[:9]),
            "label",
            "id",
            "quality",
        ),
        with_colliding_columns(
            create_dataframe(spark, LABELS_SCHEMA, labels + labels[:9]), "text", "lot"
        ),
        updates=2000,
    )


def test_scores_edge_case_texts_without_truncation(spark, model):
    long_text = (
        f"{generate_clean_text(1, 30_000)} {generate_low_quality_text(2, 300_000)}"
    )
    texts = [
        generate_clean_text(100),
        generate_clean_text(100),
        generate_low_quality_text(101),
        long_text,
        None,
        "",
        " \n",
    ]
    docs = with_colliding_columns(
        create_dataframe(spark, DOCS_SCHEMA, list(enumerate(texts))),
        "score",
        "Predicted",
    )
    actual = score_quality(docs, model).drop("text").orderBy("doc_id").collect()
    assert [row.predicted for row in actual[:4]] == [1, 1, 0, 0]
    bias_only_score = 1 / (1 + np.exp(model.bias[0] - model.bias[1]))
    assert [row.score for row in actual[4:]] == [pytest.approx(bias_only_score)] * 3
    assert_colliding_columns_preserved(actual)
    assert rows(score_quality(docs.limit(0), model)) == []


def test_score_is_softmax_of_projected_mean_embedding(spark, model):
    text = f"{generate_clean_text(5, 40)} {generate_low_quality_text(6, 20)} {generate_clean_text(5, 10)}"
    ((feature_indices, feature_weights),) = quality._bags_of_features([text])
    exp_logits = np.exp(
        feature_weights @ model.embeddings[feature_indices] @ model.output + model.bias
    )
    actual = score_quality(
        create_dataframe(spark, DOCS_SCHEMA, [(1, text)]), model
    ).first()
    assert actual.score == pytest.approx(exp_logits[1] / exp_logits.sum(), rel=1e-4)


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = create_dataframe(
        spark, DOCS_SCHEMA, [(1, generate_clean_text(1)), (2, None)]
    )
    model = train_quality_model(docs, create_dataframe(spark, LABELS_SCHEMA, labels))
    assert rows(score_quality(docs, model), "score") == [(pytest.approx(score),)] * 2


def test_sample_is_bounded_keeps_rare_labels_and_ignores_input_order(spark):
    labelled = [("common", f"text {n:05}") for n in range(3000)] + [
        ("rare", "only")
    ] * 3000

    def collect_sample(records, max_size):
        df = create_dataframe(spark, "label string, text string", records)
        sampled = sampling.stratified_sample(df, "text", 40)
        return list(zip(*sampling.collect_texts(sampled, max_size)))

    full_sample = collect_sample(labelled, 10**6)
    assert [label for label, _ in full_sample] == ["common"] * 40 + ["rare"]
    assert collect_sample(labelled[::-1], 95) == full_sample[:10] + full_sample[-1:]


def test_query_is_accurate_on_held_out_documents(spark):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows("labels", "sf0.1")
    }
    actual = queries.quality_scores(spark, get_sample_folder("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in actual
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        label_rows = [
            row
            for row in actual
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in label_rows]) > min_recall
