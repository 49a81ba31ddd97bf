"""A fastText-style quality classifier on embeddings of hashed words and character n-grams.

A document is represented by the mean of its feature embeddings, which a softmax layer classifies
(Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text classification", 2017).
Case and punctuation are preserved because they often signal low-quality text. Mean pooling does
not capture repetition, so each word has an extra recency feature: the distance to its previous
occurrence. Scoring uses every feature of a text and runs in the scan stage, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.llm import arrays, sampling
from sojourn.llm.frames import pack_row, unpack_row, utf8
from sojourn.llm.sampling import SampleLimit
from sojourn.llm.words import Words, as_written, iter_word_batches, hash_to_slot
from sojourn.storage.scratch import materialize

TRAINING_SAMPLE = SampleLimit(rows=1500, size=5_000_000)
LABELS = (0, 1)

_FEATURE_BITS = 18
_NGRAM_SIZES = (2, 3, 4)
# Inclusive bucket upper bounds for the distance, in words, to a word's previous occurrence.
_RECENCY_STEPS = (1, 2, 4, 8, 16, 32, 64)
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """An embedding for each hashed feature, and the softmax layer's `output` weights and `bias`."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    text_col: str = "text",
    id_col: str = "doc_id",
    sample_limit: SampleLimit = TRAINING_SAMPLE,
    embedding_dim: int = 8,
    updates: int = 10_000,
) -> QualityModel:
    """Train the model on a sample of the documents labelled 0 or 1, capped by `sample_limit`.

    Training is class-balanced, and the bias is then corrected for the true class prior. Other or
    null labels, null ids and labels without a matching document are ignored. Duplicate labels count
    once, and if several texts share an id, the lexicographically smallest is used. With no labels
    at all, every score is 0.5.
    """
    labels_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    texts_df = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labels_df = labels_df.filter(F.col("label").isin(*LABELS)).distinct()
    labels_df = materialize(
        labels_df.join(texts_df.select("id").distinct(), "id", "left_semi")
    )
    label_counts = dict(labels_df.groupBy("label").count().collect())
    # Safe to broadcast: at most `sample_limit.rows` ids for each of the two labels.
    sampled_df = F.broadcast(
        sampling.stratified_sample(labels_df, "id", sample_limit.rows)
    )
    targets, contents = sampling.collect_texts(
        texts_df.join(sampled_df, "id"), sample_limit.size
    )

    model = _fit(
        np.array(targets, np.int64), _bags_of_features(contents), embedding_dim, updates
    )
    log_prior = np.log([label_counts.get(label, 0) + 1 for label in LABELS])
    return QualityModel(model.embeddings, model.output, model.bias + log_prior)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`, which is 1 if `score >= threshold`.

    Columns of the same name are replaced. Scores depend only on the text column. A text that is
    null or has no words maps to the zero vector, so its score comes from the bias alone.
    """
    # The layer is linear, so apply it once per embedding instead of once per document mean.
    votes = (model.embeddings @ (model.output[:, 1] - model.output[:, 0])).astype(
        np.float64
    )
    score_batch = partial(_score, votes, model.bias[1] - model.bias[0])
    scored_df = pack_row(
        docs, score=arrays.map_slices(score_batch, utf8(text_col), "double")
    )
    return unpack_row(
        scored_df,
        score=F.col("score"),
        predicted=(F.col("score") >= threshold).cast("int"),
    )


def _features(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash slot of every whole-word and character n-gram feature."""
    parts = [(np.arange(len(hashes)), hashes), *words.ngrams(_NGRAM_SIZES)]
    word_idx, feature_hashes = map(np.concatenate, zip(*parts))
    return word_idx, hash_to_slot(feature_hashes, _FEATURE_BITS)


def _recency_features(token_ids: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return a slot per word for the bucketed distance to its previous occurrence in its text."""
    order = np.argsort(token_ids, kind="stable")
    previous, current = order[:-1], order[1:]
    is_repeat = (token_ids[previous] == token_ids[current]) & (
        text_idx[previous] == text_idx[current]
    )
    buckets = np.full(len(token_ids), len(_RECENCY_STEPS))
    buckets[current[is_repeat]] = np.searchsorted(
        _RECENCY_STEPS, (current - previous)[is_repeat]
    )
    return hash_to_slot(arrays.mix64(buckets + 1), _FEATURE_BITS)


def _bags_of_features(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature slots and their relative frequencies."""
    bags = []
    for text in texts:
        slots = []
        for words, text_idx, _ in iter_word_batches([text], as_written):
            _, hashes, token_ids = words.distinct()
            slots += [
                _features(words, hashes[token_ids])[1],
                _recency_features(token_ids, text_idx),
            ]
        unique_slots, counts = np.unique(np.concatenate(slots), return_counts=True)
        bags.append((unique_slots, (counts / counts.sum()).astype(np.float32)))
    return bags


def _fit(
    targets: np.ndarray, bags: list, embedding_dim: int, updates: int
) -> QualityModel:
    """Minimise cross-entropy with SGD, one text at a time, with linear learning rate decay."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << _FEATURE_BITS, embedding_dim), np.float32)
    output = rng.normal(0, embedding_dim**-0.5, (embedding_dim, len(LABELS))).astype(
        np.float32
    )
    bias = np.zeros(len(LABELS), np.float32)
    if len(set(targets)) < len(LABELS):
        return QualityModel(embeddings, output, bias)

    indices_by_label = [
        rng.permutation(np.flatnonzero(targets == label)) for label in LABELS
    ]
    order = np.stack(
        [np.resize(indices, updates // len(LABELS)) for indices in indices_by_label],
        axis=1,
    ).ravel()
    for lr, example in zip(
        np.linspace(_LEARNING_RATE, 0, len(order), dtype=np.float32), order
    ):
        slots, frequencies = bags[example]
        vectors = embeddings.take(slots, axis=0)
        mean = frequencies @ vectors
        logits = mean @ output + bias
        error = -np.exp(logits - np.logaddexp.reduce(logits))
        error[targets[example]] += 1
        # Scale the step so that the update to the mean is independent of the number of features.
        step_size = lr / max(frequencies @ frequencies, np.float32(1e-12))
        embeddings[slots] = vectors + np.outer(
            frequencies, step_size * (output @ error)
        )
        output += lr * np.outer(mean, error)
        bias += lr * error
    return QualityModel(embeddings, output, bias)


def _score(votes: np.ndarray, bias: float, contents: pa.Array) -> pa.Array:
    logit_sums, feature_counts = np.zeros((2, len(contents)))
    for words, text_idx, _ in iter_word_batches(arrays.decoded(contents), as_written):
        vocabulary, hashes, token_ids = words.distinct()
        word_idx, slots = _features(vocabulary, hashes)
        word_logits = np.bincount(word_idx, votes.take(slots))[token_ids] + votes.take(
            _recency_features(token_ids, text_idx)
        )
        logit_sums += np.bincount(text_idx, word_logits, len(contents))
        feature_counts += np.bincount(
            text_idx, np.bincount(word_idx)[token_ids] + 1, len(contents)
        )
    logits = logit_sums / np.maximum(feature_counts, 1) + bias
    return pa.array(np.exp(-np.logaddexp(0, -logits)))
