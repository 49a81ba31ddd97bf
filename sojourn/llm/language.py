"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and lexicon memberships. Each
document has only one label, so the model is trained on synthetic code-switched sequences spliced
from runs of document words, from which it also learns the transition weights. Prediction runs
forward-backward over every word of a text, in the scan stage and without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.llm import arrays, sampling
from sojourn.llm.chain import forward_backward
from sojourn.llm.frames import utf8, with_fields
from sojourn.llm.sampling import SampleLimit
from sojourn.llm.words import Words, folded_letters, iter_word_batches, hash_to_slot

UNDETERMINED = "und"
TRAINING_SAMPLE = SampleLimit(rows=500, size=1_500_000)

_FEATURE_BITS = 17
_LONGEST_AFFIX = 4
_NGRAM_SIZES = (1, 2, 3)
# Minimum occurrences in a language's sample for a word to be included in its lexicon.
_LEXICON_COUNT = 3

_RUNS_PER_STEP = 256
_RUNS_PER_SEQUENCE = 4
_MEAN_RUN_WORDS = 12
_LEARNING_RATE = 0.2
_WEIGHT_DECAY = 0.01

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, "
    "lang_spans array<struct<start: long, end: long, lang: string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF: `weights[language, feature]`, `transitions` and per-language word hashes."""

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray


def train_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    text_col: str = "text",
    sample_limit: SampleLimit = TRAINING_SAMPLE,
    steps: int = 150,
) -> LanguageModel:
    """Train the model on a sample of each label's texts, capped by `sample_limit`.

    Rows with a null label or no letters are ignored, and duplicate texts count once. If no usable
    rows remain, the model has no languages.
    """
    labelled_df = docs.select(
        F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text")
    )
    labelled_df = labelled_df.filter(F.isnotnull("label"))
    sampled_df = sampling.stratified_sample(labelled_df, "text", sample_limit.rows)
    sample = zip(*sampling.collect_texts(sampled_df, sample_limit.size))
    return _fit([(label, text) for label, text in sample if _has_letter(text)], steps)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_spans`, replacing columns of the same name.

    `lang_pred` is the language with the highest expected fraction of the text's words, with ties
    broken alphabetically, and `score` is that fraction. `lang_spans` holds the character ranges of
    consecutive words with the same most likely language. A text that is null or has no letters gets
    `und` with a score of 0, as does every text if the model has no languages. Predictions depend
    only on the text column.
    """
    prediction = arrays.map_slices(
        partial(_predict, model), utf8(text_col), _PREDICTION_SCHEMA
    )
    return with_fields(docs, prediction, ["lang_pred", "score", "lang_spans"])


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _features(
    words: Words, hashes: np.ndarray, lexicons: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash slot of every feature of `words`."""
    parts = [*words.affixes(_LONGEST_AFFIX), *words.ngrams(_NGRAM_SIZES)]
    for lexicon_id, lexicon in enumerate(lexicons, 1):
        matches = np.flatnonzero(np.isin(hashes, lexicon, assume_unique=True))
        parts += [
            (matches, hashes[matches]),
            (matches, arrays.mix64(np.full(len(matches), lexicon_id))),
        ]
    word_idx, feature_hashes = map(np.concatenate, zip(*parts))
    return word_idx, hash_to_slot(feature_hashes, _FEATURE_BITS)


def _features_by_word(
    words: Words, hashes: np.ndarray, lexicons: list
) -> list[np.ndarray]:
    """Return all feature slots ordered by word, and the number of features per word."""
    parts = []
    for batch in arrays.batch_by_size(words.lengths, 100_000):
        batch_words = Words(words.codes, words.starts[batch], words.lengths[batch])
        word_idx, slots = _features(batch_words, hashes[batch], lexicons)
        parts.append(
            (slots[np.argsort(word_idx, kind="stable")], np.bincount(word_idx))
        )
    return [np.concatenate(part) for part in zip(*parts)]


def _sum_by(
    group_ids: np.ndarray, matrix: np.ndarray, columns: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the selected `columns` of `matrix` by `group_ids` into `num_groups` output columns."""
    return np.stack(
        [np.bincount(group_ids, row.take(columns), num_groups) for row in matrix]
    )


def _fit(sample: list[tuple[str, str]], steps: int) -> LanguageModel:
    """Maximise the conditional likelihood of spliced sequences with AdaGrad."""
    languages = sorted({label for label, _ in sample})
    weights = np.zeros((len(languages), 1 << _FEATURE_BITS))
    transitions = np.zeros((len(languages), len(languages)))
    if not languages:
        return LanguageModel([], [], weights, transitions)

    texts = [text for _, text in sample]
    (batch,) = iter_word_batches(
        texts, folded_letters, size=sum(len(text) + 1 for text in texts)
    )
    vocabulary, hashes, token_ids = batch.words.distinct()
    labels = np.array([languages.index(label) for label, _ in sample])[batch.text]
    lexicons = [
        hashes[
            np.bincount(token_ids[labels == lang_id], minlength=len(hashes))
            >= _LEXICON_COUNT
        ]
        for lang_id in range(len(languages))
    ]
    slots, feature_counts = _features_by_word(vocabulary, hashes, lexicons)
    offsets = arrays.lengths_to_offsets(feature_counts)

    rng = np.random.default_rng(0)
    language_runs = arrays.find_runs(labels)
    weight_grad_sq = np.ones_like(weights)
    transition_grad_sq = np.ones_like(transitions)
    for _ in range(steps):
        positions, is_start = _splice(*language_runs, rng)
        word_ids, word_idx = np.unique(token_ids[positions], return_inverse=True)
        feature_to_word = np.repeat(np.arange(len(word_ids)), feature_counts[word_ids])
        features = slots[
            arrays.concat_ranges(offsets[word_ids], feature_counts[word_ids])
        ]
        active_slots, slot_idx = np.unique(features, return_inverse=True)
        scores = _sum_by(
            feature_to_word, weights[:, active_slots], slot_idx, len(word_ids)
        )
        marginals, expected_transitions = forward_backward(
            scores[:, word_idx], transitions, is_start
        )

        observed = np.eye(len(languages))[:, labels[positions]]
        errors = _sum_by(
            word_idx, observed - marginals, np.arange(len(word_idx)), len(word_ids)
        )
        gradient = (
            _sum_by(slot_idx, errors, feature_to_word, len(active_slots))
            - _WEIGHT_DECAY * weights[:, active_slots]
        )
        weight_grad_sq[:, active_slots] += gradient**2
        weights[:, active_slots] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[:, active_slots])
        )

        gradient = (observed[:, :-1] * ~is_start[1:]) @ observed[
            :, 1:
        ].T - expected_transitions
        transition_grad_sq += gradient**2
        transitions += _LEARNING_RATE * gradient / np.sqrt(transition_grad_sq)
    return LanguageModel(languages, lexicons, weights, transitions)


def _splice(starts: np.ndarray, counts: np.ndarray, rng: np.random.Generator) -> tuple:
    """Sample single-language runs of words and return their positions and a sequence-start mask."""
    lang_ids = rng.integers(len(starts), size=_RUNS_PER_STEP)
    lengths = np.minimum(
        rng.geometric(1 / _MEAN_RUN_WORDS, _RUNS_PER_STEP), counts[lang_ids]
    )
    run_starts = starts[lang_ids] + rng.integers(counts[lang_ids] - lengths + 1)
    is_start = np.zeros(lengths.sum(), bool)
    is_start[arrays.lengths_to_offsets(lengths)[:-1:_RUNS_PER_SEQUENCE]] = True
    return arrays.concat_ranges(run_starts, lengths), is_start


def _score_words(model: LanguageModel, texts: list[str]) -> list[np.ndarray]:
    """Return each word's per-language scores, text index, start offset and end offset."""
    parts = []
    for words, text_idx, offsets in iter_word_batches(texts, folded_letters):
        vocabulary, hashes, token_ids = words.distinct()
        word_idx, slots = _features(vocabulary, hashes, model.lexicons)
        scores = _sum_by(word_idx, model.weights, slots, len(hashes)).take(
            token_ids, axis=1
        )
        parts.append((scores, text_idx, offsets, offsets + words.lengths))
    return [np.concatenate(part, axis=-1) for part in zip(*parts)]


def _predict(model: LanguageModel, contents: pa.Array) -> pa.Array:
    texts = [text if _has_letter(text) else "" for text in arrays.decoded(contents)]
    labels = pa.array([*model.languages, UNDETERMINED])
    if model.languages:
        scores, text_idx, starts, ends = _score_words(model, texts)
        marginals, _ = forward_backward(
            scores, model.transitions, np.diff(text_idx, prepend=-1) != 0
        )
    else:
        marginals, (text_idx, starts, ends) = np.empty((1, 0)), np.empty(
            (3, 0), np.int64
        )

    word_counts = np.bincount(text_idx, minlength=len(texts))
    fractions = _sum_by(
        text_idx, marginals, np.arange(len(text_idx)), len(texts)
    ) / np.maximum(word_counts, 1)
    word_langs = marginals.argmax(axis=0)
    run_starts, run_lengths = arrays.find_runs(text_idx * len(labels) + word_langs)
    spans = arrays.struct_array(
        start=starts[run_starts],
        end=ends[run_starts + run_lengths - 1],
        lang=labels.take(word_langs[run_starts]),
    )
    return arrays.struct_array(
        lang_pred=labels.take(
            np.where(word_counts > 0, fractions.argmax(axis=0), len(model.languages))
        ),
        score=fractions.max(axis=0).clip(0, 1),
        lang_spans=arrays.list_array(
            spans, np.bincount(text_idx[run_starts], minlength=len(texts))
        ),
    )
