"""Weighted MinHash signatures and intersections for sets of TF-IDF weighted terms."""

from __future__ import annotations

import numpy as np
import pandas as pd

from sojourn.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges, find_runs

TERM_DTYPE = np.dtype([("hash", "u8"), ("frequency", "i4"), ("idf", "f4")])

_TERMS_PER_DRAW = 256
_TERMS_PER_PRODUCT = 2048


def make_terms(
    hashes: np.ndarray, frequency: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Build a structured array of terms from their hashes, frequencies and IDFs."""
    terms = np.empty(len(hashes), TERM_DTYPE)
    terms["hash"], terms["frequency"], terms["idf"] = hashes, frequency, idf
    return terms


def from_bytes(packed: bytes) -> np.ndarray:
    """Deserialize the terms of one set."""
    return np.frombuffer(packed, TERM_DTYPE)


def weights(terms: np.ndarray) -> np.ndarray:
    """Return the TF-IDF weight of each term."""
    return terms["frequency"] * terms["idf"].astype(np.float64)


def signature(terms: np.ndarray, size: int) -> np.ndarray:
    """Draw `size` samples from a non-empty set by improved consistent weighted sampling (ICWS).

    Each sample is a hash of a term and its quantized log weight. Two sets produce the same sample
    with a probability equal to their weighted Jaccard similarity.
    """
    sample_idx = np.arange(size)
    multipliers = mix64(np.arange(1, 5 * size + 1)).reshape(5, size, 1) | np.uint64(1)
    min_scores = np.full(size, np.inf, np.float32)
    samples = np.zeros(size, np.uint64)
    for start in range(0, len(terms), _TERMS_PER_DRAW):
        batch = terms[start : start + _TERMS_PER_DRAW]
        bits = (batch["hash"] * multipliers >> np.uint64(41)).astype(np.int32)
        uniform = (bits.astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-23)
        # The step and the scale follow Gamma(2, 1); the phase is uniform.
        step = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        phase = uniform[4]
        levels = np.floor(np.log(weights(batch)).astype(np.float32) / step + phase)
        scores = np.log(scale) - step * (levels - phase + 1)

        min_idx = scores.argmin(axis=1)
        sampled_levels = levels[sample_idx, min_idx].astype(np.int64).astype(np.uint64)
        is_lower = scores[sample_idx, min_idx] < min_scores
        min_scores[is_lower] = scores[sample_idx, min_idx][is_lower]
        samples[is_lower] = (batch["hash"][min_idx] + sampled_levels * GOLDEN_RATIO_64)[
            is_lower
        ]
    return samples


def band_keys(terms: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Return one LSH bucket key for each band of `rows` samples."""
    samples = mix64(
        signature(terms, bands * rows) + np.arange(bands * rows, dtype=np.uint64)
    )
    return samples.reshape(bands, rows).sum(axis=1).astype(np.int64)


def weighted_intersections(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Return the sum of per-term minimum weights for every pair of a left and a right set.

    Each occurrence of a term is expanded into a separate element, so the sum of minima becomes a
    matrix product over the elements present on both sides.
    """
    sets = [*left, *right]
    terms = np.concatenate(sets)
    frequency = terms["frequency"]
    set_idx = np.repeat(
        np.repeat(np.arange(len(sets)), [len(s) for s in sets]), frequency
    )
    occurrence = concat_ranges(np.zeros(len(terms), np.int64), frequency).astype(
        np.uint64
    )
    element_idx, elements = pd.factorize(
        np.repeat(terms["hash"], frequency) + occurrence * GOLDEN_RATIO_64
    )

    is_present = np.zeros((2, len(elements)), bool)
    is_present[(set_idx >= len(left)).astype(np.intp), element_idx] = True
    is_shared = is_present.all(axis=0)
    shared_idx = np.flatnonzero(is_shared[element_idx])
    block_idx, column_idx = np.divmod(
        (np.cumsum(is_shared) - 1)[element_idx], _TERMS_PER_PRODUCT
    )
    shared_idx = shared_idx[np.argsort(block_idx[shared_idx], kind="stable")]
    idf = np.repeat(terms["idf"], frequency)

    intersections = np.zeros((len(left), len(right)))
    for start, count in zip(*find_runs(block_idx[shared_idx])):
        entries = shared_idx[start : start + count]
        matrix = np.zeros((len(sets), column_idx[entries].max() + 1))
        matrix[set_idx[entries], column_idx[entries]] = idf[entries]
        intersections += matrix[: len(left)] @ np.sign(matrix[len(left) :]).T
    return intersections
