"""Vectorized tokenization and hashing of words and their character n-grams."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from sojourn.llm.arrays import (
    GOLDEN_RATIO_64,
    SLICE_SIZE,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE = re.compile(r"\s")
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))

# Maps a character to its normalized form, or to "" if it is a word delimiter.
Alphabet = Callable[[str], str]


def folded_letters(character: str) -> str:
    """Keep letters (lowercased) and combining marks, and treat anything else as a delimiter."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else ""


def folded_letters_and_digits(character: str) -> str:
    """Normalize like `folded_letters`, but also keep numeric characters."""
    return character if character.isnumeric() else folded_letters(character)


def as_written(character: str) -> str:
    """Treat whitespace as a delimiter and keep all other characters unchanged."""
    return "" if character.isspace() else character


class Words(NamedTuple):
    """Words stored as ranges of a code point array, each with a zero before and after it."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        terms = np.cumprod(np.full(len(self.codes), GOLDEN_RATIO_64))
        terms *= self.codes
        shifts = np.cumprod(
            _GOLDEN_INVERSE ** np.diff(self.starts, prepend=0).astype(np.uint64)
        )
        return mix64(np.add.reduceat(terms, self.starts) * shifts)

    def distinct(self) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the distinct words, their hashes, and each original word's index into them."""
        inverse, hashes = pd.factorize(self.hashes())
        unique_idx = np.empty(len(hashes), np.int64)
        unique_idx[inverse] = np.arange(len(inverse))
        return (
            Words(self.codes, self.starts[unique_idx], self.lengths[unique_idx]),
            hashes,
            inverse,
        )

    def ngrams(self, sizes: Iterable[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and n-gram hashes per size. Word boundaries count as characters."""
        padded = self.codes[concat_ranges(self.starts - 1, self.lengths + 2)].astype(
            np.uint64
        )
        word_idx = np.repeat(np.arange(len(self.starts)), self.lengths + 2)
        hashes = np.full(len(padded) + 1, GOLDEN_RATIO_64)
        requested_sizes = set(sizes)
        for size in range(1, max(requested_sizes) + 1):
            hashes = (hashes[:-1] ^ padded[size - 1 :]) * GOLDEN_RATIO_64
            if size in requested_sizes:
                in_word = word_idx[: len(hashes)] == word_idx[size - 1 :]
                yield word_idx[size - 1 :][in_word], hashes[in_word]

    def affixes(self, max_length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and hashes of prefixes and suffixes up to `max_length` characters."""
        for step, edges in ((1, self.starts), (-1, self.starts + self.lengths - 1)):
            word_idx = np.arange(len(edges))
            hashes = mix64(np.full(len(edges), step + 2))
            for size in range(max_length):
                long_enough = self.lengths[word_idx] > size
                word_idx = word_idx[long_enough]
                hashes = (
                    hashes[long_enough] ^ self.codes[edges[word_idx] + step * size]
                ) * GOLDEN_RATIO_64
                yield word_idx, hashes


class WordBatch(NamedTuple):
    """A batch of consecutive words, each with its source text's index and its offset in it."""

    words: Words
    text: np.ndarray
    offset: np.ndarray


def iter_word_batches(
    texts: list[str], alphabet: Alphabet, size: int = 2 * SLICE_SIZE
) -> Iterator[WordBatch]:
    """Yield the words of `texts` in order, in one or more batches of about `size` characters.

    Only texts longer than `size` are split across batches. Splits fall on whitespace, at positions
    that do not depend on the other texts.
    """
    joined = " ".join(texts)
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    start = 0
    while start <= len(joined):
        end = text_starts[np.searchsorted(text_starts, start + size, "right") - 1] - 1
        if end < start:
            space_match = _SPACE.search(joined, start + size)
            end = space_match.start() if space_match else len(joined)
        words = _tokenize(f" {joined[start:end]} ", alphabet)
        offsets = words.starts + (start - 1)
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(offsets, text_starts))
        )
        yield WordBatch(words, text_idx, offsets - text_starts[text_idx])
        start = end + 1


def hash_to_slot(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to an index in a table of `2 ** bits` slots."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int32)


def _tokenize(text: str, alphabet: Alphabet) -> Words:
    raw_codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    lookup = np.zeros(raw_codes.max() + 1, np.uint32)
    lookup[raw_codes] = 1
    for code in np.flatnonzero(lookup):
        lookup[code] = ord(alphabet(chr(code)) or "\0")
    codes = lookup[raw_codes]
    in_word = codes != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return Words(codes, boundaries[::2], boundaries[1::2] - boundaries[::2])
