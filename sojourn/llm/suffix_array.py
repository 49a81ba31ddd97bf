"""Suffix array and permuted longest-common-prefix (PLCP) array construction for a single shard.

Sorting uses SA-IS (Nong, Zhang and Chan, "Linear suffix array construction by almost pure
induced-sorting", 2009). The PLCP array is built from irreducible LCP values (Kärkkäinen, Manzini and
Puglisi, "Permuted longest-common-prefix array", 2009).
"""

from __future__ import annotations

import numpy as np

from sojourn.llm.arrays import find_runs


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the byte array `data`, in lexicographic order."""
    if not len(data):
        return np.empty(0, np.int32)
    text = np.zeros(len(data) + 1, np.uint16)
    text[:-1] = data.astype(np.uint16) + 1
    return _sort_suffixes(text)[1:]


def permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's LCP length with its predecessor in `suffixes`.

    If both suffixes are preceded by the same byte, the value is reducible: it is one less than at
    the previous position. Only irreducible pairs are compared, eight bytes at a time.
    """
    size = len(data)
    predecessor = np.full(size, size, np.int32)
    predecessor[suffixes[1:]] = suffixes[:-1]
    positions = np.arange(size, dtype=np.int32)
    reducible = (np.roll(data, 1) == data[predecessor - 1]) & (
        np.diff(predecessor, prepend=size) == 1
    )

    words = sliding_uint64_view(np.concatenate([data, np.zeros(8, np.uint8)]))
    match_end = positions.copy()
    active = np.flatnonzero(~reducible)
    pos, pred_pos = active, predecessor[active]
    while len(active):
        difference = words[pos] ^ words[pred_pos]
        equal_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(pos, pred_pos))
        match_end[active] = pos + step
        full_match = step == 8
        active = active[full_match]
        pos = pos[full_match] + 8
        pred_pos = pred_pos[full_match] + 8
    return np.maximum.accumulate(match_end) - positions


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of each eight-byte sliding window as a little-endian integer."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of `text`, which must end with a unique zero sentinel."""
    is_s_type = _classify_suffixes(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)
    suffixes = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )

    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[suffixes[is_lms[suffixes]]]
    ranks = _name_substrings(text, lms_positions, lms_order)
    all_unique = ranks.max() == len(lms_positions) - 1
    return _induced_sort(
        text,
        is_s_type,
        lms_positions[lms_order if all_unique else _sort_suffixes(ranks)],
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols has one type."""
    starts, lengths = find_runs(text)
    symbols = text[starts]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), lengths)


def _name_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring; equal ones share a rank."""
    starts = lms_positions[lms_order]
    spans = np.diff(lms_positions, append=lms_positions[-1])[lms_order]
    equals_next = spans[1:] == spans[:-1]
    active, offset = np.flatnonzero(equals_next), 0
    while len(active):
        symbols_match = (
            text[starts[active] + offset] == text[starts[active + 1] + offset]
        )
        equals_next[active] = symbols_match
        active = active[symbols_match & (spans[active] > offset)]
        offset = offset + 1
    ranks = np.zeros(
        len(lms_positions), np.min_scalar_type(len(equals_next) - equals_next.sum())
    )
    ranks[lms_order[1:]] = np.cumsum(~equals_next)
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the suffix order from `sorted_lms`: L-type left to right, then S-type in reverse."""
    bucket_sizes = np.bincount(text)
    bucket_ends = np.cumsum(bucket_sizes)
    s_type_counts = np.bincount(text[is_s_type], minlength=len(bucket_sizes))
    sub_bucket_sizes = np.stack(
        [bucket_sizes - s_type_counts, s_type_counts], axis=1
    ).ravel()
    s_type_slots = np.repeat(
        np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes
    )

    suffixes = np.zeros(len(text), np.int32)
    suffixes[_claim_slots(bucket_ends - s_type_counts, text[sorted_lms])] = sorted_lms
    _sweep(suffixes, text, ~is_s_type, bucket_ends - bucket_sizes, ~s_type_slots)
    _sweep(suffixes[::-1], text, is_s_type, len(text) - bucket_ends, s_type_slots[::-1])
    return suffixes


def _sweep(
    suffixes: np.ndarray,
    text: np.ndarray,
    type_mask: np.ndarray,
    heads: np.ndarray,
    is_empty: np.ndarray,
) -> None:
    """Scan `suffixes`, inserting each text predecessor in `type_mask` at the head of its bucket.

    All entries before the first empty slot are final, so they are processed in one vectorized step.
    """
    should_induce = np.append(False, type_mask[:-1])
    pending = bytearray(np.append(is_empty, True).tobytes())
    pending_view = np.frombuffer(pending, np.uint8)
    block_start = 0
    while (block_end := pending.find(1, block_start)) > block_start:
        block = suffixes[block_start:block_end]
        induced = block[should_induce.take(block)] - 1
        symbols = text.take(induced)
        symbol_order = symbols.argsort(kind="stable")
        slots = _claim_slots(heads, symbols.take(symbol_order))
        suffixes[slots] = induced.take(symbol_order)
        pending_view[slots] = 0
        block_start = block_end


def _claim_slots(heads: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Allocate the next free bucket slots for the sorted `symbols`, advancing `heads` in place."""
    index = np.arange(len(symbols))
    run_start = index.copy()
    run_start[1:] *= symbols[1:] != symbols[:-1]
    slots = heads.take(symbols) + index - np.maximum.accumulate(run_start)
    np.add.at(heads, symbols, 1)
    return slots
