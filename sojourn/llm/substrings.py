"""Exact substring deduplication using sharded suffix arrays.

A window is `length` consecutive bytes, and its anchor (minimizer) is its fixed-size substring with
the smallest hash. Equal windows have equal anchors, so sharding by anchor puts all occurrences of a
window in the same suffix array, and no cross-shard comparison is needed.

1. Consecutive windows that share an anchor form a segment. Anchors are counted across the corpus,
   and only segments with duplicate anchors are extracted from their documents.
2. Hot anchors are too frequent for one shard, so their windows are partitioned individually by
   window hash. Segments are deduplicated first, keeping the earliest, so frequent copies are cheap.
3. Each shard groups equal windows using its suffix and LCP arrays. All but the earliest window in
   each group are duplicates, and their ranges are joined back to their documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.llm import arrays
from sojourn.llm.census import PACKED_BLOCK_SCHEMA, FingerprintCounter
from sojourn.llm.frames import ROW, frugal, pack_row, unpack_row, utf8
from sojourn.llm.suffix_array import permuted_lcp, suffix_array
from sojourn.operators.keyed import join_lookup
from sojourn.storage.scratch import materialize, materialized

SHARD_BYTES = 1 << 20
# Anchors with more occurrences than this have their windows partitioned individually to avoid skew.
HOT_ANCHOR_THRESHOLD = 2048
# Number of windows hashed per block, sized to fit in the CPU cache.
_BLOCK = 1 << 16
# Approximate number of windows per segment for text with a short period.
_PERIODIC_SEGMENT_SIZE = 1024

# A document is identified by its `rank` in the corpus and its `key`, a hash of its text.
_RANGE_COLUMNS = ["rank", "key", "start", "size"]
_RANGE_SCHEMA = "rank long, key long, start int, size int"
_SEGMENT_SCHEMA = f"{_RANGE_SCHEMA}, anchor int, content binary"
_LOCATION_DTYPE = np.dtype(
    [("start", "i4"), ("size", "i4"), ("anchor", "i4"), ("crowded", "?")]
)
_RESULT_SCHEMA = "kept binary, removed_spans array<struct<start: long, end: long>>"
_EARLIEST_FIRST = [("rank", "ascending"), ("key", "ascending"), ("start", "ascending")]


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 100,
    text: str = "text",
    doc_id: str = "doc_id",
    crowded: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that occurs earlier in the corpus.

    An occurrence is earlier if it has a smaller `doc_id`, or a smaller offset in the same document.
    Substrings are matched against the original input, may overlap, and never span documents. Every
    row is returned with two added columns, which replace any of the same name: `kept`, the
    remaining UTF-8 bytes (a removal can split a character), and `removed_spans`, the maximal
    removed byte ranges. `crowded` is the hot anchor threshold; it affects sharding, not the result.

    Null text is treated as empty, and text shorter than `length` is unchanged. Null ids sort last.
    Rows with the same id and text count as one document and get the same result. Different texts
    with the same id are ordered by hash.
    """
    if length < 1:
        raise ValueError("length must be positive")
    rank = F.coalesce(F.col(doc_id).cast("long"), F.lit(np.iinfo(np.int64).max))
    packed_df = pack_row(docs, rank=rank, key=F.xxhash64(utf8(text)))
    content = utf8(F.col(ROW)[text])
    texts_df = packed_df.select("rank", "key", content.alias("content"))
    with frugal(docs.sparkSession), materialized(
        _candidate_locations(texts_df, length, crowded)
    ) as locations_df:
        duplicates_df = materialize(_duplicate_ranges(texts_df, locations_df, length))
    remove_udf = F.arrow_udf(
        _remove_ranges_in_batches, _RESULT_SCHEMA
    ).asNondeterministic()
    result_df = join_lookup(packed_df, duplicates_df, ["rank", "key"]).withColumn(
        "result", remove_udf(content, "repeats")
    )
    return unpack_row(
        result_df,
        kept=F.col("result.kept"),
        removed_spans=F.col("result.removed_spans"),
    )


def _candidate_locations(texts_df: DataFrame, length: int, crowded: int) -> DataFrame:
    """Return, per `key`, the packed locations (`places`) of segments with a duplicate anchor."""
    total_bytes = texts_df.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    fields = [("key", "i8"), ("start", "i4"), ("size", "i4")]
    counter = FingerprintCounter(
        texts_df.sparkSession,
        2 * total_bytes / (length - _anchor_bytes(length) + 2),
        fields,
    )
    sorted_df = texts_df.select("key", "content").sortWithinPartitions("key")
    anchors_df = sorted_df.mapInArrow(
        partial(_emit_anchors, counter, length), PACKED_BLOCK_SCHEMA
    )
    collect_locations = partial(_duplicate_anchor_locations, counter, crowded)
    return (
        counter.count(anchors_df)
        .mapInArrow(collect_locations, "key long, places binary")
        .distinct()
    )


def _duplicate_ranges(texts_df: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """Return the duplicate byte ranges (`repeats`) of each document that has any."""
    # Early deduplication depends on row order, so sort to keep task retries deterministic.
    return (
        join_lookup(texts_df, places, ["key"], "inner")
        .sortWithinPartitions("key", "rank")
        .mapInArrow(partial(_extract_segments, length), _SEGMENT_SCHEMA)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_find_duplicates, length), _RANGE_SCHEMA)
        .groupBy("rank", "key")
        .agg(F.collect_set(F.struct("start", "size")).alias("repeats"))
    )


def _anchor_bytes(length: int) -> int:
    """Choose an anchor size that rarely matches by chance yet is shared by many adjacent windows."""
    return 1 << max(0, (length // 3).bit_length() - 1)


def _string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the `size`-byte substring at each position using prefix doubling."""
    hashes = (data + np.uint64(1)) * arrays.GOLDEN_RATIO_64
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        prefix_hashes = hashes[:-step]
        hashes = ((prefix_hashes >> np.uint64(29)) ^ prefix_hashes) + hashes[step:]
        hashes *= arrays.GOLDEN_RATIO_64
        covered += step
    return hashes


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _anchored_runs(
    data: np.ndarray, window_mask: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Group the windows in `window_mask` into segments; return their anchors, starts and sizes."""
    anchor_size = _anchor_bytes(length)
    index_mask = np.uint64(0xFFFFFFFF)
    blocks = []
    for offset in range(0, len(data) - length + 1, _BLOCK):
        hashes = _string_hashes(
            data[offset : offset + _BLOCK + length - 1], anchor_size
        )
        indexed_hashes = (hashes & ~index_mask) | np.arange(
            len(hashes), dtype=np.uint64
        )
        windows = np.flatnonzero(window_mask[offset : offset + _BLOCK])
        minima = _window_minima(indexed_hashes, length - anchor_size + 1)[windows]
        run_starts, counts = arrays.find_runs(minima)
        anchor_idx = (minima[run_starts] & index_mask).astype(np.int64)
        blocks.append(
            (
                offset + anchor_idx,
                hashes[anchor_idx],
                offset + windows[run_starts],
                counts,
            )
        )
    position, anchor, start, counts = map(np.concatenate, zip(*blocks))
    run_starts, _ = arrays.find_runs(position)
    return (
        arrays.mix64(anchor[run_starts]),
        start[run_starts],
        np.add.reduceat(counts, run_starts) + length - 1,
    )


def _emit_anchors(
    census: FingerprintCounter, length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    origin_ids = census.homes()
    for batch in batches:
        for rows in arrays.batch_slices(batch["content"], 8 * arrays.SLICE_SIZE):
            data, offsets = arrays.flatten_binary(batch["content"][rows])
            tail_sizes = np.minimum(np.diff(offsets), length - 1)
            window_mask = np.ones(len(data), bool)
            window_mask[arrays.concat_ranges(offsets[1:] - tail_sizes, tail_sizes)] = (
                False
            )
            if window_mask.any():
                anchor, start, size = _anchored_runs(data, window_mask, length)
                doc_idx = np.searchsorted(offsets, start, "right") - 1
                key = batch["key"][rows].to_numpy()[doc_idx]
                start = start - offsets[doc_idx]
                segments = census.records(anchor, key=key, start=start, size=size)
                yield census.send(
                    next(origin_ids), _merge_periodic_segments(segments, doc_idx)
                )


def _merge_periodic_segments(segments: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Merge the many short, consecutive segments that periodic text produces for one anchor.

    The first segment stays separate so that the anchor still counts as a duplicate.
    """
    is_repeat = np.append(
        False, (np.diff(segments["fingerprint"]) == 0) & (np.diff(doc_idx) == 0)
    )
    same_block = np.diff(segments["start"] // _PERIODIC_SEGMENT_SIZE, prepend=-1) == 0
    run_starts = np.flatnonzero(~(is_repeat & np.roll(is_repeat, 1) & same_block))
    merged = segments.take(run_starts)
    merged["size"] = (
        np.maximum.reduceat(segments["start"] + segments["size"], run_starts)
        - merged["start"]
    )
    return merged


def _duplicate_anchor_locations(
    census: FingerprintCounter, crowded: int, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    for records, _ in census.receive(batches):
        records = records.take(np.lexsort([records["start"], records["key"]]))
        records = records.take(
            arrays.find_runs(records[["key", "start", "size", "fingerprint"]])[0]
        )
        fields = (
            records["start"],
            records["size"],
            records["fingerprint"],
            records["count"] > crowded,
        )
        run_starts, counts = arrays.find_runs(records["key"])
        locations = arrays.binary_array(
            np.rec.fromarrays(fields, _LOCATION_DTYPE), counts
        )
        yield pa.record_batch({"key": records["key"][run_starts], "places": locations})


def _extract_segments(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the segments to shard. Null content marks a known duplicate range to pass through."""
    doc_batches = (
        batch[rows]
        for batch in batches
        for rows in arrays.batch_slices(batch["content"])
    )
    for segments in chain.from_iterable(map(_iter_document_segments, doc_batches)):
        unique_segments, duplicates = _deduplicate_segments(segments)
        hot_segments = unique_segments.filter(unique_segments["crowded"])
        yield unique_segments.filter(
            pc.invert(unique_segments["crowded"])
        ).drop_columns("crowded")
        yield _as_empty_segments(duplicates)
        for chunk in arrays.batch_slices(
            hot_segments["content"], 4 * SHARD_BYTES // length + 1
        ):
            windows, duplicates = _deduplicate_segments(
                _explode_windows(hot_segments[chunk], length)
            )
            yield from (windows, _as_empty_segments(duplicates))


def _iter_document_segments(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the documents' candidate segments in size-bounded batches, even for very long texts."""
    data, offsets = arrays.flatten_binary(docs["content"])
    packed, location_offsets = arrays.flatten_binary(docs["places"])
    all_locations = packed.view(_LOCATION_DTYPE)
    location_doc_idx = np.repeat(
        np.arange(len(docs)), np.diff(location_offsets) // _LOCATION_DTYPE.itemsize
    )
    # On a key collision, each text also gets the other's locations, which may be out of bounds.
    in_bounds = np.flatnonzero(
        all_locations["start"] + all_locations["size"]
        <= np.diff(offsets)[location_doc_idx]
    )
    for chunk in arrays.batch_by_size(
        all_locations["size"][in_bounds], 2 * SHARD_BYTES
    ):
        locations, doc_idx = (
            all_locations[in_bounds[chunk]],
            location_doc_idx[in_bounds[chunk]],
        )
        content = data.take(
            arrays.concat_ranges(
                offsets[doc_idx] + locations["start"], locations["size"]
            )
        )
        yield pa.record_batch(
            {
                **{name: docs[name].take(doc_idx) for name in ("rank", "key")},
                **{
                    name: locations[name].copy() for name in ("start", "size", "anchor")
                },
                "content": arrays.binary_array(content, locations["size"]),
                "crowded": locations["crowded"].copy(),
            }
        )


def _as_empty_segments(duplicates: pa.RecordBatch) -> pa.RecordBatch:
    partition_key = arrays.mix64(
        duplicates["rank"].to_numpy() ^ duplicates["key"].to_numpy()
    ).astype(np.int32)
    return _as_segments(
        duplicates, anchor=partition_key, content=pa.nulls(len(duplicates), pa.binary())
    )


def _as_segments(
    ranges: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {**{name: ranges[name] for name in _RANGE_COLUMNS}, **columns}
    )


def _document_indices(ranges: pa.RecordBatch) -> np.ndarray:
    """Return a zero-based document index for each range. `ranges` must be sorted by document."""
    rank = ranges["rank"].to_numpy()
    key = ranges["key"].to_numpy()
    return np.cumsum(
        (np.diff(rank, prepend=rank[:1]) != 0) | (np.diff(key, prepend=key[:1]) != 0)
    )


def _merge_intervals(
    doc_idx: np.ndarray, start: np.ndarray, size: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges; return the document index, start and end of each."""
    # With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    starts = np.sort((doc_idx << 32) + start)
    ends = np.sort((doc_idx << 32) + start + size)
    is_first = starts > np.append(-1, ends)[:-1]
    return (
        starts[is_first] >> 32,
        starts[is_first] & 0xFFFFFFFF,
        ends[np.roll(is_first, -1)] & 0xFFFFFFFF,
    )


def _merge_segment_ranges(
    segments: pa.RecordBatch,
    segment_idx: np.ndarray,
    start: np.ndarray,
    size: np.ndarray | int,
) -> pa.RecordBatch:
    """Merge ranges per document. `segment_idx` maps each range to one of the sorted `segments`."""
    segment_doc_idx = _document_indices(segments)
    doc_idx, start, end = _merge_intervals(segment_doc_idx[segment_idx], start, size)
    source_rows = segments.select(_RANGE_COLUMNS).take(
        np.searchsorted(segment_doc_idx, doc_idx)
    )
    return _as_segments(
        source_rows, start=start.astype(np.int32), size=(end - start).astype(np.int32)
    )


def _deduplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Deduplicate by content; return first occurrences in corpus order and the duplicate ranges."""
    segments = segments.sort_by(_EARLIEST_FIRST)
    content_ids = segments["content"].dictionary_encode().indices.to_numpy()
    first_idx = np.unique(content_ids, return_index=True)[1]
    sort_columns = [segments[name].to_numpy() for name, _ in _EARLIEST_FIRST]
    is_duplicate = np.any(
        [col != col[first_idx[content_ids]] for col in sort_columns], axis=0
    )
    start = segments["start"].to_numpy()[is_duplicate]
    size = segments["size"].to_numpy()[is_duplicate]
    return segments.take(first_idx), _merge_segment_ranges(
        segments, np.flatnonzero(is_duplicate), start, size
    )


def _windows(segments: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """Return the flattened bytes and each window's position, segment index and document offset."""
    data, offsets = arrays.flatten_binary(segments["content"])
    counts = np.diff(offsets) - length + 1
    segment_idx = np.repeat(np.arange(len(segments)), counts)
    start = arrays.concat_ranges(segments["start"].to_numpy(), counts).astype(np.int32)
    return data, arrays.concat_ranges(offsets[:-1], counts), segment_idx, start


def _explode_windows(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, position, segment_idx, start = _windows(segments, length)
    size = np.full(len(position), length, np.int32)
    content = np.lib.stride_tricks.sliding_window_view(data, length)[position].ravel()
    anchor = arrays.mix64(_string_hashes(data, length)[position]).astype(np.int32)
    content = arrays.binary_array(content, size)
    source_rows = segments.select(_RANGE_COLUMNS).take(segment_idx)
    return _as_segments(
        source_rows, start=start, size=size, anchor=anchor, content=content
    )


def _find_duplicates(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split anchor-sorted segments into shards at anchor boundaries and yield duplicate ranges."""
    buffered = []
    for batch in batches:
        yield batch.filter(batch["content"].is_null()).select(_RANGE_COLUMNS)
        batch = batch.filter(batch["content"].is_valid())
        for rows in arrays.batch_slices(batch["content"], SHARD_BYTES):
            segments = pa.concat_batches([*buffered, batch[rows]])
            anchors = segments["anchor"].to_numpy()
            last_anchor_start = np.searchsorted(anchors, anchors[-1])
            yield from _search_shard(segments[:last_anchor_start], length)
            # The last anchor may span many batches, so buffer only its distinct segments.
            pending, duplicates = _deduplicate_segments(segments[last_anchor_start:])
            buffered = [pending]
            yield duplicates
    for segments in buffered:
        yield from _search_shard(segments, length)


def _search_shard(segments: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    _, counts = arrays.find_runs(segments["anchor"].to_numpy())
    unique_segments, duplicates = _deduplicate_segments(
        segments.filter(np.repeat(counts > 1, counts))
    )
    if len(unique_segments):
        yield from (duplicates, _find_duplicates_in_shard(unique_segments, length))


def _find_duplicates_in_shard(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the ranges of windows that duplicate an earlier one in the corpus-ordered `segments`."""
    data, position, segment_idx, start = _windows(segments, length)
    suffixes = suffix_array(data)
    group_ids = np.empty(len(data), np.int32)
    group_ids[suffixes] = np.cumsum(permuted_lcp(data, suffixes)[suffixes] < length)
    group_ids = group_ids[position]

    location = (_document_indices(segments)[segment_idx] << 32) | start
    first_location = np.full(len(data) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first_location, group_ids, location)
    is_duplicate = location > first_location[group_ids]
    return _merge_segment_ranges(
        segments, segment_idx[is_duplicate], start[is_duplicate], length
    )


def _remove_ranges_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for contents, ranges in batches:
        for rows in arrays.batch_slices(contents):
            yield _remove_ranges(contents[rows], ranges[rows])


def _remove_ranges(contents: pa.Array, ranges: pa.Array) -> pa.Array:
    data, offsets = arrays.flatten_binary(contents)
    start, size = (field.to_numpy() for field in ranges.flatten().flatten())
    doc_idx = np.repeat(np.arange(len(contents)), ranges.value_lengths().fill_null(0))
    doc_idx, start, end = _merge_intervals(doc_idx, start, size)

    boundaries = np.stack(
        [offsets[doc_idx] + start, offsets[doc_idx] + end], axis=1
    ).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(data))
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    removed_sizes = np.bincount(doc_idx, end - start, len(contents)).astype(np.int64)
    spans = arrays.struct_array(start=start, end=end)
    return arrays.struct_array(
        kept=arrays.binary_array(retained_bytes, np.diff(offsets) - removed_sizes),
        removed_spans=arrays.list_array(
            spans, np.bincount(doc_idx, minlength=len(contents))
        ),
    )
