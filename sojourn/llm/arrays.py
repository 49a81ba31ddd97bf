"""NumPy and Arrow helpers for the kernels that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Target number of bytes or elements per kernel call, independent of Spark's Arrow batch size.
SLICE_SIZE = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset :][
        : len(values) + 1
    ]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` into segments of `lengths` elements."""
    offsets = lengths_to_offsets(lengths) * data.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a list array by splitting `values` into segments of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def decoded(values: pa.Array) -> list[str]:
    """Decode a binary array as UTF-8. Nulls become empty strings and invalid bytes U+FFFD."""
    return [(value or b"").decode("utf-8", "replace") for value in values.to_pylist()]


def batch_by_size(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose `lengths` sum to roughly `target_size`."""
    for start, count in zip(
        *find_runs(lengths_to_offsets(lengths)[:-1] // target_size)
    ):
        yield slice(start, start + count)


def batch_slices(values: pa.Array, target_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a binary or list array into row slices of roughly `target_size` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return batch_by_size(length_fn(values).fill_null(0).to_numpy(), target_size)


def release_freed_memory() -> None:
    """Release unused allocator memory, which would otherwise accumulate in reused workers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_slices(
    kernel: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply `kernel`, which returns one value per row, to size-bounded slices of `column`.

    The UDF is marked non-deterministic only to stop Spark from inlining it into filters on its
    result, which would evaluate it twice.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            release_freed_memory()
            for row_slice in batch_slices(batch):
                yield kernel(batch[row_slice])
        release_freed_memory()

    return F.arrow_udf(apply, return_type).asNondeterministic()(column)
