"""Test that peak memory for counting a bucket stays close to the size of its records."""

from __future__ import annotations

import tracemalloc

import numpy as np

from sojourn.llm.arrays import mix64
from sojourn.llm.census import FingerprintCounter


def test_singleton_fingerprints_are_not_indexed(spark):
    counter = FingerprintCounter(spark, 1, [("node", "i8")])
    size = 10_000
    # Each slice shares its last fingerprint with the next.
    slices = [
        counter.records(mix64(np.arange(size + 1) + index * size))
        for index in range(40)
    ]
    batches = [counter.send(0, records) for records in slices]
    tracemalloc.start()
    try:
        counted = list(counter._tally(batches))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    ((duplicates, _),) = counter.receive(counted)
    assert duplicates["count"].tolist() == [2] * 2 * 39
    assert peak < 1.5 * sum(records.nbytes for records in slices)
