"""Test that fingerprint counts are exact and that hot keys are spread across buckets."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sojourn.llm import census
from sojourn.llm.arrays import mix64
from sojourn.llm.census import PACKED_BLOCK_SCHEMA, FingerprintCounter

FIELDS = [("serial", "i8")]


def group_by_bucket(batches):
    """Sort packed blocks by bucket, as a task would receive them after a shuffle."""
    return pa.Table.from_batches(batches).sort_by("bucket").to_batches()


def build_shuffle_batches(counter, slices):
    """Build a batch of packed blocks per slice. A record's serial number is its global index."""
    serials = np.arange(slices.size).reshape(slices.shape)
    return [
        counter.send(
            index % counter.buckets,
            counter.records(mix64(values), serial=serials[index]),
        )
        for index, values in enumerate(slices)
    ]


def count_records_per_bucket(counter, batches):
    """Count the records that each bucket receives."""
    result = Counter()
    for row in pa.Table.from_batches(batches).to_pylist():
        result[row["bucket"]] += len(row["parcel"]) // counter.dtype.itemsize
    return result


@pytest.mark.parametrize(("direct", "relays"), [(1000, 1), (4, 5)])
def test_duplicates_return_to_source_bucket_with_counts(
    spark, monkeypatch, direct, relays
):
    monkeypatch.setattr(census, "DIRECT_BUCKETS", direct)
    counter = FingerprintCounter(spark, 27 * census.RECORDS_PER_BUCKET, FIELDS)
    assert counter.relays == relays
    slices = np.random.default_rng(1).zipf(1.3, (70, 60))
    passthrough_batch = counter.send(
        3, counter.records(np.empty(0)), counter.records(mix64(np.ones(1)), serial=-1)
    )
    blocks = spark.createDataFrame(
        pa.Table.from_batches(
            [*build_shuffle_batches(counter, slices), passthrough_batch]
        )
    )

    buckets = list(counter.receive(counter.count(blocks).toArrow().to_batches()))
    assert all(
        len({*duplicates["home"], *passthrough["home"]}) == 1
        for duplicates, passthrough in buckets
    )
    duplicates, passthrough = map(np.concatenate, zip(*buckets))
    counts = Counter(slices.flat)
    expected = [
        (i, counts[value]) for i, value in enumerate(slices.flat) if counts[value] > 1
    ]
    assert sorted(duplicates[["serial", "count"]].tolist()) == expected
    assert passthrough[["serial", "home"]].tolist() == [(-1, 3)]


def test_identical_slices_are_distributed_across_buckets(spark):
    counter = FingerprintCounter(spark, 40 * census.RECORDS_PER_BUCKET, FIELDS)
    duplicates = counter.records(mix64(np.arange(1000) % 10))

    def emit_blocks(_):
        for _, source_bucket in zip(range(20), counter.homes()):
            yield counter.send(source_bucket, duplicates)

    blocks = spark.range(4, numPartitions=4).mapInArrow(
        emit_blocks, PACKED_BLOCK_SCHEMA
    )
    bucket_counts = count_records_per_bucket(counter, blocks.toArrow().to_batches())
    assert bucket_counts.total() == 80_000
    assert max(bucket_counts.values()) < 5000


def test_blocks_stay_large_with_ten_million_buckets(spark):
    counter = FingerprintCounter(spark, 10**7 * census.RECORDS_PER_BUCKET, FIELDS)
    (blocks,) = build_shuffle_batches(counter, np.arange(350_000).reshape(1, -1))
    assert 350_000 / len(blocks) > 100


def test_fingerprint_in_every_slice_does_not_skew_buckets(spark, monkeypatch):
    monkeypatch.setattr(census, "DIRECT_BUCKETS", 100)
    counter = FingerprintCounter(spark, 2500 * census.RECORDS_PER_BUCKET, FIELDS)
    batches = build_shuffle_batches(counter, np.full((2500, 1), 7))
    assert max(count_records_per_bucket(counter, batches).values()) == 50
    assert (
        max(
            count_records_per_bucket(
                counter, counter._combine(group_by_bucket(batches))
            ).values()
        )
        == 100
    )


def test_combiner_output_is_independent_of_input_order(spark, monkeypatch):
    monkeypatch.setattr(census, "DIRECT_BUCKETS", 4)
    counter = FingerprintCounter(spark, 16 * census.RECORDS_PER_BUCKET, FIELDS)
    batches = build_shuffle_batches(
        counter, np.random.default_rng(2).zipf(1.3, (40, 30))
    )

    def run_combiner(input_batches):
        combined = group_by_bucket(counter._combine(group_by_bucket(input_batches)))
        return [sorted(records.tolist()) for records in counter._unpack(combined)]

    assert run_combiner(batches) == run_combiner(batches[::-1])
