"""Count fingerprints across a corpus and annotate duplicates with their global count.

A corpus has a fingerprint every few bytes, and nearly all are unique. As Spark rows they would be
several times larger than the text, so they are shuffled as packed blocks (the `parcel` column):
NumPy records serialized into one binary value per sender and bucket.

Each slice of documents sends one pre-aggregated record per distinct fingerprint, so a fingerprint
present in every document does not skew its bucket. The slice's other records go directly to its
home bucket, where the counts are joined back. Routing therefore depends on a record's slice, so a
retried task must receive its rows in the same order.

With very many buckets, a slice would have only a record or two per bucket, and even one record per
slice would cause skew. Records are then routed through a relay bucket, which partially aggregates
them by fingerprint and repacks the rest. Both a sender's fan-out and a bucket's records per
fingerprint are then bounded by the square root of the bucket count. The final counts are the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sojourn.llm.arrays import mix64, release_freed_memory, find_runs

PACKED_BLOCK_SCHEMA = "bucket int, parcel binary"
RECORDS_PER_BUCKET = 1_500_000
MIN_BUCKET_SIZE = 50_000
# Above this many buckets, tiny blocks cost more than the two extra shuffles that relays require.
DIRECT_BUCKETS = 16_384

# Sentinel `count` values: awaiting a count in the home or relay bucket, or a metadata record.
_AT_HOME, _AT_RELAY, _NOTE = 0, -1, -2


class FingerprintCounter:
    """Counts fingerprints in three steps: `send` and `receive` run in tasks, `count` in between."""

    def __init__(
        self, spark: SparkSession, expected: float, fields: list[tuple[str, str]]
    ) -> None:
        """Size the buckets for about `expected` records, each with a fingerprint and `fields`."""
        parallelism = min(
            spark.sparkContext.defaultParallelism, expected / MIN_BUCKET_SIZE
        )
        min_buckets = math.ceil(max(1, parallelism, expected / RECORDS_PER_BUCKET))
        self.relays = math.isqrt(min_buckets) if min_buckets > DIRECT_BUCKETS else 1
        self.buckets = self.relays * math.ceil(min_buckets / self.relays)
        self.partitions = min(
            self.buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.dtype = np.dtype(
            [("fingerprint", "u8"), ("count", "i8"), ("home", "i4"), *fields]
        )

    def records(self, fingerprint: np.ndarray, **fields: np.ndarray) -> np.ndarray:
        """Build a structured array of uncounted records from the given fields."""
        records = np.zeros(len(fingerprint), self.dtype)
        for name, values in {"fingerprint": fingerprint, **fields}.items():
            records[name] = values
        return records

    def homes(self) -> Iterator[int]:
        """Assign home buckets to this task's slices round-robin, spreading identical slices out."""
        start = int(mix64(np.array([TaskContext.get().partitionId()]))[0])
        return (i % self.buckets for i in count(start))

    def send(
        self, home: int, records: np.ndarray, *metadata: np.ndarray
    ) -> pa.RecordBatch:
        """Pack one slice's records into blocks. `metadata` records go to `home` uncounted."""
        records = records.take(np.argsort(records["fingerprint"]))
        starts, counts = find_runs(records["fingerprint"])
        records["count"][starts] = counts
        outgoing = np.concatenate([records, *metadata])
        outgoing["count"][len(records) :], outgoing["home"] = _NOTE, home
        return _pack(outgoing, self._relay_or_home(outgoing))

    def count(self, parcels: DataFrame) -> DataFrame:
        """Aggregate the blocks from `send` and return the blocks to pass to `receive`."""
        stages = (
            (self._combine, self._tally, self._answer)
            if self.relays > 1
            else (self._tally,)
        )
        for stage in stages:
            parcels = self._dealt(parcels).mapInArrow(stage, PACKED_BLOCK_SCHEMA)
        return self._dealt(parcels)

    def receive(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each home bucket's duplicate records, with their `count`, and its metadata."""
        for records in self._unpack(batches):
            indices, starts, lengths = _group_by_fingerprint(
                records, records["count"] != _NOTE
            )
            duplicates = records.take(indices)
            duplicates["count"] = np.repeat(
                np.maximum.reduceat(duplicates["count"], starts), lengths
            )
            yield duplicates, records.compress(records["count"] == _NOTE)

    def _dealt(self, parcels: DataFrame) -> DataFrame:
        partitioned = parcels.repartitionById(
            self.partitions, parcels["bucket"] % self.partitions
        )
        return partitioned.sortWithinPartitions("bucket")

    def _counter(self, records: np.ndarray) -> np.ndarray:
        """Return the bucket that computes the total count for each record's fingerprint."""
        return (((records["fingerprint"] >> 32) * self.buckets) >> 32).astype(np.int32)

    def _relay_or_home(self, records: np.ndarray) -> np.ndarray:
        """Return each record's relay or home bucket.

        Adjacent buckets act as relays for each other. With a single relay, a bucket is its own.
        """
        relay = (
            self._counter(records) // self.relays * self.relays
            + records["home"] % self.relays
        )
        return np.where(_is_remote(records), relay, records["home"])

    def _combine(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hold records that share a fingerprint at their relay and forward their partial count.

        The partial count is a new record, so the result is independent of block arrival order.
        """
        for records in self._unpack(batches):
            indices, starts, lengths = _group_by_fingerprint(
                records, records["count"] > 0
            )
            partial_counts = self.records(
                records["fingerprint"][indices[starts]],
                count=np.add.reduceat(records["count"][indices], starts),
                home=records["home"][indices[starts]] % self.relays,
            )
            records["count"][indices[np.repeat(lengths > 1, lengths)]] = _AT_RELAY
            records = np.concatenate([records, partial_counts.compress(lengths > 1)])
            count_bucket = self._counter(records)
            current_bucket = self._relay_or_home(records)
            yield _pack(
                records, np.where(records["count"] > 0, count_bucket, current_bucket)
            )

    def _tally(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in map(_drop_singletons, self._parcels(batches)):
            indices, starts, lengths = _group_by_fingerprint(
                records, records["count"] > 0
            )
            totals = np.add.reduceat(records["count"][indices], starts)
            records["count"][indices] = np.repeat(totals, lengths)
            records = records.compress(records["count"] != 1)
            return_bucket = (
                self._relay_or_home(records) if self.relays > 1 else records["home"]
            )
            yield _pack(records, return_bucket)

    def _answer(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Copy totals to the held records, drop the aggregate records and route the rest home."""
        for records in self._unpack(batches):
            indices, starts, lengths = _group_by_fingerprint(
                records, _is_remote(records)
            )
            counts = records["count"][indices]
            records["count"][indices] = np.repeat(
                np.maximum.reduceat(counts, starts), lengths
            )
            records = np.delete(
                records, indices[(counts > 0) & np.repeat(lengths > 1, lengths)]
            )
            yield _pack(records, records["home"])

    def _unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield one concatenated record array per bucket."""
        for blocks in self._parcels(batches):
            buffer = bytearray()
            for block in blocks:
                buffer += block.tobytes()
            yield np.frombuffer(buffer, self.dtype)

    def _parcels(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[Iterator[np.ndarray]]:
        """Yield one iterator of deserialized blocks per bucket."""
        rows = (
            row
            for batch in batches
            for row in zip(batch["bucket"].tolist(), batch["parcel"])
        )
        for _, bucket_rows in groupby(rows, itemgetter(0)):
            release_freed_memory()
            yield (self._opened(block) for _, block in bucket_rows)
        release_freed_memory()

    def _opened(self, parcel: pa.Scalar) -> np.ndarray:
        planes = np.frombuffer(parcel.as_buffer(), np.uint8).reshape(
            self.dtype.itemsize, -1
        )
        return np.frombuffer(planes.T.tobytes(), self.dtype)


def _drop_singletons(parcels: Iterable[np.ndarray]) -> np.ndarray:
    """Return a bucket's records, dropping those with a unique fingerprint and a count of one.

    Nearly all records are singletons, so they are dropped per block, before any index is built.
    """
    parcels = list(parcels)
    fingerprints = np.concatenate([block["fingerprint"] for block in parcels])
    fingerprints.sort()
    duplicates = fingerprints[1:][fingerprints[1:] == fingerprints[:-1]]
    for i, block in enumerate(parcels):
        start, end = (
            duplicates.searchsorted(block["fingerprint"], side)
            for side in ("left", "right")
        )
        parcels[i] = block.compress((start < end) | (block["count"] != 1))
    return np.concatenate(parcels)


def _is_remote(records: np.ndarray) -> np.ndarray:
    return (records["count"] > _AT_HOME) | (records["count"] == _AT_RELAY)


def _group_by_fingerprint(
    records: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices `mask` selects, sorted by fingerprint, and each run's start and length."""
    indices = np.flatnonzero(mask)
    indices = indices[np.argsort(records["fingerprint"][indices])]
    return indices, *find_runs(records["fingerprint"][indices])


def _pack(records: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    """Serialize one block per bucket, byte-transposed so that low-entropy bytes compress well."""
    order = np.argsort(bucket, kind="stable")
    record_bytes = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    starts, lengths = find_runs(bucket[order])
    blocks = [
        record_bytes[start : start + length].T.tobytes()
        for start, length in zip(starts, lengths)
    ]
    return pa.record_batch(
        {"bucket": bucket[order[starts]], "parcel": pa.array(blocks, pa.binary())}
    )
