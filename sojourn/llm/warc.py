"""Read and write WARC archives using a table of chunked records.

Payloads are split into rows of `record_id`, `chunk_no` and `data`, so no task has to load an
oversized record into memory. The writer streams each record's chunks into a gzip member, and the
reader streams them back out, each with a running digest of the record.

Tasks open the archives with `pyarrow.fs`, so the folder must be on storage shared by all executors.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sojourn.llm import arrays
from sojourn.llm.frames import explode_range, utf8
from sojourn.llm.warc_format import base32_digest, read_records, write_record
from sojourn.operators.keyed import join_lookup
from sojourn.storage.files import Location
from sojourn.storage.scratch import materialize

CHUNK_BYTES = 64 * 1024
# WARC 1.1 profile for a revisit record, which references an earlier record with the same payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
    }
)


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html`, and return the archives written.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Payloads are deduplicated:
    the record with the smallest ID is the response and the rest are revisit records. Null IDs sort
    last, and ties are broken by row hash. Duplicate rows each get their own record. Null IDs and
    URLs are omitted from the headers, control characters in headers are percent-encoded, and other
    columns are ignored.
    """
    payload = utf8("html")
    df = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    df = df.withColumn("name", F.md5(F.to_json(F.struct("page_id", "url", "sha1"))))
    records = df.select(
        _record_id(F.col("name"), F.lit(0)).alias("record_id"), "payload"
    )
    headers = _page_headers(df, captured_at or datetime.now(timezone.utc))
    return write_archives(headers, chunk_payloads(records, chunk_bytes), folder)


def chunk_payloads(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split the binary `payload` of each `record_id` into one row per chunk."""
    num_chunks = F.greatest(F.ceil(F.octet_length("payload") / chunk_bytes), F.lit(1))
    data = F.substring(
        utf8("payload"), F.col("chunk_no") * chunk_bytes + 1, chunk_bytes
    )
    return records.select(
        "record_id", "payload", explode_range(num_chunks).alias("chunk_no")
    ).select("record_id", "chunk_no", data.alias("data"))


def write_archives(
    headers: DataFrame, chunks: DataFrame, folder: str, level: int = 3
) -> DataFrame:
    """Write records to new archives in `folder`, and return each one's `path` and `records` count.

    `headers` has one row per record: its `record_id`, a map of its other `headers`, and its
    payload's binary `sha1`. `chunks` holds the payloads, which are skipped for revisit records.

    Each archive is written to a temporary file and renamed on completion. Task retries use the same
    final name, so executor loss leaves no partial or duplicate archive. Existing archives are kept.
    """
    output_dir = Location(headers.sparkSession, folder).absolute()
    write_partition = partial(_write_archive, output_dir, uuid.uuid4().hex, level)
    return materialize(
        headers.select("record_id", "headers", "sha1", F.lit(-1).alias("chunk_no"))
        .unionByName(
            chunks.select("record_id", "chunk_no", "data"), allowMissingColumns=True
        )
        .repartition("record_id")
        .sortWithinPartitions("record_id", "chunk_no")
        .mapInArrow(write_partition, "path string, records long")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` of every uncompressed or gzipped archive in `folder`."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(folder).select("path")


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archive at each `path` into a chunk table, with at least one chunk per record.

    `bytes_so_far` and `digest_so_far` (base32 SHA-1) are cumulative over the record's block. Only
    the last chunk has `headers`, keyed by lowercase name. The read fails if a block does not match
    its declared SHA-1 digest.
    """
    paths = archives.select("path").repartition(max(1, archives.count()))
    return paths.mapInArrow(
        partial(_read_archives, chunk_bytes), from_arrow_schema(_CHUNK_SCHEMA)
    )


def page_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record in a chunk table read from the output of `archive_pages`.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`, `url`
    and `record_id`. A revisit record takes its size and digest from the response it references,
    and has that response's page ID in `refers_to`.
    """
    headers = F.col("headers")
    records = materialize(
        chunks.where(headers.isNotNull()).select(
            "record_id",
            "bytes_so_far",
            "digest_so_far",
            headers["warc-page-id"].try_cast("long").alias("page_id"),
            headers["warc-type"].alias("record_type"),
            headers["warc-target-uri"].alias("url"),
            F.coalesce(headers["warc-refers-to"], "record_id").alias("holder"),
        )
    )
    responses = records.where(F.col("holder") == F.col("record_id")).select(
        "holder",
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        F.col("page_id").alias("holder_page"),
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("holder_page")).alias(
        "refers_to"
    )
    return join_lookup(records, responses, ["holder"]).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to,
        "url",
        "record_id",
    )


def _record_id(row_hash: Column, duplicate_index: Column) -> Column:
    """Derive a deterministic UUID from the row, so that task retries produce the same ID."""
    digest = F.md5(F.concat_ws("/", row_hash, duplicate_index.cast("string")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _page_headers(df: DataFrame, captured_at: datetime) -> DataFrame:
    size = F.octet_length("payload").alias("size")
    pages = materialize(df.groupBy("name", "page_id", "url", "sha1", size).count())
    canonical_page = F.min(F.struct(F.isnull("page_id"), "page_id", "name")).alias(
        "first"
    )
    records = join_lookup(pages, pages.groupBy("sha1").agg(canonical_page), ["sha1"])
    records = records.withColumn("copy", explode_range(F.col("count")))

    is_revisit = (F.col("name") != F.col("first.name")) | (F.col("copy") > 0)
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": F.lit(
            f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("first.name"), F.lit(0))),
        "Content-Type": F.when(~is_revisit, "text/html; charset=utf-8"),
        "Content-Length": F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    values = F.array(*[value.cast("string") for value in fields.values()])
    headers = F.map_from_arrays(F.lit(list(fields)), values)
    return records.select(
        _record_id(F.col("name"), F.col("copy")).alias("record_id"),
        F.map_filter(headers, lambda _, value: value.isNotNull()).alias("headers"),
        F.unhex("sha1").alias("sha1"),
    )


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and the path within it."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )


def _write_archive(
    folder: str, prefix: str, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for batch_slice in arrays.batch_slices(batch["data"])
        for row in batch[batch_slice].to_pylist()
    )
    if (first_row := next(rows, None)) is None:
        return
    file_name = f"{prefix}-{TaskContext.get().partitionId():05d}.warc.gz"
    record_count = 0
    file_system, root = _locate(folder)
    file_system.create_dir(root)
    temp_path = f"{root}/.{uuid.uuid4().hex}.open"
    with file_system.open_output_stream(temp_path, None, arrays.SLICE_SIZE) as stream:
        for _, record_rows in groupby(
            chain([first_row], rows), itemgetter("record_id")
        ):
            write_record(stream, *_headers_and_block(record_rows), level)
            record_count += 1
    file_system.move(temp_path, f"{root}/{file_name}")
    yield pa.record_batch(
        {"path": [f"{folder}/{file_name}"], "records": [record_count]}
    )


def _headers_and_block(rows: Iterator[dict]) -> tuple[dict[str, str], Iterable[bytes]]:
    header_row = next(rows)
    if header_row["headers"] is None:
        raise ValueError(f"{header_row['record_id']} has chunks but no headers")
    digest = f"sha1:{base32_digest(header_row['sha1'])}"
    headers = {"WARC-Record-ID": header_row["record_id"], **dict(header_row["headers"])}
    headers["WARC-Payload-Digest"] = digest
    if headers["WARC-Type"] == "revisit":
        return headers, ()
    block = (
        next(duplicates)["data"]
        for _, duplicates in groupby(rows, itemgetter("chunk_no"))
    )
    return {**headers, "WARC-Block-Digest": digest}, block


def _read_archives(chunk_bytes: int, batches: Iterable[pa.RecordBatch]) -> Iterator:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for row in _chunk_rows(path, chunk_bytes):
            rows.append(row)
            buffered_bytes += len(row["data"]) + 1024
            if buffered_bytes >= 4 * arrays.SLICE_SIZE:
                yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)


def _chunk_rows(path: str, chunk_bytes: int) -> Iterator[dict]:
    file_system, file_path = _locate(path)
    with file_system.open_input_stream(file_path, compression=None) as stream:
        for headers, chunks in read_records(stream, chunk_bytes):
            sha1, bytes_read = hashlib.sha1(), 0
            for chunk_no, chunk in enumerate(chunks):
                sha1.update(chunk)
                bytes_read += len(chunk)
                digest = base32_digest(sha1.digest())
                yield {
                    "record_id": headers.get("warc-record-id"),
                    "chunk_no": chunk_no,
                    "data": chunk,
                    "bytes_so_far": bytes_read,
                    "digest_so_far": digest,
                    "headers": (
                        headers
                        if bytes_read == int(headers["content-length"])
                        else None
                    ),
                }
            algorithm, _, expected = (
                headers.get("warc-block-digest", "").upper().partition(":")
            )
            if algorithm == "SHA1" and expected not in (
                digest,
                sha1.hexdigest().upper(),
            ):
                raise ValueError(
                    f"{headers.get('warc-record-id')} in {path} is damaged"
                )
