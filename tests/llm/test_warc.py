"""Test lossless, chunked round trips of WARC archives. The corrupt archives are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from itertools import repeat

import pytest
from pyspark.errors import PythonException

from sojourn.llm import queries, warc
from sojourn.llm.warc_format import read_records, write_record
from tests.llm.support import create_dataframe, read_sample_rows, with_colliding_columns
from tests.support import rows, get_sample_folder

PAGES_SCHEMA = "page_id long, url string, html string"
RESULT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def get_payload_size_and_digest(html):
    return len((html or "").encode()), digest((html or "").encode())


def test_duplicate_payloads_become_revisit_records_referencing_smallest_id(
    spark, tmp_path
):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"
    pages = [
        (7, "http://a.example/", warc_like_html),
        (3, "http://b.example/\r\nWARC-Type: revisit", warc_like_html),
        (None, None, warc_like_html),
        (4, None, None),
        (5, "", ""),
        *[(6, "http://c.example/é", "twice")] * 2,
    ]
    pages_df = with_colliding_columns(
        create_dataframe(spark, PAGES_SCHEMA, pages), "payload", "name", "sha1"
    )
    archives_df = warc.archive_pages(
        pages_df, str(tmp_path / "with space"), chunk_bytes=4
    )
    result_df = warc.page_records(warc.read_chunks(archives_df, chunk_bytes=3))
    assert rows(result_df, *RESULT_COLUMNS) == [
        (None, *get_payload_size_and_digest(warc_like_html), "revisit", 3),
        (3, *get_payload_size_and_digest(warc_like_html), "response", None),
        (4, *get_payload_size_and_digest(None), "response", None),
        (5, *get_payload_size_and_digest(None), "revisit", 4),
        (6, *get_payload_size_and_digest("twice"), "response", None),
        (6, *get_payload_size_and_digest("twice"), "revisit", 6),
        (7, *get_payload_size_and_digest(warc_like_html), "revisit", 3),
    ]
    assert len(set(rows(result_df, "record_id"))) == len(pages)
    assert (3, "http://b.example/%0D%0AWARC-Type: revisit") in rows(
        result_df, "page_id", "url"
    )


def test_oversized_payload_is_read_in_chunks_with_running_digests(spark, tmp_path):
    payload = random.Random(1).randbytes(500_000).hex().encode()
    folder = str(tmp_path / "100% é")
    warc.archive_pages(
        create_dataframe(spark, PAGES_SCHEMA, [(1, "u", payload.decode())]), folder
    )
    chunks = (
        warc.read_chunks(warc.list_archives(spark, folder))
        .orderBy("chunk_no")
        .collect()
    )
    assert b"".join(chunk.data for chunk in chunks) == payload
    assert max(len(chunk.data) for chunk in chunks) == warc.CHUNK_BYTES
    assert all(
        chunk.digest_so_far == digest(payload[: chunk.bytes_so_far]) for chunk in chunks
    )
    assert [chunk.chunk_no for chunk in chunks if chunk.headers] == [len(chunks) - 1]

    (archive_path,) = tmp_path.rglob("*.warc.gz")
    header, _, block = gzip.decompress(archive_path.read_bytes()).partition(b"\r\n\r\n")
    assert header.startswith(b"WARC/1.1\r\n") and block == payload + b"\r\n\r\n"
    assert f"WARC-Payload-Digest: sha1:{digest(payload)}".encode() in header


def test_records_are_streamed_with_bounded_memory(tmp_path):
    chunk, num_chunks = bytes(65536), 800
    headers = {
        "WARC-Record-ID": "<urn:x>",
        "Content-Length": str(len(chunk) * num_chunks),
    }
    tracemalloc.start()
    with open(tmp_path / "large", "wb") as stream:
        write_record(stream, headers, repeat(chunk, num_chunks), 1)
    with open(tmp_path / "large", "rb") as stream:
        bytes_read = sum(
            len(part) for _, block in read_records(stream, len(chunk)) for part in block
        )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == len(chunk) * num_chunks and peak_memory < bytes_read / 20


def test_reads_uncompressed_archives_with_folded_headers():
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n b\r\ncontent-length: 2\r\n\r\n"
    )
    record = header + b"hi\r\n\r\n"
    actual = [headers for headers, _ in read_records(io.BytesIO(record * 2), 1)]
    assert (
        actual == [{"warc-type": "resource", "note": "a b", "content-length": "2"}] * 2
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"<html>", "expected a WARC record"),
        (b"WARC/1.1\r\nContent-Length: 9\r\n\r\nhi", "ends within a record"),
        (
            b"WARC/1.1\r\nWARC-Block-Digest: sha1:AAAA\r\nContent-Length: 2\r\n\r\nhi",
            "is damaged",
        ),
    ],
)
def test_reading_corrupt_archive_raises(spark, tmp_path, content, complaint):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(PythonException, match=complaint):
        warc.read_chunks(warc.list_archives(spark, str(tmp_path))).collect()


def test_empty_input_produces_no_archives(spark, tmp_path):
    archives_df = warc.archive_pages(
        create_dataframe(spark, PAGES_SCHEMA, []), str(tmp_path)
    )
    assert (
        rows(warc.page_records(warc.read_chunks(archives_df)))
        == rows(archives_df)
        == []
    )


def test_query_returns_every_page(spark):
    first_id_by_html, expected = {}, []
    for page in sorted(read_sample_rows("pages"), key=lambda page: page["page_id"]):
        response_id = first_id_by_html.setdefault(page["html"] or "", page["page_id"])
        type_and_reference = (
            ("response", None)
            if response_id == page["page_id"]
            else ("revisit", response_id)
        )
        expected.append(
            (
                page["page_id"],
                *get_payload_size_and_digest(page["html"]),
                *type_and_reference,
            )
        )
    assert (
        rows(
            queries.warc_round_trip(spark, get_sample_folder("sf0.01")), *RESULT_COLUMNS
        )
        == expected
    )
