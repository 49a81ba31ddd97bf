"""Test suffix arrays against naive sorting, and substring deduplication against brute force."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from sojourn.llm import census, queries, substrings
from sojourn.llm.substrings import remove_repeated_substrings
from sojourn.llm.suffix_array import permuted_lcp, suffix_array
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_colliding_columns_preserved,
    create_dataframe,
    generate_random_words,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import rows, get_sample_folder


def brute_force_deduplicate(docs, length):
    """Return the retained bytes and removed spans of each document, keyed by document ID."""
    seen, result = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0])):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        result[doc_id] = kept_bytes, [
            run.span() for run in re.finditer(b"\1+", removed_mask)
        ]
    return result


def assert_matches_brute_force(spark, docs, length, **options):
    docs_df = with_colliding_columns(
        create_dataframe(spark, DOCS_SCHEMA, docs), "kept", "places"
    ).repartition(3)
    actual = remove_repeated_substrings(docs_df, length, **options)
    assert actual.columns.count("kept") == 1
    actual = actual.collect()
    expected = brute_force_deduplicate(docs, length)
    assert len(actual) == len(docs)
    assert_colliding_columns_preserved(actual)
    for row in actual:
        assert (row.kept, list(map(tuple, row.removed_spans))) == expected[row.doc_id]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=120).map(bytes)
    | st.binary(max_size=40)
)
@example(b"ab" * 200 + b"a" * 300)
def test_suffix_array_and_lcp_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    suffixes = [text[start:] for start in order]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert permuted_lcp(data, order)[order].tolist() == expected_lcp


@pytest.mark.parametrize(
    ("length", "crowded"), [(1, 2048), (7, 3), (14, 2048), (25, 0)]
)
def test_dense_repeats_match_brute_force(spark, monkeypatch, length, crowded):
    monkeypatch.setattr(census, "RECORDS_PER_BUCKET", 1500)
    monkeypatch.setattr(substrings, "SHARD_BYTES", 3000)
    rng = random.Random(length)
    docs = [
        (n, "".join(rng.choices("aaabé", k=rng.randint(0, 150)))) for n in range(-5, 40)
    ]
    assert_matches_brute_force(spark, docs, length, crowded=crowded)


def test_counting_above_direct_bucket_limit_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(census, "RECORDS_PER_BUCKET", 100)
    monkeypatch.setattr(census, "DIRECT_BUCKETS", 3)
    rng = random.Random(8)
    docs = [
        (n, "".join(rng.choices("aaabé", k=rng.randint(0, 150)))) for n in range(45)
    ]
    assert_matches_brute_force(spark, docs, 14)


def test_edge_case_documents_match_brute_force(spark):
    rng = random.Random(2)
    long_text = " ".join(generate_random_words(rng, 60_000))
    passage = long_text[5000:5300]
    short_passage = long_text[200_000:200_099]
    docs = [
        (None, f"last {passage}"),
        *[(1, f"first {passage} and more")] * 3,
        (2, None),
        (3, ""),
        (4, "x" * 99),
        (5, "x" * 5000),
        (6, "😀ab" * 500),
        (7, f"{long_text}|{long_text[70_000:140_000]}"),
        (8, f"|{short_passage}|"),
        (9, passage[:60]),
        (10, passage[60:120]),
        *[
            (doc_id, f"{doc_id}{passage[:90]}{doc_id % 7}" * 2)
            for doc_id in range(11, 80)
        ],
    ]
    assert_matches_brute_force(spark, docs, 100, crowded=20)


def test_large_periodic_text_is_reduced_to_one_period(spark):
    docs_df = create_dataframe(
        spark,
        DOCS_SCHEMA,
        [(1, "a" * 4_000_000), (2, "word " * 800_000), (3, "a" * 150)],
    )
    assert rows(remove_repeated_substrings(docs_df), "kept") == [
        (b"",),
        (b"a",),
        (b"word ",),
    ]


def test_different_texts_with_same_id_keep_one_occurrence(spark):
    docs_df = create_dataframe(spark, DOCS_SCHEMA, [(1, "<abcdef>"), (1, "[abcdef]")])
    kept_lengths = sorted(
        len(kept_bytes)
        for (kept_bytes,) in rows(remove_repeated_substrings(docs_df, 4), "kept")
    )
    assert kept_lengths == [2, 8]


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_substrings(create_dataframe(spark, DOCS_SCHEMA, [])).collect()
        == []
    )


def test_query_matches_brute_force(spark):
    docs = [
        (row["doc_id"], row["text"]) for row in read_sample_rows("documents", "sf0.001")
    ]
    expected = [
        (
            doc_id,
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (kept_bytes, spans) in brute_force_deduplicate(docs, 100).items()
    ]
    result_df = queries.suffix_array_dedup(spark, get_sample_folder("sf0.001"))
    assert rows(result_df, "doc_id", "n_removed", "n_spans", "kept_sha256") == expected
    assert any(n_removed for _, n_removed, _, _ in expected)
