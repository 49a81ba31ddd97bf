"""Test BPE encoding against tiktoken, and streaming decoding against one-shot decoding."""

from __future__ import annotations

import hashlib
import random
import unicodedata
from array import array
from itertools import product

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sojourn.llm import bpe, queries
from sojourn.llm.bpe_transducer import StreamDecoder, Transducer
from tests.llm.support import (
    DOCS_SCHEMA,
    create_dataframe,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import rows, get_sample_folder

SINGLE_BYTE_TOKENS = [bytes([byte]) for byte in range(256)]
WORDS = [bytes(word) for size in (2, 3, 4, 5) for word in product(b"ab", repeat=size)]


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(queries.VOCABULARY)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return build_tiktoken_encoding(ranks).encode_ordinary


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from(WORDS), unique=True), st.lists(st.text("ab", min_size=1))
)
def test_encoding_matches_tiktoken_for_arbitrary_ranks(merged_tokens, pieces):
    ranks = {
        token: rank for rank, token in enumerate(SINGLE_BYTE_TOKENS + merged_tokens)
    }
    transducer = Transducer(ranks, max_transitions=40)
    reference = build_tiktoken_encoding(ranks)
    for piece in pieces:
        assert array(
            "i", transducer.encode(piece.encode())
        ).tolist() == reference.encode(piece)


def test_state_count_is_bounded_for_long_piece(ranks):
    transducer = Transducer(ranks)
    transducer.encode(b"ha" * 50_000 + b"." * 50_000)
    assert len(transducer._states) < 200


def test_pretokenization_matches_tiktoken_for_unicode_3_2_characters(
    ranks, expected_ids
):
    assigned_chars = [
        c for c in map(chr, range(0x3400)) if unicodedata.ucd_3_2_0.category(c) != "Cn"
    ]
    text = "".join(f"a{c}1 {c}{c} ." for c in assigned_chars)
    transducer = Transducer(ranks)
    pieces = regex.findall(bpe.SPLIT_PATTERN, text)
    actual = array("i", b"".join(transducer.encode(piece.encode()) for piece in pieces))
    assert actual.tolist() == expected_ids(text)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x90\xa0\xbf\xc2\xe0\xe2\xed\xf0\xf1\xf4\xff"))
    )
)
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = StreamDecoder(dict(zip(SINGLE_BYTE_TOKENS, range(256))))
    actual = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert actual == b"".join(map(bytes, chunks)).decode("utf-8", "replace")


def test_decoder_emits_character_on_its_last_byte():
    decoder = StreamDecoder(dict(zip(SINGLE_BYTE_TOKENS, range(256))))
    assert [decoder.feed([byte]) for byte in "a😀é".encode()] == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "é",
    ]


def test_edge_case_texts_round_trip(spark, ranks, expected_ids):
    rng = random.Random(7)
    texts = [
        None,
        "",
        *["It's  42 <|endoftext|>\r\n\n \t\0\x1c 世界 😀 é "] * 2,
        "".join(rng.choices("abcé", k=20_000)),
        " " * 5000,
        "".join(rng.choices(["the ", "日本語", "🙂", "\n", "1984"], k=400_000)),
    ]
    tokenizer = bpe.Tokenizer(spark, ranks)
    docs = with_colliding_columns(
        create_dataframe(spark, DOCS_SCHEMA, list(enumerate(texts))), "ids"
    )
    encoded = docs.withColumn("ids", tokenizer.encode("text"))
    actual = rows(encoded.select("doc_id", "ids", tokenizer.decode("ids")))
    assert actual == [
        (n, expected_ids(text or ""), text or "") for n, text in enumerate(texts)
    ]
    assert rows(docs.limit(0).select(tokenizer.encode("text"))) == []


def test_invalid_ids_decode_to_replacement_characters(spark, ranks):
    sequences = [
        None,
        [],
        [ranks[b"a"], None, -5, 10**6],
        [ranks[b"\xc3"]],
        [ranks[b"\xa9"]],
    ]
    df = create_dataframe(
        spark, "n int, ids array<int>", list(enumerate(sequences))
    ).coalesce(1)
    actual = rows(df.select("n", bpe.Tokenizer(spark, ranks).decode("ids")))
    assert [text for _, text in actual] == [
        "",
        "",
        "a" + "\ufffd" * 3,
        "\ufffd",
        "\ufffd",
    ]


def test_query_matches_tiktoken(spark, expected_ids):
    expected = []
    for doc in read_sample_rows("documents"):
        ids = np.array(expected_ids(doc["text"]), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        ]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert rows(queries.bpe_round_trip(spark, get_sample_folder("sf0.01"))) == sorted(
        expected
    )
