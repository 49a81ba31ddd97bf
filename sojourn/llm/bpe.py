"""Byte-level BPE encoding and decoding of text columns, without a shuffle."""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sojourn.llm import arrays
from sojourn.llm.bpe_transducer import StreamDecoder, Transducer
from sojourn.llm.frames import utf8

# Pre-tokenization pattern that splits text into pieces for the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PIECES = 250_000
_MAX_CACHED_PIECE_LENGTH = 64
_IDS_PER_FEED = 4096


def read_ranks(filename: str, directory: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a `.tiktoken` file in `directory`, which defaults to TOKENIZER_DIR."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], filename)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


class Tokenizer:
    """Column functions for one vocabulary, whose ranks are both merge priorities and token ids."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        self._shared = spark.sparkContext.broadcast(
            {"ranks": dict(ranks), "pattern": pattern}
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, one pattern match at a time, without special tokens.

        Null or empty text yields no ids. Runtime is linear in text length, even for long pieces.
        Letter and digit classes follow the Unicode version of the `regex` package.
        """
        return arrays.map_slices(
            partial(_encode, self._shared), utf8(text), "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, treating a null array as empty.

        Null ids, unknown ids and invalid UTF-8 bytes become U+FFFD.
        """
        column = F.col(ids) if isinstance(ids, str) else ids
        return arrays.map_slices(partial(_decode, self._shared), column, "string")

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and then decode text, returning a struct of `ids` and `decoded`.

        Uses one Python worker per task, whereas chaining `encode` and `decode` uses two. The ids
        are an array or, if `packed`, a binary value of little-endian unsigned 32-bit integers.
        """
        schema = f"ids {'binary' if packed else 'array<int>'}, decoded string"
        return arrays.map_slices(
            partial(_round_trip, self._shared, packed), utf8(text), schema
        )


class _PieceCache(dict):
    """Encodes pieces on lookup and caches the token ids of a bounded number of short pieces."""

    def __init__(self, transducer: Transducer) -> None:
        super().__init__()
        self._transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        ids = self._transducer.encode(piece.encode())
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


def _encode(shared: Broadcast, texts: pa.Array) -> pa.Array:
    # Workers keep broadcast values between tasks, so determinized states cached here are reused.
    vocabulary = shared.value
    if "pieces" not in vocabulary:
        vocabulary["pieces"] = _PieceCache(Transducer(vocabulary["ranks"]))
    split = regex.compile(vocabulary["pattern"]).findall
    get_ids = vocabulary["pieces"].__getitem__
    encoded = [b"".join(map(get_ids, split(text))) for text in arrays.decoded(texts)]
    ids = np.frombuffer(b"".join(encoded), np.int32)
    return arrays.list_array(
        ids, [len(packed_ids) // ids.itemsize for packed_ids in encoded]
    )


def _decode(shared: Broadcast, sequences: pa.Array) -> pa.Array:
    vocabulary = shared.value
    if "decoder" not in vocabulary:
        vocabulary["decoder"] = StreamDecoder(vocabulary["ranks"])
    decoder = vocabulary["decoder"]
    flat_ids = sequences.flatten().fill_null(-1).to_numpy()
    texts = []
    for ids in np.split(
        flat_ids, np.cumsum(sequences.value_lengths().fill_null(0))[:-1]
    ):
        chunks = (ids[i : i + _IDS_PER_FEED] for i in range(0, len(ids), _IDS_PER_FEED))
        texts.append("".join(map(decoder.feed, chunks)) + decoder.finish())
    return pa.array(texts, pa.string())


def _round_trip(shared: Broadcast, packed: bool, texts: pa.Array) -> pa.Array:
    ids = _encode(shared, texts)
    decoded = _decode(shared, ids)
    if packed:
        flat_ids = ids.flatten().to_numpy().astype("<u4")
        ids = arrays.binary_array(flat_ids, ids.value_lengths().to_numpy())
    return arrays.struct_array(ids=ids, decoded=decoded)
