"""Read and write a landing folder of XML files in ISO-8859-1, the service's response encoding."""

from __future__ import annotations

import re
from collections.abc import Iterator
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.xml import parse_records

ENCODING = "ISO-8859-1"
TARGET_FILE_BYTES = 8 * 1024 * 1024

_XML_HEADER = f'<?xml version="1.0" encoding="{ENCODING}"?>\n<responses>'.encode(
    ENCODING
)
_XML_FOOTER = b"</responses>"
_NON_LATIN1_PATTERN = re.compile(r"[^\x00-\xff]")


def write_xml_folder(
    responses_df: DataFrame, folder: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Write each response's `body`, which must be well-formed XML, to a new folder.

    Bodies are bundled into well-formed files of about `file_bytes`, since one file per
    response would create too many small files.
    """

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bodies, buffered_bytes = [], 0
        for batch in batches:
            for body in batch["body"]:
                bodies.append(_encode_body(body.as_py()))
                buffered_bytes += len(bodies[-1])
                if buffered_bytes >= file_bytes:
                    yield _bundle_bodies(bodies)
                    bodies, buffered_bytes = [], 0
        if bodies:
            yield _bundle_bodies(bodies)

    files_df = responses_df.select("body").mapInArrow(
        bundle_partition, "content binary"
    )
    # The cast does not transcode the bytes, and the text writer outputs them unchanged.
    files_df.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(folder)


def read_xml_folder(
    spark: SparkSession, folder: str, encoding: str = ENCODING
) -> DataFrame:
    """Return each file's `path` and parsed `records`, which are null if the XML is malformed.

    A file may contain a single response or a bundle of responses.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files_df.select(
        "path", parse_records(F.decode("content", encoding)).alias("records")
    )


def _bundle_bodies(bodies: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch(
        {"content": [b"\n".join([_XML_HEADER, *bodies, _XML_FOOTER])]}
    )


def _encode_body(body: str) -> bytes:
    """Encode a response body so that it parses the same way when nested in a bundle."""
    if not body.isascii() or "<?" in body or "<!" in body:
        # A prolog cannot be nested, and names and CDATA do not support character references.
        body = _reserialize_xml(body)
    return body.encode(ENCODING, "xmlcharrefreplace")


def _reserialize_xml(body: str) -> str:
    """Reserialize only elements, attributes and text. Streaming parsing supports any depth."""
    parts = []

    def handle_start_element(name: str, attributes: dict[str, str]) -> None:
        serialized_attrs = [
            f" {_escape_non_latin1_name(key)}={quoteattr(value)}"
            for key, value in attributes.items()
        ]
        parts.append(f"<{_escape_non_latin1_name(name)}{''.join(serialized_attrs)}>")

    parser = expat.ParserCreate()
    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = lambda name: parts.append(
        f"</{_escape_non_latin1_name(name)}>"
    )
    parser.CharacterDataHandler = lambda text: parts.append(
        escape(text, {"\r": "&#13;"})
    )
    parser.Parse(body, True)
    return "".join(parts)


def _escape_non_latin1_name(name: str) -> str:
    return _NON_LATIN1_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", name)
