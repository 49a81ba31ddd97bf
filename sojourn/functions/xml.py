"""Arrow UDFs that parse XML bodies into typed columns.

Spark's `from_xml` is unsuitable: it accepts trailing content after the root element, finds records
only at a fixed depth, and drops text that is blank or contains a comment. `xpath` fails the whole
task on a single malformed body. These UDFs only parse; all validation rules are applied downstream
in Spark. Each returns null for a body that is not well-formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from sojourn.schemas import BOOLEAN, LONG, TEXT, schema_of

RECORD_TAG = "data"

# Parsed values use far more memory than their XML, so flush after this many input characters.
CHUNK_CHARACTERS = 1 << 20

# Maps each output column to the identifying child element of a record that populates it.
RECORD_FIELDS = {
    "destination_code": "destination",
    "market_code": "market",
    "year": "year",
    "definition": "content",
}

RECORD_SCHEMA = schema_of(
    **dict.fromkeys(RECORD_FIELDS, TEXT),
    has_fields=BOOLEAN,
    in_alldata=BOOLEAN,
    months=ArrayType(TEXT),
    values=ArrayType(TEXT),
)
CODE_ENTRY_SCHEMA = schema_of(tag=TEXT, code=TEXT, label=TEXT)


def parse_records(body: Column) -> Column:
    """Parse all records in an XML body, at any depth, into an array of `RECORD_SCHEMA`.

    `has_fields` distinguishes empty child elements from missing ones, since both parse as null.
    `months` and `values` hold each value element's month attribute and text, in document order.
    """
    return _apply_parser_udf(_parse_records, ArrayType(RECORD_SCHEMA), body)


def count_records(body: Column) -> Column:
    """Count the records in an XML body. Much cheaper than parsing, as no tree is built."""
    return _apply_parser_udf(_count_records, LONG, body)


def parse_code_entries(body: Column) -> Column:
    """Parse all elements that have a code and a label into an array of `CODE_ENTRY_SCHEMA`."""
    return _apply_parser_udf(_parse_code_entries, ArrayType(CODE_ENTRY_SCHEMA), body)


def _parse_records(body: str) -> list[tuple]:
    root = ElementTree.fromstring(body)
    alldata_children = {record for parent in root.iter("alldata") for record in parent}
    records = []
    for record in root.iter(RECORD_TAG):
        fields = [record.findtext(tag) for tag in RECORD_FIELDS.values()]
        values = record.findall("value")
        records.append(
            (
                *[text or None for text in fields],
                None not in fields,
                record in alldata_children,
                [value.get("month") or None for value in values],
                [value.text for value in values],
            )
        )
    return records


def _count_records(body: str) -> int:
    tags: list[str] = []
    parser = expat.ParserCreate(namespace_separator="}")
    parser.EndElementHandler = tags.append
    parser.Parse(body, True)
    return tags.count(RECORD_TAG)


def _parse_code_entries(body: str) -> list[tuple]:
    elements = ElementTree.fromstring(body).iter()
    entries = [
        (elem.tag, elem.findtext("code"), elem.findtext("label")) for elem in elements
    ]
    return [entry for entry in entries if all(entry)]


def _apply_parser_udf(
    parse: Callable[[str], object], return_type: DataType, body: Column
) -> Column:
    arrow_type = to_arrow_type(return_type)

    def parse_or_none(text: str | None) -> object:
        try:
            return parse(text) if text else None
        except (ElementTree.ParseError, expat.ExpatError):
            return None

    def parse_xml(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parsed, buffered_chars = [], 0
            for value in batch:
                text = value.as_py()
                parsed.append(parse_or_none(text))
                buffered_chars += len(text or "")
                if buffered_chars >= CHUNK_CHARACTERS:
                    yield pa.array(parsed, arrow_type)
                    parsed, buffered_chars = [], 0
            if parsed:
                yield pa.array(parsed, arrow_type)

    # Spark inlines a deterministic UDF into each filter on its result, which would parse twice.
    return F.arrow_udf(parse_xml, return_type).asNondeterministic()(body)
