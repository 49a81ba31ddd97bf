"""Helpers for comparing results and for building small inputs."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sojourn.rules import TOTAL_MARKET, TierRule
from sojourn.schemas import FACTS
from sojourn.sources.inputs import INPUT_SCHEMAS
from sojourn.statements import render_statement

UPPER, LOWER = TierRule().upper, TierRule().lower
NOON = datetime(2025, 10, 6, 12, tzinfo=timezone.utc)


def get_sample_folder(name: str) -> str:
    """Return the path of the named sample dataset under `TEST_DATA_DIR`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in `folder`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            source = f"read_parquet('{files}', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {name} AS FROM {source}")
        return pa.table(connection.sql(sql))


def assert_matches_statement(result_df: DataFrame, name: str, folder: str) -> int:
    """Assert that columns, types and rows match the reference SQL `name`. Return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(render_statement(name), folder)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected), strict=True
    ):
        assert row == expected_row or all(map(_values_match, row, expected_row)), (
            row,
            expected_row,
        )
    return actual.num_rows


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other


@contextmanager
def side_by_side(request, check: Callable[..., object]) -> Iterator[dict[str, Future]]:
    """Submit `check` with the parameters of every selected test that uses the calling fixture.

    A query over small tables uses few cores, so the checks run concurrently in a thread pool.
    Yields the futures, keyed by test name.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {test.name: pool.submit(check, **test.callspec.params) for test in tests}
        pool.shutdown(cancel_futures=True)


def create_facts_df(spark: SparkSession, facts: list[dict]) -> DataFrame:
    """Create a DataFrame from the given rows using the fact table schema."""
    return spark.createDataFrame(pa.Table.from_pylist(facts, to_arrow_schema(FACTS)))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df`, or only the given columns, as sorted tuples with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def write_inputs(folder: Path, **tables: list) -> str:
    """Write rows (tuples or dicts) as Parquet tables in `folder`. Omitted inputs are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in tables.pop(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def build_response_xml(*records: str) -> str:
    """Wrap `records` in an XML response body."""
    return f"<response><alldata>{''.join(records)}</alldata></response>"


def entry(code: str, label: str, tag: str = "data") -> str:
    """Build the XML for a code list entry."""
    return f"<{tag}><code>{code}</code><label>{label}</label></{tag}>"


def build_record_xml(
    monthly_values: dict,
    annual_value: object = "",
    city: str = "A",
    market: str = "T",
    year: int = 2024,
) -> str:
    """Build the XML for a bed-night record with the given annual and monthly values."""
    monthly_xml = "".join(
        f'<value month="{month}">{value}</value>'
        for month, value in monthly_values.items()
    )
    return (
        f"<data><destination>{city}</destination><market>{market}</market><year>{year}</year>"
        f"<content>NG</content><value>{annual_value}</value>{monthly_xml}</data>"
    )


def payload(
    payload_id: int,
    body: str | None,
    city: str = "A",
    selector: str = "N:A",
    year: int = 2024,
    page: int = 1,
    seconds: float = 0,
) -> tuple:
    """Build a payload row for a response fetched `seconds` after `NOON`."""
    return (
        payload_id,
        city,
        selector,
        year,
        page,
        NOON + timedelta(seconds=seconds),
        body,
    )


def make_fact(month: int | None, value: int, **overrides: object) -> dict:
    """Build a fact row for Alpha's total bed nights in 2024, with optional column `overrides`."""
    return {
        "destination": "Alpha",
        "definition": "NG",
        "market": TOTAL_MARKET,
        "year": 2024,
        "month": month,
        "value": value,
        "date": date(2024, 1, 1),
        "city_category": LOWER,
        **overrides,
    }


CODE_LISTS = [
    (
        1,
        "destination",
        build_response_xml(
            entry("A", "Alpha"), entry("B", "Beta"), entry("C", "Gamma")
        ),
    ),
    (
        2,
        "market",
        build_response_xml(
            entry("T", TOTAL_MARKET), entry("M", "Midland"), entry("S", "Shire")
        ),
    ),
]
