"""Helpers for the corpus tests. All texts in these tests are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import rows, get_sample_folder

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = [
    "row",
    "key",
    "rank",
    "digest",
    "node",
    "count",
    "token",
    "result",
    "words",
    "a.b c",
]


def create_dataframe(
    spark: SparkSession, schema: str, records: list[tuple]
) -> DataFrame:
    """Create a DataFrame from `records` via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct))
    )


def with_colliding_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column with the sentinel value "mine" for each colliding name."""
    return df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in (*COLLIDING_COLUMN_NAMES, *extra_names)
        ],
    )


def assert_colliding_columns_preserved(result: list) -> None:
    """Assert that collected rows retain the columns added by `with_colliding_columns`."""
    assert {row[name] for row in result for name in COLLIDING_COLUMN_NAMES} == {"mine"}


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list:
    """Generate `count` random words of three to eight characters from `alphabet`."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(Path(get_sample_folder(scale), f"{table}.parquet")).to_pylist()


def assert_matches_sql(result: DataFrame, statement: str, folder: str) -> None:
    """Assert that `result` has the schema and rows of a DuckDB query over the tables in `folder`."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = result.sparkSession.createDataFrame(
            pa.table(connection.sql(statement))
        )
    assert result.dtypes == expected.dtypes
    assert rows(result) == rows(expected) != []


def assert_native_plan(result: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
