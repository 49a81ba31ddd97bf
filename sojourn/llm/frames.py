"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.sources.inputs import SMALLEST_SPLIT_BYTES
from sojourn.storage.files import Location

ROW = "row"

_LOW_FOOTPRINT_CONF = {
    # Without eager cleanup, shuffle files accumulate across steps until garbage collection runs.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each Arrow batch are held, off-heap and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning only if it is too small for one split per core."""
    documents = read_table(spark, folder, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    if (
        Location(spark, f"{folder}/documents.parquet").size()
        < num_cores * SMALLEST_SPLIT_BYTES
    ):
        return documents.repartition(num_cores)
    return documents


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def pack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `extra_cols`."""
    aliased_cols = [column.alias(name) for name, column in extra_cols.items()]
    return df.select(F.struct("*").alias(ROW), *aliased_cols)


def unpack_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the `row` struct and append `result_cols`, replacing columns of the same name."""
    replaced = {name.lower() for name in result_cols}
    retained = [
        name for name in df.schema[ROW].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *[F.col(ROW)[name].alias(name) for name in retained],
        *[column.alias(name) for name, column in result_cols.items()],
    )


def with_fields(df: DataFrame, struct: Column, names: Sequence[str]) -> DataFrame:
    """Add the named fields of `struct` as columns, replacing columns of the same name."""
    return unpack_row(
        pack_row(df, result=struct), **{name: F.col("result")[name] for name in names}
    )


def explode_range(count: Column) -> Column:
    """Generate one row per integer in `[0, count)`. `count` must be positive."""
    return F.explode(F.sequence(F.lit(0), (count - 1).cast("int")))


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to reduce the disk and memory usage of writes in the block."""
    # Leave settings that are already in effect to whoever set them, possibly another thread.
    current_conf = {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_CONF}
    to_restore = {
        key: value
        for key, value in current_conf.items()
        if value != _LOW_FOOTPRINT_CONF[key]
    }
    for key in to_restore:
        spark.conf.set(key, _LOW_FOOTPRINT_CONF[key])
    try:
        yield
    finally:
        for key, value in to_restore.items():
            spark.conf.set(key, value)
