"""Intermediate results, written to the shared folder that `spark.checkpoint.dir` names.

A written table survives the loss of any executor, can be read column by column, and tells the
planner its true size, so a join broadcasts it only if it really is small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sojourn.storage.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> Location:
    """Return the folder for intermediate data. It must be configured except in local mode."""
    path = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return Location(spark, path)
    if spark.sparkContext.master.startswith("local"):
        return Location(spark, tempfile.gettempdir())
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str = "scratch") -> Location:
    """Create an empty temporary folder that is deleted on application exit."""
    folder = shared_folder(spark) / f"sojourn-{purpose}-{uuid.uuid4().hex}"
    folder.create_until_exit()
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to Parquet and read it back, computing it once and truncating its lineage."""
    return _materialize_to_parquet(frame, create_scratch_folder(frame.sparkSession))


@contextmanager
def materialized(
    frame: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on context exit. Read back with `reader` if given."""
    folder = create_scratch_folder(reader or frame.sparkSession)
    try:
        yield _materialize_to_parquet(frame, folder)
    finally:
        folder.remove()


def _materialize_to_parquet(frame: DataFrame, folder: Location) -> DataFrame:
    path = (folder / "rows").path
    frame.write.parquet(path)
    return folder.spark.read.schema(frame.schema).parquet(path)
