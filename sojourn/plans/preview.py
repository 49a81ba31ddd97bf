"""Dry-run jobs against a temporary copy of the stored tables in an input folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sojourn.plans.run import Run, execute
from sojourn.rules import DEFAULTS, Settings
from sojourn.sources.inputs import Inputs
from sojourn.storage.warehouse import Warehouse


def preview_result(
    job: Callable[[Run], DataFrame],
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run `job` on a copy of the stored tables in `folder` and return its result."""
    inputs = Inputs(spark, folder)
    return execute(job, inputs, inputs.working_copy(), settings)


def preview_tables(
    job: Callable[[Run], None],
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
) -> Warehouse:
    """Run `job` on a copy of the stored tables in `folder` and return the resulting warehouse."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.working_copy()
    execute(job, inputs, warehouse, settings)
    return warehouse
