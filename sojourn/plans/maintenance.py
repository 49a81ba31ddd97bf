"""Storage maintenance for the fact and population tables between upserts. Never modifies rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from sojourn.plans.run import Run
from sojourn.schemas import LONG, TEXT, schema_of

STORAGE_REPORT_SCHEMA = schema_of(
    table=TEXT,
    files_before=LONG,
    bytes_before=LONG,
    files_after=LONG,
    bytes_after=LONG,
    left_to_delete=ArrayType(TEXT),
)


def maintain_tables(run: Run) -> DataFrame:
    """Compact the patches of both tables and vacuum unreferenced files.

    Only files written by this process through the same `Warehouse` are deleted. Superseded folders
    from other processes may still have readers, so they are reported as `left_to_delete`.
    """
    report_rows = []
    for name, table in (
        ("facts", run.warehouse.facts),
        ("population", run.warehouse.population),
    ):
        data_folder = table.root / "data"
        usage_before = data_folder.usage()
        table.compact()
        left_to_delete = table.release()
        report_rows.append((name, *usage_before, *data_folder.usage(), left_to_delete))
    return run.report(
        "storage", run.inputs.spark.createDataFrame(report_rows, STORAGE_REPORT_SCHEMA)
    ).result()
