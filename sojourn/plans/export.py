"""The wide-format CSV export for dashboard users."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from sojourn.operators.series import aggregate_series
from sojourn.plans.run import Run
from sojourn.rules import MONTHS
from sojourn.schemas import HISTORY_KEY, LONG, SERIES_KEY, TEXT, schema_of
from sojourn.storage.files import Location
from sojourn.storage.warehouse import Warehouse

MONTH_COLUMNS = [f"m{month:02d}" for month in MONTHS]
WIDE_FACTS = schema_of(
    **dict.fromkeys(HISTORY_KEY, TEXT),
    **dict.fromkeys(["year", *MONTH_COLUMNS, "annual", "full_year"], LONG),
)

# RFC 4180 quoting preserves commas, quotes, spaces and line breaks in labels. Multiline CSV files
# cannot be split between tasks, so the number of records per file is capped.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}


def wide_facts(facts: DataFrame) -> DataFrame:
    """Pivot facts to one row per series, with columns for each month, `annual` and `full_year`."""
    month_exprs = [
        f"figures[{idx}] AS {name}" for idx, name in enumerate(MONTH_COLUMNS)
    ]
    return aggregate_series(facts).selectExpr(
        *SERIES_KEY, *month_exprs, "annual", "full_year"
    )


def export_folder(warehouse: Warehouse) -> Location:
    """Return the dashboard folder, which holds only the latest export, partitioned by year."""
    return warehouse.root / "dashboard_export"


def read_export(warehouse: Warehouse) -> DataFrame:
    """Read the exported CSV files."""
    reader = warehouse.root.spark.read.options(**CSV_OPTIONS).schema(WIDE_FACTS)
    # The CSV reader turns empty labels into nulls. Fact labels are never null, so restore them.
    df = reader.csv(export_folder(warehouse).path).fillna("", list(HISTORY_KEY))
    return df.select(*WIDE_FACTS.names)


def export_dashboard(run: Run) -> DataFrame:
    """Replace the export with the stored facts and return the rows read back from its files.

    The new export is swapped in only when it is complete. The previous one is archived under
    `earlier_exports`, named with the timestamp at which it was replaced.
    """
    root = run.warehouse.root
    export_id = uuid.uuid4().hex[:8]
    staging_dir = root / f".dashboard_export-{export_id}"
    try:
        df = wide_facts(run.warehouse.facts.read())
        df.write.options(**CSV_OPTIONS).partitionBy("year").csv(staging_dir.path)
        archive_dir = (
            root
            / "earlier_exports"
            / f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{export_id}"
        )
        staging_dir.take_place_of(export_folder(run.warehouse), keep_as=archive_dir)
    finally:
        staging_dir.remove()
    return read_export(run.warehouse)
