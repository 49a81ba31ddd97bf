"""Stream observation responses into an append-only extract or a table of latest values."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sojourn.functions.periods import typed_year
from sojourn.operators import responses
from sojourn.operators.keyed import with_key_hash
from sojourn.operators.merge import incoming_row, patch_into
from sojourn.operators.quarantine import union_quarantine_entries
from sojourn.rules import OBSERVATIONS
from sojourn.schemas import (
    EXTRACT,
    EXTRACT_KEY,
    FETCHED_EXTRACT,
    LONG,
    PAYLOADS,
    TIMESTAMP,
    extend_schema,
)
from sojourn.storage.scratch import materialized
from sojourn.storage.table import Table
from sojourn.storage.versions import Delivery
from sojourn.storage.warehouse import Warehouse
from sojourn.streaming.feed import ParquetStreamSource

LATEST_OBSERVATIONS_SCHEMA = extend_schema(
    EXTRACT, payload_id=LONG, fetched_at=TIMESTAMP, period=LONG
)

# Among rows with the same key, the one that sorts highest on these columns is the latest.
RECENCY_ORDER_COLUMNS = ("fetched_at", "payload_id", "value")


def get_extract_table(warehouse: Warehouse) -> Table:
    """Return the table of all observations from valid responses."""
    return warehouse.table("fetched_extract", FETCHED_EXTRACT)


def get_latest_observations_table(warehouse: Warehouse) -> Table:
    """Return the table of latest raw values, partitioned by year (0 if the year is unparseable)."""
    return replace(
        warehouse.table("latest_figures", LATEST_OBSERVATIONS_SCHEMA, "period"),
        key=EXTRACT_KEY,
    )


def ingest_observations(
    feed: ParquetStreamSource, warehouse: Warehouse
) -> StreamingQuery:
    """Append the observations of each incoming response to the extract table, exactly once."""
    return _start_parse_stream(
        feed,
        warehouse.quarantine("observation_ingest"),
        get_extract_table(warehouse).append,
    )


def keep_latest_figures(
    feed: ParquetStreamSource, warehouse: Warehouse
) -> StreamingQuery:
    """Upsert each observation's latest value. Late data never overwrites a newer value."""
    table = get_latest_observations_table(warehouse)

    def upsert_latest(rows: DataFrame, batch: Delivery) -> None:
        observations = rows.dropna().withColumn(
            "period", F.zeroifnull(typed_year(F.col("year")))
        )
        is_newer = incoming_row(RECENCY_ORDER_COLUMNS) > F.struct(
            *RECENCY_ORDER_COLUMNS
        )
        with materialized(_latest(observations)) as updates:
            patch_into(
                table, updates, dict.fromkeys(RECENCY_ORDER_COLUMNS, is_newer), batch
            )

    return _start_parse_stream(
        feed, warehouse.quarantine("latest_figures"), upsert_latest
    )


def _latest(observations: DataFrame) -> DataFrame:
    groups = with_key_hash(observations, EXTRACT_KEY).groupBy(
        "key_hash", *EXTRACT_KEY, "period"
    )
    latest = groups.agg(F.max(F.struct(*RECENCY_ORDER_COLUMNS)).alias("last"))
    return latest.select(*EXTRACT_KEY, "period", "last.*")


def _start_parse_stream(
    feed: ParquetStreamSource,
    quarantine: Table,
    write_batch: Callable[[DataFrame, Delivery], None],
) -> StreamingQuery:
    def process_batch(parsed: DataFrame, batch: Delivery) -> None:
        records = responses.extract_observation_records(parsed)
        rejects = responses.quarantine_failed_responses(
            parsed
        ), responses.quarantine_incomplete_records(parsed)
        quarantine.append(union_quarantine_entries(*rejects), batch)
        write_batch(
            responses.unpivot_periods(records, "payload_id", "fetched_at"), batch
        )

    payloads = responses.filter_by_selectors(feed.read(PAYLOADS), OBSERVATIONS)
    return feed.start(responses.parse_responses(payloads), process_batch)
