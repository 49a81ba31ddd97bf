"""Streaming upserts into the fact and population tables.

Each upserted row records the origin of its values in the table's lineage columns. The table is
therefore the only state, and a late or replayed micro-batch is compared against it in the same
write that applies it. Merges, repairs and compaction preserve the lineage columns; only a rebuild,
which replaces the history, resets them. A micro-batch writes only its own keys, as a patch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sojourn import schemas
from sojourn.operators import code_lists, population, responses
from sojourn.operators.keyed import all_not_null
from sojourn.operators.merge import NULL_KEY, incoming_row, patch_into
from sojourn.operators.quarantine import union_quarantine_entries, to_quarantine_entries
from sojourn.rules import POPULATION_SCOPES, Settings
from sojourn.schemas import FACT_KEY
from sojourn.sources.inputs import Inputs
from sojourn.storage.scratch import materialize, materialized
from sojourn.storage.versions import Delivery
from sojourn.storage.warehouse import Warehouse
from sojourn.streaming.feed import ParquetStreamSource

# A fact takes its value from the last staged row ordered by LAST_ROW_COLUMNS. Unless the fact was
# already stored, it takes its labels from the first staged row ordered by FIRST_ROW_COLUMNS.
LAST_ROW_COLUMNS = ("last_batch", "value")
FIRST_ROW_COLUMNS = (
    "first_batch",
    "first_value",
    *[name for name in schemas.FACTS.names if name not in schemas.OBSERVATION_COLUMNS],
)
LATEST_POPULATION_COLUMNS = ("fetched_at", "payload_id", "population")


def merge_staged_facts(
    feed: ParquetStreamSource, warehouse: Warehouse
) -> StreamingQuery:
    """Upsert staged rows as if their batches had arrived complete and in order."""
    quarantine = warehouse.quarantine("staged_stream")

    def process_batch(staged: DataFrame, micro_batch: Delivery) -> None:
        has_key = all_not_null(FACT_KEY)
        quarantine.append(
            to_quarantine_entries(staged.filter(~has_key), "merge", F.lit(NULL_KEY)),
            micro_batch,
        )
        lineage_columns = {
            "last_batch": "batch_id",
            "first_batch": "batch_id",
            "first_value": "value",
        }
        with_lineage = staged.withColumns(
            {name: F.col(source) for name, source in lineage_columns.items()}
        )
        # Pre-existing rows have null lineage columns, which sort first, so an incoming row always
        # overwrites their value and never their labels.
        is_later = incoming_row(LAST_ROW_COLUMNS) > F.struct(*LAST_ROW_COLUMNS)
        is_earlier = incoming_row(FIRST_ROW_COLUMNS) < F.struct(*FIRST_ROW_COLUMNS)
        update_conditions = {
            **dict.fromkeys(LAST_ROW_COLUMNS, is_later),
            **dict.fromkeys(FIRST_ROW_COLUMNS, is_earlier),
        }
        patch_into(
            warehouse.facts,
            with_lineage.filter(has_key),
            update_conditions,
            micro_batch,
            net=_aggregate_first_and_last_rows,
        )

    return feed.start(feed.read(schemas.STAGED_FACTS), process_batch)


def _aggregate_first_and_last_rows(traced: DataFrame) -> DataFrame:
    aggregations = F.max(F.struct(*LAST_ROW_COLUMNS)).alias("last"), F.min(
        F.struct(*FIRST_ROW_COLUMNS)
    ).alias("first")
    return (
        traced.groupBy(*FACT_KEY)
        .agg(*aggregations)
        .select(*FACT_KEY, "last.*", "first.*")
    )


def compute_current_scopes(
    inputs: Inputs, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Materialize each stored city's scope for reuse across the population stream's micro-batches."""
    codes = code_lists.code_table(
        inputs.read("code_lists"), settings, code_lists.DESTINATION
    )
    areas = population.get_reporting_areas(warehouse.facts.read(), codes)
    return materialize(population.filter_areas_with_code(areas))


def upsert_population(
    feed: ParquetStreamSource, warehouse: Warehouse, scopes: DataFrame
) -> StreamingQuery:
    """Upsert the most recently fetched population figure for each city's scope."""
    quarantine = warehouse.quarantine("population_stream")

    def process_batch(parsed: DataFrame, micro_batch: Delivery) -> None:
        records = population.extract_population_records(parsed)
        rejects = responses.quarantine_failed_responses(
            parsed
        ), population.quarantine_invalid_records(records)
        quarantine.append(union_quarantine_entries(*rejects), micro_batch)
        latest = (
            population.label_population_records(
                population.filter_valid_records(records), scopes
            )
            .groupBy("destination", "year", "date")
            .agg(F.max(F.struct(*LATEST_POPULATION_COLUMNS)).alias("last"))
            .select("destination", "year", "date", "last.*")
        )
        is_newer = incoming_row(LATEST_POPULATION_COLUMNS) > F.struct(
            *LATEST_POPULATION_COLUMNS
        )
        with materialized(population.explode_by_indicator(latest)) as updates:
            patch_into(
                warehouse.population,
                updates,
                dict.fromkeys(LATEST_POPULATION_COLUMNS, is_newer),
                micro_batch,
            )

    payloads = responses.filter_by_selectors(
        feed.read(schemas.PAYLOADS), *POPULATION_SCOPES
    )
    return feed.start(responses.parse_responses(payloads), process_batch)
