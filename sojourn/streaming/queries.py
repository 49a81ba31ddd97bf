"""The streaming jobs as named queries over one folder of input tables.

Each query replays its input into a temporary warehouse in several batches, restarting the job
between batches, and returns the final table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sojourn.plans.loads import compute_control_totals
from sojourn.plans.maintenance import maintain_tables
from sojourn.plans.run import execute
from sojourn.rules import DEFAULTS, Settings
from sojourn.sources.inputs import Inputs
from sojourn.storage.warehouse import Warehouse
from sojourn.streaming import downloads, observations, progress, upserts
from sojourn.streaming.replay import replay_in_batches


def stream_observation_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the observations from all valid responses, ingested exactly once."""
    payloads = Inputs(spark, folder).payloads()
    warehouse = Warehouse.temporary(spark)
    replay_in_batches(
        payloads, lambda feed: observations.ingest_observations(feed, warehouse)
    )
    return observations.get_extract_table(warehouse).read()


def stream_latest_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest raw value of each observation, regardless of response arrival order."""
    payloads = Inputs(spark, folder).payloads()
    warehouse = Warehouse.temporary(spark)
    replay_in_batches(
        payloads, lambda feed: observations.keep_latest_figures(feed, warehouse)
    )
    return observations.get_latest_observations_table(warehouse).read().drop("period")


def stream_merge_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after upserting staged rows that arrive out of order across batches."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.working_copy()
    replay_in_batches(
        inputs.read("staged_facts"),
        lambda feed: upserts.merge_staged_facts(feed, warehouse),
    )
    return warehouse.facts.read()


def stream_population_upsert(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the population table after upserting the streamed population responses."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.working_copy()
    scopes = upserts.compute_current_scopes(inputs, warehouse, settings)
    replay_in_batches(
        inputs.read("payloads"),
        lambda feed: upserts.upsert_population(feed, warehouse, scopes),
    )
    return warehouse.population.read()


def warehouse_maintenance(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return fact and population control totals after streaming with per-batch maintenance."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.working_copy()
    scopes = upserts.compute_current_scopes(inputs, warehouse, settings)
    run_maintenance = partial(execute, maintain_tables, inputs, warehouse, settings)
    for name, start_query in (
        ("staged_facts", lambda feed: upserts.merge_staged_facts(feed, warehouse)),
        ("payloads", lambda feed: upserts.upsert_population(feed, warehouse, scopes)),
    ):
        replay_in_batches(inputs.read(name), start_query, after_each=run_maintenance)
    return compute_control_totals(warehouse)


def stream_series_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completeness of each series after streaming the whole extract."""
    extract = Inputs(spark, folder).extract()
    warehouse = Warehouse.temporary(spark)
    replay_in_batches(extract, lambda feed: progress.track_series(feed, warehouse))
    return progress.get_progress_changelog(warehouse).current()


def stream_tier_alerts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the active upper-tier alerts, with the month each city reached the threshold."""
    staged = Inputs(spark, folder).read("staged_facts")
    warehouse = Warehouse.temporary(spark)
    replay_in_batches(
        staged, lambda feed: progress.alert_on_tiers(feed, warehouse, settings.tiers)
    )
    return progress.get_tier_alerts_table(warehouse).read()


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of successful, token-error, malformed and empty responses."""
    payloads = Inputs(spark, folder).payloads()
    warehouse = Warehouse.temporary(spark)
    replay_in_batches(payloads, lambda feed: downloads.watch_health(feed, warehouse))
    return downloads.get_health_changelog(warehouse).current()


def stream_retry_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return each failed response with its first successful retry within 15 minutes, if any."""
    payloads = Inputs(spark, folder).payloads()
    warehouse = Warehouse.temporary(spark)
    replay_in_batches(payloads, lambda feed: downloads.match_retries(feed, warehouse))
    return downloads.get_failures_table(warehouse).read().drop("week")
