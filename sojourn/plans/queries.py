"""Jobs exposed as named queries over a folder of input tables.

Each query runs its job on a temporary copy of the stored tables and returns the job's output, so
changes can be previewed without modifying the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sojourn.plans import (
    drill,
    export,
    ingest,
    loads,
    repairs,
    retirement,
    staged,
    totals,
)
from sojourn.plans.preview import preview_result, preview_tables
from sojourn.plans.run import execute
from sojourn.rules import DEFAULTS, Settings
from sojourn.sources.inputs import Inputs
from sojourn.storage.warehouse import Warehouse


def full_refresh_run(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return control totals for the three stored tables after a refresh from landed responses."""
    return loads.build_summary(preview_tables(loads.refresh, spark, folder, settings))


def full_rebuild_run(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return control totals for the three tables after building them in an empty warehouse."""
    warehouse = Warehouse.temporary(spark)
    execute(loads.rebuild, Inputs(spark, folder), warehouse, settings)
    return loads.build_summary(warehouse)


def backfill(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return control totals for the three stored tables after backfilling all years."""
    return loads.build_summary(preview_tables(loads.backfill, spark, folder, settings))


def refresh_restart(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return control totals after a refresh with two simulated crashes and restarts."""
    inputs = Inputs(spark, folder)
    warehouse = inputs.working_copy()
    drill.refresh_with_simulated_crashes(inputs, warehouse, settings)
    return loads.build_summary(warehouse)


def facts_refresh(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fact table after merging recent years from landed responses."""
    return preview_tables(loads.refresh_facts, spark, folder, settings).facts.read()


def facts_rebuild(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fact table after rebuilding all years from landed responses."""
    return preview_tables(loads.rebuild_facts, spark, folder, settings).facts.read()


def facts_from_extract(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fact table after rebuilding it from the cached flat extract."""
    return preview_tables(
        loads.rebuild_facts_from_extract, spark, folder, settings
    ).facts.read()


def population_refresh(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the population table after merging recent years from landed responses."""
    return preview_tables(
        loads.refresh_population, spark, folder, settings
    ).population.read()


def population_rebuild(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the population table after rebuilding all years from landed responses."""
    return preview_tables(
        loads.rebuild_population, spark, folder, settings
    ).population.read()


def city_correction(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the facts upserted by reloading the requested cities and years."""
    return preview_result(loads.correct_cities, spark, folder, settings)


def geo_cache_refresh(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the geography cache after geocoding cache misses, with each row's outcome."""
    return preview_result(loads.refresh_geo_cache, spark, folder, settings)


def merge_facts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fact table after upserting the staged batches in order."""
    return preview_tables(
        staged.merge_staged_rows, spark, folder, settings
    ).facts.read()


def merge_batch_log(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the log of inserts and updates from merging each staged batch atomically."""
    return preview_result(staged.merge_whole_batches, spark, folder, settings)


def relabel_facts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the stored facts whose season or tier was stale, with their old and new labels."""
    return preview_result(repairs.relabel_facts, spark, folder, settings)


def backfill_geography(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the facts stored without a country, with geography backfilled where available."""
    return preview_result(repairs.backfill_geography, spark, folder, settings)


def rename_destinations(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the outdated city labels in the stored tables and their replacements."""
    return preview_result(repairs.rename_destinations, spark, folder, settings)


def repair_fact_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values changed by deduplicating facts and correcting the yearly rows."""
    return preview_result(totals.repair_fact_totals, spark, folder)


def retire_withdrawn_facts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the facts deleted because they are missing or invalid in a complete download."""
    return preview_result(retirement.retire_withdrawn_facts, spark, folder, settings)


def dashboard_export(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the facts pivoted by month, read back from the yearly CSV export folders."""
    return preview_result(export.export_dashboard, spark, folder, settings)


def destination_dim(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each city's code and label, flagging the preferred code for each label."""
    return preview_result(ingest.publish_destinations, spark, folder, settings)


def market_dim(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each market's code and label."""
    return preview_result(ingest.publish_markets, spark, folder, settings)


def payload_status(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each landed response's validation status and whether it is current for its slice."""
    return preview_result(ingest.screen_payloads, spark, folder, settings)


def refresh_manifest(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the state of every request a refresh requires: landed, partial, failed or missing."""
    return preview_result(ingest.check_download, spark, folder, settings)


def observation_extract(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one string-typed row per annual or monthly value in current observation responses."""
    return preview_result(ingest.extract_observations, spark, folder, settings)


def population_figures(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return typed yearly records from the current population responses."""
    return preview_result(ingest.extract_population, spark, folder, settings)


def population_scopes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each stored city's population scope: city only, or including the surrounding area."""
    return preview_result(ingest.publish_scopes, spark, folder, settings)


def decoded_observations(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the flat extract with decoded labels, typed periods and dates."""
    return preview_result(ingest.decode_extract, spark, folder, settings)


def valid_observations(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly rows for series contiguous from January, and annual rows for other cities."""
    return preview_result(ingest.validate_extract, spark, folder, settings)


def rejected_observations(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rejected flat extract rows with their rejection reason."""
    return preview_result(ingest.quarantine_extract, spark, folder, settings)


def xml_folder_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records of all valid observation responses after landing them as XML files."""
    return preview_result(ingest.land_as_xml, spark, folder)
