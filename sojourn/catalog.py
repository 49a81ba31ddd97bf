"""Registry of jobs, streams and queries, keyed by their CLI names."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sojourn.audits import queries as audits
from sojourn.audits import revisions
from sojourn.models import jobs as model_jobs
from sojourn.models import queries as models
from sojourn.plans import (
    export,
    ingest,
    loads,
    maintenance,
    repairs,
    retirement,
    staged,
    totals,
)
from sojourn.plans import queries as plans
from sojourn.reports import queries as reports
from sojourn.steps import labelling, locating, parsing, residents, storing, validation
from sojourn.streaming import downloads, observations, progress, upserts
from sojourn.streaming import queries as streams


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


# Each job takes a `Run`.
JOBS = _index_by_name(
    loads.refresh,
    loads.backfill,
    loads.rebuild,
    loads.refresh_facts,
    loads.rebuild_facts,
    loads.rebuild_facts_from_extract,
    loads.refresh_population,
    loads.backfill_population,
    loads.rebuild_population,
    loads.refresh_geo_cache,
    loads.correct_cities,
    ingest.check_download,
    ingest.screen_payloads,
    ingest.publish_destinations,
    ingest.publish_markets,
    ingest.publish_scopes,
    ingest.extract_observations,
    ingest.extract_population,
    ingest.decode_extract,
    ingest.validate_extract,
    ingest.quarantine_extract,
    staged.merge_staged_rows,
    staged.merge_whole_batches,
    repairs.relabel_facts,
    repairs.backfill_geography,
    repairs.complete_geo_cache,
    repairs.rename_destinations,
    totals.repair_fact_totals,
    retirement.retire_withdrawn_facts,
    maintenance.maintain_tables,
    repairs.compact_facts,
    repairs.compact_population,
    export.export_dashboard,
    revisions.publish_revision_history,
    model_jobs.forecast_months,
    model_jobs.nowcast_years,
    model_jobs.impute_gaps,
    model_jobs.cluster_cities,
)

# Each stream takes a `ParquetStreamSource` and a `Warehouse`. The population stream also needs
# the city scopes.
STREAMS = _index_by_name(
    observations.ingest_observations,
    observations.keep_latest_figures,
    upserts.merge_staged_facts,
    upserts.upsert_population,
    progress.track_series,
    progress.alert_on_tiers,
    downloads.watch_health,
    downloads.match_retries,
)

_STEPS = (parsing, validation, labelling, locating, residents, storing)

# Each query takes a SparkSession and an input folder.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, audits, reports, models, streams, *_STEPS)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
