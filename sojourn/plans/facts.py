"""Pipeline steps that load landed responses or a flat extract into the fact table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.operators import (
    code_lists,
    decoding,
    geography,
    manifest,
    merge,
    responses,
    validation,
)
from sojourn.operators.keyed import with_join_hint
from sojourn.operators.labels import with_seasons, with_tiers
from sojourn.operators.observations import Observations
from sojourn.operators.quarantine import to_quarantine_entries
from sojourn.operators.series_merge import update_matched_facts, get_rows_to_insert
from sojourn.plans.run import Run
from sojourn.schemas import FACTS
from sojourn.storage.table import collect_partition_values

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FactBatch:
    """A staged batch of labelled series, with its source observations and geocoded cache misses."""

    series: DataFrame
    observations: Observations
    lookups: DataFrame

    def rows(self) -> DataFrame:
        """Return all fact rows in the batch."""
        return _as_facts(self.observations.rows(self.series))

    def mergeable(self) -> DataFrame:
        """Return the fact rows with a unique key."""
        return _as_facts(validation.get_non_duplicate_rows(self.series))

    def repeated(self) -> DataFrame:
        """Return all fact rows with a duplicate key."""
        return _as_facts(self.observations.copies(self.series))


def _as_facts(df: DataFrame) -> DataFrame:
    return with_seasons(df).select(*FACTS.names)


def load_codes(run: Run, *kinds: str) -> DataFrame:
    """Stage the current codes and quarantine malformed code list pages."""
    pages = run.keep(
        "code_pages", code_lists.parse_pages(run.inputs.read("code_lists"))
    )
    run.quarantine("code_lists", code_lists.quarantine_malformed_pages(pages))
    return run.keep("codes", code_lists.code_table(pages, run.settings, *kinds))


def parse_observations(run: Run, payloads: DataFrame) -> DataFrame:
    """Parse and stage each response once."""
    return run.keep("observation_responses", responses.parse_responses(payloads))


def select_current_responses(
    run: Run, parsed: DataFrame, requests: DataFrame | None = None
) -> DataFrame:
    """Return the current responses, quarantining failed responses and incomplete records.

    Recency and the match against `requests` are evaluated on a narrow projection. The excluded IDs
    are broadcast if small enough, to avoid shuffling the parsed records.
    """
    requested = (
        parsed if requests is None else manifest.filter_by_requests(parsed, requests)
    )
    superseded = run.keep(
        "superseded_responses", responses.get_superseded_ids(parsed, requested)
    )
    current = parsed.join(with_join_hint(superseded), "payload_id", "left_anti")
    run.quarantine(
        "observation_responses",
        responses.quarantine_failed_responses(parsed),
        responses.quarantine_incomplete_records(current),
    )
    return current


def observations_from_responses(current: DataFrame, codes: DataFrame) -> Observations:
    """Extract observations from parsed responses."""
    return Observations(
        responses.unpivot_periods(responses.extract_observation_records(current)), codes
    )


def observations_from_extract(run: Run) -> Observations:
    """Read observations from the cached flat extract."""
    return Observations(run.inputs.read("raw_observations"), load_codes(run))


def stage_observed_series(run: Run, observations: Observations) -> DataFrame:
    """Stage the observed series while quarantining rejected rows in the background."""

    def quarantine_rejected() -> None:
        run.quarantine(
            "observations",
            decoding.quarantine_rejected_rows(rejected_rows(run, observations)),
        )

    run.aside(quarantine_rejected)
    return run.keep("observed_series", observations.series())


def rejected_rows(run: Run, observations: Observations) -> DataFrame:
    """Return the rejected rows with their raw values and rejection reason."""
    return observations.rejected(
        run.keep("unlisted_codes", observations.unlisted_codes())
    )


def geocode_cache_misses(run: Run, df: DataFrame) -> DataFrame:
    """Stage a gazetteer lookup for each destination in `df` that has no cached country."""
    misses = geography.find_cache_misses(df, run.warehouse.geo_cache.read())
    aliases = run.inputs.read("place_aliases")
    gazetteer = run.inputs.read("gazetteer")
    return run.keep(
        "lookups", geography.geocode_destinations(misses, aliases, gazetteer)
    )


def build_batch(run: Run, observations: Observations) -> FactBatch:
    """Build a single fact batch from a full extract.

    Tier and geography are joined at the series level, before exploding into monthly rows.
    """
    valid_series = validation.filter_valid_series(
        stage_observed_series(run, observations)
    )
    lookups = geocode_cache_misses(run, valid_series)
    places = geography.coalesce_places(run.warehouse.geo_cache.read(), lookups)
    tiered_series = with_tiers(
        validation.with_full_years(valid_series), run.settings.tiers
    )
    labelled_series = run.keep(
        "labelled_series", geography.with_geo_columns(tiered_series, places)
    )
    return FactBatch(labelled_series, observations, lookups)


def merge_facts(run: Run, updates: DataFrame, as_patch: bool = False) -> None:
    """Upsert facts with unique keys by rewriting year partitions, or as a patch for small batches."""
    upsert = merge.patch_into if as_patch else merge.merge_into
    run.once(
        "merge_facts",
        lambda: upsert(run.warehouse.facts, updates, run.settings.revised_columns),
    )


def merge_batch(run: Run, batch: FactBatch, as_patch: bool = False) -> None:
    """Upsert a batch, quarantine rows with duplicate keys, and update the geography cache."""
    reason = F.lit(merge.DUPLICATE_KEY)
    run.aside(
        lambda: run.quarantine(
            "fact_merge", to_quarantine_entries(batch.repeated(), "merge", reason)
        )
    )
    if as_patch or set(run.settings.revised_columns) != {"value"}:
        merge_facts(run, batch.mergeable(), as_patch)
    else:
        run.once("merge_facts", lambda: _merge_series(run, batch.series))
    save_geo_cache(run, batch.lookups)


def _merge_series(run: Run, series: DataFrame) -> None:
    """Upsert the values of labelled `series` by rewriting the affected year partitions."""
    table = run.warehouse.facts

    def upsert(stored: DataFrame) -> DataFrame:
        inserts = table.with_traces(_as_facts(get_rows_to_insert(stored, series)))
        return update_matched_facts(stored, series).union(inserts)

    table.rewrite(collect_partition_values(series, "year"), upsert)


def overwrite_with_batch(run: Run, batch: FactBatch) -> None:
    """Overwrite the fact table with a batch and update the geography cache."""
    run.once("write_facts", lambda: run.warehouse.facts.replace(batch.rows()))
    save_geo_cache(run, batch.lookups)


def save_geo_cache(run: Run, lookups: DataFrame) -> None:
    """Rewrite the geography cache if there were any cache misses, resolved or not."""
    miss_count = lookups.count()
    log.info("%d destinations were missing from the geography cache", miss_count)
    if miss_count:
        cache = run.warehouse.geo_cache
        updated = geography.upsert_geo_cache(cache.read(), lookups)
        run.once("write_geo_cache", lambda: cache.replace(updated))
