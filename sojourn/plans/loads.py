"""Load jobs, run through `sojourn.plans.run.execute`.

A refresh merges recent years into the stored tables, and a backfill merges all years. A rebuild
overwrites the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.operators import (
    code_lists,
    geography,
    manifest,
    merge,
    responses,
    validation,
)
from sojourn.operators.keyed import (
    all_not_null,
    join_lookup,
    choose_join_strategy,
    with_join_hint,
)
from sojourn.plans import facts, population
from sojourn.plans.run import Run
from sojourn.rules import OBSERVATIONS, YearRange
from sojourn.schemas import FACT_KEY, FACTS, REQUEST_KEY
from sojourn.storage.warehouse import Warehouse


def refresh(run: Run) -> None:
    """Refresh the fact table and the geography cache, then the population table.

    Scopes are derived from the merged facts, so a new city's population is loaded in the same run.
    """
    _merge_facts_and_population(
        run, run.settings.fact_years, run.settings.population_years
    )


def rebuild(run: Run) -> None:
    """Create or replace the fact table, then the population table, from all years."""
    batch = _build_fact_batch(run, run.settings.all_years)
    facts.overwrite_with_batch(run, batch)
    codes = batch.observations.codes
    population.replace_with_batch(
        run, population.build_batch(run, codes, run.settings.all_years)
    )


def backfill(run: Run) -> None:
    """Merge all years into both tables to pick up revisions older than the refresh window."""
    _merge_facts_and_population(run, run.settings.all_years, run.settings.all_years)


def refresh_facts(run: Run) -> None:
    """Merge recent years into the fact table."""
    facts.merge_batch(run, _build_fact_batch(run, run.settings.fact_years))


def rebuild_facts(run: Run) -> None:
    """Overwrite the fact table with data for all years."""
    facts.overwrite_with_batch(run, _build_fact_batch(run, run.settings.all_years))


def rebuild_facts_from_extract(run: Run) -> None:
    """Overwrite the fact table from an earlier download's flat extract, without reparsing."""
    facts.overwrite_with_batch(
        run, facts.build_batch(run, facts.observations_from_extract(run))
    )


def refresh_population(run: Run) -> None:
    """Merge recent years into the population table."""
    codes = facts.load_codes(run, code_lists.DESTINATION)
    population.merge_batch(
        run, population.build_batch(run, codes, run.settings.population_years)
    )


def rebuild_population(run: Run) -> None:
    """Overwrite the population table with data for all years."""
    codes = facts.load_codes(run, code_lists.DESTINATION)
    population.replace_with_batch(
        run, population.build_batch(run, codes, run.settings.all_years)
    )


def backfill_population(run: Run) -> None:
    """Merge all years into the population table."""
    codes = facts.load_codes(run, code_lists.DESTINATION)
    population.merge_batch(
        run, population.build_batch(run, codes, run.settings.all_years)
    )


def refresh_geo_cache(run: Run) -> DataFrame:
    """Geocode the uncached cities in the flat extract and save the cache.

    Returns the updated cache with each row's `outcome`: resolved, unresolved or kept.
    """
    valid_series = validation.filter_valid_series(
        facts.stage_observed_series(run, facts.observations_from_extract(run))
    )
    lookups = facts.geocode_cache_misses(run, valid_series)
    outcome = F.when(F.col("country").isNull(), "unresolved").otherwise("resolved")
    misses_future = run.report(
        "geo_misses", lookups.select("destination", outcome.alias("outcome"))
    )
    facts.save_geo_cache(run, lookups)
    cache = geography.normalize_geo_cache(run.warehouse.geo_cache.read())
    return cache.join(misses_future.result(), "destination", "left").fillna(
        {"outcome": "kept"}
    )


def correct_cities(run: Run) -> DataFrame:
    """Reload and merge the cities and years listed for correction.

    Returns the affected facts with the `action` taken: updated or inserted.
    """
    codes = facts.load_codes(run)
    cities = code_lists.labels_of(codes, code_lists.DESTINATION)
    corrections = join_lookup(
        run.inputs.read("correction_requests").distinct(), cities, ["destination_code"]
    )
    corrections = corrections.withColumn("definition", F.lit(OBSERVATIONS))
    requests = corrections.filter(F.col("destination").isNotNull()).select(*REQUEST_KEY)

    # Filter before parsing, since corrections affect only a few responses.
    payloads = responses.filter_by_selectors(run.inputs.payloads(), OBSERVATIONS)
    parsed = facts.parse_observations(
        run, manifest.filter_by_requests(payloads, with_join_hint(requests))
    )
    current = facts.select_current_responses(run, parsed)
    run.report(
        "idle_corrections", _find_unmatched_corrections(corrections, parsed, current)
    )
    return _merge_with_actions(
        run, facts.build_batch(run, facts.observations_from_responses(current, codes))
    )


def build_summary(warehouse: Warehouse) -> DataFrame:
    """Return the control totals with each destination's country from the geography cache."""
    countries = warehouse.geo_cache.read().select("destination", "country")
    return compute_control_totals(warehouse).join(countries, "destination", "left")


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute row counts and sums of the fact and population tables per destination and year."""
    fact_rows = warehouse.facts.read().select(
        "destination", "year", "value", "latitude"
    )
    population_rows = warehouse.population.read().select(
        "destination", "year", "population"
    )
    return (
        fact_rows.unionByName(population_rows, allowMissingColumns=True)
        .filter(F.col("destination").isNotNull())
        .groupBy("destination", "year")
        .agg(
            F.count("value").alias("fact_rows"),
            F.count("latitude").alias("located_rows"),
            F.sum("value").alias("fact_sum"),
            F.count("population").alias("population_rows"),
            F.sum("population").alias("population_sum"),
        )
        .fillna(0, ["fact_sum", "population_sum"])
    )


def _merge_facts_and_population(
    run: Run, fact_years: YearRange, population_years: YearRange
) -> None:
    """Merge facts, then population, preparing the population batch while the facts are written."""
    batch = _build_fact_batch(run, fact_years)
    scope_columns = ("destination", "definition")
    stored = run.snapshot(run.warehouse.facts).select(*scope_columns)
    merged = stored.union(batch.mergeable().select(*scope_columns))

    def prepare_population() -> DataFrame:
        population_batch = population.build_batch(
            run, batch.observations.codes, population_years, merged
        )
        return population.mergeable(run, population_batch)

    population_future = run.aside(prepare_population)
    facts.merge_batch(run, batch)
    population.merge_rows(run, population_future.result())


def _build_fact_batch(run: Run, years: YearRange) -> facts.FactBatch:
    codes_future = run.aside(lambda: facts.load_codes(run))
    payloads = manifest.refresh_window(run.inputs.payloads(), years, OBSERVATIONS)
    parsed = facts.parse_observations(run, payloads)
    codes = codes_future.result()
    requests = manifest.build_observation_requests(codes, years)
    current = facts.select_current_responses(run, parsed, requests)
    states = manifest.compute_request_states(requests, parsed)
    run.report(
        "unanswered_observation_requests", manifest.get_requests_to_retry(states)
    )
    return facts.build_batch(run, facts.observations_from_responses(current, codes))


def _merge_with_actions(run: Run, batch: facts.FactBatch) -> DataFrame:
    """Merge `batch` and return the stored facts for its keys, with the `action` taken on each."""
    keys = batch.mergeable().select(*FACT_KEY)
    strategy = choose_join_strategy(keys)
    existing_keys = merge.find_existing_keys(
        run.snapshot(run.warehouse.facts), keys, FACT_KEY, strategy
    )
    actions = keys.join(
        existing_keys.withColumn("action", F.lit("updated")), list(FACT_KEY), "left"
    )
    actions_future = run.report(
        "corrected_keys", actions.fillna({"action": "inserted"})
    )
    facts.merge_batch(run, batch, as_patch=True)
    merged = run.warehouse.facts.read_newest()
    upserted = join_lookup(
        merged, actions_future.result().hint(strategy), FACT_KEY, "inner"
    )
    return upserted.select(*FACTS.names, "action")


def _find_unmatched_corrections(
    corrections: DataFrame, parsed: DataFrame, current: DataFrame
) -> DataFrame:
    """Return the correction requests that match no complete records, with the `reason`."""
    matched_keys = (
        current.filter(responses.has_complete_records()).select(*REQUEST_KEY).distinct()
    )
    unmatched = corrections.join(matched_keys, list(REQUEST_KEY), "left_anti")
    reason = (
        F.when(~all_not_null(REQUEST_KEY), "incomplete_request")
        .when(F.col("destination").isNull(), "unknown_destination")
        .when(F.col("usable_pages") == 0, "no_usable_response")
        .otherwise("no_records")
    )
    states = manifest.compute_request_states(unmatched, parsed)
    return states.select("destination_code", "year", reason.alias("reason"))
