"""Pipeline steps that load landed responses into the population table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sojourn.operators import manifest, merge, population, responses
from sojourn.plans.run import Run
from sojourn.rules import POPULATION_SCOPES, YearRange
from sojourn.schemas import POPULATION, POPULATION_KEY


def load_scopes(
    run: Run, codes: DataFrame, facts: DataFrame | None = None
) -> DataFrame:
    """Stage each city's scope using all years of `facts` (default: the current fact table)."""
    facts = run.warehouse.facts.read() if facts is None else facts
    areas = run.keep("scopes", population.get_reporting_areas(facts, codes))
    run.report("labels_without_code", population.find_labels_without_code(areas))
    return population.filter_areas_with_code(areas)


def parse_population_responses(
    run: Run, payloads: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse each response once and return the staged responses and the current valid records."""
    parsed = run.keep("population_responses", responses.parse_responses(payloads))
    records = population.extract_population_records(
        responses.get_current_responses(parsed)
    )
    run.quarantine(
        "population_responses",
        responses.quarantine_failed_responses(parsed),
        population.quarantine_invalid_records(records),
    )
    return parsed, population.filter_valid_records(records)


def build_batch(
    run: Run, codes: DataFrame, years: YearRange, facts: DataFrame | None = None
) -> DataFrame:
    """Build the population rows for `years` and report requests without a valid response."""
    scopes = load_scopes(run, codes, facts)
    requests = manifest.build_population_requests(scopes, years)
    payloads = manifest.refresh_window(
        run.inputs.read("payloads"), years, *POPULATION_SCOPES
    )
    parsed, records = parse_population_responses(
        run, manifest.filter_by_requests(payloads, requests)
    )
    states = manifest.compute_request_states(requests, parsed)
    run.report("unanswered_population_requests", manifest.get_requests_to_retry(states))
    labelled = population.label_population_records(records, scopes)
    return population.explode_by_indicator(labelled).select(*POPULATION.names)


def mergeable(run: Run, batch: DataFrame) -> DataFrame:
    """Stage a batch, return the rows with a unique key, and quarantine the rest."""
    staged = run.keep("population_batch", batch)
    validated = run.keep(
        "checked_population", merge.validate_keys(staged, POPULATION_KEY)
    )
    run.quarantine("population_merge", merge.quarantine_invalid_keys(validated))
    return merge.filter_accepted_rows(validated)


def merge_rows(run: Run, updates: DataFrame) -> None:
    """Upsert rows with unique keys into the population table."""
    table = run.warehouse.population
    run.once(
        "merge_population", lambda: merge.merge_into(table, updates, ["population"])
    )


def merge_batch(run: Run, batch: DataFrame) -> None:
    """Upsert a batch into the population table and quarantine rows with duplicate keys."""
    merge_rows(run, mergeable(run, batch))


def replace_with_batch(run: Run, batch: DataFrame) -> None:
    """Overwrite the population table with a batch."""
    run.once("write_population", lambda: run.warehouse.population.replace(batch))
