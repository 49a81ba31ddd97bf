"""Ingestion jobs upstream of the core tables: dimensions, extracts and download status.

Each job publishes its result as a warehouse table and returns the written data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.periods import typed_month, typed_year
from sojourn.operators import code_lists, decoding, manifest, responses, validation
from sojourn.operators.quarantine import to_quarantine_entries
from sojourn.plans import facts, population
from sojourn.plans.run import Run
from sojourn.rules import OBSERVATIONS, POPULATION_SCOPES
from sojourn.schemas import FACT_KEY
from sojourn.sources.xml_folder import read_xml_folder, write_xml_folder
from sojourn.storage.scratch import create_scratch_folder


def publish_destinations(run: Run) -> DataFrame:
    """Publish the city dimension, excluding countries and regions."""
    codes = facts.load_codes(run, code_lists.DESTINATION)
    return run.warehouse.publish(
        "destinations", code_lists.build_destination_dimension(codes)
    )


def publish_markets(run: Run) -> DataFrame:
    """Publish the market dimension."""
    codes = facts.load_codes(run, code_lists.MARKET)
    return run.warehouse.publish("markets", code_lists.build_market_dimension(codes))


def screen_payloads(run: Run) -> DataFrame:
    """Publish each landed response's validation status and whether it is current for its slice."""
    validated = responses.validate_responses(run.inputs.payloads())
    validated = run.keep("responses", responses.clear_valid_bodies(validated))
    run.quarantine("responses", responses.quarantine_failed_responses(validated))
    flagged = responses.mark_current(validated)
    status = flagged.select("payload_id", "status", "records", "is_current")
    return run.warehouse.publish("payload_status", status)


def check_download(run: Run) -> DataFrame:
    """Publish the state of every request required for a refresh, and report those to retry."""
    settings = run.settings
    payloads = run.inputs.payloads()
    codes = facts.load_codes(run, code_lists.DESTINATION)
    requests = manifest.build_observation_requests(codes, settings.fact_years).union(
        manifest.build_population_requests(
            population.load_scopes(run, codes), settings.population_years
        )
    )
    validated = responses.validate_responses(
        manifest.filter_refresh_payloads(payloads, settings)
    )
    states = run.warehouse.publish(
        "refresh_manifest", manifest.compute_request_states(requests, validated)
    )
    run.report("requests_to_fetch_again", manifest.get_requests_to_retry(states))
    return states


def extract_observations(run: Run) -> DataFrame:
    """Write a flat extract of all current observation responses for reuse by later runs."""
    payloads = responses.filter_by_selectors(run.inputs.payloads(), OBSERVATIONS)
    current = facts.select_current_responses(
        run, facts.parse_observations(run, payloads)
    )
    extract = responses.unpivot_periods(
        responses.extract_observation_records(current), "payload_id"
    )
    run.warehouse.extract.replace(extract)
    return run.warehouse.extract.read()


def extract_population(run: Run) -> DataFrame:
    """Publish typed records from all current population responses."""
    payloads = responses.filter_by_selectors(
        run.inputs.read("payloads"), *POPULATION_SCOPES
    )
    _, records = population.parse_population_responses(run, payloads)
    columns = ("destination_code", "scope", "year", "date", "population")
    return run.warehouse.publish("population_figures", records.select(*columns))


def publish_scopes(run: Run) -> DataFrame:
    """Publish each city's population scope: city only, or including the surrounding area."""
    scopes = population.load_scopes(run, facts.load_codes(run, code_lists.DESTINATION))
    return run.warehouse.publish("population_scopes", scopes)


def decode_extract(run: Run) -> DataFrame:
    """Publish the flat extract with labels, typed periods and dates. Quarantine invalid periods."""
    extract = run.inputs.extract()
    codes = facts.load_codes(run)
    invalid_periods = extract.filter(
        typed_year(F.col("year")).isNull() | typed_month(F.col("month")).isNull()
    )
    rejected = decoding.get_rejected_rows(
        decoding.decode_labels(invalid_periods, codes)
    )
    run.quarantine("periods", decoding.quarantine_rejected_rows(rejected))
    decoded = decoding.decode(extract, codes).select(*FACT_KEY, "value", "date")
    return run.warehouse.publish("decoded_observations", decoded)


def validate_extract(run: Run) -> DataFrame:
    """Publish the flat extract rows that pass the continuity rules or serve as annual fallback."""
    observations = facts.observations_from_extract(run)
    valid_rows = observations.rows(
        validation.filter_valid_series(facts.stage_observed_series(run, observations))
    )
    return run.warehouse.publish(
        "valid_observations", valid_rows.select(*FACT_KEY, "value", "date")
    )


def quarantine_extract(run: Run) -> DataFrame:
    """Publish the rejected flat extract rows with their raw values and rejection reason."""
    rejected = facts.rejected_rows(run, facts.observations_from_extract(run))
    return run.warehouse.publish("quarantine/extract_rows", rejected)


def land_as_xml(run: Run) -> DataFrame:
    """Land the valid observation responses as XML files and read their records back."""
    payloads = responses.filter_by_selectors(run.inputs.payloads(), OBSERVATIONS)
    landing_path = (create_scratch_folder(run.inputs.spark) / "landing").path
    write_xml_folder(
        responses.validate_responses(payloads).filter(responses.is_ok()), landing_path
    )
    return read_xml_records(run, landing_path)


def read_xml_records(run: Run, folder: str) -> DataFrame:
    """Read and publish the records in a folder of XML files, quarantining malformed files."""
    files = run.keep("xml_files", read_xml_folder(run.inputs.spark, folder))
    malformed = files.filter(F.isnull("records")).select("path")
    run.quarantine(
        "xml_files",
        to_quarantine_entries(malformed, "file", F.lit(responses.MALFORMED)),
    )
    records = responses.summarize_records(files.select(F.inline("records")))
    return run.warehouse.publish("xml_records", records)
