"""Steps that build population rows from stored facts and landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sojourn.operators import code_lists, population, responses
from sojourn.rules import DEFAULTS, POPULATION_SCOPES
from sojourn.sources.inputs import Inputs
from sojourn.storage.scratch import materialize


def bednight_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored facts with a bed-night definition."""
    return population.filter_bednight_rows(Inputs(spark, folder).read("stored_facts"))


def distinct_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct bed-night definitions for each stored destination."""
    facts_df = Inputs(spark, folder).read("stored_facts")
    return population.get_distinct_definitions(facts_df).select(
        "destination", "definition"
    )


def population_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Return each destination's bed-night definitions with the matching population scope."""
    return population.with_scope(distinct_definitions(spark, folder))


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Map each stored destination to its code, or null if its label is no longer listed."""
    inputs = Inputs(spark, folder)
    destinations_df = inputs.read("stored_facts").select("destination").distinct()
    return code_lists.encode_labels(destinations_df, _read_city_codes(inputs))


def population_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return all records from usable population responses, with a value or rejection `reason`."""
    records_df = population.extract_population_records(
        _read_population_responses(Inputs(spark, folder))
    )
    return records_df.drop("fetched_at", "record")


def population_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current population values for each city's scope, with the city's label."""
    inputs = Inputs(spark, folder)
    areas_df = population.get_reporting_areas(
        inputs.read("stored_facts"), _read_city_codes(inputs)
    )
    labelled_df = population.label_population_records(
        _read_current_population(inputs), population.filter_areas_with_code(areas_df)
    )
    return labelled_df.select("destination", "year", "date", "population")


def population_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each current population value into one row for bed nights and one for arrivals."""
    df = population.explode_by_indicator(
        _read_current_population(Inputs(spark, folder))
    )
    return df.select(
        "destination_code", "scope", "year", "date", "definition", "population"
    )


def _read_city_codes(inputs: Inputs) -> DataFrame:
    return code_lists.code_table(
        inputs.read("code_lists"), DEFAULTS, code_lists.DESTINATION
    )


def _read_population_responses(inputs: Inputs) -> DataFrame:
    payloads_df = responses.filter_by_selectors(
        inputs.read("payloads"), *POPULATION_SCOPES
    )
    return responses.parse_responses(payloads_df)


def _read_current_population(inputs: Inputs) -> DataFrame:
    current_df = responses.get_current_responses(
        materialize(_read_population_responses(inputs))
    )
    return population.filter_valid_records(
        population.extract_population_records(current_df)
    )
