"""Population figures for the area that each city's bed nights refer to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn import rules
from sojourn.functions.measures import whole_figure
from sojourn.functions.periods import year_start_date
from sojourn.operators.code_lists import encode_labels
from sojourn.operators.keyed import join_lookup
from sojourn.operators.quarantine import to_quarantine_entries


def filter_bednight_rows(facts: DataFrame) -> DataFrame:
    """Return the rows with any bed-night definition."""
    return facts.filter(F.col("definition").startswith(rules.BED_NIGHTS))


def get_distinct_definitions(facts: DataFrame) -> DataFrame:
    """Return each destination's bed-night definitions with their `first_year` and `last_year`."""
    return (
        filter_bednight_rows(facts)
        .groupBy("destination", "definition")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    )


def with_scope(df: DataFrame) -> DataFrame:
    """Add the `scope` implied by the definition: the city alone or with its surroundings."""
    includes_surroundings = F.col("definition").endswith(rules.SURROUNDINGS_SUFFIX)
    scope = F.when(includes_surroundings, rules.AREA_POPULATION).otherwise(
        rules.CITY_POPULATION
    )
    return df.withColumn("scope", scope)


def get_reporting_areas(facts: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each destination's scope. `destination_code` is null for labels no longer listed.

    If there are several definitions, the maximum is used so the result is independent of row order.
    """
    definitions = (
        filter_bednight_rows(facts)
        .groupBy("destination")
        .agg(F.max("definition").alias("definition"))
    )
    areas = encode_labels(with_scope(definitions), codes)
    return areas.select("destination_code", "destination", "definition", "scope")


def filter_areas_with_code(areas: DataFrame) -> DataFrame:
    """Return the reporting areas that have the code needed to request their population."""
    return areas.filter(F.col("destination_code").isNotNull())


def find_labels_without_code(areas: DataFrame) -> DataFrame:
    """Return the stored destinations that have no code for a population request."""
    return areas.filter(F.col("destination_code").isNull()).drop("destination_code")


def extract_population_records(responses: DataFrame) -> DataFrame:
    """Return one row per population record, with its parsed value and a `reason` if it is invalid.

    Destination, scope and year come from the request, regardless of the response body.
    """
    records = responses.select(
        "payload_id",
        "fetched_at",
        "destination_code",
        F.col("definition").alias("scope"),
        "year",
        year_start_date().alias("date"),
        F.explode("records").alias("record"),
    )
    raw_value = F.get("record.values", 0)
    reason = (
        F.when(F.col("date").isNull(), "bad_year")
        .when(~F.col("record.in_alldata"), "misplaced_record")
        .when(raw_value.isNull(), "missing_value")
        .when(F.col("population").isNull(), "bad_population")
    )
    return records.withColumn("population", whole_figure(raw_value)).withColumn(
        "reason", reason
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the population records that passed validation."""
    return records.filter(F.col("reason").isNull()).drop("record", "reason")


def quarantine_invalid_records(records: DataFrame) -> DataFrame:
    """Return quarantine entries for the population records that failed validation."""
    return to_quarantine_entries(
        records.filter(F.col("reason").isNotNull()), "population", F.col("reason")
    )


def label_population_records(records: DataFrame, scopes: DataFrame) -> DataFrame:
    """Keep the records that match each city's scope, and add the `destination` label."""
    return join_lookup(
        records, scopes.drop("definition"), ["destination_code", "scope"], "inner"
    )


def explode_by_indicator(records: DataFrame) -> DataFrame:
    """Repeat each record per indicator, so it can be joined to both bed nights and arrivals."""
    definitions = F.lit(list(rules.POPULATION_DEFINITIONS.values()))
    return records.withColumn("definition", F.explode(definitions))
