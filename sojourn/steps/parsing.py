"""Steps that parse landed XML into the flat extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sojourn.operators import code_lists, manifest, responses
from sojourn.rules import DEFAULTS, OBSERVATIONS, Settings
from sojourn.sources.inputs import Inputs


def last_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return each code with its latest label, before exclusions are applied."""
    entries_df = code_lists.code_entries(Inputs(spark, folder).read("code_lists"))
    return code_lists.current_codes(entries_df).select("kind", "code", "label")


def exclude_codes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the codes left after excluding countries, regions and the spurious market code."""
    codes_df = code_lists.code_table(Inputs(spark, folder).read("code_lists"), settings)
    return codes_df.select("kind", "code", "label")


def refresh_window(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the landed responses within the refresh window, without the `body` column."""
    return manifest.filter_refresh_payloads(
        Inputs(spark, folder).read("payloads"), settings
    ).drop("body")


def observation_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return all records from usable observation responses, including incomplete records."""
    return responses.summarize_records(
        _read_observation_records(spark, folder), "payload_id"
    )


def unpivot_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the annual and monthly values of usable observation responses, even if superseded."""
    return responses.unpivot_periods(
        _read_observation_records(spark, folder), "payload_id"
    )


def _read_observation_records(spark: SparkSession, folder: str) -> DataFrame:
    payloads_df = responses.filter_by_selectors(
        Inputs(spark, folder).payloads(), OBSERVATIONS
    )
    return responses.extract_observation_records(responses.parse_responses(payloads_df))
