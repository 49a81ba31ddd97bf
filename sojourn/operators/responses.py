"""Validate, deduplicate, parse and unpivot landed responses into the flat extract."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.xml import RECORD_FIELDS, count_records, parse_records
from sojourn.operators.keyed import get_latest_per_key
from sojourn.operators.quarantine import to_quarantine_entries
from sojourn.rules import ANNUAL_MONTH, TOKEN_ERRORS
from sojourn.schemas import EXTRACT, PAYLOADS, SLICE_KEY

OK = "ok"
TOKEN_ERROR = "token_error"
MALFORMED = "malformed"


def is_ok() -> Column:
    """Return whether a validated or parsed response has status `OK`."""
    return F.col("status") == OK


def filter_by_selectors(payloads: DataFrame, *selectors: str) -> DataFrame:
    """Return the responses to requests for any of `selectors`. Apply this before parsing."""
    return payloads.filter(F.col("definition").isin(*selectors))


def validate_responses(payloads: DataFrame) -> DataFrame:
    """Add each response's `status` and, for valid responses, the record count as `records`."""
    return _with_status(payloads, count_records)


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Add each response's `status` and parsed `records`. Only invalid ones keep their `body`."""
    return clear_valid_bodies(_with_status(payloads, parse_records))


def clear_valid_bodies(responses: DataFrame) -> DataFrame:
    """Set `body` to null for valid responses, so only the XML needed for quarantine is staged."""
    return responses.withColumn("body", F.when(~is_ok(), F.col("body")))


def _with_status(
    payloads: DataFrame, parse_body: Callable[[Column], Column]
) -> DataFrame:
    body = F.col("body")
    has_token_error = reduce(or_, [body.contains(message) for message in TOKEN_ERRORS])
    error_status = F.when(has_token_error, TOKEN_ERROR).otherwise(MALFORMED)
    status = F.when(F.col("records").isNotNull(), OK).otherwise(error_status)
    return payloads.withColumn(
        "records", parse_body(F.when(~has_token_error, body))
    ).withColumn("status", status)


def get_current_ids(responses: DataFrame) -> DataFrame:
    """Return the `payload_id` of each slice's latest valid response, ignoring later failures."""
    recency = F.struct("fetched_at", "payload_id")
    latest = get_latest_per_key(
        responses.filter(is_ok()), SLICE_KEY, recency, "payload_id"
    )
    return latest.select("payload_id")


def get_current_responses(responses: DataFrame) -> DataFrame:
    """Return the latest valid response for each slice."""
    return responses.join(get_current_ids(responses), "payload_id", "left_semi")


def get_superseded_ids(
    responses: DataFrame, selected_responses: DataFrame
) -> DataFrame:
    """Return the `payload_id` of valid responses that are not current in `selected_responses`."""
    valid_ids = responses.filter(is_ok()).select("payload_id")
    return valid_ids.join(
        get_current_ids(selected_responses), "payload_id", "left_anti"
    )


def mark_current(responses: DataFrame) -> DataFrame:
    """Add an `is_current` flag that marks each slice's latest valid response."""
    current = get_current_ids(responses).withColumn("is_current", F.lit(True))
    return responses.join(current, "payload_id", "left").fillna({"is_current": False})


def extract_observation_records(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode parsed responses into one row per record, with `payload_id` and `fetched_at`."""
    return responses.select(
        "payload_id", "fetched_at", *extra_columns, F.inline("records")
    )


def summarize_records(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each record's identifying fields, first value, value count and month count."""
    return records.select(
        *extra_columns,
        *RECORD_FIELDS,
        F.get("values", 0).alias("first_value"),
        F.size("values").cast("long").alias("value_count"),
        F.size(F.array_compact("months")).cast("long").alias("month_count"),
    )


def unpivot_periods(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot complete records into the flat extract, with one row per annual or monthly value.

    The first value by position is used as the annual value, even if it also has a month.
    """
    periods = F.arrays_zip(
        F.concat(F.array(F.lit(str(ANNUAL_MONTH))), "months").alias("month"),
        F.concat(F.slice("values", 1, 1), "values").alias("value"),
    )
    complete_records = records.filter(_is_complete(F.struct("has_fields", "values")))
    rows = complete_records.select(*extra_columns, *RECORD_FIELDS, F.inline(periods))
    return rows.filter(F.col("month").isNotNull()).select(
        *extra_columns, *EXTRACT.names
    )


def has_complete_records() -> Column:
    """Return whether a parsed observation response has at least one complete record."""
    return F.exists("records", _is_complete)


def _is_complete(record: Column) -> Column:
    return record["has_fields"] & (F.size(record["values"]) > 0)


def quarantine_failed_responses(responses: DataFrame) -> DataFrame:
    """Return quarantine entries for responses whose status is not `OK`."""
    failed = responses.filter(~is_ok()).select(
        *PAYLOADS.names, F.col("status").alias("reason")
    )
    return to_quarantine_entries(failed, "response", F.col("reason"))


def quarantine_incomplete_records(responses: DataFrame) -> DataFrame:
    """Return quarantine entries for parsed records that lack a required field or have no values."""
    incomplete = responses.withColumn(
        "records", F.filter("records", lambda x: ~_is_complete(x))
    )
    records = extract_observation_records(incomplete.filter(F.size("records") > 0))
    reason = F.when(F.col("has_fields"), "missing_value").otherwise("missing_field")
    return to_quarantine_entries(records, "record", reason)
