"""Decode the flat text extract into labelled, typed observations, recording rejection reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.measures import (
    parse_decimal,
    is_plain_number,
    monthly_figure,
    whole_figure,
)
from sojourn.functions.periods import is_annual, period_date, typed_month, typed_year
from sojourn.operators.code_lists import DESTINATION, MARKET, labels_of
from sojourn.operators.keyed import all_not_null, join_lookup
from sojourn.operators.quarantine import to_quarantine_entries
from sojourn.schemas import EXTRACT, FACT_KEY

# Rejection reason for each missing or invalid key column, in validation order.
KEY_REJECTION_REASONS = {
    "year": "bad_year",
    "month": "bad_month",
    "definition": "no_definition",
    "destination": "unknown_destination",
    "market": "unknown_market",
}


def cast_period_columns(extract: DataFrame) -> DataFrame:
    """Cast `year` and `month` to integers. Invalid values become null."""
    return _with_columns_evaluated_once(
        extract, year=typed_year(F.col("year")), month=typed_month(F.col("month"))
    )


def decode_labels(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the `destination` and `market` labels to rows or records; null for an unknown code."""
    with_market_df = join_lookup(df, labels_of(codes, MARKET), ["market_code"])
    return join_lookup(
        with_market_df, labels_of(codes, DESTINATION), ["destination_code"]
    )


def filter_known_codes(labelled_df: DataFrame) -> DataFrame:
    """Keep the labelled rows whose destination and market are both in the code lists."""
    return labelled_df.filter(all_not_null((DESTINATION, MARKET)))


def decode(extract: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the rows with a valid key, adding labels and a `date`. `value` remains a string."""
    typed_df = cast_period_columns(filter_known_codes(decode_labels(extract, codes)))
    return typed_df.filter(all_not_null(FACT_KEY)).withColumn("date", period_date())


def get_rejected_rows(labelled_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values and a rejection `reason`.

    A value that has not been published yet does not cause a rejection.
    """
    passes_precheck = (
        all_not_null((DESTINATION, MARKET, "definition"))
        & typed_year(F.col("year")).isNotNull()
        & typed_month(F.col("month")).isNotNull()
        & (F.isnull("value") | is_plain_number(F.col("value")))
    )
    candidates = labelled_df.filter(~passes_precheck)
    raw_df = candidates.withColumns(
        {f"written_{name}": F.col(name) for name in EXTRACT.names}
    )
    raw_cols = [F.col(f"written_{name}").alias(name) for name in EXTRACT.names]
    validated_df = parse_values(cast_period_columns(raw_df)).select(
        *raw_cols, _rejection_reason().alias("reason")
    )
    return validated_df.filter(F.col("reason").isNotNull())


def quarantine_rejected_rows(rejected_df: DataFrame) -> DataFrame:
    """Build quarantine entries for rejected rows."""
    return to_quarantine_entries(rejected_df, "observation", F.col("reason"))


def parse_values(decoded_df: DataFrame) -> DataFrame:
    """Parse the `value` string into a number. Invalid values become null."""
    raw_value = F.col("value")
    parsed_value = F.when(is_annual(), whole_figure(raw_value)).otherwise(
        monthly_figure(F.col("number"))
    )
    return (
        _with_columns_evaluated_once(decoded_df, number=parse_decimal(raw_value))
        .withColumn("value", parsed_value)
        .drop("number")
    )


def filter_valid_values(decoded_df: DataFrame) -> DataFrame:
    """Return the fact key and parsed `value` of the decoded rows that have a valid value."""
    return (
        parse_values(decoded_df)
        .filter(F.col("value").isNotNull())
        .select(*FACT_KEY, "value")
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but evaluate expensive expressions only once.

    Spark inlines a column's expression into every filter on it, unless it comes from a generator.
    """
    fields = F.struct(*[column.alias(name) for name, column in columns.items()])
    exploded_df = df.withColumn("parsed", F.explode(F.array(fields)))
    return exploded_df.withColumns(
        {name: F.col("parsed")[name] for name in columns}
    ).drop("parsed")


def _rejection_reason() -> Column:
    raw_value = F.col("written_value")
    key_errors = [
        F.when(F.col(name).isNull(), reason)
        for name, reason in KEY_REJECTION_REASONS.items()
    ]
    value_error = (
        F.when(is_annual(), "bad_annual")
        .when(parse_decimal(raw_value) <= 0, "not_positive")
        .otherwise("bad_monthly")
    )
    return F.coalesce(
        *key_errors,
        F.when(raw_value.isNotNull() & F.col("value").isNull(), value_error),
    )
