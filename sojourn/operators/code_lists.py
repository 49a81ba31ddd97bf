"""Build the destination and market dimensions from landed XML code list pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.xml import RECORD_TAG, parse_code_entries
from sojourn.operators.keyed import join_lookup, get_latest_per_key
from sojourn.operators.quarantine import to_quarantine_entries
from sojourn.rules import Settings

DESTINATION = "destination"
MARKET = "market"


def parse_pages(code_lists: DataFrame) -> DataFrame:
    """Parse pages into `entries` unless already parsed. Only malformed pages keep their `body`."""
    if "entries" in code_lists.columns:
        return code_lists
    parsed_df = code_lists.withColumn("entries", parse_code_entries(F.col("body")))
    return parsed_df.withColumn("body", F.when(F.isnull("entries"), F.col("body")))


def code_entries(code_lists: DataFrame) -> DataFrame:
    """Explode all pages into one row per entry: `kind`, `code`, `label` and overall `position`.

    Destinations can come from any element with a code and a label, markets only from records.
    """
    entries = parse_pages(code_lists).select(
        "kind", "list_id", F.posexplode("entries").alias("place", "entry")
    )
    is_valid_entry = (F.col("kind") != MARKET) | (F.col("entry.tag") == RECORD_TAG)
    return entries.filter(is_valid_entry).select(
        "kind",
        "entry.code",
        "entry.label",
        F.struct("list_id", "place").alias("position"),
    )


def exclude_codes(entries: DataFrame, settings: Settings) -> DataFrame:
    """Filter out the codes excluded in `settings`, which are not actual cities or markets."""
    kind, code = F.col("kind"), F.col("code")
    return entries.filter(
        ((kind == DESTINATION) & ~code.isin(*settings.excluded_destinations))
        | ((kind == MARKET) & ~code.isin(*settings.excluded_markets))
    )


def listed_entries(code_lists: DataFrame, settings: Settings, *kinds: str) -> DataFrame:
    """Return the entries of all non-excluded codes, including superseded entries."""
    pages = code_lists.filter(F.col("kind").isin(*(kinds or (DESTINATION, MARKET))))
    return exclude_codes(code_entries(pages), settings)


def current_codes(entries: DataFrame) -> DataFrame:
    """Deduplicate by `kind` and `code`, keeping the latest `label` and `first_listed` position."""
    return get_latest_per_key(
        entries, ("kind", "code"), "position", "label", first_listed=F.min("position")
    )


def code_table(code_lists: DataFrame, settings: Settings, *kinds: str) -> DataFrame:
    """Return the current codes of the given `kinds` (both kinds by default)."""
    return current_codes(listed_entries(code_lists, settings, *kinds))


def labels_of(codes: DataFrame, kind: str) -> DataFrame:
    """Return the code-to-label lookup for one dimension, with columns `<kind>_code` and `<kind>`."""
    return codes.filter(F.col("kind") == kind).select(
        F.col("code").alias(f"{kind}_code"), F.col("label").alias(kind)
    )


def preferred_codes(codes: DataFrame) -> DataFrame:
    """Return the most recently added `destination_code` for each `destination`."""
    cities = codes.filter(F.col("kind") == DESTINATION)
    return get_latest_per_key(cities, ["label"], "first_listed", "code").select(
        F.col("label").alias("destination"), F.col("code").alias("destination_code")
    )


def encode_labels(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the `destination_code` of each row's `destination`; null if it is no longer listed."""
    return join_lookup(df, preferred_codes(codes), ["destination"])


def build_destination_dimension(codes: DataFrame) -> DataFrame:
    """Return each city's `code` and `label`, flagging the `preferred` code for each label."""
    cities = labels_of(codes, DESTINATION).withColumnRenamed("destination_code", "code")
    return encode_labels(cities, codes).select(
        "code",
        F.col("destination").alias("label"),
        (F.col("code") == F.col("destination_code")).alias("preferred"),
    )


def build_market_dimension(codes: DataFrame) -> DataFrame:
    """Return each market's `code` and `label`."""
    return codes.filter(F.col("kind") == MARKET).select("code", "label")


def quarantine_malformed_pages(code_lists: DataFrame) -> DataFrame:
    """Build quarantine entries for missing or malformed pages."""
    malformed_pages = (
        parse_pages(code_lists).filter(F.isnull("entries")).drop("entries")
    )
    return to_quarantine_entries(malformed_pages, "code_list", F.lit("malformed"))
