"""The update and insert steps of a value upsert, for a batch with one row per series.

Exploding the batch into months first would give thirteen times as many rows to shuffle and sort.
Instead, only the values to be inserted become rows, and each series' months stay together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.months import has_month, period_mask, period_index
from sojourn.operators.keyed import (
    SORT_MERGE,
    join_lookup,
    with_join_hint,
    with_key_hash,
)
from sojourn.operators.validation import period_values, get_non_duplicate_rows
from sojourn.schemas import SERIES_KEY


def update_matched_facts(target: DataFrame, series: DataFrame) -> DataFrame:
    """Return all `target` facts, updated with the non-duplicate values of the staged `series`."""
    updates = series.select(*SERIES_KEY, "repeated", period_values().alias("offered"))
    lookup = with_join_hint(with_key_hash(updates, SERIES_KEY))
    joined = join_lookup(
        with_key_hash(target, SERIES_KEY), lookup, ["key_hash", *SERIES_KEY]
    )
    period_idx = period_index()
    new_value = F.when(
        ~has_month(F.col("repeated"), period_idx + 1), F.get("offered", period_idx)
    )
    return joined.withColumn("value", F.coalesce(new_value, "value")).select(
        *target.columns
    )


def get_rows_to_insert(target: DataFrame, series: DataFrame) -> DataFrame:
    """Return the non-duplicate rows of `series` whose key is not already in `target`."""
    existing_periods = target.groupBy(*SERIES_KEY).agg(period_mask().alias("held"))
    rows = get_non_duplicate_rows(
        series.join(existing_periods.hint(SORT_MERGE), list(SERIES_KEY), "left")
    )
    return rows.filter(~has_month(F.zeroifnull("held"), F.col("slot") + 1))
