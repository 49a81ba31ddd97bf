"""Jobs that merge pending batches from the staging table into the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.operators import merge
from sojourn.operators.keyed import SORT_MERGE, all_not_null, join_lookup
from sojourn.operators.ordering import change_points, with_ranges
from sojourn.plans.facts import merge_facts
from sojourn.plans.run import Run
from sojourn.schemas import FACT_KEY


def merge_staged_rows(run: Run) -> None:
    """Merge all staged batches in order, quarantining only rows with a null or duplicate key."""
    staged = run.inputs.read_checked("staged_facts")
    validated = run.keep(
        "checked_rows", merge.validate_keys(staged, ("batch_id", *FACT_KEY))
    )
    run.quarantine("staged_rows", merge.quarantine_invalid_keys(validated))
    _merge_batches_in_order(run, merge.filter_accepted_rows(validated))


def merge_whole_batches(run: Run) -> DataFrame:
    """Merge the staged batches in order, each all-or-nothing, and return the merge log."""
    staged = run.inputs.read_checked("staged_facts")
    batch_status = run.keep("batch_verdicts", validate_batches(staged))
    validated = join_lookup(
        staged, batch_status.select("batch_id", "reason"), ["batch_id"], "inner"
    )
    run.quarantine("staged_batches", merge.quarantine_invalid_keys(validated))

    accepted = run.keep("accepted_rows", merge.filter_accepted_rows(validated))
    change_counts = count_batch_changes(run.snapshot(run.warehouse.facts), accepted)
    log_future = run.report("merge_log", build_merge_log(batch_status, change_counts))
    _merge_batches_in_order(run, accepted)
    return log_future.result()


def _merge_batches_in_order(run: Run, batches: DataFrame) -> None:
    collapsed = merge.collapse_batches(batches, FACT_KEY, run.settings.revised_columns)
    merge_facts(run, run.keep("net_batch", collapsed))


def build_merge_log(batch_status: DataFrame, change_counts: DataFrame) -> DataFrame:
    """Return each batch's `accepted` flag and its inserted, changed and unchanged row counts."""
    is_accepted = F.col("reason").isNull()
    unchanged_count = F.col("batch_rows") - F.col("inserted") - F.col("changed")
    entries = batch_status.join(change_counts, "batch_id", "left").fillna(
        0, ["inserted", "changed"]
    )
    return entries.select(
        "batch_id",
        "batch_rows",
        is_accepted.alias("accepted"),
        "inserted",
        "changed",
        F.when(is_accepted, unchanged_count).otherwise(0).alias("unchanged"),
    )


def validate_batches(staged: DataFrame) -> DataFrame:
    """Return each batch's row count (`batch_rows`) and rejection `reason` (null if valid)."""
    key_counts = staged.groupBy("batch_id", *FACT_KEY).agg(F.count("*").alias("copies"))
    reason = F.when(F.bool_or(~all_not_null(FACT_KEY)), merge.NULL_KEY).when(
        F.max("copies") > 1, merge.DUPLICATE_KEY
    )
    return key_counts.groupBy("batch_id").agg(
        F.sum("copies").alias("batch_rows"), reason.alias("reason")
    )


def count_batch_changes(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Count the `inserted` and `changed` rows per batch without merging batches sequentially.

    For each key, the first batch is compared with the stored rows and later ones with the previous.
    """
    batch_values = with_ranges(
        accepted.select("batch_id", *FACT_KEY, "value"), *FACT_KEY, "batch_id"
    )
    changes = change_points(batch_values, FACT_KEY, ["batch_id"], "value")
    min_year = accepted.agg(F.min("year")).scalar()
    stored_bounds = (
        stored.filter(F.col("year") >= min_year)
        .groupBy(*FACT_KEY)
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    is_first = F.col("version") == 1
    differs_from_stored = (F.col("low") != F.col("value")) | (
        F.col("high") != F.col("value")
    )
    return (
        changes.join(stored_bounds.hint(SORT_MERGE), list(FACT_KEY), "left")
        .groupBy("batch_id")
        .agg(
            F.count_if(is_first & F.col("low").isNull()).alias("inserted"),
            F.count_if(~is_first | differs_from_stored).alias("changed"),
        )
    )
