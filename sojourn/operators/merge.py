"""Keyed upserts that update existing rows and insert new ones, without deletes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.operators.keyed import (
    BROADCAST,
    SORT_MERGE,
    all_not_null,
    join_lookup,
    join_sparse_lookup,
    has_hot_key,
    size_in_memory,
    with_join_hint,
    join_strategy_for_size,
)
from sojourn.operators.quarantine import to_quarantine_entries
from sojourn.storage.scratch import materialized
from sojourn.storage.table import MAX_LISTED_PARTITIONS, Table
from sojourn.storage.versions import Delivery

NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"


def incoming_row(columns: Sequence[str]) -> Column:
    """Build a struct of the incoming row's `columns` for comparison with the target row."""
    return F.struct(*[_incoming_column(name).alias(name) for name in columns])


def _incoming_column(name: str) -> Column:
    return F.col(f"incoming_{name}")


def upsert(
    target_df: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    revise: Sequence[str] | Mapping[str, Column],
    strategy: str = SORT_MERGE,
    keep_others: bool = True,
) -> DataFrame:
    """Upsert a `batch` with one row per key into `target_df`, using the given join `strategy`.

    Matched rows update only the columns in `revise`, which may also map each column to an update
    condition. Batch rows with a new key are inserted in full.
    Unmatched target rows are returned only if `keep_others` is true.

    A single full outer join is cheapest for a large batch. Spark can neither broadcast that join
    nor split its hot keys, so those cases use a left join and an anti join instead.
    """
    conditions = (
        revise if isinstance(revise, Mapping) else dict.fromkeys(revise, F.lit(True))
    )
    non_key_cols = [name for name in target_df.columns if name not in key]
    incoming_df = batch.selectExpr(
        *key,
        *[f"{name} AS incoming_{name}" for name in non_key_cols],
        "true AS matched",
    )
    is_new = F.col("held").isNull()

    def merge_column(name: str) -> Column:
        use_incoming = (
            is_new | (F.col("matched") & conditions[name])
            if name in conditions
            else is_new
        )
        return F.when(use_incoming, _incoming_column(name)).otherwise(F.col(name))

    def apply_updates(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: merge_column(name) for name in non_key_cols}
        ).select(*target_df.columns)

    existing_df = target_df.withColumn("held", F.lit(True))
    incoming_df = incoming_df.hint(strategy)
    if strategy == SORT_MERGE and not has_hot_key(target_df, key):
        return apply_updates(
            existing_df.join(incoming_df, list(key), "full" if keep_others else "right")
        )
    inserted_df = batch.join(
        find_existing_keys(target_df, batch, key, strategy), list(key), "left_anti"
    )
    updated_df = apply_updates(
        join_lookup(existing_df, incoming_df, key, "left" if keep_others else "inner")
    )
    return updated_df.union(inserted_df.select(*target_df.columns))


def find_existing_keys(
    target_df: DataFrame, batch: DataFrame, key: Sequence[str], strategy: str
) -> DataFrame:
    """Return the distinct keys in both `target_df` and `batch`, hinted for a join to the batch.

    The target is first filtered by the batch's keys to avoid shuffling the rest of the table.
    """
    keys = join_sparse_lookup(
        target_df.select(*key), batch.select(*key), key, "left_semi", strategy
    )
    return keys.distinct().hint(strategy)


def merge_into(table: Table, batch: DataFrame, revise: Sequence[str]) -> None:
    """Upsert a large `batch` into `table` by rewriting the affected partitions.

    The batch is read several times, so it should be materialized or cheap to recompute.
    """
    batch = table.with_traces(batch)
    partitions, strategy = _profile_batch(table, batch, revise)
    table.rewrite(
        partitions,
        lambda target_df: upsert(target_df, batch, table.key, revise, strategy),
    )


def patch_into(
    table: Table,
    batch: DataFrame,
    revise: Sequence[str] | Mapping[str, Column],
    delivery: Delivery | None = None,
    net: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Upsert a small batch like `merge_into`, but write only the rows with the batch's keys.

    Duplicate keys are allowed if `net` aggregates the batch to one row per key. A batch too large
    to broadcast is then shuffled once, for both the aggregation and the join.
    """
    batch = table.with_traces(batch)
    partitions, strategy = _profile_batch(table, batch, revise)
    if not partitions:
        return
    with ExitStack() as stack:
        if strategy == BROADCAST:
            batch = stack.enter_context(materialized(net(batch))) if net else batch
            existing_df = table.read_partitions(partitions, traced=True)
            existing_df = join_lookup(
                existing_df,
                batch.select(*table.key).hint(strategy),
                table.key,
                "left_semi",
            )
        else:
            existing_df = table.read_near(batch.select(*table.key), partitions)
            batch = net(batch) if net else batch
        target_df = stack.enter_context(materialized(existing_df))
        table.patch(
            upsert(target_df, batch, table.key, revise, strategy, keep_others=False),
            delivery,
        )


def _profile_batch(
    table: Table, batch: DataFrame, revise: Iterable[str]
) -> tuple[list[int], str]:
    """Compute the batch's affected partitions and size-based join strategy in a single pass."""
    size_expr = size_in_memory(batch.select(*table.key, *revise))
    sizes = (
        batch.groupBy(table.partition)
        .agg(size_expr)
        .limit(MAX_LISTED_PARTITIONS + 1)
        .collect()
    )
    is_complete = len(sizes) <= MAX_LISTED_PARTITIONS
    strategy = (
        join_strategy_for_size(sum(size for _, size in sizes))
        if is_complete
        else SORT_MERGE
    )
    return [partition for partition, _ in sizes], strategy


def replace_rows(
    target_df: DataFrame, incoming_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert `incoming_df` into `target_df`, replacing matched rows entirely."""
    return target_df.join(incoming_df, list(key), "left_anti").unionByName(incoming_df)


def validate_keys(batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a rejection `reason` for null or duplicate keys; it is null for valid rows.

    A null key could never be matched again, and there is no way to tell which duplicate is correct.
    """
    duplicate_keys = (
        batch.groupBy(*key)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    reason = F.when(~all_not_null(key), NULL_KEY).when(
        F.col("copies") > 1, DUPLICATE_KEY
    )
    return join_lookup(batch, with_join_hint(duplicate_keys), key).select(
        *batch.columns, reason.alias("reason")
    )


def filter_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Keep the rows that passed key validation."""
    return validated_df.filter(F.col("reason").isNull()).drop("reason")


def quarantine_invalid_keys(validated_df: DataFrame) -> DataFrame:
    """Build quarantine entries for the rows that failed key validation."""
    return to_quarantine_entries(
        validated_df.filter(F.col("reason").isNotNull()), "merge", F.col("reason")
    )


def collapse_batches(
    batches: DataFrame, key: Sequence[str], revise: Sequence[str]
) -> DataFrame:
    """Collapse `batches` into one batch equivalent to merging them in `batch_id` order.

    Each key takes the `revise` columns from its last batch and the insert-only columns from its
    first, so any number of batches needs only one table rewrite.
    """
    insert_only_cols = [
        name for name in batches.columns if name not in (*key, *revise, "batch_id")
    ]
    collapsed_df = batches.groupBy(*key).agg(
        F.min_by(F.struct(*insert_only_cols), "batch_id").alias("first"),
        *[F.max_by(name, "batch_id").alias(name) for name in revise],
    )
    return collapsed_df.select(*key, *revise, "first.*")
