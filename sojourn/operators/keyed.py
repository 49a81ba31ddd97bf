"""Keyed lookups that tolerate data skew, such as one key holding a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Maximum in-memory size of a broadcast lookup, and the two supported join hints.
BROADCAST_BYTES = 64 * 1024 * 1024
BROADCAST = "broadcast"
SORT_MERGE = "merge"

# Approximate row count at which a key is worth splitting across several tasks.
HOT_KEY_ROWS = 100_000

# Word pairs in the `split_by_bloom_filter` filter: 32 MB, sized for ten million series.
SIEVE_WORDS = 1 << 20


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed `rows` to a `lookup` that has one row per join key.

    Spark broadcasts a lookup that is small enough, and otherwise splits hot keys across several
    tasks. If the lookup can be as large as the fact table, hint it using `choose_join_strategy`.
    """
    return rows.join(forget_partitioning(lookup, on[0]), list(on), how)


def join_sparse_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, strategy: str
) -> DataFrame:
    """Run `join_lookup` with `strategy` for an inner, left, semi or anti join with few matches.

    Even if `lookup` is too large to broadcast, only the rows that may have a match are shuffled.
    `lookup` is read twice, so it should be materialized or cheap to recompute.
    """
    if strategy == BROADCAST:
        return join_lookup(rows, lookup.hint(strategy), on, how)
    candidates, unmatched_df = split_by_bloom_filter(rows, lookup, on)
    joined_df = join_lookup(candidates, lookup.hint(strategy), on, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without a shuffle, into possible `lookup` matches and definite non-matches.

    Only two hashed bits per key are broadcast, so the first result can contain false positives.
    Rows with the same key stay together, and nulls match. Key types must match on both sides.
    """
    # Months of a series share a coarse bit to keep that mask sparse. Fine bits distinguish them.
    series_hash = F.xxhash64(*([name for name in key if name != "month"] or key))
    word_index = F.pmod(F.shiftright(series_hash, 6), SIEVE_WORDS)
    bitmasks = []
    might_contain = word_index == F.col("sieve_word")
    for name, digest in (
        ("coarse_sieve", series_hash),
        ("fine_sieve", F.xxhash64(*key)),
    ):
        bit = digest.bitwiseAND(63).cast("int")
        bitmasks.append(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(
                name
            )
        )
        might_contain &= F.bit_get(name, bit) == 1
    bloom_filter = F.broadcast(
        lookup.groupBy(word_index.alias("sieve_word")).agg(*bitmasks)
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def choose_join_strategy(lookup: DataFrame) -> str:
    """Choose a join hint based on the in-memory size of `lookup`.

    Spark's own estimate is the compressed file size, which can be a hundredth of the in-memory
    size when keys are as repetitive as those in the fact table.
    """
    return join_strategy_for_size(lookup.agg(size_in_memory(lookup)).first()[0])


def join_strategy_for_size(size: int) -> str:
    """Return the join hint for a lookup of `size` bytes."""
    return BROADCAST if size <= BROADCAST_BYTES else SORT_MERGE


def size_in_memory(rows: DataFrame) -> Column:
    """Build an aggregate that estimates the byte size of `rows`, including string and array data."""
    field_sizes = [
        _value_bytes(F.col(field.name), field.dataType) for field in rows.schema
    ]
    return F.zeroifnull(F.sum(sum(field_sizes, F.lit(8).cast("long"))))


def _value_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, (StringType, BinaryType)):
        return 8 + F.zeroifnull(F.octet_length(value))
    if isinstance(kind, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in kind), 16
        )
    if isinstance(kind, ArrayType):
        header_bytes = F.lit(24).cast("long")
        total_bytes = F.aggregate(
            value,
            header_bytes,
            lambda size, x: size + _value_bytes(x, kind.elementType),
        )
        return F.coalesce(total_bytes, header_bytes)
    if isinstance(kind, MapType):
        key_bytes = _value_bytes(F.map_keys(value), ArrayType(kind.keyType))
        return key_bytes + _value_bytes(F.map_values(value), ArrayType(kind.valueType))
    return 8


def with_join_hint(lookup: DataFrame) -> DataFrame:
    """Add a size-based join hint. This costs an extra scan, so `lookup` should be materialized."""
    return lookup.hint(choose_join_strategy(lookup))


def has_hot_key(rows: DataFrame, key: Sequence[str]) -> bool:
    """Check a sample for a hot key. Use only to choose a plan; results must not depend on it."""
    fraction = 100 / HOT_KEY_ROWS
    counts = rows.select(*key).sample(fraction, seed=0).groupBy(*key).count()
    return not counts.filter(F.col("count") >= fraction * HOT_KEY_ROWS).isEmpty()


def forget_partitioning(rows: DataFrame, key: str) -> DataFrame:
    """Wrap `key` in a no-op expression to hide the existing partitioning from Spark.

    Spark splits a join's hot keys only if no other operator shares the join's shuffles. By default
    it reuses them for an aggregation on the same key immediately before or after the join.
    """
    return rows.withColumn(key, F.greatest(key, key))


def get_latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Column | str,
    *columns: str,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per key with `columns` from its latest row by `order_by`, plus `aggregates`."""
    return rows.groupBy(*key).agg(
        *[F.max_by(name, order_by).alias(name) for name in columns],
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )


def with_key_hash(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add `key_hash`, to be placed before `key` in sort-based aggregations.

    It does not change the groups, and avoids most string comparisons during the sort.
    """
    return rows.withColumn("key_hash", F.xxhash64(*key))


def all_not_null(columns: Sequence[str]) -> Column:
    """Build a predicate that is true when all `columns` are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
