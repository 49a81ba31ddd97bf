"""Download monitoring: hourly health metrics and matching of failures to successful retries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sojourn.operators.keyed import SORT_MERGE, join_lookup, forget_partitioning
from sojourn.operators.responses import (
    MALFORMED,
    TOKEN_ERROR,
    is_ok,
    validate_responses,
)
from sojourn.schemas import (
    LONG,
    PAYLOADS,
    SLICE_KEY,
    TEXT,
    TIMESTAMP,
    extend_schema,
    schema_of,
)
from sojourn.storage.table import Table, collect_partition_values
from sojourn.storage.versions import Delivery
from sojourn.storage.warehouse import Warehouse
from sojourn.streaming.changelog import Changelog
from sojourn.streaming.feed import ParquetStreamSource

RETRY_SECONDS = 900

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 24 * 3600 * _MICROS_PER_SECOND
_WEEK = 7 * _MICROS_PER_DAY

FETCH_HEALTH_SCHEMA = schema_of(
    hour_start=TIMESTAMP,
    definition=TEXT,
    responses=LONG,
    ok=LONG,
    token_errors=LONG,
    malformed=LONG,
    without_records=LONG,
    body_bytes=LONG,
)
ATTEMPTS_SCHEMA = extend_schema(
    StructType([PAYLOADS[name] for name in ("payload_id", *SLICE_KEY)]),
    micros=LONG,
    status=TEXT,
    day=LONG,
)
FAILURES_SCHEMA = schema_of(
    payload_id=LONG, status=TEXT, retry_id=LONG, wait_seconds=LONG, week=LONG
)


def get_health_changelog(warehouse: Warehouse) -> Changelog:
    """Return the changelog of hourly download metrics."""
    return Changelog.named(
        warehouse, "fetch_health", FETCH_HEALTH_SCHEMA, ("hour_start", "definition")
    )


def get_attempts_table(warehouse: Warehouse) -> Table:
    """Return the table of response timestamps and statuses, partitioned by fetch day."""
    return warehouse.table("fetch_attempts", ATTEMPTS_SCHEMA, "day")


def get_failures_table(warehouse: Warehouse) -> Table:
    """Return the table of failed responses and their retries, if any, partitioned by fetch week."""
    return replace(
        warehouse.table("fetch_failures", FAILURES_SCHEMA, "week"), key=("payload_id",)
    )


def watch_health(feed: ParquetStreamSource, warehouse: Warehouse) -> StreamingQuery:
    """Publish response metrics per UTC hour. Late responses count toward their fetch hour."""
    status = F.col("status")
    hourly_metrics = (
        validate_responses(feed.read(PAYLOADS))
        .groupBy(
            F.window("fetched_at", "1 hour").start.alias("hour_start"), "definition"
        )
        .agg(
            F.count("*").alias("responses"),
            F.count_if(is_ok()).alias("ok"),
            F.count_if(status == TOKEN_ERROR).alias("token_errors"),
            F.count_if(status == MALFORMED).alias("malformed"),
            F.count_if(F.col("records") == 0).alias("without_records"),
            F.sum(F.zeroifnull(F.octet_length("body"))).alias("body_bytes"),
        )
    )
    return feed.start(hourly_metrics, get_health_changelog(warehouse).publish, "update")


def match_retries(
    feed: ParquetStreamSource, warehouse: Warehouse, seconds: int = RETRY_SECONDS
) -> StreamingQuery:
    """Match each failure to the first successful response for its slice in the next `seconds`.

    A stream-stream join would need a watermark and drop late data. Instead, attempts are logged,
    and each micro-batch rematches the failures in the slices and time ranges it affects.
    """
    attempts = get_attempts_table(warehouse)
    failures = get_failures_table(warehouse)
    window_micros = seconds * _MICROS_PER_SECOND

    def process_batch(new_attempts: DataFrame, batch: Delivery) -> None:
        attempts.append(new_attempts, batch)
        first_day, last_day = (
            _time_bucket_index(_MICROS_PER_DAY, f"micros + {offset}")
            for offset in (-2 * window_micros, 2 * window_micros)
        )
        days = new_attempts.select(
            F.explode(F.sequence(first_day, last_day)).alias("day")
        )
        history = attempts.read_partitions(collect_partition_values(days, "day"))

        # An attempt can affect failures in its own time bucket and the previous one. Rematching
        # those failures also requires the attempts in the next bucket.
        buckets = (
            new_attempts.withColumn("step", F.explode(F.lit([-1, 0, 1])))
            .groupBy(
                *SLICE_KEY,
                (_time_bucket_index(window_micros) + F.col("step")).alias("span"),
            )
            .agg((F.min("step") <= 0).alias("affected"))
        )
        history = history.withColumn("span", _time_bucket_index(window_micros))
        candidates = join_lookup(
            history, buckets.hint(SORT_MERGE), (*SLICE_KEY, "span"), "inner"
        )
        matches = match_failures_to_retries(
            forget_partitioning(candidates, "destination_code"), seconds
        )
        failures.patch(
            matches.filter("affected").withColumn("week", _time_bucket_index(_WEEK)),
            batch,
        )

    payloads = feed.read(PAYLOADS).withColumn("micros", F.unix_micros("fetched_at"))
    validated = validate_responses(payloads).withColumn(
        "day", _time_bucket_index(_MICROS_PER_DAY)
    )
    return feed.start(validated.select(*ATTEMPTS_SCHEMA.names), process_batch)


def match_failures_to_retries(attempts: DataFrame, seconds: int) -> DataFrame:
    """Return the failed `attempts`, each with the `retry_id` and `wait_seconds` of its retry.

    Attempts are aggregated by slice and timestamp, then split into time buckets of `seconds`, so a
    frequently fetched slice is not sorted in a single window partition. Each success is also copied
    into the previous bucket, which holds the remaining failures it could match.
    """
    window_micros = seconds * _MICROS_PER_SECOND
    by_timestamp = attempts.groupBy(*SLICE_KEY, "micros").agg(
        F.min(F.when(is_ok(), F.col("payload_id"))).alias("success")
    )
    succeeded = F.col("success").isNotNull()
    bucket = _time_bucket_index(window_micros)
    buckets = F.when(succeeded, F.array(bucket, bucket - 1)).otherwise(F.array(bucket))
    latest_first = Window.partitionBy(*SLICE_KEY, "span").orderBy(F.desc("micros"))
    next_success = F.min(F.when(succeeded, F.struct("micros", "success"))).over(
        latest_first
    )
    wait_micros = F.col("retry.micros") - F.col("micros")
    retries = (
        by_timestamp.withColumn("span", F.explode(buckets))
        .withColumn("retry", next_success)
        .filter((F.col("span") == bucket) & (wait_micros <= window_micros))
        .select(
            *SLICE_KEY,
            "micros",
            F.col("retry.success").alias("retry_id"),
            F.floor(wait_micros / _MICROS_PER_SECOND).alias("wait_seconds"),
        )
    )
    # Force a sort-merge join: both sides grow with the number of attempts, but the files are so
    # compact that Spark would broadcast them.
    return join_lookup(
        attempts.filter(~is_ok()), retries.hint(SORT_MERGE), (*SLICE_KEY, "micros")
    )


def _time_bucket_index(bucket_micros: int, micros_expr: str = "micros") -> Column:
    return F.expr(
        f"({micros_expr} - pmod({micros_expr}, {bucket_micros})) DIV {bucket_micros}"
    )
