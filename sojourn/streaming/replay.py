"""Replay an existing table through a streaming job to backfill history."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sojourn.session import enable_concurrent_writers
from sojourn.storage.scratch import create_scratch_folder
from sojourn.streaming.feed import ParquetStreamSource


def replay_in_batches(
    rows: DataFrame,
    start_query: Callable[[ParquetStreamSource], StreamingQuery],
    num_batches: int = 3,
    after_each: Callable[[], object] | None = None,
) -> None:
    """Split `rows` by hash into `num_batches` unordered batches and run a streaming job on each.

    The job stops after every batch and resumes from its checkpoint, as it would under a scheduler.
    `after_each` is called after each batch, while the job is stopped.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "replay")
    staging = folder / "waiting"
    landing = folder / "inbox"
    feed = ParquetStreamSource(spark, landing.path, (folder / "checkpoint").path)
    enable_concurrent_writers(spark)
    try:
        batch_index = F.pmod(F.xxhash64(*rows.columns), F.lit(num_batches))
        rows.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
            staging.path
        )
        for name in staging.names():
            if name.startswith("delivery="):
                (staging / name).move_to(landing / name.replace("=", "-"))
                start_query(feed).awaitTermination()
                if after_each:
                    after_each()
    finally:
        folder.remove()
