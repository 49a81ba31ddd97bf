"""A streaming source that reads Parquet files from a landing folder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sojourn.storage.scratch import materialized
from sojourn.storage.versions import Delivery


@dataclass(frozen=True)
class ParquetStreamSource:
    """A Parquet landing `folder` and the `checkpoint` location of one job that reads it.

    The job polls for new files every `interval`, such as "10 minutes". Without an interval it
    processes the available files and stops, which suits scheduled runs. `max_files` limits the
    number of files per micro-batch.
    """

    spark: SparkSession
    folder: str
    checkpoint: str
    interval: str | None = None
    max_files: int = 10_000

    def read(self, schema: StructType) -> DataFrame:
        """Stream every file in the landing folder, regardless of its modification time."""
        reader = self.spark.readStream.schema(schema)
        reader = reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=self.max_files
        )
        return reader.option("maxFileAge", "36500d").parquet(self.folder)

    def start(
        self,
        rows: DataFrame,
        handler: Callable[[DataFrame, Delivery], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler` on each micro-batch of `rows`. An interrupted batch is rerun on restart.

        Each batch is materialized first, so it is computed once however often `handler` reads it,
        and `handler` gets adaptive query execution, which Spark disables in stateful streams.
        """

        def process_batch(batch_rows: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with materialized(batch_rows, self.spark) as staged:
                handler(staged, Delivery(query_id, batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            rows.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()
