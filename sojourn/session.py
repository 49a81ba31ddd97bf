"""SparkSession setup tuned for these jobs. The library also works with any existing session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

RECOMMENDED_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One city or market can account for a third of all rows, so always optimize skewed joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load generates more classes than the default codegen cache holds, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With a single writer, each task of a partitioned write would have to sort its rows first.
    MAX_FILE_WRITERS_KEY: "32",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("sojourn")
    builder = builder.config(map={**RECOMMENDED_SPARK_CONF, **(overrides or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent file writers for partitioned writes, unless already configured.

    The setting is never restored. Spark reads it at both planning and execution time, so resetting
    it could break a write in another thread.
    """
    if spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None:
        spark.conf.set(
            MAX_FILE_WRITERS_KEY, RECOMMENDED_SPARK_CONF[MAX_FILE_WRITERS_KEY]
        )
