"""Bounded, deterministic sampling of labelled texts for training the classifiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sojourn.llm.arrays import decoded
from sojourn.llm.frames import utf8

_SAMPLE_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class SampleLimit:
    """Per-label limits on a classifier's training sample.

    Whole texts are selected in hash order until there are `rows` of them or they total at least
    `size` bytes. The sample does not depend on the order or partitioning of the input.
    """

    rows: int
    size: int


def stratified_sample(df: DataFrame, key_col: str, limit: int) -> DataFrame:
    """Sample up to `limit` rows with distinct keys per `label`, adding the hash sort key `lot`."""
    key_counts = (
        df.groupBy("label").agg(F.approx_count_distinct(F.xxhash64(key_col))).collect()
    )
    # Pre-filter by hash so only about `2 * limit` keys per label are shuffled, however many it has.
    cutoff = F.lit(0)
    for label, count in key_counts:
        fraction = min(1, 2 * limit / count)
        cutoff = F.when(
            F.col("label") == label, int(fraction * _SAMPLE_HASH_RANGE)
        ).otherwise(cutoff)
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("lot"))
    return (
        df.withColumn("lot", F.pmod(F.xxhash64(key_col), F.lit(_SAMPLE_HASH_RANGE)))
        .filter(F.col("lot") < cutoff)
        .dropDuplicates(["label", "lot"])
        .withColumn("place", row_number)
        .filter(F.col("place") <= limit)
        .drop("place")
    )


def collect_texts(sampled_df: DataFrame, byte_limit: int) -> tuple[list, list[str]]:
    """Collect labels and whole texts in `lot` order until each label reaches `byte_limit`."""
    grouped = sampled_df.select("label", "lot", utf8("text").alias("text")).groupBy(
        "label", "lot"
    )
    preceding_window = (
        Window.partitionBy("label")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    table = (
        grouped.agg(F.min("text").alias("text"))
        .withColumn(
            "before", F.zeroifnull(F.sum(F.octet_length("text")).over(preceding_window))
        )
        .filter(F.col("before") < byte_limit)
        .toArrow()
        .sort_by([("label", "ascending"), ("lot", "ascending")])
    )
    return table["label"].to_pylist(), decoded(table["text"])
