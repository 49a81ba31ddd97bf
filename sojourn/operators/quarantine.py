"""A common quarantine schema for rejected records, so that nothing is silently dropped."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_quarantine_entries(df: DataFrame, stage: str, reason: Column) -> DataFrame:
    """Convert rows to quarantine entries: the rejecting `stage`, `reason` and the row as JSON."""
    record = F.to_json(F.struct(*[name for name in df.columns if name != "reason"]))
    return df.select(
        F.lit(stage).alias("stage"), reason.alias("reason"), record.alias("record")
    )


def union_quarantine_entries(*entries: DataFrame) -> DataFrame:
    """Union the quarantine entries of several stages for a single write."""
    return reduce(DataFrame.union, entries)
