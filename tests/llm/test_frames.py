"""Test that the DataFrame helpers restore the caller's session settings."""

from __future__ import annotations

from contextlib import ExitStack

from sojourn.llm.frames import frugal

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_overlapping_frugal_contexts_restore_settings(spark):
    original_value = spark.conf.get(MAX_BATCH_BYTES_KEY)
    first_context = ExitStack()
    first_context.enter_context(frugal(spark))
    with frugal(spark):
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) != original_value
        first_context.close()
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == original_value
