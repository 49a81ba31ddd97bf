"""Test streaming jobs across micro-batches: late data, revisions and batch replay.

The failed responses are synthetic test data.
"""

from __future__ import annotations

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sojourn.plans import maintenance, repairs, staged, totals
from sojourn.plans.run import execute
from sojourn.rules import DEFAULTS, TierRule
from sojourn.schemas import EXTRACT, LONG, PAYLOADS, STAGED_FACTS, schema_of
from sojourn.sources.inputs import Inputs
from sojourn.storage.table import Table
from sojourn.storage.versions import Delivery
from sojourn.storage.warehouse import Warehouse
from sojourn.streaming import changelog, downloads, observations, progress, upserts
from sojourn.streaming.feed import ParquetStreamSource
from tests.support import (
    CODE_LISTS,
    NOON,
    build_response_xml,
    make_fact,
    create_facts_df,
    payload,
    build_record_xml,
    rows,
    write_inputs,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def deliver(spark, tmp_path, warehouse):
    """Return a function that writes rows to the source and resumes a job from its checkpoint."""
    source = ParquetStreamSource(
        spark, str(tmp_path / "inbox"), str(tmp_path / "checkpoint")
    )
    batch_ids = count()

    def write_and_process(job, schema, records, *args):
        batch_df = spark.createDataFrame(records, schema)
        batch_df.coalesce(1).write.parquet(f"{source.folder}/{next(batch_ids)}")
        job(source, warehouse, *args).awaitTermination()

    return write_and_process


def test_failure_between_write_and_checkpoint_creates_no_duplicates(
    deliver, warehouse, monkeypatch
):
    original_append = Table.append
    extract_table = observations.get_extract_table(warehouse)

    def append_then_fail(table, *args):
        original_append(table, *args)
        if table.root.path == extract_table.root.path:
            raise OSError("stopped before the checkpoint")

    records = [
        payload(1, build_response_xml(build_record_xml({1: 10}, 10))),
        payload(2, "Token missing"),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", append_then_fail)
        deliver(observations.ingest_observations, PAYLOADS, records)
    deliver(
        observations.ingest_observations,
        PAYLOADS,
        [payload(3, build_response_xml(build_record_xml({}, 5)))],
    )

    assert rows(extract_table.read(), "payload_id", "month") == [
        (1, "1"),
        (1, "13"),
        (3, "13"),
    ]
    assert rows(warehouse.quarantine("observation_ingest").read(), "reason") == [
        ("token_error",)
    ]


@pytest.mark.parametrize("broadcast_bytes", [10**6, 50])
def test_late_batch_updates_labels_but_not_value(
    spark, deliver, warehouse, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("sojourn.operators.keyed.BROADCAST_BYTES", broadcast_bytes)
    warehouse.facts.replace(create_facts_df(spark, [make_fact(1, 1)]))
    for batch_id, expected in ((5, "batch 5"), (2, "batch 2"), (3, "batch 2")):
        records = [
            make_fact(
                month, 10 * batch_id, batch_id=batch_id, season=f"batch {batch_id}"
            )
            for month in (1, 2)
        ]
        deliver(upserts.merge_staged_facts, STAGED_FACTS, records)
        result = rows(warehouse.facts.read(), "month", "value", "season")
        assert result == [(1, 50, None), (2, 50, expected)]


def test_late_batch_does_not_overwrite_newer_value_after_batch_jobs(
    spark, tmp_path, deliver, warehouse
):
    stored_facts = [
        make_fact(1, 1),
        *[make_fact(1, 1, destination=f"city {n}") for n in range(99)],
    ]
    staged_facts = [make_fact(2, 1, batch_id=1)]
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path / "in", stored_facts=stored_facts, staged_facts=staged_facts
        ),
    )
    inputs.seed(warehouse)
    deliver(upserts.merge_staged_facts, STAGED_FACTS, [make_fact(1, 50, batch_id=5)])
    assert spark.read.parquet(warehouse.facts.folders()[-1]).count() == 1

    for job in (
        maintenance.maintain_tables,
        staged.merge_staged_rows,
        repairs.compact_facts,
        repairs.relabel_facts,
        repairs.backfill_geography,
        repairs.rename_destinations,
        totals.repair_fact_totals,
    ):
        execute(job, inputs, warehouse, DEFAULTS)
    deliver(upserts.merge_staged_facts, STAGED_FACTS, [make_fact(1, 20, batch_id=2)])
    assert rows(warehouse.facts.read(), "value") == [(1,)] * 100 + [(50,)]


def test_stale_population_does_not_overwrite_newer_value_after_maintenance(
    spark, tmp_path, deliver, warehouse
):
    folder = write_inputs(
        tmp_path / "in", code_lists=CODE_LISTS, stored_facts=[make_fact(1, 1)]
    )
    inputs = Inputs(spark, folder)
    scopes = upserts.compute_current_scopes(inputs, inputs.seed(warehouse), DEFAULTS)
    file_counts = []
    for seconds in (50, 20, 30):
        body = build_response_xml(f"<data><value>{seconds}</value></data>")
        records = [payload(seconds, body, selector="POP", seconds=seconds)]
        deliver(upserts.upsert_population, PAYLOADS, records, scopes)
        if seconds == 20:
            execute(repairs.compact_population, inputs, warehouse, DEFAULTS)
        report_df = execute(maintenance.maintain_tables, inputs, warehouse, DEFAULTS)
        assert rows(warehouse.population.read(), "population") == [(50,)] * 2
        stats = report_df.filter("table = 'population'").first()
        assert stats.bytes_after > 0 and stats.left_to_delete == []
        file_counts.append(stats.files_after)
    assert max(file_counts) == file_counts[0] and stats.files_before > stats.files_after


def test_micro_batch_reads_only_attempt_partitions_for_affected_days(
    deliver, warehouse, monkeypatch
):
    day_seconds = 24 * 3600
    original_read = Table.read_partitions
    requested_days = []

    def spy_read_partitions(table, days):
        requested_days.append(days)
        return original_read(table, days)

    monkeypatch.setattr(Table, "read_partitions", spy_read_partitions)
    failures_before_midnight = [
        payload(n, None, seconds=(n + 0.5) * day_seconds - 1) for n in range(30)
    ]
    deliver(downloads.match_retries, PAYLOADS, failures_before_midnight)
    late_payloads = [
        payload(n, build_response_xml(), seconds=offset)
        for n, offset in ((30, day_seconds / 2 + 1), (31, 29 * day_seconds))
    ]
    deliver(downloads.match_retries, PAYLOADS, late_payloads)
    assert sorted(
        epoch_day - NOON.timestamp() // day_seconds for epoch_day in requested_days[-1]
    ) == [0, 1, 29]
    result = rows(
        downloads.get_failures_table(warehouse).read(), "payload_id", "retry_id"
    )
    assert result == [(0, 30), *[(n, None) for n in range(1, 30)]]


def test_late_month_fills_gap_and_only_changes_are_published(deliver, warehouse):
    log = progress.get_progress_changelog(warehouse)
    initial_batch = [
        (city, "NG", "T", "2024", month, "10") for city in "AB" for month in "1345"
    ]
    deliver(progress.track_series, EXTRACT, initial_batch)
    deliver(progress.track_series, EXTRACT, [("A", "NG", "T", "2024", "02", "10.9")])
    result = rows(log.current(), "destination_code", "total", "unbroken", "seasons")
    assert result == [("A", 50, True, 1), ("B", 40, False, 0)]
    assert rows(log.table.read(), "delivery", "destination_code") == [
        (0, "A"),
        (0, "B"),
        (1, "A"),
    ]


def test_changelog_compaction_preserves_latest_state_per_key(
    deliver, warehouse, monkeypatch
):
    monkeypatch.setattr(changelog, "DELIVERIES_PER_COMPACTION", 2)
    deliver(
        progress.track_series,
        EXTRACT,
        [(city, "NG", "T", "2024", "1", "10") for city in "AB"],
    )
    deliver(progress.track_series, EXTRACT, [("A", "NG", "T", "2024", "2", "10")])
    entries_df = progress.get_progress_changelog(warehouse).table.read()
    assert rows(entries_df, "destination_code", "total") == [("A", 20), ("B", 10)]


def test_new_checkpoint_resets_changelog(spark, warehouse):
    schema = schema_of(key=LONG, total=LONG)
    log = changelog.Changelog.named(warehouse, "log", schema, ("key",))
    for total, micro_batch in enumerate(
        [Delivery("old", 0), Delivery("old", 1), Delivery("new", 0)]
    ):
        log.publish(spark.createDataFrame([(1, total)], schema), micro_batch)
    assert rows(log.current()) == [(1, 2)]


def test_revision_retracts_tier_alert(deliver, warehouse):
    alerts_table = progress.get_tier_alerts_table(warehouse)
    rule = TierRule(threshold=100)
    deliver(
        progress.alert_on_tiers,
        STAGED_FACTS,
        [make_fact(m, 60, batch_id=2) for m in (1, 4)],
        rule,
    )
    assert rows(alerts_table.read(), "total", "months", "crossing_month") == [
        (120, 2, 4)
    ]
    revisions = [make_fact(4, 10, batch_id=3), make_fact(1, 500, batch_id=1)]
    deliver(progress.alert_on_tiers, STAGED_FACTS, revisions, rule)
    assert rows(alerts_table.read()) == []


def test_retries_match_failures_regardless_of_arrival_order(deliver, warehouse):
    failures_table = downloads.get_failures_table(warehouse)
    deliver(
        downloads.match_retries,
        PAYLOADS,
        [payload(1, None), payload(2, build_response_xml(), seconds=901)],
    )
    assert rows(failures_table.read(), "payload_id", "retry_id") == [(1, None)]
    late_payloads = [
        payload(3, build_response_xml(), seconds=900),
        payload(4, "", seconds=900.5),
    ]
    deliver(downloads.match_retries, PAYLOADS, late_payloads)
    result = rows(failures_table.read(), "payload_id", "retry_id", "wait_seconds")
    assert result == [(1, 3, 900), (4, 2, 0)]


def test_hourly_windows_use_utc_and_include_late_responses(
    deliver, warehouse, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    month_seconds = 30 * 24 * 3600
    deliver(
        downloads.watch_health,
        PAYLOADS,
        [payload(1, "é"), payload(2, None, seconds=month_seconds)],
    )
    deliver(downloads.watch_health, PAYLOADS, [payload(3, "<a/>", seconds=3599.5)])
    hourly_df = downloads.get_health_changelog(warehouse).current()
    result = rows(
        hourly_df.select(F.unix_seconds("hour_start"), "responses", "ok", "body_bytes")
    )
    assert result == [
        (NOON.timestamp(), 2, 1, 6),
        (NOON.timestamp() + month_seconds, 1, 0, 0),
    ]
