"""Verify that jobs limit shuffle volume and buffering, even when lookups cannot be broadcast."""

from __future__ import annotations

import time
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from sojourn.catalog import QUERIES
from sojourn.functions import xml
from sojourn.operators import keyed
from sojourn.rules import TOTAL_MARKET
from sojourn.schemas import LONG
from sojourn.storage.warehouse import Warehouse
from sojourn.streaming.replay import replay_in_batches
from tests.support import (
    CODE_LISTS,
    entry,
    build_response_xml,
    make_fact,
    payload,
    build_record_xml,
    rows,
    write_inputs,
)

# Series that need no repair: with two months per season, no season label or yearly row applies.
UNRELATED_FACTS = [
    make_fact(month, 1, market=f"Market {market_index}")
    for market_index in range(200)
    for month in (1, 2, 3, 4, 6, 7, 9, 10)
]
ROW_COUNT_LIMIT = len(UNRELATED_FACTS) / 4


def walk_plan_nodes(plan):
    """Recursively yield every node of an executed plan."""
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from walk_plan_nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from walk_plan_nodes(plan.plan())
    for index in range(plan.children().size()):
        yield from walk_plan_nodes(plan.children().apply(index))


@pytest.fixture
def traffic(spark, tmp_path, monkeypatch):
    """Provide a query runner that returns the result and the max row count per exchange type."""
    metric_names = {
        "Exchange": "shuffleRecordsWritten",
        "BroadcastExchange": "numOutputRows",
    }
    row_counts = {node_name: [0] for node_name in metric_names}
    original_write = DataFrameWriter.parquet

    def collect_metrics(df):
        df.collect()
        for node in walk_plan_nodes(df._jdf.queryExecution().executedPlan()):
            if (node_name := node.nodeName()) in metric_names:
                row_counts[node_name].append(
                    node.metrics().apply(metric_names[node_name]).value()
                )

    def write_with_metrics(writer, *args, **kwargs):
        collect_metrics(writer._df)
        original_write(writer, *args, **kwargs)

    def run_query(query_name, **tables):
        result_df = QUERIES[query_name](spark, write_inputs(tmp_path, **tables))
        collect_metrics(result_df)
        return result_df, {
            node_name: max(counts) for node_name, counts in row_counts.items()
        }

    monkeypatch.setattr(keyed, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
    return run_query


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_saturated_bloom_filter_does_not_change_join_result(spark, monkeypatch, how):
    monkeypatch.setattr(keyed, "SIEVE_WORDS", 1)
    join_keys = ["city", "month"]
    stored_df = spark.range(900).selectExpr(
        "nullif(id % 300, 0) AS city", "id % 2 AS month", "id"
    )
    lookup_df = spark.range(40).selectExpr(
        "nullif(id, 0) AS city", "0L AS month", "-id AS found"
    )
    joined_df = keyed.join_sparse_lookup(
        stored_df, lookup_df, join_keys, how, keyed.SORT_MERGE
    )
    assert rows(joined_df) == rows(stored_df.join(lookup_df, join_keys, how))


def test_correction_shuffles_only_affected_series(traffic):
    result_df, max_rows = traffic(
        "city_correction",
        stored_facts=[*UNRELATED_FACTS, make_fact(1, 5)],
        code_lists=CODE_LISTS,
        correction_requests=[("A", 2024)],
        payloads=[payload(1, build_response_xml(build_record_xml({1: 7, 2: 8})))],
    )
    assert rows(result_df, "month", "value", "action") == [
        (1, 7, "updated"),
        (2, 8, "inserted"),
    ]
    assert max_rows["Exchange"] < ROW_COUNT_LIMIT


def test_large_bodies_are_parsed_in_small_batches(spark):
    live_results = []

    class TrackedResult(int):
        def __del__(self):
            live_results.pop()

    def count_live_results(text):
        live_results.append(None)
        return TrackedResult(len(live_results))

    bodies_df = spark.range(0, 100, 1, 1).selectExpr(
        "if(id = 7, NULL, repeat('x', 200000)) AS body"
    )
    counts = [
        row[0]
        for row in bodies_df.select(
            xml._apply_parser_udf(count_live_results, LONG, "body")
        ).collect()
    ]
    assert counts.pop(7) is None and len(counts) == 99
    assert max(counts) < 10


def test_streaming_merge_shuffles_only_affected_series(traffic):
    staged_facts = [
        make_fact(1, batch_id, batch_id=batch_id) for batch_id in range(1, 4)
    ]
    stored_facts = [*UNRELATED_FACTS, make_fact(1, 5), make_fact(1, 6)]
    result_df, max_rows = traffic(
        "stream_merge_facts", stored_facts=stored_facts, staged_facts=staged_facts
    )
    assert rows(result_df, "value") == [(1,)] * len(UNRELATED_FACTS) + [(3,), (3,)]
    assert max_rows["Exchange"] < ROW_COUNT_LIMIT


def test_streaming_merge_does_not_shuffle_unaffected_months(traffic):
    staged_facts = [
        make_fact(1, 7, market=f"Market {market_index}", batch_id=1)
        for market_index in range(200)
    ]
    result_df, max_rows = traffic(
        "stream_merge_facts", stored_facts=UNRELATED_FACTS, staged_facts=staged_facts
    )
    assert rows(result_df.groupBy("value").count()) == [
        (1, len(UNRELATED_FACTS) - 200),
        (7, 200),
    ]
    assert max_rows["Exchange"] < ROW_COUNT_LIMIT


@pytest.fixture
def impatient_rows(spark, tmp_path, configure, monkeypatch):
    """Provide three years of rows from a source that times out unless writing starts before it ends."""
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    configure({config_key: "0"})
    spark.conf.unset(config_key)
    shared_root = Warehouse.at(spark, str(tmp_path)).root
    monkeypatch.setattr("sojourn.storage.scratch.shared_folder", lambda _: shared_root)

    def wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while not any(tmp_path.rglob("*.parquet")):
            if time.monotonic() > deadline:
                raise TimeoutError("the writer holds all rows back")
            time.sleep(0.1)

    source_df = spark.range(0, 100_000, 1, 1).selectExpr("id % 3 AS year", "id")
    return source_df.mapInArrow(wait_for_files, "year long, id long")


def test_partitioned_write_does_not_buffer_all_rows(spark, tmp_path, impatient_rows):
    table = Warehouse.at(spark, str(tmp_path)).table(
        "rows", impatient_rows.schema, "year"
    )
    table.replace(impatient_rows)
    assert rows(table.read().groupBy("year").count()) == [
        (0, 33334),
        (1, 33333),
        (2, 33333),
    ]


def test_compaction_does_not_shuffle_unchanged_rows(traffic):
    stored_facts = [*UNRELATED_FACTS, make_fact(1, 5)]
    staged_facts = [make_fact(1, 9, batch_id=1)]
    result_df, max_rows = traffic(
        "warehouse_maintenance", stored_facts=stored_facts, staged_facts=staged_facts
    )
    assert rows(result_df, "fact_rows", "fact_sum") == [
        (len(stored_facts), len(UNRELATED_FACTS) + 9)
    ]
    assert max_rows["Exchange"] < ROW_COUNT_LIMIT


def test_retirement_evaluates_series_and_shuffles_only_retired_rows(traffic):
    retained_facts = [make_fact(1, value) for value in range(len(UNRELATED_FACTS))]
    withdrawn_facts = [
        make_fact(month, 5, market="Midland") for month in (2, 2, 13, 50, 99)
    ]
    result_df, max_rows = traffic(
        "retire_withdrawn_facts",
        stored_facts=retained_facts + withdrawn_facts,
        code_lists=CODE_LISTS,
        payloads=[payload(1, build_response_xml(build_record_xml({1: 7})))],
    )
    assert rows(result_df, "month", "reason") == [
        (month, "withdrawn") for month in (2, 2, 13, 99)
    ]
    assert max_rows["Exchange"] < ROW_COUNT_LIMIT


def test_relabelling_does_not_shuffle_complete_years(traffic):
    complete_years = [
        make_fact(month, 1, market=str(n)) for n in range(100) for month in range(1, 13)
    ]
    partial_year = [make_fact(6, 2_000_000, year=2025, season="Summer")]
    result_df, max_rows = traffic(
        "relabel_facts", stored_facts=complete_years + partial_year
    )
    assert rows(result_df.groupBy("season", "city_category").count()) == [
        (None, "Premier League City", 1),
        *[
            (season, "Second Division City", 300)
            for season in ("Fall", "Spring", "Summer", "Winter")
        ],
    ]
    assert max_rows["Exchange"] < ROW_COUNT_LIMIT


def test_totals_repair_shuffles_only_invalid_series(traffic):
    invalid_facts = [
        *[make_fact(month, 2) for month in range(1, 13)],
        *[make_fact(1, 3, market="Midland")] * 2,
        *[make_fact(month, 4, market="Shire") for month in (1, 13)],
        make_fact(99, 5, year=2023),
    ]
    result_df, max_rows = traffic(
        "repair_fact_totals", stored_facts=UNRELATED_FACTS + invalid_facts
    )
    changes = rows(result_df, "month", "old_value", "new_value")
    assert changes == [(1, 6, 3), (13, 4, None), (99, None, 24), (99, 5, None)]
    assert max_rows["Exchange"] < ROW_COUNT_LIMIT


def test_retry_matching_does_not_broadcast_attempts(traffic):
    payloads = [
        payload(n, build_response_xml() if n else "<", seconds=n) for n in range(60)
    ]
    result_df, max_rows = traffic("stream_retry_match", payloads=payloads)
    assert rows(result_df) == [(0, "malformed", 1, 1)]
    assert max_rows["BroadcastExchange"] <= 1


def test_replay_writes_batches_without_buffering_all_rows(spark, impatient_rows):
    row_counts = []

    def record_row_count(feed):
        row_counts.append(
            spark.read.parquet(feed.folder, recursiveFileLookup=True).count()
        )
        return SimpleNamespace(awaitTermination=lambda: None)

    replay_in_batches(impatient_rows, record_row_count)
    assert len(row_counts) == 3 and row_counts[-1] == 100_000


def test_market_audit_counts_by_series_with_irregular_months(traffic):
    irregular_facts = [
        make_fact(1, 1, market="Market 0"),
        make_fact(1, 300),
        make_fact(50, 2),
        make_fact(0, 3, market="Shire"),
    ]
    result_df, max_rows = traffic(
        "market_sum_audit", stored_facts=UNRELATED_FACTS + irregular_facts
    )
    assert rows(result_df, "month", "total", "markets", "markets_sum") == [
        (0, None, 1, 3),
        (1, 300, 200, 201),
        *[(month, None, 200, 200) for month in (2, 3, 4, 6, 7, 9, 10)],
        (50, 2, 0, 0),
    ]
    assert max_rows["Exchange"] < ROW_COUNT_LIMIT


def test_backfill_shuffles_batch_at_series_grain(traffic):
    cities = [f"C{city_index}" for city_index in range(40)]
    monthly_values = dict.fromkeys(range(1, 13), 2)
    markets = {"T": TOTAL_MARKET, "M": "Midland", "S": "Shire"}
    stored_facts = [
        make_fact(month, value, destination=city, market=market)
        for city in cities[:5]
        for market in markets.values()
        for month, value in {**monthly_values, 99: 24}.items()
    ]
    # The first series has no January, stale February and total values, and a stale March duplicate.
    stored_facts[0] = {**stored_facts[2], "value": 1}
    stored_facts[1]["value"] = stored_facts[12]["value"] = 7
    bodies = [
        build_response_xml(
            *[build_record_xml(monthly_values, "", city, code) for code in markets]
        )
        for city in cities
    ]
    result_df, max_rows = traffic(
        "backfill",
        stored_facts=stored_facts,
        code_lists=[
            (1, "destination", build_response_xml(*map(entry, cities, cities))),
            CODE_LISTS[1],
        ],
        payloads=list(map(payload, range(len(cities)), bodies, cities)),
    )
    totals = rows(result_df, "destination", "fact_rows", "fact_sum")
    assert totals == [
        ("C0", 40, 146),
        *[(city, 39, 144) for city in sorted(cities[1:])],
    ]
    assert max_rows["Exchange"] < ROW_COUNT_LIMIT
