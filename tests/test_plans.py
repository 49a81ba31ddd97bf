"""Test that physical plans have the properties needed to scale to large inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from sojourn.catalog import QUERIES
from sojourn.operators import keyed, responses
from sojourn.operators.keyed import join_lookup
from sojourn.operators.merge import upsert
from sojourn.operators.observations import Observations
from sojourn.sources.extract import Extract
from sojourn.sources.inputs import Inputs
from sojourn.storage.scratch import materialize
from tests.support import get_sample_folder

ROW_COUNT = 6 * keyed.HOT_KEY_ROWS


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffled_columns(df) -> list[set[str]]:
    """Return the input column names of each shuffle in the plan of `df`."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan_text = explain(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.fixture
def plan(spark, configure, monkeypatch):
    """Return a function that gets a query's plan, treating its input as large enough to split."""
    monkeypatch.setattr("sojourn.sources.inputs.SMALLEST_SPLIT_BYTES", 0)
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_executed_plan(
        QUERIES[name](spark, get_sample_folder("sf0.001"))
    )


@pytest.fixture
def hot_rows(spark, configure):
    """Return a DataFrame with a third of its rows on one key, and disable auto-broadcast joins."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, ROW_COUNT, 1, 8).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )


def test_join_to_own_aggregate_uses_skew_join_for_hot_key(hot_rows):
    joined_df = join_lookup(hot_rows, hot_rows.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == ROW_COUNT
    assert "skew=true" in get_executed_plan(joined_df)


def test_upsert_uses_skew_join_for_hot_key(hot_rows):
    merged_df = upsert(
        hot_rows,
        hot_rows.groupBy("key").agg(F.max("value").alias("value")),
        ["key"],
        ["value"],
    )
    assert merged_df.toArrow().num_rows == ROW_COUNT
    assert "skew=true" in get_executed_plan(merged_df)


def test_large_upsert_without_skew_uses_one_sort_merge_join(hot_rows):
    uniform_df = hot_rows.where("key != 0")
    assert (
        get_executed_plan(upsert(uniform_df, uniform_df, ["key"], ["value"])).count(
            "SortMergeJoin"
        )
        == 1
    )


def test_small_upsert_does_not_shuffle_target_table(hot_rows):
    target_df = hot_rows.withColumn("label", F.hex("value"))
    batch_df = materialize(target_df.where("key = 1"))
    plan_text = get_executed_plan(
        upsert(
            target_df,
            batch_df,
            ["key"],
            ["value"],
            keyed.choose_join_strategy(batch_df),
        )
    )
    assert "SortMergeJoin" not in plan_text
    assert "incoming_value" in plan_text and "incoming_label" not in plan_text


def test_join_strategy_uses_size_in_memory_not_on_disk(spark):
    over_threshold_df = spark.range(keyed.BROADCAST_BYTES // 1000)
    compressible_df = materialize(
        over_threshold_df.select(F.repeat(F.lit("x"), 1000).alias("text"))
    )
    assert keyed.choose_join_strategy(compressible_df) == keyed.SORT_MERGE
    assert keyed.choose_join_strategy(compressible_df.limit(100)) == keyed.BROADCAST


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("seasonality", 1),
        ("outlier_months", 1),
        ("length_of_stay", 1),
        ("yearly_row_audit", 1),
        ("series_verdicts", 1),
        ("yearly_figures", 2),
        ("monthly_trend", 2),
        ("season_totals", 2),
        ("recovery_index", 2),
        ("market_growth", 3),
    ],
)
def test_reports_run_in_jvm_with_expected_shuffle_count(plan, name, shuffles):
    plan_text = plan(name)
    assert len(re.findall(r"\bExchange ", plan_text)) == shuffles
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan_text
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "GreaterThanOrEqual(year,2023)" in plan("refresh_window")
    assert "ReadSchema: struct<destination:string,definition:string>" in plan(
        "facts_scan"
    )
    plan_text = plan("tier_transitions")
    assert (
        "EqualTo(market,Total foreign and domestic)" in plan_text
        and "In(month, [13,99])" in plan_text
    )


def test_top_markets_applies_group_limit_before_shuffle(plan):
    assert re.search("WindowGroupLimit .*Partial", plan("top_markets"))


def test_small_input_is_repartitioned_to_default_parallelism(spark):
    payloads_df = Inputs(spark, get_sample_folder("sf0.001")).payloads()
    assert payloads_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_status_filter_does_not_evaluate_parser_udf_twice(spark):
    parsed_df = responses.parse_responses(
        Inputs(spark, get_sample_folder("sf0.001")).payloads()
    )
    records_df = responses.extract_observation_records(
        parsed_df.where(responses.is_ok())
    )
    assert (
        get_executed_plan(responses.unpivot_periods(records_df)).count(
            "ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.usefixtures("plan")
def test_non_broadcast_labels_are_joined_per_series_not_per_row(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source = Extract(spark, get_sample_folder("sf0.001"))
    observations = Observations(source.raw, source.codes)
    assert get_executed_plan(observations.series()).count("SortMergeJoin") == 2
    assert not any(
        "month" in columns for columns in get_shuffled_columns(observations.series())
    )
    assert not any(
        "value" in columns
        for columns in get_shuffled_columns(source.rows_of(source.valid))
    )
    assert (
        get_shuffled_columns(
            observations.rejected(materialize(observations.unlisted_codes()))
        )
        == []
    )
