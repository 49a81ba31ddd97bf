"""Verify that merging multiple batches at once is equivalent to merging them sequentially."""

from __future__ import annotations

import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from sojourn.plans import staged
from sojourn.plans.preview import preview_tables
from sojourn.plans.run import execute
from sojourn.rules import DEFAULTS, Settings
from sojourn.sources.inputs import Inputs
from tests.support import make_fact, create_facts_df, rows, write_inputs

STORED_FACTS = [
    make_fact(1, 1),
    make_fact(1, 2),
    make_fact(2, 1, season="Winter"),
    make_fact(13, 9),
    make_fact(20, 1, year=2019),
]


def generate_random_batches():
    rng = random.Random(3)
    return [
        make_fact(
            month, rng.randint(1, 2), batch_id=batch_id, season=f"batch {batch_id}"
        )
        for batch_id in range(30)
        for month in rng.choices([*range(1, 9), None], k=3)
    ]


def merge_sequentially(batches, whole):
    """Upsert each batch in plain Python, keyed on month only, and return the table and merge log."""
    table, merge_log = [dict(row) for row in STORED_FACTS], []
    for batch_id, batch in groupby(batches, lambda row: row["batch_id"]):
        batch = list(batch)
        months = [row["month"] for row in batch]
        valid_rows = [
            row for row in batch if row["month"] and months.count(row["month"]) == 1
        ]
        outcomes = []
        for row in [] if whole and valid_rows != batch else valid_rows:
            matches = [
                stored_row
                for stored_row in table
                if stored_row["month"] == row["month"]
            ]
            has_changed = any(
                stored_row["value"] != row["value"] for stored_row in matches
            )
            outcomes.append(
                "changed" if has_changed else "unchanged" if matches else "inserted"
            )
            for stored_row in matches:
                stored_row["value"] = row["value"]
            table += [] if matches else [dict(row)]
        counts = [
            outcomes.count(outcome) for outcome in ("inserted", "changed", "unchanged")
        ]
        merge_log.append((batch_id, len(batch), valid_rows == batch, *counts))
    return table, merge_log


@pytest.fixture
def inputs(spark, tmp_path):
    return Inputs(
        spark,
        write_inputs(
            tmp_path,
            stored_facts=STORED_FACTS,
            staged_facts=generate_random_batches()[::-1],
        ),
    )


@pytest.mark.parametrize(("limit", "hot"), [(10**6, False), (0, False), (0, True)])
def test_merge_strategies_match_sequential_merge_and_are_idempotent(
    inputs, monkeypatch, limit, hot
):
    monkeypatch.setattr("sojourn.operators.keyed.BROADCAST_BYTES", limit)
    monkeypatch.setattr("sojourn.operators.merge.has_hot_key", lambda df, key: hot)
    expected_facts, _ = merge_sequentially(generate_random_batches(), whole=False)
    warehouse = inputs.working_copy()
    for _ in range(2):
        execute(staged.merge_staged_rows, inputs, warehouse, DEFAULTS)
        assert rows(warehouse.facts.read()) == rows(
            create_facts_df(inputs.spark, expected_facts)
        )
    reasons = set(rows(warehouse.quarantine("staged_rows").read(), "reason"))
    assert reasons == {("null_key",), ("repeated_key",)}


def test_atomic_batch_merge_matches_sequential_merge(inputs, many_partitions):
    expected_facts, expected_log = merge_sequentially(
        generate_random_batches(), whole=True
    )
    warehouse = inputs.working_copy()
    assert (
        rows(execute(staged.merge_whole_batches, inputs, warehouse, DEFAULTS))
        == expected_log
    )
    assert rows(warehouse.facts.read()) == rows(
        create_facts_df(inputs.spark, expected_facts)
    )
    rejected_row_count = sum(
        batch_size for _, batch_size, accepted, *_ in expected_log if not accepted
    )
    assert warehouse.quarantine("staged_batches").read().count() == rejected_row_count


def test_updated_columns_are_configurable(spark, tmp_path):
    batches = [
        make_fact(2, 5, batch_id=1, season="Fall"),
        make_fact(2, 6, batch_id=2, country="Freedonia"),
    ]
    input_dir = write_inputs(
        tmp_path, stored_facts=[STORED_FACTS[2]], staged_facts=batches
    )
    settings = Settings(2025, revised_columns=("value", "season"))
    facts_df = preview_tables(
        staged.merge_staged_rows, spark, input_dir, settings
    ).facts.read()
    assert rows(facts_df, "value", "season", "country") == [(6, None, None)]


def test_staged_rows_with_missing_column_are_rejected(inputs):
    path = inputs.location("staged_facts").path
    pq.write_table(pq.read_table(path).drop_columns("season"), path)
    with pytest.raises(ValueError, match="season is missing"):
        preview_tables(staged.merge_staged_rows, inputs.spark, inputs.folder.path)
