"""End-to-end tests on a small download, covering side outputs, reruns and restarts.

The error responses and invalid values are synthetic.
"""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sojourn.audits.facts import yearly_row_audit
from sojourn.operators import responses
from sojourn.plans import export, ingest, loads, repairs, retirement, totals
from sojourn.plans.drill import SimulatedCrash, FaultInjectingWarehouse
from sojourn.plans.preview import preview_tables
from sojourn.plans.run import execute
from sojourn.rules import DEFAULTS, POPULATION_DEFINITIONS
from sojourn.schemas import FACTS, POPULATION
from sojourn.sources.inputs import Inputs
from sojourn.storage.scratch import shared_folder
from tests.support import (
    CODE_LISTS,
    LOWER,
    entry,
    build_response_xml,
    make_fact,
    create_facts_df,
    payload,
    build_record_xml,
    rows,
    write_inputs,
)


def build_population_response(*values):
    return build_response_xml(
        *[f"<data><value>{value}</value></data>" for value in values]
    )


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    beta_records = [
        build_record_xml({1: 5}, city="B"),
        *[build_record_xml({1: 6}, city="B", market="M")] * 2,
    ]
    input_dir = write_inputs(
        tmp_path_factory.mktemp("download"),
        code_lists=[*CODE_LISTS, (3, "market", "<response>")],
        payloads=[
            payload(1, build_response_xml(build_record_xml({1: 1}))),
            payload(
                2,
                build_response_xml(
                    build_record_xml({1: 3_000_000, 2: 20, 3: "n/a"}), "<data/>"
                ),
                seconds=1,
            ),
            payload(3, "Token invalid", seconds=2),
            payload(4, build_response_xml(*beta_records), city="B"),
            payload(5, None, city="C"),
            payload(
                6, build_response_xml(build_record_xml({1: 99}, year=2019)), year=2019
            ),
            payload(7, build_population_response(700), selector="POP"),
            payload(
                8, build_population_response(800, "many"), city="B", selector="POP"
            ),
            payload(
                9, build_population_response(1, 2), city="B", selector="POP", year=2025
            ),
            payload(10, build_population_response(900), selector="POPS"),
            payload(
                11,
                build_response_xml(build_record_xml({1: 8}, city="C")),
                city="unlisted",
            ),
        ],
        stored_facts=[
            make_fact(1, 10),
            make_fact(1, 10),
            make_fact(13, 7),
            make_fact(1, 4, year=2019),
        ],
        stored_population=[
            ("Alpha", 2024, date(2024, 1, 1), POPULATION_DEFINITIONS["N"], 650)
        ],
        geo_cache=[("Alpha", "Freedonia", 1.0, 2.0), ("Beta", None, 3.0, 4.0)],
        correction_requests=[
            ("A", 2019),
            ("A", 2018),
            ("C", 2024),
            ("Z", 2024),
            ("A", None),
        ],
    )
    return Inputs(spark, input_dir)


@pytest.fixture(scope="module")
def refreshed(inputs):
    return preview_tables(loads.refresh, inputs.spark, inputs.folder.path)


def read_warehouse_rows(warehouse):
    return [
        rows(table.read())
        for table in (warehouse.facts, warehouse.geo_cache, warehouse.population)
    ]


def list_staged_runs(spark):
    return {
        name for name in shared_folder(spark).names() if name.startswith("sojourn-run-")
    }


def test_refresh_updates_only_values_and_inserts_full_rows(refreshed):
    actual = rows(
        refreshed.facts.read(), "destination", "year", "month", "value", "latitude"
    )
    assert actual == [
        ("Alpha", 2019, 1, 4, None),
        ("Alpha", 2024, 1, 3_000_000, None),
        ("Alpha", 2024, 1, 3_000_000, None),
        ("Alpha", 2024, 2, 20, 1.0),
        ("Alpha", 2024, 13, 7, None),
        ("Beta", 2024, 1, 5, 3.0),
    ]
    assert rows(
        refreshed.facts.read().filter(f"city_category != '{LOWER}'"), "month"
    ) == [(2,)]


def test_refresh_loads_population_for_new_city_in_same_run(refreshed):
    actual = rows(refreshed.population.read(), "destination", "year", "population")
    assert actual == [("Alpha", 2024, 700)] * 2 + [("Beta", 2024, 800)] * 2


@pytest.mark.parametrize(
    ("name", "reasons"),
    [
        ("code_lists", ["malformed"]),
        ("observation_responses", ["malformed", "missing_field", "token_error"]),
        ("observations", ["bad_monthly"]),
        ("fact_merge", ["repeated_key"] * 2),
        ("population_responses", ["bad_population"]),
        ("population_merge", ["repeated_key"] * 4),
    ],
)
def test_invalid_records_are_quarantined(refreshed, name, reasons):
    assert [
        reason for (reason,) in rows(refreshed.quarantine(name).read(), "reason")
    ] == reasons


def test_requests_without_a_usable_response_are_reported(refreshed):
    unanswered_df = refreshed.read("reports/unanswered_observation_requests")
    missing_requests = [
        (city, year, "missing") for city in "ABC" for year in (2023, 2025)
    ]
    actual = rows(unanswered_df, "destination_code", "year", "state")
    assert actual == sorted([*missing_requests, ("C", 2024, "failed")])


def test_refresh_is_idempotent(inputs, refreshed):
    rows_before = read_warehouse_rows(refreshed)
    existing_runs = list_staged_runs(inputs.spark)
    execute(loads.refresh, inputs, refreshed, DEFAULTS)
    assert read_warehouse_rows(refreshed) == rows_before
    assert list_staged_runs(inputs.spark) == existing_runs


def test_interrupted_refresh_resumes_without_reparsing(inputs, refreshed, monkeypatch):
    warehouse = inputs.working_copy()
    initial_tables = read_warehouse_rows(warehouse)
    expected_tables = read_warehouse_rows(refreshed)
    original_parse = responses.parse_responses
    existing_runs = list_staged_runs(inputs.spark)

    for table, during_write, tables_written in (
        ("geo_cache", False, 1),
        ("population", True, 2),
    ):
        failing_warehouse = FaultInjectingWarehouse(
            warehouse.root, stop_at=(table,), during_write=during_write
        )
        with pytest.raises(SimulatedCrash):
            execute(loads.refresh, inputs, failing_warehouse, DEFAULTS)
        assert (
            read_warehouse_rows(warehouse)
            == expected_tables[:tables_written] + initial_tables[tables_written:]
        )
        assert len(list_staged_runs(inputs.spark) - existing_runs) == 1

    monkeypatch.setattr(
        responses,
        "parse_responses",
        lambda payloads_df: original_parse(payloads_df.limit(0)),
    )
    execute(loads.refresh, inputs, warehouse, DEFAULTS)
    assert read_warehouse_rows(warehouse) == expected_tables
    assert list_staged_runs(inputs.spark) == existing_runs
    for table in (warehouse.facts, warehouse.geo_cache, warehouse.population):
        assert len((table.root / "data").names()) == 1
    assert not list(Path(warehouse.root.path).rglob("_temporary"))


def test_restart_preserves_intervening_writes(spark, tmp_path):
    inputs = Inputs(spark, write_inputs(tmp_path, stored_facts=[make_fact(1, 10)]))
    warehouse = inputs.working_copy()
    failing_warehouse = FaultInjectingWarehouse(warehouse.root, stop_at=("facts",))
    with pytest.raises(SimulatedCrash):
        execute(repairs.relabel_facts, inputs, failing_warehouse, DEFAULTS)
    warehouse.facts.append(
        create_facts_df(spark, [make_fact(2, 20), make_fact(12, 30)])
    )
    execute(repairs.relabel_facts, inputs, warehouse, DEFAULTS)
    assert rows(warehouse.facts.read(), "season") == [("Winter",)] * 3


def test_correction_updates_historical_years_and_reports_unapplied_requests(inputs):
    warehouse = inputs.working_copy()
    corrected_df = execute(loads.correct_cities, inputs, warehouse, DEFAULTS)
    assert rows(corrected_df, "year", "value", "action") == [(2019, 99, "updated")]
    assert rows(warehouse.facts.read(), "value") == [(7,), (10,), (10,), (99,)]
    assert rows(warehouse.read("reports/idle_corrections")) == [
        ("A", None, "incomplete_request"),
        ("A", 2018, "no_usable_response"),
        ("C", 2024, "no_usable_response"),
        ("Z", 2024, "unknown_destination"),
    ]
    assert (
        warehouse.geo_cache.version().number == 1
    ), "without a miss the cache is not written"


def test_export_fully_overwrites_previous_export(spark, tmp_path):
    inputs = Inputs(
        spark, write_inputs(tmp_path, stored_facts=[make_fact(1, 10, year=2019)])
    )
    warehouse = inputs.working_copy()
    execute(export.export_dashboard, inputs, warehouse, DEFAULTS)
    labels = [
        "",
        " ",
        '""',
        'a "b", c',
        "\\",
        "x\ry",
        "x\r\ny\n",
        "\ufeffé😀\t",
        "#",
        "null",
        "\\N",
    ]
    warehouse.facts.replace(
        create_facts_df(spark, [make_fact(2, 0, destination=label) for label in labels])
    )
    execute(export.export_dashboard, inputs, warehouse, DEFAULTS)

    actual = rows(export.read_export(warehouse), "destination", "year", "m01", "m02")
    assert actual == [(label, 2024, None, 0) for label in sorted(labels)]
    export_dir = Path(export.export_folder(warehouse).path)
    assert {file.parent for file in export_dir.rglob("*.csv")} == {
        export_dir / "year=2024"
    }


def test_failed_export_preserves_previous_export(spark, tmp_path, monkeypatch):
    inputs = Inputs(spark, write_inputs(tmp_path, stored_facts=[make_fact(1, 10)]))
    warehouse = inputs.working_copy()
    original_wide_facts = export.wide_facts
    execute(export.export_dashboard, inputs, warehouse, DEFAULTS)
    entries_before = warehouse.root.names()
    failing_col = F.raise_error("lost").cast("long")
    monkeypatch.setattr(
        export,
        "wide_facts",
        lambda df: original_wide_facts(df).withColumn("m01", failing_col),
    )
    with pytest.raises(PySparkException):
        execute(export.export_dashboard, inputs, warehouse, DEFAULTS)
    assert rows(export.read_export(warehouse), "year", "m01") == [(2024, 10)]
    assert warehouse.root.names() == entries_before


def test_correction_writes_only_requested_city(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        code_lists=CODE_LISTS,
        payloads=[payload(1, build_response_xml(build_record_xml({1: 7, 2: 8})))],
        correction_requests=[("A", 2024)],
        stored_facts=[
            make_fact(1, 1),
            *[make_fact(1, 1, destination=f"city {n}") for n in range(99)],
        ],
    )
    table = preview_tables(loads.correct_cities, spark, input_dir).facts
    assert rows(spark.read.parquet(table.folders()[-1]), "value") == [(7,), (8,)]
    assert rows(table.read(), "value") == [(1,)] * 99 + [(7,), (8,)]


def test_download_check_reports_requests_to_retry_and_unmapped_labels(spark, tmp_path):
    yearly_payloads = [
        payload(year, build_response_xml(), year=year) for year in (2023, 2024)
    ]
    input_dir = write_inputs(
        tmp_path,
        code_lists=[(1, "destination", build_response_xml(entry("A", "Alpha")))],
        payloads=[
            *yearly_payloads,
            payload(1, None, page=2),
            payload(2, "Token invalid", selector="POP"),
        ],
        stored_facts=[
            make_fact(1, 1),
            *[make_fact(1, 1, destination="Atlantis", definition="NGS")] * 2,
        ],
    )
    warehouse = preview_tables(ingest.check_download, spark, input_dir)
    retry_df = warehouse.read("reports/requests_to_fetch_again")
    assert rows(retry_df, "definition", "year", "state") == [
        ("N:A", 2024, "partial"),
        ("N:A", 2025, "missing"),
        ("POP", 2024, "failed"),
        ("POP", 2025, "missing"),
    ]
    assert rows(warehouse.read("reports/labels_without_code")) == [
        ("Atlantis", "NGS", "POPS")
    ]


def test_totals_repair_passes_audit_and_is_idempotent(spark, tmp_path):
    monthly_facts = [
        make_fact(month, 2, country=f"in {month}", year=2023) for month in range(1, 13)
    ]
    stale_total_series = [
        *[make_fact(month, 1) for month in range(1, 13)],
        make_fact(99, 5, country="kept"),
    ]
    stored_facts = [
        *monthly_facts * 2,
        make_fact(13, 9, year=2023),
        *stale_total_series,
    ]
    inputs = Inputs(spark, write_inputs(tmp_path, stored_facts=stored_facts))
    warehouse = inputs.working_copy()
    assert execute(totals.repair_fact_totals, inputs, warehouse, DEFAULTS).count() == 15
    facts_df = warehouse.facts.read()
    assert rows(
        facts_df.filter("month > 12"), "month", "value", "date", "season", "country"
    ) == [
        (99, 12, date(2024, 1, 1), None, "kept"),
        (99, 24, date(2023, 1, 1), "Full year", "in 12"),
    ]
    assert facts_df.count() == 26 and yearly_row_audit(facts_df).isEmpty()
    assert execute(totals.repair_fact_totals, inputs, warehouse, DEFAULTS).isEmpty()


def test_retired_facts_are_archived_exactly_once_after_crash(inputs):
    warehouse = inputs.working_copy()
    warehouse.facts.append(
        create_facts_df(inputs.spark, [make_fact(1, 3, destination="Gamma")])
    )
    with pytest.raises(SimulatedCrash):
        failing_warehouse = FaultInjectingWarehouse(warehouse.root, stop_at=("facts",))
        execute(retirement.retire_withdrawn_facts, inputs, failing_warehouse, DEFAULTS)
    assert warehouse.facts.read().count() == 5
    for expected_count in (1, 0):
        retired_df = execute(
            retirement.retire_withdrawn_facts, inputs, warehouse, DEFAULTS
        )
        assert retired_df.count() == expected_count
    assert rows(warehouse.facts.read(), "value") == [(3,), (4,), (10,), (10,)]
    assert rows(warehouse.read("archive/retired_facts"), "month", "reason") == [
        (13, "withdrawn")
    ]
    assert rows(warehouse.read("reports/unexamined_years")) == [("Gamma", 2024)]


def test_rebuild_without_payloads_produces_empty_tables(spark, tmp_path):
    warehouse = preview_tables(
        loads.rebuild, spark, write_inputs(tmp_path, stored_facts=[make_fact(1, 10)])
    )
    assert read_warehouse_rows(warehouse) == [[], [], []]
    assert warehouse.facts.read().schema == FACTS
    assert warehouse.population.read().schema == POPULATION


def test_renaming_preserves_all_rows_and_reports_key_collisions(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        code_lists=[
            (0, "destination", build_response_xml(entry("A", "Old Alpha"))),
            *CODE_LISTS,
        ],
        stored_facts=[
            make_fact(1, 1),
            make_fact(1, 2, destination="Old Alpha"),
            *[make_fact(2, 3, destination="Old Alpha")] * 2,
            make_fact(1, 4, destination="Atlantis"),
        ],
        stored_population=[
            (city, 2024, date(2024, 1, 1), "any", 5) for city in ("Old Alpha", None)
        ],
    )
    warehouse = preview_tables(repairs.rename_destinations, spark, input_dir)
    assert rows(warehouse.facts.read(), "destination") == [("Alpha",)] * 4 + [
        ("Atlantis",)
    ]
    assert rows(warehouse.population.read(), "destination") == [(None,), ("Alpha",)]
    assert rows(
        warehouse.read("reports/colliding_fact_keys"), "destination", "month"
    ) == [("Alpha", 1)]


def test_repairs_write_full_table_and_are_idempotent(spark, tmp_path):
    spring_facts = [make_fact(month, 10, latitude=5.0) for month in (3, 4, 5)]
    input_dir = write_inputs(
        tmp_path,
        stored_facts=[*spring_facts, make_fact(1, 10, season="Winter", country="")],
        gazetteer=[("Alpha", "Alpha, Freedonia", 1.0, 2.0)],
    )
    inputs = Inputs(spark, input_dir)
    warehouse = inputs.working_copy()
    for job, expected_changes in (
        (repairs.relabel_facts, 4),
        (repairs.backfill_geography, 3),
    ):
        assert execute(job, inputs, warehouse, DEFAULTS).count() == expected_changes
        assert execute(job, inputs, warehouse, DEFAULTS).count() == 0
    actual = rows(warehouse.facts.read(), "season", "country", "latitude")
    assert actual == [(None, "", None)] + [("Spring", "Freedonia", 1.0)] * 3
    assert rows(warehouse.geo_cache.read()) == [("Alpha", "Freedonia", 1.0, 2.0)]
