"""Test XML validation and parsing. All response bodies, valid or malformed, are synthetic."""

from __future__ import annotations

from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from sojourn.operators import code_lists, population, responses
from sojourn.plans.ingest import read_xml_records
from sojourn.plans.preview import preview_tables
from sojourn.rules import DEFAULTS, Settings
from sojourn.schemas import CODE_LISTS, PAYLOADS
from sojourn.sources.xml_folder import read_xml_folder, write_xml_folder
from tests.support import (
    entry,
    build_response_xml,
    payload,
    build_record_xml,
    rows,
    write_inputs,
)

EDGE_CASE_BODIES = [
    build_response_xml(
        build_record_xml(
            {1: " 7 ", 2: " ", 3: "&lt;5", 4: "1<!-- note -->2"}, "<![CDATA[湖<]]>"
        )
    ),
    '<?xml version="1.0" encoding="UTF-16"?>\n'
    + build_response_xml(build_record_xml({}, "ü&#13;😀", city="Š")),
    '<!DOCTYPE r [<!ENTITY x "9">]><r><湖 畔="1"><g>'
    + build_record_xml({}, "&x;")
    + "</g></湖></r>",
    "<data><market>first</market><market>second</market><data/></data>",
]
DEEP_AND_PREFIXED_BODIES = [
    build_response_xml("<g>" * 1500 + build_record_xml({1: "é"}) + "</g>" * 1500),
    '<r xmlns:n="urn:ü"><n:data/><data xmlns="urn:x"/>'
    + build_record_xml({"&#10;'": 1})
    + "</r>",
]


def create_payloads_df(spark, *bodies, **request_params):
    payloads = [
        payload(payload_id, body, **request_params)
        for payload_id, body in enumerate(bodies)
    ]
    return spark.createDataFrame(payloads, PAYLOADS)


def parse_and_extract(spark, *bodies):
    parsed_df = responses.parse_responses(create_payloads_df(spark, *bodies))
    return parsed_df, responses.unpivot_periods(
        responses.extract_observation_records(parsed_df), "payload_id"
    )


def test_validation_and_parsing_return_same_status(spark):
    expected = {
        build_response_xml(build_record_xml({}), "<data/>"): ("ok", 2),
        build_response_xml("<!-- <data/> -->token invalid"): ("ok", 0),
        "<a><b><data><data/></data></b></a>": ("ok", 2),
        build_response_xml(build_record_xml({}), "<note>Token missing</note>"): (
            "token_error",
            None,
        ),
        "Token invalid": ("token_error", None),
        build_response_xml(build_record_xml({}))[:-1]: ("malformed", None),
        build_response_xml() + "rubbish": ("malformed", None),
        build_response_xml() * 2: ("malformed", None),
        build_response_xml("&undefined;"): ("malformed", None),
        build_response_xml("<a></b>"): ("malformed", None),
        "502 Bad Gateway": ("malformed", None),
        "": ("malformed", None),
        None: ("malformed", None),
    }
    payloads_df = create_payloads_df(spark, *expected)
    parsed_df = responses.parse_responses(payloads_df).withColumn(
        "records", F.array_size("records")
    )
    for result_df in (responses.validate_responses(payloads_df), parsed_df):
        actual = rows(result_df, "payload_id", "status", "records")
        assert [row[1:] for row in actual] == list(expected.values())


def test_latest_valid_response_per_page_is_current(spark):
    payloads = [
        payload(9, build_response_xml(build_record_xml({1: 1}))),
        payload(1, build_response_xml(build_record_xml({1: 2})), seconds=5),
        payload(2, build_response_xml(), seconds=5),
        payload(3, "Token invalid", seconds=9),
        payload(4, build_response_xml(), page=2),
        payload(5, None, page=3),
    ]
    validated_df = responses.validate_responses(
        spark.createDataFrame(payloads, PAYLOADS)
    )
    assert rows(
        responses.mark_current(validated_df).filter("is_current"), "payload_id"
    ) == [(2,), (4,)]


def test_first_value_is_used_as_annual_total_regardless_of_month(spark):
    no_annual = build_record_xml({1: 10}).replace("<value></value>", "")
    no_month = build_record_xml({"": 5, 2: ""}, 30).replace(
        "</data>", "<value>6</value></data>"
    )
    _, observations_df = parse_and_extract(
        spark, build_response_xml(no_annual), build_response_xml(no_month)
    )
    assert rows(observations_df, "payload_id", "month", "value") == [
        (0, "1", "10"),
        (0, "13", "10"),
        (1, "13", "30"),
        (1, "2", None),
    ]


def test_parsing_preserves_text_content(spark):
    _, observations_df = parse_and_extract(spark, *EDGE_CASE_BODIES)
    values = {value for (value,) in rows(observations_df, "value")}
    assert values == {" 7 ", " ", "<5", "12", "湖<", "ü\r😀", "9"}


def test_missing_child_element_is_rejected_but_empty_element_is_accepted(spark):
    no_market = build_record_xml({}, 1).replace("<market>T</market>", "")
    no_value = build_record_xml({}).replace("<value></value>", "")
    parsed_df, observations_df = parse_and_extract(
        spark,
        build_response_xml(no_market, no_value, build_record_xml({}, 3, market="")),
    )
    assert rows(observations_df, "market_code", "value") == [(None, "3")]
    reasons = rows(responses.quarantine_incomplete_records(parsed_df), "reason")
    assert reasons == [("missing_field",), ("missing_value",)]


def test_population_records_use_request_scope_and_year(spark):
    body = build_response_xml(
        "<data><year>1999</year><value> -5 </value><value>6</value></data>",
        "<data><value>1.5</value></data><data><value/></data>",
        "<group><data><value>7</value></data></group>",
    )
    payloads_df = create_payloads_df(spark, body, selector="POP").union(
        create_payloads_df(
            spark,
            build_response_xml("<data><value>8</value></data>"),
            selector="POP",
            year=10**12,
        )
    )
    records_df = population.extract_population_records(
        responses.parse_responses(payloads_df)
    )
    valid_rows = rows(
        population.filter_valid_records(records_df), "scope", "year", "population"
    )
    assert valid_rows == [("POP", 2024, -5)]
    reasons = [
        reason
        for (reason,) in rows(
            population.quarantine_invalid_records(records_df), "reason"
        )
    ]
    assert reasons == [
        "bad_population",
        "bad_year",
        "misplaced_record",
        "missing_value",
    ]


@pytest.fixture
def pages(spark):
    nested_entry = f"<group>{entry('C', ' Gamma &amp; Lakes', 'city')}</group>"
    first_page = build_response_xml(
        entry("A", "Old"), entry("B", "Alpha"), entry("NG", "Stray"), entry("E", "")
    )
    bodies = [
        first_page,
        build_response_xml(entry("A", "Alpha"), nested_entry),
        build_response_xml(entry("A", "Cut"))[:-1],
        None,
    ]
    page_rows = [
        (2 * index + offset, kind, body)
        for index, body in enumerate(bodies)
        for offset, kind in enumerate(("destination", "market"))
    ]
    return spark.createDataFrame(page_rows[::-1], CODE_LISTS)


def test_dimensions_use_latest_label_and_prefer_newest_code(pages):
    codes_df = code_lists.code_table(pages, DEFAULTS)
    assert rows(code_lists.build_destination_dimension(codes_df)) == [
        ("A", "Alpha", False),
        ("B", "Alpha", True),
        ("C", " Gamma & Lakes", True),
    ]
    assert rows(code_lists.build_market_dimension(codes_df)) == [
        ("A", "Alpha"),
        ("B", "Alpha"),
    ]
    assert code_lists.quarantine_malformed_pages(pages).count() == 4


def test_excluded_destinations_are_configurable(pages):
    codes_df = code_lists.code_table(
        pages, Settings(2025, excluded_destinations=("B", "C"))
    )
    actual = rows(code_lists.build_destination_dimension(codes_df))
    assert actual == [("A", "Alpha", True), ("NG", "Stray", True)]


def test_xml_folder_round_trip_preserves_records(spark, tmp_path):
    payloads_df = create_payloads_df(
        spark, *EDGE_CASE_BODIES * 3, *DEEP_AND_PREFIXED_BODIES
    )
    landing_dir = str(tmp_path / "landing")
    write_xml_folder(payloads_df.coalesce(1), landing_dir, file_bytes=500)

    files = list(Path(landing_dir).glob("part-*"))
    assert len(files) > 2
    assert all(ElementTree.parse(file).getroot().tag == "responses" for file in files)
    assert any("ü".encode("latin-1") in file.read_bytes() for file in files)
    actual_df = read_xml_folder(spark, landing_dir).select(F.inline("records"))
    expected_df = responses.extract_observation_records(
        responses.parse_responses(payloads_df)
    )
    assert rows(responses.summarize_records(actual_df)) == rows(
        responses.summarize_records(expected_df)
    )


def test_malformed_file_does_not_affect_other_files(spark, tmp_path):
    (tmp_path / "good.xml").write_bytes(
        build_response_xml(build_record_xml({}, city="Mü")).encode("latin-1")
    )
    (tmp_path / "cut.xml").write_bytes(b"<response><alld")
    files_df = read_xml_folder(spark, str(tmp_path))
    assert rows(files_df.select(F.get("records.destination_code", 0))) == [
        (None,),
        ("Mü",),
    ]


def test_malformed_file_is_quarantined(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "good.xml").write_text(build_response_xml(build_record_xml({})))
    (landing_dir / "cut.xml").write_text("<response><alld")
    input_dir = write_inputs(tmp_path / "inputs")
    warehouse = preview_tables(
        lambda run: read_xml_records(run, str(landing_dir)), spark, input_dir
    )
    ((reason, record),) = rows(
        warehouse.quarantine("xml_files").read(), "reason", "record"
    )
    assert reason == "malformed" and "cut.xml" in record
    assert rows(warehouse.read("xml_records"), "destination_code") == [("A",)]
