"""Test the extract-to-fact rules against hand-computed results. Each city is one test case.

The cities and their corrupt values are synthetic.
"""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date

import pytest

from sojourn.plans import loads
from sojourn.plans.preview import preview_tables
from tests.support import (
    CODE_LISTS,
    LOWER,
    UPPER,
    entry,
    build_response_xml,
    rows,
    write_inputs,
)


def series(values, market="T", year="2024", definition="NG"):
    """Build rows from a dict of raw values by month, or from a list of months, each with value 10."""
    pairs = (
        values.items()
        if isinstance(values, dict)
        else [(month, "10") for month in values]
    )
    return [
        (definition, market, year, str(month), raw_value) for month, raw_value in pairs
    ]


INVALID_FEBRUARY_VALUES = {
    "zero": "0",
    "minus": "-1",
    "words": "n/a",
    "nan": "NaN",
    "null": None,
}
CASES = {
    "whole": series(range(1, 13)) + series({13: "999"}),
    "spring": series(range(1, 6)),
    "eleven": series(range(1, 12)),
    "no_january": series(range(2, 13)) + series({13: "110"}),
    "gap": series([1, 2, 4]),
    **{
        name: series({1: "1", 2: text, 3: "1"})
        for name, text in INVALID_FEBRUARY_VALUES.items()
    },
    "late": series({1: "1", 2: "1", 3: "0"}),
    "fractions": series({1: "0.5", 2: "12.9"}),
    "once_monthly": series([1]) + series({13: "50"}, "M", "2023", "AG"),
    "annuals": series({13: "0"}) + series({13: "-5"}, "M") + series({13: "12.5"}, "S"),
    "twice": series([*range(1, 13), 3]),
    "at_threshold": series({1: "2000000"}) + series([1], "M"),
    "below": series({1: "1999999"}) + series([1], "M"),
    "broken_total": series({2: "3000000"}) + series({1: "3000000"}, "M"),
    "estimated": series({13: "2500000"}) + series({13: "900000"}, definition="AG"),
    "not_doubled": series(dict.fromkeys(range(1, 13), "100000")),
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    folder = write_inputs(
        tmp_path_factory.mktemp("rules"),
        raw_observations=[(city, *row) for city, case in CASES.items() for row in case],
        code_lists=[
            (
                1,
                "destination",
                build_response_xml(*[entry(city, city) for city in CASES]),
            ),
            CODE_LISTS[1],
        ],
        geo_cache=[
            ("whole", "", 1.0, 2.0),
            ("late", None, 3.0, 4.0),
            ("gap", None, 5.0, 6.0),
        ],
        place_aliases=[("eleven", "Eleven Town"), ("twice", "Nowhere")],
        gazetteer=[
            ("whole", "Whole, Elsewhere", 9.0, 9.0),
            ("spring", "Spring, North, Freedonia", 7.0, 8.0),
            ("Eleven Town", None, 1.5, 2.5),
            ("twice", "Twice, Elsewhere", 9.0, 9.0),
        ],
    )
    return preview_tables(loads.rebuild_facts_from_extract, spark, folder)


@pytest.fixture(scope="module")
def facts(warehouse):
    by_city = defaultdict(list)
    for row in (
        warehouse.facts.read().orderBy("definition", "market", "month").collect()
    ):
        by_city[row.destination].append(row)
    return by_city


def get_column_values(records, column):
    return [row[column] for row in records]


def test_twelve_months_produce_full_year_row_instead_of_annual_value(facts):
    assert get_column_values(facts["whole"], "month") == [*range(1, 13), 99]
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Fall"] * 3 + ["Winter"]
    )
    assert get_column_values(facts["whole"], "season") == [*seasons, "Full year"]
    assert (facts["whole"][-1].value, facts["whole"][-1].date) == (
        120,
        date(2024, 1, 1),
    )


def test_labels_only_complete_seasons(facts):
    assert get_column_values(facts["spring"], "season") == [
        None,
        None,
        "Spring",
        "Spring",
        "Spring",
    ]
    without_winter = [None] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Fall"] * 3
    assert get_column_values(facts["eleven"], "season") == without_winter


@pytest.mark.parametrize("city", ["gap", *INVALID_FEBRUARY_VALUES])
def test_missing_month_drops_entire_series(facts, city):
    assert facts[city] == []


def test_missing_trailing_months_do_not_drop_series(facts):
    assert get_column_values(facts["late"], "month") == [1, 2]


def test_fractional_values_are_validated_before_truncation(facts):
    assert get_column_values(facts["fractions"], "value") == [0, 12]


def test_falls_back_to_annual_values_only_when_city_has_no_valid_series(facts):
    (annual_row,) = facts["no_january"]
    assert (annual_row.month, annual_row.value, annual_row.season) == (
        13,
        110,
        "Full year",
    )
    assert annual_row.date == date(2024, 12, 31)
    assert get_column_values(facts["once_monthly"], "month") == [1]
    assert get_column_values(facts["annuals"], "value") == [-5, 0]


def test_duplicate_month_is_retained_and_counted_twice(facts):
    assert get_column_values(facts["twice"], "value") == [10] * 13 + [130]


@pytest.mark.parametrize(
    ("city", "tiers"),
    [
        ("at_threshold", [UPPER, UPPER]),
        ("below", [LOWER, LOWER]),
        ("broken_total", [LOWER]),
        ("estimated", [LOWER, UPPER]),
        ("not_doubled", [LOWER] * 13),
    ],
)
def test_tier_is_derived_from_valid_total_market(facts, city, tiers):
    assert get_column_values(facts[city], "city_category") == tiers


@pytest.mark.parametrize(
    ("city", "in_facts", "in_cache"),
    [
        ("whole", ("", 1.0, 2.0), ("", 1.0, 2.0)),
        ("spring", ("Freedonia", 7.0, 8.0), ("Freedonia", 7.0, 8.0)),
        ("eleven", ("", 1.5, 2.5), ("", 1.5, 2.5)),
        ("twice", (None, None, None), (None, None, None)),
        ("late", (None, 3.0, 4.0), (None, None, None)),
    ],
)
def test_geocodes_only_cache_misses_and_alias_overrides_name(
    warehouse, facts, city, in_facts, in_cache
):
    assert {(row.country, row.latitude, row.longitude) for row in facts[city]} == {
        in_facts
    }
    assert (city, *in_cache) in rows(warehouse.geo_cache.read())


def test_preserves_cache_row_for_city_outside_batch(warehouse):
    assert ("gap", None, 5.0, 6.0) in rows(warehouse.geo_cache.read())


def test_quarantines_invalid_values_but_not_missing_values(warehouse):
    quarantined = rows(warehouse.quarantine("observations").read(), "reason", "record")
    assert [
        (reason, json.loads(record)["destination_code"])
        for reason, record in quarantined
    ] == [
        ("bad_annual", "annuals"),
        ("bad_monthly", "nan"),
        ("bad_monthly", "words"),
        ("not_positive", "late"),
        ("not_positive", "minus"),
        ("not_positive", "zero"),
    ]
    assert json.loads(quarantined[0][1])["value"] == "12.5"
