"""Test audit, report and repair queries on small inputs against hand-calculated results.

All cities, values and malformed responses are synthetic.
"""

from __future__ import annotations

import math
from datetime import date
from itertools import chain

import pytest

from sojourn.catalog import QUERIES
from sojourn.rules import POPULATION_DEFINITIONS
from sojourn.rules import TOTAL_MARKET as TOTAL
from tests.support import (
    CODE_LISTS,
    LOWER,
    UPPER,
    entry,
    build_response_xml,
    make_fact,
    payload,
    build_record_xml,
    rows,
    side_by_side,
    write_inputs,
)

NIGHTS, ARRIVALS = POPULATION_DEFINITIONS.values()
NEW_YEAR = date(2024, 1, 1)
KM_PER_DEGREE = math.radians(6371)
MILLION = 1_000_000
CASES = {}


def register_case(query_name, columns, expected, **tables):
    """Register a query test case with its input `tables` and `expected` rows for `columns`."""
    tables = {"code_lists": CODE_LISTS, **tables}
    CASES[query_name] = tables, columns.split(), expected


def make_monthly_facts(*month_values, **columns):
    """Build fact rows from (month, value) pairs."""
    return [make_fact(month, value, **columns) for month, value in month_values]


def extract(*month_values, city="A", market="T", year=2024, definition="NG"):
    """Build raw observation rows from (month, value) pairs."""
    return [
        (
            city,
            definition,
            market,
            str(year),
            str(month),
            None if value is None else str(value),
        )
        for month, value in month_values
    ]


def flat(value, months=range(1, 13)):
    return [(month, value) for month in months]


def make_annual_facts(values_by_year, **columns):
    """Build full-year fact rows from a mapping of year to value."""
    return [
        make_fact(99, value, year=year, **columns)
        for year, value in values_by_year.items()
    ]


def build_population_response(*values):
    return build_response_xml(
        *[f"<data><value>{value}</value></data>" for value in values]
    )


register_case(
    "series_verdicts",
    "year months last_month first_gap seasons verdict",
    [
        (2020, 0, None, None, 0, "no_months"),
        (2021, 3, 5, 1, 1, "no_january"),
        (2022, 2, 3, 2, 0, "gap"),
        (2023, 12, 12, None, 4, "full_year"),
        (2024, 2, 2, None, 0, "partial_year"),
    ],
    raw_observations=extract((13, 5), (1, None), year=2020)
    + extract((1, 0), *flat(1, [3, 4, 5]), year=2021)
    + extract((1, 1), (2, "n/a"), (3, 1), year=2022)
    + extract(*flat(1), year=2023)
    + extract((1, 1), ("01", 1), (2, 0.5), (3, -1)),
)
register_case(
    "unknown_codes",
    "kind code row_count suggestion",
    [
        ("destination", " a ", 2, "A"),
        ("destination", "DE", 1, None),
        ("market", "t", 3, "T"),
    ],
    raw_observations=extract((1, 1), ("Q1", None), city=" a ", market="t")
    + extract((1, 1), city="DE", market=None)
    + extract((1, 1), city=None, market="t")
    + extract((1, 1)),
)
register_case(
    "repeated_keys",
    "month copies distinct_values code_pairs cause",
    [(1, 2, 1, 1, "repeat"), (2, 3, 2, 1, "conflict"), (3, 2, 1, 2, "shared_label")],
    code_lists=[
        *CODE_LISTS,
        (3, "destination", build_response_xml(entry("A2", "Alpha"))),
    ],
    raw_observations=extract((1, "x"), ("01", "x"), (2, 5), (2, 5), (2, 5.0), (3, 7))
    + extract((4, 1), (4, None))
    + extract((3, 7), city="A2"),
)
register_case(
    "annual_reconciliation",
    "year monthly_sum annual difference state",
    [
        (2022, 12, None, None, "no_annual"),
        (2023, 13, 13, 0, "equal"),
        (2024, 24, -1, -25, "differs"),
    ],
    raw_observations=extract(*flat(1, range(1, 12)), (13, 11), year=2021)
    + extract(*flat(1), (13, 12.5), year=2022)
    + extract(*flat(1), (1, 1), (13, 12), (13, 13), year=2023)
    + extract(*flat(2), (13, -1)),
)
register_case(
    "fallback_window_effect",
    "destination rebuild_grain refresh_grain extra_annual_rows",
    [
        ("Alpha", "monthly", "annual", 2),
        ("Beta", "annual", "none", 0),
        ("Gamma", "none", "none", 0),
    ],
    raw_observations=extract((1, 1), (13, 9), year=2022)
    + extract((2, 1), (13, 9), (13, 9), (13, None))
    + extract((1, 1), city="B", year=2016)
    + extract((13, 0), city="B", year=2017)
    + extract((1, None), city="C"),
)
register_case(
    "source_store_diff",
    "year month source_value stored_value state in_window",
    [
        (2022, 1, 4, 5, "revised", False),
        (2024, 2, 7, None, "only_source", True),
        (2024, 13, None, 9, "only_stored", True),
    ],
    raw_observations=extract((1, 4), year=2022)
    + extract((1, 1), (1, 5), (2, 7), (13, 9)),
    stored_facts=make_monthly_facts((1, 5), year=2022)
    + make_monthly_facts((1, 3), (1, 3), (13, 9), (99, 1)),
)
register_case(
    "outlier_months",
    "year month value median spread score",
    [(2024, 6, 100, 3.5, 1.5, 96.5 / 1.5)],
    stored_facts=make_monthly_facts(
        *enumerate([1, 2, 3, 4, 5, 50], 1), (6, 50), (13, 9999)
    )
    + make_monthly_facts(*enumerate([1, 2, 3, 4, 999], 1), year=2023)
    + make_monthly_facts(*flat(5, range(1, 12)), (12, 999), year=2022)
    + make_monthly_facts(*enumerate([-2, -1, 0, 0, 1, 1, 10], 1), year=2021),
)
register_case(
    "yearly_row_audit",
    "year months monthly_sum annual full_year mixed_grain total_missing total_wrong",
    [
        (2021, 0, None, 3, 4, False, False, True),
        (2022, 12, 12, 5, None, True, True, False),
        (2023, 12, 12, None, 24, False, False, True),
    ],
    stored_facts=make_monthly_facts((13, 3), (99, 4), year=2021)
    + make_monthly_facts(*flat(1), (13, 5), year=2022)
    + make_monthly_facts(*flat(1), (99, 12), (99, 12), year=2023)
    + make_monthly_facts(*flat(1), (1, 1), (99, 13)),
)
register_case(
    "market_sum_audit",
    "month total markets markets_sum unattributed state",
    [
        (1, 10, 2, 11, -1, "exceeded"),
        (2, None, 1, 4, None, "no_total"),
        (13, 7, 1, 7, 0, "ok"),
        (99, 3, 0, 0, 3, "ok"),
    ],
    stored_facts=make_monthly_facts((1, 5), (1, 5), (13, 7), (99, 3))
    + make_monthly_facts((1, 4), (1, 4), (2, 4), (13, 7), market="M")
    + make_monthly_facts((1, 3), market="S"),
)
register_case(
    "reporting_delay",
    "destination last_year last_month months_behind reported missing longest_run",
    [("Alpha", 2024, 4, 10, 5, 3, 3), ("Beta", 2025, 2, 0, 1, 0, 1)],
    stored_facts=make_monthly_facts(*flat(0, [9, 11, 12, 12]), year=2023)
    + make_monthly_facts((1, 1), (4, -1), (13, 1))
    + make_monthly_facts((2, 1), destination="Beta", year=2025)
    + make_monthly_facts((9, 1), market="M", year=2025),
)
register_case(
    "ordered_definitions",
    "destination definition first_year last_year definitions position",
    [
        ("Zed", "NG", 2019, 2024, 2, 1),
        ("Zed", "NGS", 2021, 2021, 2, 2),
        ("abc", "N", 5, 5, 1, 3),
    ],
    stored_facts=make_annual_facts({2019: 1, 2024: 1}, destination="Zed") * 2
    + make_annual_facts({2021: 1}, destination="Zed", definition="NGS")
    + make_annual_facts({5: 1}, destination="abc", definition="N")
    + make_annual_facts({2021: 1}, definition="ng"),
)
register_case(
    "geo_cache_drift",
    "destination cached_country found_country distance_km",
    [
        ("far", "X", "X", KM_PER_DEGREE),
        ("moved", "", "Y", 0),
        ("nameless", "X", "", None),
    ],
    geo_cache=[
        ("far", "X", 0.0, 179.5),
        ("near", "X", 0.0, 0.4),
        ("moved", "", 0.0, 0.0),
        ("nameless", "X", math.nan, 0.0),
        ("aliased", "X", 0.0, 0.0),
        ("missed", None, 0.0, 0.0),
    ],
    place_aliases=[("moved", "elsewhere"), ("aliased", "nowhere")],
    gazetteer=[
        ("far", "Far, Shire, X", 0.0, -179.5),
        ("near", "X", 0.0, 0.0),
        ("nameless", None, 0.0, 0.0),
        *[(query, "Y", 0.0, 0.0) for query in ("elsewhere", "aliased", "missed")],
    ],
)
register_case(
    "alias_suggestions",
    "destination suggestion edits candidates",
    [("Alpha", " ALPHA (city)", 0, 4), ("Gamma", None, None, 0)],
    gazetteer=[
        (query, "X", 0.0, 0.0)
        for query in (
            " ALPHA (city)",
            "alpha",
            "Álpha",
            " Alph",
            "Alhpa",
            "Beta",
            "Gam",
        )
    ],
)
register_case(
    "city_tiers",
    "destination total months city_category",
    [
        ("Alpha", 2 * MILLION, 1, UPPER),
        ("Beta", 1_999_999, 0, LOWER),
        ("Gamma", None, 0, LOWER),
    ],
    raw_observations=extract((1, MILLION), (1, MILLION), (13, 5))
    + extract((13, 1_999_999), city="B")
    + extract((2, 9 * MILLION), city="C")
    + extract((1, 9 * MILLION), city="C", market="M"),
)
register_case(
    "positive_months",
    "month value",
    [(1, 0.5), (2, 38.0)],
    raw_observations=extract((1, 0.5), (2, "38e0"), (3, 0), (4, -1))
    + extract((5, "NaN"), (6, None), (13, 5)),
)
register_case(
    "year_to_date_growth",
    "year months last_month value previous_value growth",
    [
        (2021, 3, 3, 0, None, None),
        (2022, 3, 3, 60, 0, None),
        (2023, 2, 3, 50, 40, 0.25),
        (2024, 2, 2, 2, None, None),
    ],
    stored_facts=make_monthly_facts(*flat(0, [1, 2, 3]), year=2021)
    + make_monthly_facts((1, 10), (2, 20), (3, 30), year=2022)
    + make_monthly_facts((1, 10), (1, 10), (3, 30), (13, 7), year=2023)
    + make_monthly_facts((1, 1), (2, 1)),
)
register_case(
    "monthly_trend",
    "year month value year_ago growth trailing_year",
    [
        *[
            (2023, month, 0 if month == 3 else 10, None, None, None)
            for month in range(2, 13)
        ],
        (2024, 1, 30, None, None, 130),
        (2024, 3, 5, 0, None, None),
        (2024, 4, 15, 10, 0.5, None),
    ],
    stored_facts=make_monthly_facts(*flat(10, range(2, 13)), (3, -10), year=2023)
    + make_monthly_facts((1, 15), (1, 15), (3, 5), (4, 15), (99, 1)),
)
register_case(
    "season_totals",
    "year season value year_share growth",
    [
        (2023, "Fall", 0, 0, None),
        (2023, "Spring", 3, 0.25, None),
        (2023, "Summer", 3, 0.25, None),
        (2023, "Winter", 6, 0.5, None),
        (2024, "Fall", 9, None, None),
        (2024, "Winter", 9, None, 0.5),
    ],
    stored_facts=make_monthly_facts(*flat(1), (12, 3), (9, -3), year=2023)
    + make_monthly_facts(*flat(3, [1, 2, 3, 4, 9, 10, 11, 12]), season="Summer"),
)
register_case(
    "recovery_index",
    "destination year value baseline recovery regained_in",
    [
        ("Alpha", 2020, 50, 200, 25, None),
        ("Alpha", 2022, 200, 200, 100, 2022),
        ("Alpha", 2023, 100, 200, 50, 2022),
    ],
    stored_facts=make_monthly_facts((13, 100), (13, 100), year=2019)
    + make_annual_facts({2018: 900, 2020: 50, 2022: 200, 2023: 100})
    + make_monthly_facts((13, 900), year=2020)
    + make_monthly_facts((1, 900), year=2021)
    + make_annual_facts({2019: 0, 2020: 5}, destination="Beta"),
)
register_case(
    "tourism_intensity",
    "definition year value population_year population per_resident",
    [
        ("AG", 2024, 30, 2024, 60, 0.5),
        ("NG", 2020, 7, None, None, None),
        ("NG", 2024, 80, 2022, 20, 4),
    ],
    stored_facts=make_monthly_facts((99, 40), (99, 40), (13, 1))
    + make_monthly_facts((13, 30), definition="AG")
    + make_annual_facts({2020: 7})
    + make_annual_facts({2024: 7}, definition="XG"),
    stored_population=[
        ("Alpha", 2024, NEW_YEAR, ARRIVALS, 60),
        (None, 2020, NEW_YEAR, NIGHTS, 5),
        *[
            ("Alpha", year, NEW_YEAR, NIGHTS, population)
            for year, population in (
                (2021, 99),
                (2022, 10),
                (2022, 20),
                (2023, 0),
                (2025, 1),
            )
        ],
    ],
)
register_case(
    "length_of_stay",
    "variant year months nights arrivals stay",
    [("G", 2023, 0, 9, 0, None), ("G", 2024, 1, 10, 4, 2.5)],
    stored_facts=make_monthly_facts((1, 5), (1, 5), (2, 9), (13, 9), (99, 9))
    + make_monthly_facts((1, 4), (3, 9), (13, 9), (99, 9), definition="AG")
    + make_monthly_facts((2, 1), definition="AGS")
    + make_monthly_facts((1, 5), (13, 9), year=2023)
    + make_monthly_facts((13, 0), definition="AG", year=2023),
)
register_case(
    "seasonality",
    "year total peak_month low_month peak_share gini",
    [(2023, 12, 1, 1, 1 / 12, 0), (2024, 20, 1, 2, 0.5, 400 / 480)],
    stored_facts=make_monthly_facts(*flat(0), (1, 10), (7, 10))
    + make_monthly_facts(*flat(1), year=2023)
    + make_monthly_facts(*flat(5), (1, -6), year=2022)
    + make_monthly_facts(*flat(0), year=2021)
    + make_monthly_facts(*flat(1, range(1, 12)), year=2020),
)
register_case(
    "annual_to_monthly",
    "destination definition month annual share estimate",
    [
        ("Gamma", "NGS", 1, -100, 0.56, -56),
        *[("Gamma", "NGS", m, -100, 0.04, -4) for m in range(2, 13)],
    ],
    stored_facts=make_monthly_facts(*flat(1), (1, 26))
    + make_monthly_facts(*flat(1), (13, 5), destination="Beta")
    + make_monthly_facts((1, 999), (13, 5), destination="Delta")
    + make_monthly_facts((13, -50), (13, -50), destination="Gamma", definition="NGS")
    + make_monthly_facts((13, 5), destination="Gamma", definition="AG"),
)
register_case(
    "tier_benchmark",
    "destination city_category value previous_value growth peers tier_growth tier_median",
    [
        ("Alpha", LOWER, 20, 10, 1, 2, 0.25, 0.5),
        ("Beta", LOWER, 30, 30, 0, 2, 0.25, 0.5),
        ("Gamma", UPPER, 1, 2, -0.5, 1, -0.5, -0.5),
    ],
    stored_facts=[
        *make_monthly_facts((1, 10), (2, 99), year=2023),
        *make_monthly_facts((1, 10), (1, 10), (3, 99)),
        *[make_fact(1, 30, destination="Beta", year=year) for year in (2023, 2024)],
        *make_monthly_facts((1, 2), destination="Gamma", year=2023),
        *make_monthly_facts((1, 1), (2, 1_999_999), destination="Gamma"),
        *[make_fact(1, 0, destination="Delta", year=year) for year in (2023, 2024)],
    ],
)
register_case(
    "tier_transitions",
    "year value previous_value move years_before",
    [(2021, 2 * MILLION, 3, "promoted", 2), (2022, 4, 2 * MILLION, "relegated", 1)],
    stored_facts=make_annual_facts(
        {2017: 1, 2019: 2, 2020: 3, 2022: 4, 2024: 9 * MILLION}
    )
    + make_monthly_facts((13, MILLION), (13, MILLION), year=2021)
    + make_monthly_facts((1, 9 * MILLION), year=2023),
)
register_case(
    "city_ranking",
    "year destination value rank league_size share previous_rank",
    [
        (2023, "Gamma", 0, 1, 1, None, None),
        (2024, "Alpha", 4, 1, 3, 0.4, None),
        (2024, "Beta", 4, 1, 3, 0.4, None),
        (2024, "Gamma", 2, 3, 3, 0.2, 1),
    ],
    stored_facts=make_monthly_facts((99, 2), (99, 2), (13, 50))
    + make_monthly_facts((13, 4), destination="Beta", definition="NGS")
    + make_annual_facts({2023: 0, 2024: 2}, destination="Gamma")
    + make_monthly_facts((1, 50), destination="Delta"),
)
register_case(
    "country_rollup",
    "level country city_category destinations value estimated_value",
    [
        ("all", "All", "All", 3, 2_000_007, 4),
        ("country", "Unknown", "All", 2, 7, 4),
        ("country", "X", "All", 1, 2 * MILLION, 0),
        ("country_tier", "Unknown", LOWER, 2, 7, 4),
        ("country_tier", "X", UPPER, 1, 2 * MILLION, 0),
        ("tier", "All", UPPER, 1, 2 * MILLION, 0),
        ("tier", "All", LOWER, 2, 7, 4),
    ],
    stored_facts=make_monthly_facts((99, 5))
    + make_monthly_facts((99, MILLION), (99, MILLION), definition="NGS")
    + make_monthly_facts((13, 4), destination="Beta")
    + make_monthly_facts((99, 3), (13, 9), destination="Gamma"),
    geo_cache=[("Alpha", "X", None, None), ("Beta", "", None, None)],
)
register_case(
    "top_markets",
    "year position market value share",
    [
        (2023, 1, "a", 1, None),
        (2024, 1, "z", 6, 1.5),
        *[
            (2024, position, market, 1, 0.25)
            for position, market in enumerate("Kabcdefgh", 2)
        ],
    ],
    stored_facts=[
        *chain(
            *[make_annual_facts({2024: 1}, market=market) for market in "abcdefghijK"]
        ),
        *make_monthly_facts((13, 3), (13, 3), market="z"),
        *make_annual_facts({2023: 1}, market="a"),
        *make_annual_facts({2023: 0}, market="b"),
        *make_annual_facts({2023: 0, 2024: 4}),
    ],
)
register_case(
    "market_concentration",
    "year markets markets_sum top_share concentration core_markets",
    [(2024, 5, 10, 0.6, 0.4, 3)],
    stored_facts=[
        *chain(*[make_annual_facts({2024: 1}, market=market) for market in "abcd"]),
        *make_monthly_facts((13, 3), (13, 3), market="e"),
        *make_annual_facts({2023: 0, 2024: -5}, market="f"),
        *make_annual_facts({2024: 99}),
    ],
)
register_case(
    "market_growth",
    "market indicator year month destinations value previous_value rising growth",
    [(TOTAL, "N", 2024, 1, 1, 12, 8, 1, 0.5), (TOTAL, "N", 2024, 2, 1, 1, 0, 1, None)],
    stored_facts=[
        *make_monthly_facts((1, 4), (2, 0), year=2023),
        *make_monthly_facts((1, 4), (1, 4), (2, 1), (3, 9)),
        *[make_fact(1, 4, definition="NGS", year=year) for year in (2023, 2024)],
        *[make_fact(1, 9, destination="Beta", year=year) for year in (2022, 2024)],
    ],
)
register_case(
    "growth_decomposition",
    "destination markets value previous_value expected trend_factor mix_factor city_factor",
    [
        ("Alpha", 2, 50, 30, 40, 1.5, 40 / 45, 1.25),
        ("Beta", 1, 10, 10, 20, 1.5, 20 / 15, 0.5),
    ],
    stored_facts=[
        *make_monthly_facts((1, 10), (2, 99), market="M", year=2023),
        *make_monthly_facts((1, 15), (1, 15), (3, 99), market="M"),
        *[make_fact(1, 20, market="S", year=year) for year in (2023, 2024)],
        *[
            make_fact(1, 10, market="M", destination="Beta", year=year)
            for year in (2023, 2024)
        ],
        *[
            make_fact(1, year - 2023, market="S", destination="Beta", year=year)
            for year in (2023, 2024)
        ],
        *[make_fact(1, 99, year=year) for year in (2023, 2024)],
    ],
)
register_case(
    "nearby_cities",
    "destination position neighbour distance_km",
    [
        *[
            (city, position, neighbour, 0)
            for city, neighbours in zip("abcde", ["bcd", "acd", "abd", "abc", "abc"])
            for position, neighbour in enumerate(neighbours, 1)
        ],
        ("east", 1, "west", 0.2 * KM_PER_DEGREE),
        ("west", 1, "east", 0.2 * KM_PER_DEGREE),
    ],
    geo_cache=[
        *[(city, None, 10.0, 10.0) for city in "abcde"],
        ("east", "X", 0.0, 179.9),
        ("west", "X", 0.0, -179.9),
        ("beyond", "X", 0.0, 180.1),
        ("lonely", "X", 10.5, 10.0),
        ("nowhere", "X", math.nan, None),
    ],
)
register_case(
    "city_regions",
    "destination region cities nights",
    [
        ("Alpha", "Alpha", 3, 7),
        ("Beta", "Alpha", 3, 7),
        ("Delta", "Delta", 1, 0),
        ("Gamma", "Alpha", 3, 7),
    ],
    geo_cache=[
        ("Alpha", None, 0.0, 179.85),
        ("Gamma", None, 0.0, 179.98),
        ("Beta", None, 0.0, -179.89),
        ("Delta", None, 0.0, -179.75),
        ("nowhere", "X", None, 0.0),
    ],
    stored_facts=make_monthly_facts((1, 2), (1, 2), (99, 50))
    + make_monthly_facts((2, 3), destination="Beta", definition="NGS")
    + make_monthly_facts((1, 50), destination="Delta", definition="AG"),
)
register_case(
    "destination_lineage",
    "code lineage codes labels latest_label",
    [*[(code, "A", 3, 3, "Three") for code in "ABC"], ("D", "D", 1, 1, "Alone")],
    code_lists=[
        (
            2,
            "destination",
            build_response_xml(
                entry("B", "Two"), entry("C", "Two"), entry("A", "Three")
            ),
        ),
        (
            1,
            "destination",
            build_response_xml(
                entry("A", "One"), entry("B", "One"), entry("DE", "Alone")
            ),
        ),
        (
            3,
            "destination",
            build_response_xml(entry("D", "Alone"), entry("D", "Alone")),
        ),
    ],
)
register_case(
    "stream_latest_figures",
    "month value payload_id",
    [("01", "1", 9), ("1", "9", 3), ("2", "2", 9)],
    payloads=[
        payload(9, build_response_xml(build_record_xml({1: 1, "01": 1, 2: 2}))),
        payload(2, build_response_xml(build_record_xml({1: 99})), seconds=1),
        payload(
            3,
            build_response_xml(
                build_record_xml({1: 10, 2: ""}), build_record_xml({1: 9})
            ),
            seconds=1,
        ),
        payload(4, "Token missing", seconds=2),
    ],
)
register_case(
    "stream_population_upsert",
    "destination year definition population",
    [
        (None, 2024, NIGHTS, 1),
        ("Alpha", 2024, ARRIVALS, 30),
        *[("Alpha", 2024, NIGHTS, 30)] * 2,
    ],
    stored_facts=make_monthly_facts((1, 1)),
    stored_population=[
        (city, 2024, NEW_YEAR, NIGHTS, 1) for city in (None, "Alpha", "Alpha")
    ],
    payloads=[
        payload(9, build_population_response(99), selector="POP"),
        payload(2, build_population_response(98), selector="POP", seconds=1),
        payload(3, build_population_response(4, 30), selector="POP", seconds=1),
        payload(4, build_population_response("many"), selector="POP", seconds=2),
        payload(5, build_population_response(97), selector="POPS", seconds=3),
        payload(6, build_population_response(96), selector="POP", city="B"),
    ],
)
register_case(
    "repair_fact_totals",
    "year month old_rows old_value new_rows new_value",
    [
        (2021, 13, 2, 10, 1, 5),
        (2021, 99, 1, 5, 0, None),
        (2022, 99, 2, 12, 1, 12),
        (2024, 1, 3, 4, 2, 3),
        (2024, 13, 1, 7, 0, None),
        (2024, 99, 0, None, 1, 14),
    ],
    stored_facts=make_monthly_facts(
        (13, 5), (13, 5), (99, 5), year=2021, latitude=math.nan
    )
    + make_monthly_facts(*flat(1), (99, 5), (99, 7), year=2022)
    + make_monthly_facts(*flat(1), (99, 12), (20, 1), year=2023)
    + make_monthly_facts(*flat(1), (1, 1), (1, 2), (13, 7)),
)
register_case(
    "retire_withdrawn_facts",
    "destination market year month reason",
    [
        ("Alpha", "Midland", 2024, 1, "broken_series"),
        ("Alpha", "Midland", 2024, 13, "withdrawn"),
        ("Alpha", "Shire", 2024, 1, "withdrawn"),
        *[("Alpha", TOTAL, 2024, month, "withdrawn") for month in (3, 3, 99)],
    ],
    payloads=[
        payload(1, build_response_xml(build_record_xml({1: 1, 2: 1, 3: 0}, 9))),
        payload(
            2, build_response_xml(build_record_xml({1: 1, 3: 1}, market="M")), page=2
        ),
        payload(3, build_response_xml(), year=2023),
        payload(4, "Token invalid", year=2023, page=2),
    ],
    stored_facts=make_monthly_facts(*flat(5, [1, 2, 3, 3, 13, 20, 99]))
    + make_monthly_facts((1, 5), (13, 5), market="Midland")
    + make_monthly_facts((1, 5), market="Shire")
    + make_monthly_facts((1, 5), market="Unlisted")
    + make_monthly_facts((1, 5), year=2023)
    + make_monthly_facts((1, 5), destination="Beta"),
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_case(name: str) -> list[tuple]:
        tables, columns, _ = CASES[name]
        return rows(QUERIES[name](spark, write_inputs(root / name, **tables)), *columns)

    with side_by_side(request, run_case) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(request, results, name):
    assert results[request.node.name].result() == [
        pytest.approx(row) for row in CASES[name][2]
    ]
