"""Small edge-case input tables: ties, duplicates, zeros, invalid months and special characters.

All data is synthetic, including the malformed response bodies and values.
"""

from __future__ import annotations

import math
import random
from datetime import date
from itertools import product
from pathlib import Path

from sojourn.rules import POPULATION_DEFINITIONS, TOTAL_MARKET
from tests.support import (
    LOWER,
    UPPER,
    entry,
    build_response_xml,
    make_fact,
    payload,
    build_record_xml,
    write_inputs,
)

CITIES = [
    "Alpha",
    "Beta",
    "Gamma",
    "alpha",
    ' Éta, "Spa"\r\nOld ',
    "Old Beta",
    "😀",
    "ﬁ",
    "",
]
DEFINITIONS = ["NG", "NGS", "AG", "AGS", "N", "A", "ng", "X", ""]
MARKETS = [TOTAL_MARKET, "Midland", "Shire", "All", "#\\", ""]
VALUES = [-5, 0, 1, 10, 10, 10, 12, 40, 500_000, 1_000_000, 2_000_000]
RAW_VALUES = [
    "0",
    "-1",
    "0.5",
    " 7 ",
    "3e1",
    "+4",
    "5.",
    "n/a",
    "NaN",
    "inf",
    "1e15",
    "",
    None,
]
LOCATIONS = [
    (None, None, None),
    (None, 1.0, math.nan),
    ("", 2.0, 3.0),
    ("All", 48.0, 179.99),
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    stored_facts = _generate_stored_facts(rng)
    return write_inputs(
        folder,
        stored_facts=stored_facts,
        staged_facts=_generate_staged_facts(rng, stored_facts),
        raw_observations=_generate_raw_observations(rng),
        payloads=_generate_payloads(rng),
        stored_population=[
            (city, year, date(year, 1, 1), definition, rng.choice(VALUES))
            for city, year, definition, _ in product(
                [*CITIES, None],
                (2019, 2022, 2024),
                POPULATION_DEFINITIONS.values(),
                range(2),
            )
            if rng.random() < 0.4
        ],
        code_lists=[
            (
                1,
                "destination",
                build_response_xml(entry("B", "Old Beta"), entry("A", "Alpha")),
            ),
            (
                2,
                "destination",
                build_response_xml(entry("A2", "Alpha"), entry("AT", "alpha")),
            ),
            (
                3,
                "destination",
                build_response_xml(entry("B", "Beta"), entry("C", "Gamma", "city")),
            ),
            (
                4,
                "destination",
                build_response_xml(entry("A", "Alpha"), entry("D", "Delta (city)")),
            ),
            (5, "destination", None),
            (
                6,
                "market",
                build_response_xml(entry("T", TOTAL_MARKET), entry("M", "Midland")),
            ),
            (
                7,
                "market",
                build_response_xml(entry("M2", "Midland"), entry("NG", "Stray")),
            ),
            (8, "market", "<response><alldata>" + entry("S", "Shire")),
        ],
        geo_cache=[
            ("Alpha", "Freedonia", 48.0, 179.95),
            ("Beta", None, 48.0, -179.97),
            ("Gamma", None, 48.01, math.nan),
            ("alpha", "", 48.0, 179.95),
            ("Old Beta", "All", 48.2, -179.9),
            ("😀", "Unknown", 90.0, 10.0),
            ("ﬁ", "Freedonia", 89.9, -170.0),
            ("", "Freedonia", 91.0, 0.0),
        ],
        gazetteer=[
            ("Alpha", "Alpha, North, Sylvania", 48.0, 179.95),
            ("Gamma town", None, math.nan, 7.0),
            ("Gamma", "Gamma, Elsewhere", 1.0, 1.0),
            ("ﬁ", "Freedonia", -10.0, 20.0),
            ("😀", "Top, World", math.inf, 0.0),
            (" BETA ", "Beta", 0.0, 0.0),
            ("Bet", "Bet", 0.0, 0.0),
            ("Delt😀", "Delta", 0.0, 0.0),
            ("Deltas (City)", "Delta", 0.0, 0.0),
        ],
        place_aliases=[("Gamma", "Gamma town"), ("alpha", "Nowhere")],
        correction_requests=[
            ("A", 2024),
            ("A", 2024),
            ("B", 2019),
            ("AT", 2024),
            (None, 2024),
        ],
    )


def _generate_stored_facts(rng: random.Random) -> list[dict]:
    facts = []
    for city, definition, market in product(CITIES, DEFINITIONS, MARKETS):
        if rng.random() > (0.7 if market == TOTAL_MARKET else 0.35):
            continue
        for year in rng.sample(range(2018, 2026), 6):
            months = rng.choice(
                [range(1, 13), range(1, 13), [], rng.sample(range(1, 13), 7)]
            )
            months = [*months, *rng.sample([13, 13, 99, 99, 3, 0, 14], 2)]
            values = rng.choice([VALUES, VALUES[2:], VALUES[:8], [0]])
            country, latitude, longitude = rng.choice(LOCATIONS)
            dimensions = {
                "destination": city,
                "definition": definition,
                "market": market,
                "year": year,
                "city_category": rng.choice([LOWER, UPPER]),
                "season": rng.choice([None, "Spring", "Full year"]),
                "country": country,
                "latitude": latitude,
                "longitude": longitude,
            }
            facts += [
                make_fact(month, rng.choice(values), **dimensions) for month in months
            ]
    return facts


def _generate_staged_facts(rng: random.Random, stored_facts: list[dict]) -> list[dict]:
    new_facts = [
        make_fact(month, 0, destination="Delta", year=year)
        for month in (1, 2, 5)
        for year in (9, 2024)
    ]
    base_facts = [
        *rng.sample(stored_facts, 12),
        *new_facts,
        make_fact(None, 0),
        make_fact(1, 0, year=None),
    ]
    return [
        {
            **row,
            "batch_id": batch_id,
            "value": rng.choice([row["value"], *VALUES[7:]]),
            "season": rng.choice([None, "Winter", "Fall"]),
        }
        for batch_id in rng.sample(range(-5, 200), 40)
        for row in rng.choices(base_facts, k=4)
    ]


def _generate_monthly_values(rng: random.Random) -> dict[str, str | None]:
    months = [
        str(month) for month in range(1, rng.choice([0, 1, 5, 11, 12, 12, 12]) + 1)
    ]
    months += rng.sample(["03", "13", "14", "Q1", "0", "7"], rng.choice([0, 0, 1]))
    return {
        month: rng.choice(RAW_VALUES if rng.random() < 0.04 else ["10", "11", "400000"])
        for month in months
    }


def _generate_raw_observations(rng: random.Random) -> list[tuple]:
    observations = []
    for city, definition, market, year in product(
        ["A", "A2", "B", "C", "D", "AT", " a", None],
        ["NG", "AGS", "", None],
        ["T", "M", "M2", "NG", "m", None],
        ["2016", "2019", "2023", "2024", "1000", "0999", "20x4", None],
    ):
        if rng.random() < 0.5:
            annual_only = city == "C" or (city == "B" and year != "2019")
            monthly_values = {} if annual_only else _generate_monthly_values(rng)
            periods = [
                *monthly_values.items(),
                ("13", rng.choice([*RAW_VALUES, "120", "2000000"])),
            ]
            observations += [
                (city, definition, market, year, month, raw_value)
                for month, raw_value in periods
            ]
    return observations


def _generate_payloads(rng: random.Random) -> list[tuple]:
    def generate_observation_xml(city: str, year: int) -> str:
        monthly_values = {
            month: raw_value or ""
            for month, raw_value in _generate_monthly_values(rng).items()
            if city != "C"
        }
        market = rng.choice(["T", "T", "M", "M2", ""])
        reported_year = rng.choice([year] * 9 + [2016])
        return build_record_xml(
            monthly_values, rng.choice(["", "120", "1.5"]), city, market, reported_year
        )

    def generate_population_xml() -> str:
        raw_value = rng.choice(["100", " 200 ", "-3", "0", "1.5", ""])
        return f"<data><value>{raw_value}</value></data>"

    payloads = []
    for payload_id in rng.sample(range(1000), 300):
        city = rng.choice(["A", "A2", "B", "C", "D", "AT"])
        year = rng.choice([2019, 2024, 2025])
        selector = rng.choice(["N:A", "N:A", "POP", "POPS"])
        num_records = rng.choice([0, 1, 1, 1, 2])
        records = [
            (
                generate_observation_xml(city, year)
                if selector == "N:A"
                else generate_population_xml()
            )
            for _ in range(num_records)
        ]
        invalid_bodies = [
            None,
            "",
            "Token missing",
            build_response_xml(*records)[:-3],
            build_response_xml("Token invalid"),
        ]
        body = (
            rng.choice(invalid_bodies)
            if rng.random() < 0.3
            else build_response_xml(*records)
        )
        seconds = rng.choice([0, 0, 0.5, 899, 900, 900.5, 1800, 3600, 700_000])
        page = rng.choice([1] * 7 + [2])
        payloads.append(payload(payload_id, body, city, selector, year, page, seconds))
    return payloads
