"""Test column expressions against edge-case strings and every combination of months.

The invalid years, months and values are synthetic.
"""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from sojourn.functions import measures, months, periods, places
from sojourn.rules import MONTHS, SEASONS


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"given {data_type}")
    return [row[0] for row in df.select(function(F.col("given"))).collect()]


@pytest.mark.parametrize(
    ("function", "accepted", "refused"),
    [
        (
            periods.typed_year,
            {"2024": 2024, "1000": 1000, "9999": 9999},
            [
                "0999",
                "24",
                "20x4",
                " 2024",
                "2024\n",
                "2024.0",
                "+024",
                "２０２４",
                "",
                None,
            ],
        ),
        (
            periods.typed_month,
            {"1": 1, "03": 3, "12": 12, "13": 13},
            ["0", "00", "14", "99", "003", "Q1", "3.0", "+3", "3\n", "", None],
        ),
        (
            lambda text: measures.monthly_figure(measures.parse_decimal(text)),
            {
                "0.5": 0,
                "12.9": 12,
                "\t78 \n": 78,
                "38e0": 38,
                ".5e1": 5,
                "5.": 5,
                "+7": 7,
            },
            [*"0 -1 1e15 1e999 NaN inf 5d 0x1A 1,234 .".split(), "\xa07", "٣", None],
        ),
        (
            measures.whole_figure,
            {"0": 0, "-5": -5, " +12 ": 12, "9" * 15: 10**15 - 1, "0" * 30 + "7": 7},
            [
                "12.5",
                "12.0",
                "1e3",
                "1" + "0" * 15,
                "-1" + "0" * 15,
                "9" * 22,
                "-",
                "",
                None,
            ],
        ),
    ],
)
def test_strict_parsing_returns_null_for_invalid_input(
    spark, function, accepted, refused
):
    actual = evaluate(spark, function, [*accepted, *refused])
    assert actual == [*accepted.values(), *[None] * len(refused)]


def test_period_date_depends_on_grain(spark):
    df = spark.createDataFrame(
        [(2024, 2), (2024, 13), (2024, 99)], "year long, month long"
    )
    actual = [row[0] for row in df.select(periods.period_date()).collect()]
    assert actual == [date(2024, 2, 1), date(2024, 12, 31), date(2024, 1, 1)]


def test_bitmasks_match_python_sets_for_all_month_combinations(spark):
    mask = F.col("id").cast("int")
    mask_functions = (
        months.is_unbroken,
        months.is_complete,
        months.month_count,
        months.last_month,
        months.first_gap,
        months.season_count,
    )
    result_df = spark.range(4096).select(
        "id", *[function(mask) for function in mask_functions]
    )
    for mask_value, *actual in result_df.collect():
        present_months = {month for month in MONTHS if mask_value >> (month - 1) & 1}
        last_month = max(present_months, default=None)
        assert actual == [
            len(present_months) == last_month,
            len(present_months) == 12,
            len(present_months),
            last_month,
            min(set(range(1, last_month or 0)) - present_months, default=None),
            sum(present_months >= set(season) for season in SEASONS.values()),
        ]


def test_array_median_ignores_nulls(spark):
    arrays = [[3, None, 1], [5, 1, 2], [7], [None], []]
    assert evaluate(spark, measures.array_median, arrays, "array<long>") == [
        2,
        2,
        7,
        None,
        None,
    ]


def test_country_is_extracted_from_last_address_component(spark):
    addresses = ["A, North, Freedonia", "Freedonia", "A,B", "A, ", None]
    actual = evaluate(spark, places.country_from_address, addresses)
    assert actual == ["Freedonia", "Freedonia", "A,B", "", ""]


def test_great_circle_distance_handles_date_line_and_poles(spark):
    km_per_degree = math.pi * places.EARTH_RADIUS_KM / 180
    coordinate_pairs = [
        [0.0, 179.5, 0.0, -179.5],
        [89.0, 0.0, 89.0, 180.0],
        [10.0, 20.0, -10.0, -160.0],
        [math.nan, 0.0, 0.0, 0.0],
        [0.0, math.inf, 0.0, 0.0],
        [0.0, 0.0, None, 0.0],
    ]
    actual = evaluate(
        spark,
        lambda pair: places.great_circle_km(*[pair[i] for i in range(4)]),
        coordinate_pairs,
        "array<double>",
    )
    assert actual == pytest.approx(
        [km_per_degree, 2 * km_per_degree, 180 * km_per_degree, None, None, None]
    )
