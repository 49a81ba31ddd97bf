"""Property-based tests of the validation rules against a pure Python reference implementation."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from sojourn.operators import validation
from sojourn.operators.observations import Observations
from sojourn.schemas import EXTRACT, OBSERVATION_COLUMNS
from sojourn.storage.scratch import materialize
from tests.support import rows

MONTH_LISTS = st.builds(
    lambda last_month, extra_months: [*range(1, last_month + 1), *extra_months],
    st.sampled_from([0, 0, 1, 5, 11, 12]),
    st.lists(st.integers(1, 13) | st.just(13), max_size=3),
)
SERIES_KEYS = st.tuples(
    st.sampled_from("abcdef"), st.sampled_from("xy"), st.integers(2023, 2024)
)
BATCHES = st.dictionaries(SERIES_KEYS, MONTH_LISTS, min_size=6)
# Each label has two codes: the label itself and its uppercase form.
CODES = [
    (kind, code, label)
    for kind, labels in (("destination", "abcdef"), ("market", "xy"))
    for label in labels
    for code in (label, label.upper())
]


def get_expected_observations(observations):
    rows_by_series = defaultdict(list)
    for row in observations:
        if row[4] != 13:
            rows_by_series[row[:4]].append(row)
    valid_rows = []
    for key, series_rows in rows_by_series.items():
        months = {row[4] for row in series_rows}
        if months == set(range(1, len(months) + 1)):
            valid_rows += series_rows
        if len(months) == 12:
            valid_rows.append((*key, 99, sum(row[5] for row in series_rows)))
    monthly_destinations = {row[0] for row in valid_rows}
    return valid_rows + [
        row
        for row in observations
        if row[4] == 13 and row[0] not in monthly_destinations
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(batch=BATCHES, partitions=st.integers(1, 5))
def test_valid_rows_do_not_depend_on_order_or_partitioning(spark, batch, partitions):
    typed_rows = [
        (city, "NG", market, year, month, 7 * index + 1)
        for (city, market, year), months in batch.items()
        for index, month in enumerate(months)
    ]
    raw_rows = [
        (city.upper() if rest[-1] % 2 else city, definition, market, *map(str, rest))
        for city, definition, market, *rest in typed_rows
    ]
    observations = Observations(
        spark.createDataFrame(raw_rows, EXTRACT).repartition(partitions),
        spark.createDataFrame(CODES, "kind string, code string, label string"),
    )
    valid_df = validation.filter_valid_series(materialize(observations.series()))
    result_df = observations.rows(validation.with_full_years(valid_df))
    assert rows(result_df, *OBSERVATION_COLUMNS) == sorted(
        get_expected_observations(typed_rows)
    )
