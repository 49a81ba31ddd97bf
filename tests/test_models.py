"""Test models and sketches against brute-force results, held-out data and synthetic patterns."""

from __future__ import annotations

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from sojourn.catalog import QUERIES
from sojourn.models import adjustment, breaks, forecast, imputation, jobs, profiles
from sojourn.plans.preview import preview_tables
from sojourn.rules import MONTHS, SEASONS, TierRule
from sojourn.schemas import FACT_KEY
from sojourn.sources.inputs import read_stored_facts
from sojourn.statements import render_statement
from tests.support import (
    CODE_LISTS,
    UPPER,
    make_fact,
    create_facts_df,
    rows,
    run_sql,
    get_sample_folder,
    write_inputs,
)

SEASONAL_PROFILE = [4, 5, 7, 9, 11, 14, 18, 17, 12, 9, 5, 6]


@pytest.fixture(scope="module")
def folder():
    return get_sample_folder("sf0.01")


def collect_sql_rows(query, folder):
    return [tuple(row.values()) for row in run_sql(query, folder).to_pylist()]


def make_monthly_facts(values, **columns):
    return [
        make_fact(month, value, **columns)
        for month, value in enumerate(values, 1)
        if value is not None
    ]


def median_relative_error(pairs):
    return statistics.median(
        abs(estimate - actual) / actual for estimate, actual in pairs if actual
    )


@pytest.fixture(scope="module")
def totals(folder):
    """Return the total market's positive monthly values by destination, definition and year."""
    series_rows = collect_sql_rows(
        f"""SELECT destination, definition, year, list(month), list(value)
        FROM ({render_statement("monthly_figures")})
        WHERE market = 'Total foreign and domestic' AND value > 0 GROUP BY ALL""",
        folder,
    )
    return {
        tuple(key): dict(zip(months, values, strict=True))
        for *key, months, values in series_rows
    }


@pytest.fixture(scope="module")
def true_profiles(totals):
    sums = {}
    for (city, definition, _), values in totals.items():
        if definition.startswith("N") and len(values) == 12:
            sums[city] = sums.get(city, 0) + np.array(
                [values[month] for month in MONTHS]
            )
    return {city: values / values.sum() for city, values in sums.items()}


def test_adjustment_matches_iterative_proportional_fitting(spark):
    years = [SEASONAL_PROFILE, [30, 41, 0, 70, *[None] * 8], [None, 2, -1, *[3] * 9]]
    facts = [
        row
        for year, values in enumerate(years)
        for row in make_monthly_facts(values, year=year)
    ]
    incomplete_facts = make_monthly_facts(
        [*SEASONAL_PROFILE[:11], 0], destination="Beta"
    )
    result = rows(
        adjustment.seasonal_adjustment(create_facts_df(spark, facts + incomplete_facts))
    )

    observed = np.array(
        [[max(value or 0, 0) for value in values] for values in years], float
    )
    factors = np.ones(12)
    for _ in range(5000):
        levels = observed.sum(axis=1) / ((observed > 0) @ factors)
        factors = observed.sum(axis=0) / (levels @ (observed > 0))
        factors /= factors.mean()
    year, month_idx = np.nonzero(observed)
    values = observed[year, month_idx]
    expected = [
        year,
        month_idx + 1,
        values,
        levels[year],
        factors[month_idx],
        values / factors[month_idx],
    ]
    np.testing.assert_allclose(
        [row[3:] for row in result], np.transpose(expected), rtol=1e-9
    )


def test_adjustment_preserves_marginal_totals_on_skewed_data(spark, folder):
    rng = random.Random(5)
    skewed_facts = [
        make_fact(
            month, int(10 ** rng.uniform(0, 12)), destination=f"city {city}", year=year
        )
        for city, year, month in product(range(40), range(4), MONTHS)
        if year == 0 or rng.random() < 0.4
    ]
    extreme_facts = make_monthly_facts([1] * 12) + make_monthly_facts(
        [10**9, 3 * 10**9], year=2025
    )
    sparse_years = {
        2018: {3: 10**6, 11: 100},
        2019: {7: 1, 11: 10**5},
        2020: {2: 10, 7: 1},
    }
    sparse_facts = make_monthly_facts([1] * 12, year=2017, destination="Beta") + [
        make_fact(month, value, destination="Beta", year=year)
        for year, values in sparse_years.items()
        for month, value in values.items()
    ]
    facts_df = read_stored_facts(spark, folder).union(
        create_facts_df(spark, skewed_facts + extreme_facts + sparse_facts)
    )
    fitted = (
        adjustment.seasonal_adjustment(facts_df).toPandas().eval("fit = level * factor")
    )
    group_columns = ["destination", "definition", "market"]
    for margin in ("year", "month"):
        sums = fitted.groupby([*group_columns, margin])[["fit", "value"]].sum()
        np.testing.assert_allclose(sums["fit"], sums["value"], rtol=1e-9)
    factors = fitted.groupby([*group_columns, "month"])["factor"].first()
    np.testing.assert_allclose(factors.groupby(group_columns).mean(), 1)


def test_adjustment_raises_if_fit_does_not_converge(monkeypatch):
    monkeypatch.setattr(adjustment, "STEP_LIMIT", 2)
    with pytest.raises(ArithmeticError):
        adjustment._balanced_factors(
            np.array([[SEASONAL_PROFILE, [1e9, 1, *[0] * 10]]])
        )


def test_similar_cities_has_high_recall_on_large_input(spark):
    rng = np.random.default_rng(3)
    monthly_values = (
        1000 * np.array(SEASONAL_PROFILE) * rng.lognormal(0, 0.3, (2500, 12))
    ).astype(int)
    cities = enumerate(monthly_values.tolist())
    facts = [
        row
        for city, values in cities
        for row in make_monthly_facts(values, destination=str(city))
    ]
    result = profiles.similar_cities(create_facts_df(spark, facts)).collect()

    points = monthly_values / monthly_values.sum(axis=1, keepdims=True)
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    city, peer = np.array([(int(row.destination), int(row.peer)) for row in result]).T
    assert len(set(zip(city, peer))) == 5 * len(points) and (city != peer).all()
    np.testing.assert_allclose([row.distance for row in result], distances[city, peer])
    assert np.mean(distances[city, peer] <= np.sort(distances)[city, 5]) >= 0.95


def test_similar_cities_matches_exact_nearest_neighbors(spark, folder, true_profiles):
    expected = []
    for city, profile in sorted(true_profiles.items()):
        peers = set(true_profiles) - {city}
        nearest = sorted(
            (math.dist(profile, true_profiles[peer]), peer) for peer in peers
        )
        for rank, (distance, peer) in enumerate(nearest[:5], 1):
            expected.append((city, rank, peer, pytest.approx(distance)))
    assert rows(QUERIES["similar_cities"](spark, folder)) == expected


def test_clusters_converge_with_inertia_at_most_peak_season_baseline(
    spark, folder, true_profiles
):
    result = rows(QUERIES["seasonal_clusters"](spark, folder))
    cities, peaks, clusters, distances = map(np.array, zip(*result, strict=True))
    points = np.array([true_profiles[city] for city in cities])
    assert (len(cities), set(clusters)) == (len(true_profiles), {0, 1, 2, 3})

    seasons = np.array(
        [points[:, np.array(months) - 1].sum(axis=1) for months in SEASONS.values()]
    )
    assert list(peaks) == [list(SEASONS)[index] for index in seasons.argmax(axis=0)]
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(points)), clusters], atol=1e-12
    )
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.98
    by_peak = [points[peaks == peak] for peak in set(peaks)]
    assert (distances**2).sum() <= sum(
        len(group) * group.var(axis=0).sum() for group in by_peak
    )


@pytest.mark.parametrize(("shapes", "clusters"), [(0, 0), (2, 2), (4, 4)])
def test_no_cluster_is_empty_when_all_cities_peak_in_summer(spark, shapes, clusters):
    facts = [
        make_fact(
            month,
            size * (SEASONAL_PROFILE[month - 1] + shape),
            destination=f"{shape} {size}",
        )
        for shape, size, month in product(range(shapes), (1, 2, 3), MONTHS)
    ]
    assignments_df, centroids_df = profiles.seasonal_clusters(
        create_facts_df(spark, facts)
    )
    assert rows(centroids_df, "cities") == [(3,)] * clusters
    assert all(distance < 1e-12 for (distance,) in rows(assignments_df, "distance"))


def test_cluster_centroids_are_saved(spark, tmp_path):
    facts = make_monthly_facts(SEASONAL_PROFILE) + make_monthly_facts(
        [2 * n for n in SEASONAL_PROFILE], destination="Beta"
    )
    folder = write_inputs(
        tmp_path, stored_facts=facts + make_monthly_facts([5] * 12, destination="Gamma")
    )
    centroids_df = preview_tables(jobs.cluster_cities, spark, folder).read(
        "reports/seasonal_types"
    )
    assert rows(centroids_df, "cities", "profile") == [
        (1, pytest.approx([1 / 12] * 12)),
        (2, pytest.approx([n / sum(SEASONAL_PROFILE) for n in SEASONAL_PROFILE])),
    ]


def test_error_reports_contain_exact_medians_at_any_magnitude(spark, tmp_path):
    months = {1: 7, **dict.fromkeys(range(3, 13), 7), 13: 80}
    folder = write_inputs(
        tmp_path,
        code_lists=CODE_LISTS,
        stored_facts=make_monthly_facts([1000] * 12, year=2023)
        + make_monthly_facts([3] * 4 + [1] * 2 + [7] * 6),
        raw_observations=[
            ("A", "NG", "T", "2024", str(m), str(n)) for m, n in months.items()
        ],
    )
    naive_error = (997 / 3 + 993 / 7) / 2
    for job, report, expected in (
        (jobs.forecast_months, "forecast_errors", (12, naive_error, naive_error)),
        (jobs.nowcast_years, "nowcast_errors", (1, 20 / 56, 20 / 56, 1)),
        (jobs.impute_gaps, "imputation_errors", (1, 4 / 3, 4 / 3)),
    ):
        report_df = preview_tables(job, spark, folder).read(f"reports/{report}")
        assert rows(report_df) == [pytest.approx(expected, rel=1e-9)]


def test_forecast_beats_seasonal_naive_baseline(spark, folder, totals):
    result = rows(QUERIES["monthly_forecast"](spark, folder))
    expected = sorted(
        (
            city,
            definition,
            month,
            totals.get((city, definition, 2024), {}).get(month),
            prior_year_value,
        )
        for (city, definition, year), values in totals.items()
        if year == 2023 and len(values) == 12
        for month, prior_year_value in values.items()
    )
    assert [row[:4] for row in result] == [row[:4] for row in expected]
    assert all(0 < row[4] < math.inf for row in result)
    naive_error = median_relative_error((row[4], row[3]) for row in expected)
    assert median_relative_error((row[4], row[3]) for row in result) < naive_error


def test_nowcast_halves_error_of_run_rate_baseline(spark, folder, totals):
    result = rows(QUERIES["full_year_nowcast"](spark, folder))
    assert [row[:4] for row in result] == sorted(
        (
            city,
            definition,
            sum(values[m] for m in range(1, 5)),
            sum(values.values()) if len(values) == 12 else None,
        )
        for (city, definition, year), values in totals.items()
        if year == 2024 and values.keys() >= {1, 2, 3, 4}
    )
    for *_, ytd_total, _, predicted, tier in result:
        assert ytd_total <= predicted < math.inf and (tier == UPPER) == (
            predicted >= 2_000_000
        )
    naive_error = median_relative_error((3 * row[2], row[3]) for row in result)
    assert median_relative_error((row[4], row[3]) for row in result) < naive_error / 2


def test_future_data_does_not_leak_into_predictions(spark):
    facts_df = read_stored_facts(spark, get_sample_folder("sf0.001"))

    def predict(factor):
        def scale_values_after(month):
            is_future = F.col("year") * 100 + F.col("month") > 202400 + month
            return facts_df.withColumn(
                "value", F.when(is_future, factor).otherwise(1) * F.col("value")
            )

        forecasts = rows(
            forecast.monthly_forecast(scale_values_after(0), 2024).drop("actual")
        )
        return forecasts, rows(
            forecast.full_year_nowcast(scale_values_after(4), 2024, TierRule()).drop(
                "actual"
            )
        )

    assert predict(1) == predict(7)


def test_predictions_fall_back_to_naive_baselines_without_history(spark):
    facts_df = create_facts_df(spark, make_monthly_facts(SEASONAL_PROFILE, year=2023))
    forecasts = rows(forecast.monthly_forecast(facts_df, 2024), "month", "forecast")
    assert forecasts == list(enumerate(SEASONAL_PROFILE, 1))
    nowcast = rows(
        forecast.full_year_nowcast(facts_df, 2023, TierRule()), "known", "predicted"
    )
    assert nowcast == [(25, pytest.approx(75))]


def test_imputation_fills_all_gaps_and_halves_error_of_mean_baseline(spark, folder):
    expected = sorted(
        collect_sql_rows(
            f"""WITH series AS (
                SELECT destination, definition, market, year,
                       list(month) FILTER (month < 13) AS seen,
                       max(value) FILTER (month = 13) - sum(value) FILTER (month < 13) AS rest,
                       avg(value) FILTER (month < 13) AS mean
                FROM ({render_statement("integer_measure")}) GROUP BY ALL)
            SELECT destination, definition, market, year, month,
                   if(list_unique(seen) = 11 AND rest > 0, rest::BIGINT, NULL), mean
            FROM series, unnest(range(1, list_max(seen))) AS gaps(month)
            WHERE NOT list_contains(seen, month)""",
            folder,
        )
    )
    result = rows(QUERIES["gap_imputation"](spark, folder))
    assert [row[:6] for row in result] == [row[:6] for row in expected]
    assert all(0 < row[6] < math.inf for row in result)
    naive_error = median_relative_error((row[6], row[5]) for row in expected)
    assert median_relative_error((row[6], row[5]) for row in result) < naive_error / 2


def test_imputation_works_without_complete_series_and_ignores_annual_values(spark):
    facts_df = create_facts_df(
        spark,
        [
            make_fact(2, 0),
            make_fact(13, 900),
            *make_monthly_facts([8, None, 8], year=2025),
        ],
    )
    estimates_df = imputation.gap_imputation(facts_df.select(*FACT_KEY, "value"))
    result = rows(estimates_df, "year", "month", "estimate")
    assert result == [(2024, 1, 1.0), (2025, 2, pytest.approx(8))]


def test_breaks_detect_level_shifts_and_ignore_outliers_and_common_shocks(spark):
    rng = random.Random(11)
    scenarios = {
        "doubled": lambda year, month: 2 if (year, month) >= (2020, 6) else 1,
        "narrowed": lambda year, month: 0.6 if year >= 2022 else 1,
        "recent": lambda year, month: 3 if (year, month) >= (2024, 3) else 1,
        "resumed": lambda year, month: 2 if year > 2019 else 1,
        "spike": lambda year, month: 100 if (year, month) == (2019, 5) else 1,
        "odd year": lambda year, month: 3 if year == 2021 else 1,
        "growing": lambda year, month: 1.15 ** (year - 2017 + month / 12),
        **{f"plain {index}": lambda year, month: 1 for index in range(15)},
    }
    facts = []
    for city, year, month in product(scenarios, range(2017, 2025), MONTHS):
        baseline = 1000 * SEASONAL_PROFILE[month - 1] * (0.2 if year == 2020 else 1)
        value = int(baseline * scenarios[city](year, month) * rng.gauss(1, 0.04))
        definition = "NGS" if city == "narrowed" and year < 2022 else "NG"
        if (city, year) not in (("resumed", 2019), ("plain 0", 2020)):
            facts.append(
                make_fact(
                    month, value, destination=city, year=year, definition=definition
                )
            )
    columns = (
        "destination",
        "year",
        "month",
        "factor",
        "confirmed",
        "definition_changed",
    )
    assert rows(breaks.series_breaks(create_facts_df(spark, facts)), *columns) == [
        ("doubled", 2020, 6, pytest.approx(2, rel=0.1), True, False),
        ("narrowed", 2022, 1, pytest.approx(0.6, rel=0.1), True, True),
        ("recent", 2024, 3, pytest.approx(3, rel=0.1), False, False),
        ("resumed", 2020, 1, pytest.approx(2, rel=0.1), True, False),
    ]


@pytest.mark.parametrize(
    ("cities", "jumping", "redefined", "reported"),
    [
        (10, 6, True, 6),
        (2, 1, True, 1),
        (2, 1, False, 1),
        (1, 1, True, 1),
        (3, 3, False, 0),
    ],
)
def test_breaks_report_only_cities_with_level_shifts(
    spark, cities, jumping, redefined, reported
):
    facts = []
    for city, year in product(range(cities), range(2017, 2025)):
        is_shifted = city < jumping and year >= 2021
        values = [100 * share * (3 if is_shifted else 1) for share in SEASONAL_PROFILE]
        definition = "NGS" if is_shifted and redefined else "NG"
        facts += make_monthly_facts(
            values, destination=str(city), year=year, definition=definition
        )
    result = rows(
        breaks.series_breaks(create_facts_df(spark, facts)),
        "destination",
        "year",
        "factor",
    )
    assert result == [(str(city), 2021, pytest.approx(3)) for city in range(reported)]


def test_empty_input_has_no_breaks(spark):
    assert breaks.series_breaks(create_facts_df(spark, [])).isEmpty()


def test_market_reach_approximates_exact_distinct_count(spark, folder):
    exact_counts = collect_sql_rows(
        """SELECT market, coalesce(year::VARCHAR, 'all'), count(DISTINCT destination)
        FROM stored_facts WHERE value > 0 GROUP BY market, ROLLUP (year)""",
        folder,
    )
    expected = [
        (market, period, pytest.approx(count, rel=0.03))
        for market, period, count in sorted(exact_counts)
    ]
    assert rows(QUERIES["approx_market_reach"](spark, folder)) == expected


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    groups = collect_sql_rows(
        """SELECT market, definition[1], year, list(value ORDER BY value)
        FROM stored_facts WHERE month BETWEEN 1 AND 12 GROUP BY ALL""",
        folder,
    )
    result = rows(QUERIES["approx_size_quantiles"](spark, folder))
    for row, (*key, values) in zip(result, sorted(groups), strict=True):
        assert row[:4] == (*key, len(values))
        tolerance = 0.002 * len(values) + 1
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[4:], strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
