"""Jobs that fit a model and publish its estimates along with evaluation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sojourn.models import forecast, imputation, profiles
from sojourn.operators import decoding
from sojourn.plans.facts import load_codes
from sojourn.plans.run import Run


def forecast_months(run: Run) -> DataFrame:
    """Forecast the last complete year from prior years and report the forecast errors."""
    forecast_df = forecast.monthly_forecast(
        run.warehouse.facts.read(), run.settings.last_whole_year
    )
    published_df = run.warehouse.publish("monthly_forecast", forecast_df)
    run.report("forecast_errors", forecast.forecast_errors(published_df))
    return published_df.drop("year_ago")


def nowcast_years(run: Run) -> DataFrame:
    """Nowcast the last complete year from its first four months and report the errors."""
    year = run.settings.last_whole_year
    tiers = run.settings.tiers
    nowcast_df = forecast.full_year_nowcast(run.warehouse.facts.read(), year, tiers)
    published_df = run.warehouse.publish("full_year_nowcast", nowcast_df)
    run.report("nowcast_errors", forecast.nowcast_errors(published_df, tiers))
    return published_df


def impute_gaps(run: Run) -> DataFrame:
    """Impute the gaps in the flat extract and report the errors against implied values."""
    valid_df = decoding.filter_valid_values(
        decoding.decode(run.inputs.extract(), load_codes(run))
    )
    estimates = run.warehouse.publish(
        "gap_imputation", imputation.gap_imputation(valid_df)
    )
    run.report("imputation_errors", imputation.imputation_errors(estimates))
    return estimates.drop("series_mean")


def cluster_cities(run: Run) -> DataFrame:
    """Cluster cities by seasonal profile and report each cluster's mean profile."""
    assignments, cluster_summary = profiles.seasonal_clusters(
        run.warehouse.facts.read()
    )
    run.report("seasonal_types", cluster_summary)
    return run.warehouse.publish("seasonal_clusters", assignments)
