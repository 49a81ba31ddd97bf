"""Build a run's request manifest and reconcile it with the landed responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.periods import in_years
from sojourn.operators.code_lists import DESTINATION, labels_of
from sojourn.operators.keyed import join_lookup
from sojourn.operators.responses import filter_by_selectors, is_ok
from sojourn.rules import OBSERVATIONS, POPULATION_SCOPES, Settings, YearRange
from sojourn.schemas import REQUEST_KEY, SLICE_KEY

LANDED = "landed"


def refresh_window(payloads: DataFrame, years: YearRange, *selectors: str) -> DataFrame:
    """Filter responses by `years` and `selectors`, with predicates that push down to the scan."""
    return filter_by_selectors(payloads, *selectors).filter(in_years(years))


def filter_refresh_payloads(payloads: DataFrame, settings: Settings) -> DataFrame:
    """Keep the observation and population responses within their respective refresh windows."""
    selector = F.col("definition")
    return payloads.filter(
        ((selector == OBSERVATIONS) & in_years(settings.fact_years))
        | (selector.isin(*POPULATION_SCOPES) & in_years(settings.population_years))
    )


def build_observation_requests(codes: DataFrame, years: YearRange) -> DataFrame:
    """Build one observation request per listed city and year."""
    return _build_yearly_requests(
        labels_of(codes, DESTINATION), F.lit(OBSERVATIONS), years
    )


def build_population_requests(scopes: DataFrame, years: YearRange) -> DataFrame:
    """Build one population request per city and year, using the city's scope."""
    return _build_yearly_requests(scopes, F.col("scope"), years)


def _build_yearly_requests(
    cities: DataFrame, selector: Column, years: YearRange
) -> DataFrame:
    year_sequence = F.sequence(F.lit(years.first).cast("long"), F.lit(years.last))
    return cities.select(
        "destination_code",
        selector.alias("definition"),
        F.explode(year_sequence).alias("year"),
    )


def filter_by_requests(payloads: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep the responses that match one of the distinct `requests`."""
    return join_lookup(payloads, requests, REQUEST_KEY, "left_semi")


def compute_request_states(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each request's `state` and its `responses`, `pages` and `usable_pages` counts."""
    page_stats = responses.groupBy(*SLICE_KEY).agg(
        F.count("*").alias("responses"), F.bool_or(is_ok()).alias("usable")
    )
    request_stats = page_stats.groupBy(*REQUEST_KEY).agg(
        F.sum("responses").alias("responses"),
        F.count("*").alias("pages"),
        F.count_if("usable").alias("usable_pages"),
    )
    state = (
        F.when(F.col("responses") == 0, "missing")
        .when(F.col("usable_pages") == 0, "failed")
        .when(F.col("usable_pages") < F.col("pages"), "partial")
        .otherwise(LANDED)
    )
    return (
        requests.join(request_stats, list(REQUEST_KEY), "left")
        .fillna(0, ["responses", "pages", "usable_pages"])
        .withColumn("state", state)
    )


def get_requests_to_retry(states: DataFrame) -> DataFrame:
    """Return the requests whose state is missing, failed or partial."""
    return states.filter(F.col("state") != LANDED)
