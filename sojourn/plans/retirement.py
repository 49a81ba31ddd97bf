"""Retire stored facts that are no longer backed by source data, since merges never delete rows.

A missing value only indicates a source deletion if the download is complete. A city-year is
therefore reconciled only if each of the city's codes has a valid response for every page ever seen
for that code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.months import (
    PERIODS,
    has_month,
    is_complete,
    is_unbroken,
    period_mask,
)
from sojourn.functions.periods import is_annual, is_monthly
from sojourn.operators import responses
from sojourn.operators.code_lists import DESTINATION, MARKET, labels_of
from sojourn.operators.keyed import (
    SORT_MERGE,
    join_lookup,
    join_sparse_lookup,
    choose_join_strategy,
    with_join_hint,
)
from sojourn.plans import facts
from sojourn.plans.run import Run
from sojourn.rules import FULL_YEAR_MONTH, OBSERVATIONS
from sojourn.schemas import FACT_KEY, FACTS, SERIES_KEY
from sojourn.storage.table import collect_partition_values

CITY_YEAR = ("destination", "year")


def retire_withdrawn_facts(run: Run) -> DataFrame:
    """Archive and delete facts missing from a complete download. Return them with a `reason`."""
    table = run.warehouse.facts
    codes = facts.load_codes(run)
    stored = run.snapshot(table)
    payloads = responses.filter_by_selectors(run.inputs.payloads(), OBSERVATIONS)
    parsed = facts.parse_observations(run, payloads)
    source_series = facts.stage_observed_series(
        run,
        facts.observations_from_responses(
            facts.select_current_responses(run, parsed), codes
        ),
    )

    complete_downloads = run.keep(
        "complete_downloads", find_complete_downloads(parsed, codes)
    )
    stored_series = stored.groupBy(*SERIES_KEY).agg(period_mask().alias("periods"))
    stored_series = run.keep("stored_series", stored_series)
    stored_city_years = stored_series.select(*CITY_YEAR).distinct()
    run.report(
        "unexamined_years",
        stored_city_years.join(complete_downloads, list(CITY_YEAR), "left_anti"),
    )
    eligible_series = join_lookup(
        stored_series, with_join_hint(complete_downloads), CITY_YEAR, "left_semi"
    )
    markets = labels_of(codes, MARKET).select(MARKET).distinct()
    stale_keys = join_lookup(
        find_stale_keys(eligible_series, source_series), markets, [MARKET], "left_semi"
    )
    stale_keys = run.keep("unsupported_keys", stale_keys)
    strategy = choose_join_strategy(stale_keys)
    retired = join_sparse_lookup(stored, stale_keys, FACT_KEY, "inner", strategy)
    retired = run.report(
        "retired_facts", retired.select(*FACTS.names, "reason")
    ).result()

    archive = run.warehouse.table("archive/retired_facts", retired.schema)
    archive.append(retired, run.as_delivery())

    def drop_stale_rows(df: DataFrame) -> DataFrame:
        return join_sparse_lookup(df, stale_keys, FACT_KEY, "left_anti", strategy)

    run.once(
        "write_facts",
        lambda: table.rewrite(
            collect_partition_values(retired, "year"), drop_stale_rows
        ),
    )
    return retired


def find_complete_downloads(parsed: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each `destination` and `year` for which all pages of all the city's codes are valid."""
    expected_page_counts = parsed.groupBy("destination_code").agg(
        F.count_distinct("page").alias("pages")
    )
    valid_page_counts = (
        parsed.filter(responses.is_ok())
        .groupBy("destination_code", "year")
        .agg(F.count_distinct("page").alias("pages"))
    )
    cities = labels_of(codes, DESTINATION)
    return (
        valid_page_counts.join(expected_page_counts, ["destination_code", "pages"])
        .join(cities, "destination_code")
        .groupBy(*CITY_YEAR)
        .count()
        .join(cities.groupBy("destination").count(), ["destination", "count"])
        .select(*CITY_YEAR)
    )


def find_stale_keys(stored_series: DataFrame, source_series: DataFrame) -> DataFrame:
    """Return stored fact keys that are missing or invalid in `source_series`, with the `reason`."""
    source_coverage = source_series.select(
        *SERIES_KEY, "months", F.isnotnull("annual").alias("has_annual")
    )
    month_mask = F.zeroifnull("months")
    is_valid_in_source = (
        F.when(
            is_monthly(),
            is_unbroken(month_mask) & has_month(month_mask, F.col("month")),
        )
        .when(is_annual(), F.coalesce("has_annual", F.lit(False)))
        .when(F.col("month") == FULL_YEAR_MONTH, is_complete(month_mask))
        .otherwise(True)
    )
    has_gaps = ~is_annual() & (month_mask != 0) & ~is_unbroken(month_mask)
    reason = F.when(has_gaps, "broken_series").otherwise("withdrawn")
    periods = F.posexplode(F.lit(list(PERIODS)).cast("array<long>")).alias(
        "slot", "month"
    )
    return (
        join_lookup(stored_series, source_coverage.hint(SORT_MERGE), SERIES_KEY)
        .select("*", periods)
        .filter((F.bit_get("periods", "slot") == 1) & ~is_valid_in_source)
        .select(*FACT_KEY, reason.alias("reason"))
    )
