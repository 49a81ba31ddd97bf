"""Audits of the flat extract for data loss and misleading results caused by the load rules."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions import months
from sojourn.functions.figures import max_annual_value, duplicate_period_mask
from sojourn.functions.periods import in_years, is_annual
from sojourn.operators import series
from sojourn.operators.code_lists import DESTINATION, MARKET
from sojourn.operators.decoding import parse_values
from sojourn.operators.keyed import join_lookup
from sojourn.rules import ANNUAL_MONTH, YearRange
from sojourn.schemas import FACT_KEY, SERIES_KEY


def series_verdicts(decoded: DataFrame) -> DataFrame:
    """Validate each series against the January and continuity rules and report its first gap."""
    mask = F.col("months")
    status = (
        F.when(mask == 0, "no_months")
        .when(~months.has_months(mask, [1]), "no_january")
        .when(~months.is_unbroken(mask), "gap")
        .when(months.is_complete(mask), "full_year")
        .otherwise("partial_year")
    )
    return series.aggregate_series(parse_values(decoded)).select(
        *SERIES_KEY,
        months.month_count(mask).alias("months"),
        months.last_month(mask).alias("last_month"),
        months.first_gap(mask).alias("first_gap"),
        months.season_count(mask).alias("seasons"),
        status.alias("verdict"),
    )


def unknown_codes(extract: DataFrame, codes: DataFrame) -> DataFrame:
    """Return codes missing from the code lists, with their `row_count` and a suggested match."""
    columns = [F.col(f"{kind}_code").alias(kind) for kind in (DESTINATION, MARKET)]
    code_counts = (
        extract.select(*columns)
        .unpivot([], [DESTINATION, MARKET], "kind", "code")
        .filter(F.col("code").isNotNull())
        .groupBy("kind", "code")
        .agg(F.count("*").alias("row_count"))
    )
    normalized = F.translate(
        F.trim("code"), string.ascii_lowercase, string.ascii_uppercase
    )
    lookup = codes.groupBy("kind", normalized.alias("plain")).agg(
        F.min("code").alias("suggestion")
    )
    unmatched = code_counts.join(codes, ["kind", "code"], "left").filter(
        F.col("label").isNull()
    )
    suggestions = join_lookup(
        unmatched.withColumn("plain", normalized), lookup, ["plain", "kind"]
    )
    return suggestions.select("kind", "code", "row_count", "suggestion")


def repeated_keys(decoded: DataFrame) -> DataFrame:
    """Return fact keys that are published more than once, with the `cause` of the duplication.

    Duplicates are detected at the series level first, so only the affected rows are shuffled.
    """
    non_null = decoded.filter(F.col("value").isNotNull())
    masks = non_null.groupBy(*SERIES_KEY).agg(duplicate_period_mask().alias("repeated"))
    candidates = join_lookup(
        non_null, masks.filter(F.col("repeated") != 0), SERIES_KEY, "inner"
    )
    cause = (
        F.when(F.col("code_pairs") > 1, "shared_label")
        .when(F.col("distinct_values") > 1, "conflict")
        .otherwise("repeat")
    )
    return (
        candidates.filter(months.has_month(F.col("repeated"), F.col("month")))
        .groupBy(*FACT_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("value").alias("distinct_values"),
            F.count_distinct("destination_code", "market_code").alias("code_pairs"),
        )
        .withColumn("cause", cause)
    )


def annual_reconciliation(observations: DataFrame) -> DataFrame:
    """Reconcile the source's annual value with the monthly sum for each twelve-month series."""
    series_df = series.aggregate_series(observations, stated=max_annual_value())
    difference = F.col("stated") - F.col("monthly_sum")
    match_status = F.when(difference == 0, "equal").otherwise("differs")
    status = F.when(difference.isNull(), "no_annual").otherwise(match_status)
    return series_df.filter(months.is_complete(F.col("months"))).select(
        *SERIES_KEY,
        "monthly_sum",
        F.col("stated").alias("annual"),
        difference.alias("difference"),
        status.alias("state"),
    )


def fallback_window_effect(
    decoded: DataFrame, rebuild_years: YearRange, refresh_years: YearRange
) -> DataFrame:
    """Compare each destination's grain in a rebuild and in a refresh of a subset of its years.

    The grains differ when a city stops reporting monthly: a refresh finds no continuous series
    and inserts `extra_annual_rows` that a rebuild would exclude.
    """
    annual_rows = F.count_if(is_annual() & F.col("value").isNotNull())
    series_df = series.aggregate_series(
        parse_values(decoded.filter(in_years(rebuild_years))), annual_rows=annual_rows
    )

    def infer_grain(years: YearRange) -> Column:
        return (
            F.when(
                F.bool_or(in_years(years) & months.is_unbroken(F.col("months"))),
                "monthly",
            )
            .when(F.bool_or(in_years(years) & (F.col("annual_rows") > 0)), "annual")
            .otherwise("none")
        )

    is_mismatch = (infer_grain(rebuild_years) == "monthly") & (
        infer_grain(refresh_years) == "annual"
    )
    extra_rows = F.when(
        is_mismatch, F.sum(F.when(in_years(refresh_years), F.col("annual_rows")))
    ).otherwise(0)
    return series_df.groupBy("destination").agg(
        infer_grain(rebuild_years).alias("rebuild_grain"),
        infer_grain(refresh_years).alias("refresh_grain"),
        extra_rows.alias("extra_annual_rows"),
    )


def source_store_diff(
    valid_series: DataFrame, facts: DataFrame, refresh_years: YearRange
) -> DataFrame:
    """Return the values that differ between an extract's `valid_series` and the stored facts.

    Rows where `in_window` is false are too old to be corrected by a refresh.
    """

    def pack_periods(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *SERIES_KEY, F.concat("figures", F.array("annual")).alias(name)
        )

    def coalesce_periods(name: str) -> Column:
        null_array = F.array_repeat(F.lit(None).cast("long"), ANNUAL_MONTH)
        return F.coalesce(name, null_array).alias(f"{name}_value")

    stored = pack_periods(series.aggregate_series(facts), "stored")
    joined = pack_periods(valid_series, "source").join(stored, list(SERIES_KEY), "full")
    pairs = F.posexplode(
        F.arrays_zip(coalesce_periods("source"), coalesce_periods("stored"))
    ).alias("slot", "pair")
    source_value = F.col("pair.source_value")
    stored_value = F.col("pair.stored_value")
    status = (
        F.when(stored_value.isNull(), "only_source")
        .when(source_value.isNull(), "only_stored")
        .otherwise("revised")
    )
    return (
        joined.select(*SERIES_KEY, pairs)
        .filter(~source_value.eqNullSafe(stored_value))
        .select(
            *SERIES_KEY,
            (F.col("slot") + 1).cast("long").alias("month"),
            "pair.*",
            status.alias("state"),
            in_years(refresh_years).alias("in_window"),
        )
    )
