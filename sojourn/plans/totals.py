"""Fact table repair: deduplicate, drop superseded annual values and recompute full-year totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.months import is_complete, month_count
from sojourn.functions.periods import is_annual, is_yearly, period_date
from sojourn.operators.keyed import (
    SORT_MERGE,
    all_not_null,
    join_lookup,
    split_by_bloom_filter,
    with_join_hint,
)
from sojourn.operators.series import aggregate_series
from sojourn.plans.run import Run
from sojourn.rules import FULL_YEAR, FULL_YEAR_MONTH, MONTHS
from sojourn.schemas import FACT_KEY, FACTS, SERIES_KEY

# Columns that a new full-year row copies from its series' December row.
_INHERITED_COLUMNS = ("city_category", "country", "latitude", "longitude")
# Two billion values of this magnitude can be summed without overflowing a long.
_MAX_SAFE_VALUE = 1 << 32


def repair_fact_totals(run: Run) -> DataFrame:
    """Fix double counting in the fact table and return the keys whose row count or sum changed.

    Exact duplicates are removed. The annual value is dropped from any series with monthly data.
    A series with all twelve months gets exactly one full-year row with their sum; others get none.
    """
    table = run.warehouse.facts
    stored = run.snapshot(table, traced=True)
    candidates, consistent = split_by_bloom_filter(
        stored, run.keep("faulty_series", _find_inconsistent_series(stored)), SERIES_KEY
    )
    deduped = run.keep("doubtful_rows", _deduplicate_facts(candidates))
    series = run.keep("doubtful_series", _aggregate_series(deduped.drop("copies")))
    yearly = run.keep(
        "mended_yearly_rows", _build_yearly_rows(deduped.drop("copies"), series)
    )
    retained = deduped.filter(~is_yearly()).drop("copies").unionByName(consistent)
    changes_future = run.report("repaired_totals", _compute_changes(deduped, yearly))
    run.once("write_facts", lambda: table.replace(retained.unionByName(yearly)))
    return changes_future.result()


def _find_inconsistent_series(stored: DataFrame) -> DataFrame:
    """Return the keys of series with a null key, duplicate or invalid periods, or wrong yearly rows."""
    month_mask = F.col("months")
    has_annual = F.isnotnull("annual")
    has_full_year = F.isnotnull("full_year")
    is_consistent = (
        all_not_null(SERIES_KEY)
        & (
            F.col("held")
            == month_count(month_mask)
            + has_annual.cast("long")
            + has_full_year.cast("long")
        )
        & ((month_mask == 0) | ~has_annual)
        & F.equal_null(
            "full_year", F.when(is_complete(month_mask), F.col("monthly_sum"))
        )
    )
    # Duplicates remain here, so a sum could overflow. Nulling a value flags its series for repair.
    safe_value = F.when(
        F.col("value").between(-_MAX_SAFE_VALUE, _MAX_SAFE_VALUE), F.col("value")
    )
    series = aggregate_series(stored.withColumn("value", safe_value), held=F.count("*"))
    return series.filter(~is_consistent).select(*SERIES_KEY)


def _deduplicate_facts(stored: DataFrame) -> DataFrame:
    """Return each distinct fact with its lineage columns and its occurrence count in `copies`."""
    lineage_aggs = [
        F.max(name).alias(name) for name in stored.columns if name not in FACTS.names
    ]
    return stored.groupBy(*FACTS.names).agg(*lineage_aggs, F.count("*").alias("copies"))


def _aggregate_series(facts: DataFrame) -> DataFrame:
    """Return each series' month mask and sum, plus attributes of a December and a full-year row."""
    attributes = F.struct(
        *[name for name in facts.columns if name not in (*FACT_KEY, "value")]
    )
    december_attrs = F.min(
        F.when(F.col("month") == MONTHS[-1], F.struct(*_INHERITED_COLUMNS))
    )
    full_year_attrs = F.min(F.when(F.col("month") == FULL_YEAR_MONTH, attributes))
    series = aggregate_series(
        facts, december=december_attrs, stored_sum=full_year_attrs
    )
    return series.select(*SERIES_KEY, "months", "monthly_sum", "december", "stored_sum")


def _build_yearly_rows(facts: DataFrame, series: DataFrame) -> DataFrame:
    """Return annual rows for series without monthly data and full-year rows for complete series."""
    without_months = series.filter(F.col("months") == 0).hint(SORT_MERGE)
    annual = join_lookup(
        facts.filter(is_annual()), without_months, SERIES_KEY, "left_semi"
    )

    totals = series.filter(is_complete(F.col("months"))).withColumns(
        {"month": F.lit(FULL_YEAR_MONTH).cast("long"), "value": F.col("monthly_sum")}
    )
    updates = totals.filter(F.isnotnull("stored_sum")).select(
        *FACT_KEY, "value", "stored_sum.*"
    )
    inserts = totals.filter(F.isnull("stored_sum")).select(
        *FACT_KEY, "value", "december.*"
    )
    inserts = inserts.withColumns({"date": period_date(), "season": F.lit(FULL_YEAR)})
    return annual.unionByName(updates).unionByName(inserts, allowMissingColumns=True)


def _compute_changes(deduped: DataFrame, yearly: DataFrame) -> DataFrame:
    """Diff the old and new row count and sum per key. Only yearly or duplicated keys can differ."""
    duplicate_keys = (
        deduped.filter(~is_yearly() & (F.col("copies") > 1))
        .select(*FACT_KEY)
        .distinct()
    )
    monthly = join_lookup(
        deduped, with_join_hint(duplicate_keys), FACT_KEY, "left_semi"
    )
    before = monthly.unionByName(deduped.filter(is_yearly()))
    old_df = before.select(
        *FACT_KEY, "copies", (F.col("value") * F.col("copies")).alias("old")
    )
    new_dfs = [
        df.select(*FACT_KEY, F.col("value").alias("new")) for df in (monthly, yearly)
    ]
    is_unchanged = (F.col("old_rows") == F.col("new_rows")) & F.equal_null(
        "old_value", "new_value"
    )
    return (
        old_df.unionByName(DataFrame.union(*new_dfs), allowMissingColumns=True)
        .groupBy(*FACT_KEY)
        .agg(
            F.zeroifnull(F.sum("copies")).alias("old_rows"),
            F.sum("old").alias("old_value"),
            F.count("new").alias("new_rows"),
            F.sum("new").alias("new_value"),
        )
        .filter(~is_unchanged)
    )
