"""Audits of the stored facts. All sums include duplicate rows, as they would on a dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.figures import sum_where
from sojourn.functions.measures import array_median
from sojourn.functions.months import (
    OTHER_PERIOD_INDEX,
    PERIODS,
    is_complete,
    month_count,
    period_mask,
    period_index,
)
from sojourn.functions.periods import is_monthly
from sojourn.operators import series
from sojourn.operators.keyed import join_lookup
from sojourn.operators.ordering import running_totals
from sojourn.operators.population import get_distinct_definitions
from sojourn.rules import TOTAL_MARKET
from sojourn.schemas import CITY_YEAR_KEY, FACT_KEY, SERIES_KEY


def outlier_months(
    facts: DataFrame, mad_threshold: float = 10, min_months: int = 6
) -> DataFrame:
    """Return values over `mad_threshold` median absolute deviations from their year's median."""
    series_df = series.build_monthly_series(facts).filter(
        month_count(F.col("months")) >= min_months
    )
    abs_deviations = F.transform(
        "figures", lambda value: F.abs(value - F.col("median"))
    )
    stats = series_df.withColumn("median", array_median(F.col("figures"))).withColumn(
        "spread", array_median(abs_deviations)
    )
    deviation = F.col("value") - F.col("median")
    mad = F.col("spread")
    return (
        series.explode_months(stats)
        .filter(F.when(mad > 0, F.abs(deviation) > mad_threshold * mad))
        .select(
            *FACT_KEY, "value", "median", "spread", (deviation / mad).alias("score")
        )
    )


def yearly_row_audit(facts: DataFrame) -> DataFrame:
    """Return series whose annual or full-year rows are inconsistent with their monthly rows."""
    mask = F.col("months")
    full_year = F.col("full_year")
    is_consistent = is_complete(mask) & full_year.eqNullSafe(F.col("monthly_sum"))
    flagged = series.aggregate_series(facts).select(
        *SERIES_KEY,
        month_count(mask).alias("months"),
        "monthly_sum",
        "annual",
        "full_year",
        ((mask > 0) & F.col("annual").isNotNull()).alias("mixed_grain"),
        (is_complete(mask) & full_year.isNull()).alias("total_missing"),
        (full_year.isNotNull() & ~is_consistent).alias("total_wrong"),
    )
    return flagged.filter("mixed_grain OR total_missing OR total_wrong")


def market_sum_audit(facts: DataFrame) -> DataFrame:
    """Reconcile each city's reported total per period with the sum of its origin markets.

    A year's periods stay pivoted into one row until the final explode, so a task holds one entry
    per series rather than per fact. Each `month` value outside `PERIODS` gets its own row.
    """
    is_total = F.col("market") == TOTAL_MARKET
    index_col = F.col("slot")
    months = [*[F.lit(month).cast("long") for month in PERIODS], F.col("other_month")]
    indices = range(len(months))

    def aggregate_period(index: int) -> Column:
        value = F.col(f"value_{index}")
        is_present = F.bit_get("periods", F.lit(index)) == 1
        return F.struct(
            months[index].alias("month"),
            F.sum(F.when(is_total, value)).alias("total"),
            F.count_if(~is_total & is_present).alias("markets"),
            F.zeroifnull(F.sum(F.when(~is_total, value))).alias("markets_sum"),
        )

    value_sums = [
        sum_where(index_col == index).alias(f"value_{index}") for index in indices
    ]
    period_totals = (
        facts.withColumn("slot", period_index())
        .groupBy(
            *SERIES_KEY,
            F.when(index_col == OTHER_PERIOD_INDEX, F.col("month")).alias(
                "other_month"
            ),
        )
        .agg(period_mask().alias("periods"), *value_sums)
        .groupBy(*CITY_YEAR_KEY, "other_month")
        .agg(
            F.bit_or("periods").alias("held"),
            F.array(*map(aggregate_period, indices)).alias("sums"),
        )
        .select(*CITY_YEAR_KEY, "held", F.posexplode("sums").alias("slot", "period"))
        .filter(F.bit_get("held", "slot") == 1)
        .select(*CITY_YEAR_KEY, "period.*")
    )
    residual = F.col("total") - F.col("markets_sum")
    status = (
        F.when(residual.isNull(), "no_total")
        .when(residual < 0, "exceeded")
        .otherwise("ok")
    )
    return period_totals.withColumns({"unattributed": residual, "state": status})


def reporting_delay(facts: DataFrame) -> DataFrame:
    """Return each city's lag in months behind the latest reported period, and its completeness."""
    city_key = ("destination", "definition")
    totals = series.filter_total_market(facts)
    period = F.col("year") * 12 + F.col("month") - 1
    monthly = series.explode_months(series.build_monthly_series(totals)).withColumn(
        "period", period
    )
    # Gaps and islands: period minus row number is constant within a run of consecutive periods.
    island_id = F.col("period") - F.row_number().over(
        Window.partitionBy(*city_key).orderBy("period")
    )
    coverage = (
        monthly.withColumn("stretch", island_id)
        .groupBy(*city_key, "stretch")
        .agg(
            F.min("period").alias("first"),
            F.max("period").alias("last"),
            F.count("*").alias("size"),
        )
        .groupBy(*city_key)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("size").alias("reported"),
            F.max("size").alias("longest_run"),
        )
    )
    latest_period = totals.filter(is_monthly()).agg(F.max(period)).scalar()
    return coverage.select(
        *city_key,
        F.expr("(last - pmod(last, 12)) DIV 12").alias("last_year"),
        (F.pmod("last", 12) + 1).alias("last_month"),
        (latest_period - F.col("last")).alias("months_behind"),
        "reported",
        (F.col("last") - F.col("first") + 1 - F.col("reported")).alias("missing"),
        "longest_run",
    )


def ordered_definitions(facts: DataFrame) -> DataFrame:
    """Return all cities' bed-night definitions, numbered globally by destination and definition."""
    definitions = get_distinct_definitions(facts).withColumn("rows", F.lit(1))
    numbered = running_totals(definitions, [], ["destination", "definition"], "rows")
    counts = numbered.groupBy("destination").agg(F.count("*").alias("definitions"))
    return join_lookup(numbered, counts, ["destination"]).select(
        "destination",
        "definition",
        "first_year",
        "last_year",
        "definitions",
        (F.col("rows_before") + 1).alias("position"),
    )
