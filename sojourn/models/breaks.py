"""Detect structural breaks: lasting level shifts in a city's history that suggest a new methodology.

A level shift (jump) appears as twelve consecutive months with a similar year-over-year ratio. Using
year-over-year changes removes the city's seasonality. Subtracting the median change of its peers
removes common shocks; peers are the other cities whose definition did not change, and a city with
no peers is evaluated on its own history. Spikes are rejected because they do not persist, outlier
years because an adjacent year reverses the change, and stable cities because only their peers moved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.figures import monthly_array
from sojourn.functions.measures import array_median, indicator
from sojourn.functions.periods import is_monthly
from sojourn.operators.keyed import join_lookup, get_latest_per_key
from sojourn.operators.ordering import median_bands, median_of_others
from sojourn.operators.series import (
    explode_months,
    aggregate_series,
    filter_total_market,
)
from sojourn.storage.scratch import materialize

HISTORY_KEYS = ("destination", "indicator")

# Minimum months of data for a jump, and the fraction of them that must show at least half its size.
MIN_MONTHS = 9
MIN_AGREEMENT = 0.85


def series_breaks(facts: DataFrame, min_factor: float = 1.35) -> DataFrame:
    """Find the months where a city's total shifts persistently up or down by at least `min_factor`.

    Multiplying the earlier values by `factor` makes them comparable with the later ones.
    `months` is the number of months observed. `confirmed` is false while the second year has too
    little data to rule out a return to the previous level. `definition_changed` indicates whether
    the source also reported a new definition.
    """
    excess = _excess_changes(materialize(_monthly_history(facts)))
    threshold = math.log(min_factor)
    period_window = Window.partitionBy(*HISTORY_KEYS).orderBy("period")

    def collect_year(start: int, column: str = "excess") -> Column:
        return F.collect_list(column).over(
            period_window.rangeBetween(start, start + 11)
        )

    # Filter early: only the few histories with enough large changes can contain a jump.
    num_large_changes = F.count_if(F.abs("excess") >= threshold).over(
        Window.partitionBy(*HISTORY_KEYS)
    )
    candidates = (
        excess.withColumn("striking", num_large_changes)
        .filter(F.col("striking") * 2 >= MIN_MONTHS)
        .withColumns(
            {
                "before": collect_year(-12),
                "during": collect_year(0),
                "after": collect_year(12),
            }
        )
        .withColumn("own", collect_year(0, "own_change"))
        .withColumn("jump", array_median(F.col("during")))
        .filter(F.abs(array_median(F.col("own"))) >= threshold / 2)
        .filter((F.size("during") >= MIN_MONTHS) & (F.abs("jump") >= threshold))
        .withColumn("support", _count_confirming_months("during", F.col("jump")))
        .filter(
            _confirms_jump(F.col("excess"), F.col("jump"))
            & (F.col("support") >= MIN_AGREEMENT * F.size("during"))
            & ~_is_jump_reversed("before")
            & ~_is_jump_reversed("after")
        )
    )
    rank_key = F.struct("support", (-F.col("period")).alias("earliness"))
    is_strongest = rank_key == F.max(rank_key).over(period_window.rangeBetween(-11, 11))
    return (
        candidates.withColumn("strongest", is_strongest)
        .filter("strongest")
        .select(
            *HISTORY_KEYS,
            "year",
            "month",
            F.exp("jump").alias("factor"),
            F.size("during").cast("long").alias("months"),
            (F.size("after") >= MIN_MONTHS).alias("confirmed"),
            "previous_definition",
            "definition",
            (F.col("definition") != F.col("previous_definition")).alias(
                "definition_changed"
            ),
        )
    )


def _monthly_history(facts: DataFrame) -> DataFrame:
    """Return one value per history and month, across definition changes.

    Rows are deduplicated because duplicates are a data quality issue, not a methodology change.
    """
    monthly_facts = filter_total_market(facts).filter(
        is_monthly() & (F.col("value") > 0)
    )
    series = aggregate_series(
        monthly_facts, single=monthly_array("max(if(month = {month}, value, NULL))")
    )
    by_history = series.withColumn("indicator", indicator()).repartition(*HISTORY_KEYS)
    history = get_latest_per_key(
        explode_months(by_history, "single"),
        (*HISTORY_KEYS, "year", "month"),
        "definition",
        "value",
        definition=F.max("definition"),
    )
    is_consecutive = _lag_same_month("year") + 1 == F.col("year")
    is_comparable = is_consecutive & (
        _lag_same_month("definition") == F.col("definition")
    )
    change = F.log(F.col("value") / _lag_same_month("value"))
    return history.withColumns(
        {"own_change": change, "change": F.when(is_comparable, change)}
    )


def _excess_changes(history: DataFrame) -> DataFrame:
    """Compute `excess`, each month's log change relative to the city's peers.

    The change is measured since the city last reported that calendar month, so a missing year
    cannot mask a jump.
    """
    peer_keys = ["indicator", "year", "month"]
    running_window = Window.partitionBy("indicator", "month").orderBy("year")
    median_change = F.zeroifnull("median")
    trend = median_bands(history, peer_keys, "change").withColumn(
        "common", F.sum(median_change).over(running_window)
    )
    leave_one_out_correction = median_change - F.zeroifnull(
        median_of_others(F.col("change"))
    )
    return (
        join_lookup(history, trend, peer_keys)
        .withColumn("level", F.log("value") - F.col("common"))
        .repartition(*HISTORY_KEYS)
        .withColumns(
            {
                "period": F.col("year") * 12 + F.col("month"),
                "excess": F.col("level")
                - _lag_same_month("level")
                + leave_one_out_correction,
                "previous_definition": _lag_same_month("definition"),
            }
        )
        .filter(F.col("excess").isNotNull())
    )


def _lag_same_month(column: str) -> Column:
    return F.lag(column).over(
        Window.partitionBy(*HISTORY_KEYS, "month").orderBy("year")
    )


def _confirms_jump(excess: Column, jump: Column) -> Column:
    return excess * F.signum(jump) >= F.abs(jump) / 2


def _count_confirming_months(changes_col: str, jump: Column) -> Column:
    return F.size(F.filter(changes_col, lambda excess: _confirms_jump(excess, jump)))


def _is_jump_reversed(changes_col: str) -> Column:
    return _count_confirming_months(changes_col, -F.col("jump")) * 2 > F.size(
        changes_col
    )
