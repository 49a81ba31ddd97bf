"""Sets of months encoded as bitmasks, with January as the least significant bit.

A mask is a fixed-size value that Spark partially aggregates before the shuffle. It supports all
series validation rules: January present, no gaps, complete season and complete year.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sojourn.functions.periods import is_monthly, is_yearly
from sojourn.rules import ANNUAL_MONTH, FULL_YEAR, FULL_YEAR_MONTH, MONTHS, SEASONS

# Valid `month` values for a series, in index order. All other values share one extra index.
PERIODS = (*MONTHS, ANNUAL_MONTH, FULL_YEAR_MONTH)
OTHER_PERIOD_INDEX = len(PERIODS)


def mask_of(months: Iterable[int]) -> int:
    """Return the bitmask for a fixed set of months."""
    return sum(1 << (month - 1) for month in set(months))


def month_mask() -> Column:
    """Aggregate: build a bitmask of the calendar months that have a non-null `value`."""
    is_reported = is_monthly() & F.col("value").isNotNull()
    return F.bit_or(
        F.when(is_reported, F.expr("shiftleft(1, int(month) - 1)")).otherwise(0)
    )


def period_index() -> Column:
    """Return the zero-based index of `month` in `PERIODS`, or `OTHER_PERIOD_INDEX` if not found."""
    month = F.col("month")
    return (
        F.when(month.between(MONTHS[0], ANNUAL_MONTH), (month - 1).cast("int"))
        .when(month == FULL_YEAR_MONTH, PERIODS.index(FULL_YEAR_MONTH))
        .otherwise(OTHER_PERIOD_INDEX)
    )


def period_mask(condition: Column | bool = True) -> Column:
    """Aggregate: set the bit at `period_index` for each row matching `condition`."""
    bit = F.call_function("shiftleft", F.lit(1), period_index())
    return F.bit_or(F.when(F.lit(condition), bit).otherwise(0))


def has_months(mask: Column, months: Iterable[int]) -> Column:
    """Check whether the mask contains all of `months`."""
    required_mask = mask_of(months)
    return mask.bitwiseAND(required_mask) == required_mask


def has_month(mask: Column, month: Column) -> Column:
    """Check whether the mask contains `month`."""
    return F.bit_get(mask, (month - 1).cast("int")) == 1


def is_complete(mask: Column) -> Column:
    """Check whether the mask contains all twelve months."""
    return mask == mask_of(MONTHS)


def is_unbroken(mask: Column) -> Column:
    """Check whether the mask is a non-empty run of consecutive months starting in January."""
    return (mask > 0) & (mask.bitwiseAND(mask + 1) == 0)


def month_count(mask: Column) -> Column:
    """Count the months in the mask."""
    return F.bit_count(mask).cast("long")


def last_month(mask: Column) -> Column:
    """Return the latest month in the mask; null if the mask is empty."""
    return F.when(mask > 0, F.length(F.bin(mask)).cast("long"))


def first_gap(mask: Column) -> Column:
    """Return the first missing month before the mask's latest month; null if there is no gap."""
    return F.when(
        mask.bitwiseAND(mask + 1) != 0, month_count(mask.bitwiseXOR(mask + 1))
    )


def season_count(mask: Column) -> Column:
    """Count the seasons that have all three months in the mask."""
    return sum(has_months(mask, months).cast("long") for months in SEASONS.values())


def season_label(mask: Column) -> Column:
    """Return the row's season if the mask has all three months, or `FULL_YEAR` for yearly rows."""
    label = F.when(is_yearly(), FULL_YEAR)
    for season, months in SEASONS.items():
        label = label.when(
            F.col("month").isin(*months) & has_months(mask, months), season
        )
    return label
