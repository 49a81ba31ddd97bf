"""Expressions for parsing and filtering years and months and converting them to dates.

Every cast is guarded by its own conditional, because Spark may evaluate an expression before a
filter that precedes it in the code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sojourn.functions.measures import is_plain_number
from sojourn.rules import ANNUAL_MONTH, FULL_YEAR_MONTH, MONTHS, YearRange

# Valid strings for a month or the annual period, with and without zero padding.
_MONTH_TEXTS = [
    f"{month:0{width}}" for month in (*MONTHS, ANNUAL_MONTH) for width in (1, 2)
]


def typed_year(text: Column) -> Column:
    """Parse a four-digit year; null for any other text."""
    is_year = (F.octet_length(text) == 4) & is_plain_number(text)
    return F.when(is_year, text.try_cast("long"))


def typed_month(text: Column) -> Column:
    """Parse a one- or two-digit month from 1 to 13; null for any other text."""
    return F.when(text.isin(_MONTH_TEXTS), text.try_cast("long"))


def in_years(years: YearRange) -> Column:
    """Check whether the row's `year` is within `years`, inclusive."""
    return F.col("year").between(years.first, years.last)


def is_monthly() -> Column:
    """Check whether the row's `month` is a calendar month."""
    return F.col("month").between(MONTHS[0], MONTHS[-1])


def is_annual() -> Column:
    """Check whether the row is an annual value reported by the source."""
    return F.col("month") == ANNUAL_MONTH


def is_yearly() -> Column:
    """Check whether the row is either a reported annual value or a twelve-month total."""
    return F.col("month").isin(ANNUAL_MONTH, FULL_YEAR_MONTH)


def period_date() -> Column:
    """Return the month's start date; 31 December for annual rows, 1 January for full-year rows."""
    return F.expr(f"""CASE month
            WHEN {ANNUAL_MONTH} THEN make_date(year, 12, 31)
            WHEN {FULL_YEAR_MONTH} THEN make_date(year, 1, 1)
            ELSE make_date(year, month, 1)
        END""")


def year_start_date() -> Column:
    """Return 1 January of the row's `year`; null if the year is outside 1 to 9999."""
    return F.expr("CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year, 1, 1) END")
