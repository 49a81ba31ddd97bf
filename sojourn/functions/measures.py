"""Numeric parsing and arithmetic expressions for measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sojourn.rules import MAX_MEASURE_VALUE, TierRule

# Spark's built-in cast is too permissive: it accepts NaN, inf and 5d as numbers.
_DECIMAL = r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
_INTEGER = r"\A\s*+[+-]?+[0-9]++\s*+\z"


def is_plain_number(text: Column) -> Column:
    """Check whether `text` consists of up to fifteen digits with no leading zero.

    This fast path covers nearly all values. It avoids regex matching, so it is several times
    cheaper than a full parse.
    """
    all_digits = F.octet_length(F.btrim(text.cast("binary"), F.lit(b"0123456789"))) == 0
    return (text >= "1") & (F.octet_length(text) <= 15) & all_digits


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; null for any other text."""
    fast_path = F.when(is_plain_number(text), text.try_cast("long").cast("double"))
    return fast_path.when(text.rlike(_DECIMAL), text.cast("double"))


def monthly_figure(value: Column) -> Column:
    """Cast a monthly value to long; null if out of range. It must be positive before truncation."""
    return F.when((value > 0) & (value < MAX_MEASURE_VALUE), value.cast("long"))


def whole_figure(text: Column) -> Column:
    """Parse an annual or population value as a signed integer; null if invalid or out of range."""
    value = F.when(text.rlike(_INTEGER), text.cast("double"))
    return F.when(F.abs(value) < MAX_MEASURE_VALUE, value.cast("long"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide `numerator` by `denominator`; null unless `denominator` is positive."""
    return F.when(denominator > 0, numerator / denominator)


def growth_rate(value: Column, baseline: Column) -> Column:
    """Return the relative change from `baseline` to `value`; null unless `baseline` is positive."""
    return ratio(value, baseline) - 1


def array_median(numbers: Column) -> Column:
    """Return an array's median, ignoring nulls and averaging the middle two for an even count."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        lower = F.shiftright(size - 1, 1)
        upper = F.shiftright(size, 1)
        return F.get(sorted_values, lower) / 2 + F.get(sorted_values, upper) / 2

    # Bind the sorted array via `transform` so the sort runs once instead of once per reference.
    return F.transform(
        F.array(F.sort_array(F.array_compact(numbers))), median_of_sorted
    )[0]


def tier_of(total: Column, rule: TierRule) -> Column:
    """Return the tier for a yearly total. A null total maps to the lower tier."""
    return F.when(total >= rule.threshold, rule.upper).otherwise(rule.lower)


def indicator() -> Column:
    """Return the first letter of `definition`, which identifies bed nights or arrivals."""
    return F.substring("definition", 1, 1)
