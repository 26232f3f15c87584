"""Expressions for parsing numbers and computing ratios and percentages."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts 'nan', 'Infinity' and '1d', which are not valid numbers in planning data.
_NUMBER_PATTERN = (
    r"^(?U:\s*+)([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)(?U:\s*+)\z"
)


def number(text: Column | str) -> Column:
    """Parse a finite number that uses a decimal point, or return null if invalid."""
    value = F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double")
    # Modulo infinity preserves finite values and turns infinities into NaN, so the text is parsed only once.
    return F.nanvl(value % math.inf, F.lit(None))


def parse_comma_decimal(text: Column) -> Column:
    """Parse a finite number that uses a decimal comma, or return null if invalid."""
    return number(F.replace(text, F.lit(","), F.lit(".")))


def progress(text: Column, scale: float | None = None) -> Column:
    """Parse progress such as ``85%``, ``0,85`` or ``85`` as a fraction, or return null if invalid.

    Exports mix fractions and percentages, so only values above 1 are treated as percentages and
    ``1%`` is parsed as complete. If the scale is known, pass the value that represents 100% as ``scale``.
    """
    value = parse_comma_decimal(F.replace(text, F.lit("%")))
    if scale is not None:
        return value / scale
    fraction = value / F.when(value > 1, 100).otherwise(1)
    # Fast path: most tasks are either not started or complete, and need no parsing.
    is_not_started = text.isin("0", "0%")
    is_complete = text.isin("1", "100", "100%")
    return F.when(is_not_started, 0.0).when(is_complete, 1.0).otherwise(fraction)


def truncated(value: Column) -> Column:
    """Truncate ``value`` to a 64-bit integer, or return null on overflow."""
    return value.try_cast("bigint")


def nearest_whole(value: Column) -> Column:
    """Round ``value`` to the nearest integer using half-even rounding."""
    return truncated(F.bround(value))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide ``numerator`` by ``denominator``, returning 0 on division by zero or null input."""
    return null_to_zero(F.try_divide(numerator, denominator))


def round_one_decimal(value: Column) -> Column:
    """Round ``value`` to one decimal place using half-even rounding."""
    return F.bround(value, 1)


def to_percent(fraction: Column | str) -> Column:
    """Convert a fraction to a percentage with one decimal place. Null becomes 0."""
    return round_one_decimal(null_to_zero(fraction) * 100)


def guessed_percent(value: Column) -> Column:
    """Normalize a manually entered fraction or percentage to a one-decimal percentage. Null becomes 0."""
    return round_one_decimal(
        null_to_zero(F.when(value <= 1, value * 100).otherwise(value))
    )


def round_float_error(total: Column) -> Column:
    """Round a sum of doubles to remove floating-point error that depends on summation order.

    Apply this before comparing a sum to a threshold so that the result is deterministic.
    """
    return F.bround(total, 10)
