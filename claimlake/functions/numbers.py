"""Number checks and rounding that match the claim contract exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a fraction alone), optional exponent; white space around it.
NUMERIC_TEXT = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def numeric_value(text: Column) -> Column:
    """The finite number a JSON value's text denotes, else null.

    The text of a JSON number is its token; white space around the number in a
    JSON string does not count.
    Booleans, objects, NaN, infinities and text such as ``12,500.00``,
    ``1_000`` or ``12d`` are not numbers.
    """
    value = text.try_cast("double")
    return F.when(text.rlike(NUMERIC_TEXT) & (F.abs(value) != F.lit(float("inf"))), value)


def round_half_even_binary(value: Column, places: int) -> Column:
    """Round a double to ``places`` decimals on its exact binary value, ties to even.

    ``format_number`` with a plain pattern rounds the exact binary expansion
    half-even, so 2.675 (stored just below) gives 2.67 and 0.125 gives 0.12.
    """
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", value, F.lit(pattern)).cast("double")


def decimal_money(value: Column) -> Column:
    """A double amount as ``decimal(16,2)``; null when it does not fit."""
    return value.try_cast("decimal(16,2)")
