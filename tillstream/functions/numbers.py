"""Strict validation of numeric values and strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither infinite nor NaN; Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def is_decimal_text(text: Column) -> Column:
    """Check that ``text`` is a decimal like '7' or '-12.5', with no exponent, spaces or commas."""
    return text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z")
