"""Formatting expressions for insight text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(c: Column) -> Column:
    """A value as a double with exactly two decimals and no thousands separator."""
    return F.call_function("format_number", c.cast("double"), F.lit("0.00"))


def whole_text(c: Column) -> Column:
    """A double rounded to no decimals, as text (used for percentages)."""
    return F.call_function("format_number", c.cast("double"), F.lit("0"))
