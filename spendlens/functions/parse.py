"""Parsing expressions for statement text: amounts, booleans, dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.text import strip_ws

# A plain decimal number: optional sign, digits, optional dot followed by digits.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Texts read as true; anything else (blank and null included) is false.
TRUE_WORDS = ("true", "t", "yes", "y", "1")

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"

# Date layouts accepted for transaction_date, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy")
# Layouts accepted for the timestamp column, tried in this order.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")


def is_decimal_text(c: Column) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return F.coalesce(strip_ws(c).rlike(DECIMAL_NUMBER), F.lit(False))


def parse_amount(c: Column) -> Column:
    """Trimmed decimal text rounded half-up to 2 decimals, sign kept; null otherwise."""
    t = strip_ws(c)
    exact = t.try_cast("decimal(38,16)")
    return F.when(is_decimal_text(c), F.round(exact, 2).try_cast(MONEY))


def parse_flag(c: Column) -> Column:
    """Loose boolean: true only for true/t/yes/y/1 after stripping, any case."""
    return F.coalesce(F.lower(strip_ws(c)).isin(*TRUE_WORDS), F.lit(False))


def parse_ntz(c: Column, fmt: str) -> Column:
    """Parse text to TIMESTAMP_NTZ with one layout; null when it does not match.

    ``try_to_timestamp`` checks the whole value against the layout (impossible
    dates fail); the accepted value is then parsed as a wall-clock time so no
    session time zone is involved.
    """
    ok = F.try_to_timestamp(c, F.lit(fmt)).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(c, F.lit(fmt)))


def parse_first(c: Column, formats: tuple[str, ...]) -> Column:
    """Parse with the first layout that matches the whole trimmed value."""
    t = strip_ws(c)
    return F.coalesce(*[parse_ntz(t, f) for f in formats])


def ntz_literal(value) -> Column:
    """A wall-clock TIMESTAMP_NTZ literal; no time zone is involved."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
