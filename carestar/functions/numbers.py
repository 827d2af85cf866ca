"""Money and whole-number rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestar.functions.text import trim_sql

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Thousands separators, currency signs, inner spaces and
# line breaks fail; \z is the very end, where $ would also match before a line break.
NUMBER_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\\\z"


def parse_money_sql(x: str) -> str:
    """Trimmed text to decimal(12,2), rounding half away from zero.

    NULL when the text is no number or the value needs 10^10 or more.
    """
    t = trim_sql(x)
    return f"CASE WHEN {t} RLIKE '{NUMBER_PATTERN}' THEN try_cast({t} AS decimal(12,2)) END"


def parse_whole_number_sql(x: str) -> str:
    """Trimmed text to int, rounding half away from zero; NULL outside int."""
    t = trim_sql(x)
    return (f"CASE WHEN {t} RLIKE '{NUMBER_PATTERN}' "
            f"THEN try_cast(try_cast({t} AS decimal(38,0)) AS int) END")


def parse_money(name: str) -> Column:
    return F.expr(parse_money_sql(f"`{name}`"))


def parse_whole_number(name: str) -> Column:
    return F.expr(parse_whole_number_sql(f"`{name}`"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when either is NULL or the
    denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
