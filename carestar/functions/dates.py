"""Date and time-of-day rules, calendar parts and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestar.functions.text import trim_sql

# Accepted date forms, tried in this order; each is checked for its shape
# first so that Spark's lenient parser never reads '2023-001-05' or padding.
DATE_FORMATS = (
    ("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\\\\z", "yyyy-M-d"),
    ("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\\\\z", "M/d/yyyy"),
    ("^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}\\\\z", "d-MMM-yyyy"),
)

# H:mm[:ss] with an hour 0-23 of one or two digits, minutes and seconds 00-59.
TIME_PATTERN = "^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?\\\\z"


def parse_date_sql(x: str) -> str:
    """Trimmed text to a real calendar date by the first matching form, else NULL."""
    t = trim_sql(x)
    branches = " ".join(
        f"WHEN {t} RLIKE '{shape}' THEN try_to_date({t}, '{fmt}')"
        for shape, fmt in DATE_FORMATS)
    return f"CASE {branches} END"


def parse_time_sql(x: str) -> str:
    """Trimmed H:mm[:ss] text to zero-padded HH:mm:ss text, else NULL."""
    t = trim_sql(x)
    hour = f"lpad(regexp_extract({t}, '{TIME_PATTERN}', 1), 2, '0')"
    minute = f"regexp_extract({t}, '{TIME_PATTERN}', 2)"
    second = f"coalesce(nullif(regexp_extract({t}, '{TIME_PATTERN}', 4), ''), '00')"
    return (f"CASE WHEN {t} RLIKE '{TIME_PATTERN}' "
            f"THEN concat({hour}, ':', {minute}, ':', {second}) END")


def parse_date(name: str) -> Column:
    return F.expr(parse_date_sql(f"`{name}`"))


def parse_time(name: str) -> Column:
    return F.expr(parse_time_sql(f"`{name}`"))


def day_of_week(d: Column) -> Column:
    """0 is Sunday, 6 is Saturday."""
    return F.dayofweek(d) - 1


def is_weekend(d: Column) -> Column:
    return F.dayofweek(d).isin(1, 7)


def age_years(dob: Column, as_of: Column) -> Column:
    """Year boundaries crossed between birth and ``as_of`` (not birthdays)."""
    return F.year(as_of) - F.year(dob)


def exact_age(dob: Column, as_of: Column) -> Column:
    """Completed years at ``as_of``; a 29 February birthday counts from 1 March."""
    before_birthday = (F.month(as_of) < F.month(dob)) | (
        (F.month(as_of) == F.month(dob)) & (F.dayofmonth(as_of) < F.dayofmonth(dob)))
    return (F.year(as_of) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)).cast("int")
