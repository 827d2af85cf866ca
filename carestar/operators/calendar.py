"""Calendar generation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.dates import day_of_week, is_weekend


def date_bounds(dates: DataFrame, col: str = "d") -> DataFrame:
    """One row with the smallest and largest non-NULL date."""
    return dates.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))


def date_spine(bounds: DataFrame) -> DataFrame:
    """One row per day from ``lo`` to ``hi`` inclusive; no rows for NULL bounds.

    The row count grows with the span of dates, never with the data, so the
    single generating row is safe.
    """
    return (bounds.where(F.col("lo").isNotNull() & F.col("hi").isNotNull())
                  .select(F.explode(F.sequence("lo", "hi")).alias("date_key")))


def calendar_attributes(days: DataFrame) -> DataFrame:
    """Calendar parts of ``date_key``: weeks are ISO-8601, weekdays count from
    Sunday = 0, names are three-letter English."""
    d = F.col("date_key")
    return days.select(
        d.alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        day_of_week(d).cast("int").alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        F.weekofyear(d).alias("week_of_year"),
        is_weekend(d).alias("is_weekend"),
    )
