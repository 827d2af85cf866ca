"""Aggregation helpers shared by the KPI queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.numbers import ratio

REVENUE = "decimal(22,2)"


def money_sum(c: Column | str) -> Column:
    """Sum of a money column as decimal(22,2); NULLs ignored, NULL when all are NULL.

    Summing partial sums keeps the same type, so pre-aggregated inputs give
    the same answer as raw rows.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(REVENUE)


def count_sum(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("bigint")


def with_share(grouped: DataFrame, value: str, alias: str) -> DataFrame:
    """Adds ``value`` over its total across all rows, as double.

    Only for grouped results whose row count is the number of categories:
    the total is a window over the whole (small) result.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy())
    return grouped.withColumn(alias, ratio(F.col(value), total))


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into a single row.

    Each part is padded with NULLs for the others' columns, stacked and
    reduced with ``max``, which returns the one non-NULL value per column.
    This replaces a cross join of single rows.
    """
    columns: list[tuple[str, str]] = []
    for p in parts:
        columns.extend((f.name, f.dataType.simpleString()) for f in p.schema.fields)
    padded = []
    for p in parts:
        own = set(p.columns)
        padded.append(p.select(*[F.col(n) if n in own else F.lit(None).cast(t).alias(n)
                                 for n, t in columns]))
    stacked = padded[0]
    for p in padded[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.max(n).alias(n) for n, _ in columns])
