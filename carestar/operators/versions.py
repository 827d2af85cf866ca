"""How the rows of a key change from load to load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def winner_of_each_load(rows: DataFrame, key: str, loaded_at: str, tiebreak: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key`` and load: the one that sorts first by
    ``tiebreak``, NULLs last, as in ``dedup_latest``.

    Each map task sends at most one row per key and load, so copies of a row
    cost no shuffle, however many there are.
    """
    rank = "__load_rank"
    of_load = Window.partitionBy(key, loaded_at).orderBy(*[F.col(c).asc_nulls_last() for c in tiebreak])
    return (rows.where(F.col(key).isNotNull()).withColumn(rank, F.row_number().over(of_load))
            .where(F.col(rank) == 1).drop(rank))


def with_change_flag(rows: DataFrame, key: str, loaded_at: str, values: Sequence[str], flag: str) -> DataFrame:
    """Adds ``flag``: whether any of ``values`` differs from the key's load
    before; NULL equals NULL, and a key's first load always counts as a change.

    ``rows`` holds one row per key and load.
    """
    by_load = Window.partitionBy(key).orderBy(loaded_at)
    now = F.struct(*values)
    return rows.withColumn(flag, ~now.eqNullSafe(F.lag(now).over(by_load)))


def validity_periods(rows: DataFrame, key: str, loaded_at: str, values: Sequence[str]) -> DataFrame:
    """The rows of loads that changed a key's ``values``, with the columns
    valid_from, valid_to (the next change, NULL for the last) and is_current."""
    changed = with_change_flag(rows, key, loaded_at, values, "__changed").where("__changed").drop("__changed")
    following = F.lead(loaded_at).over(Window.partitionBy(key).orderBy(loaded_at))
    return (changed.withColumns({"valid_from": F.col(loaded_at), "valid_to": following})
            .withColumn("is_current", F.col("valid_to").isNull()))
