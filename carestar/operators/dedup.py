"""Keep the most recently loaded row per key, and list the rows that lose."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_first_order(loaded_at: str, tiebreak: Sequence[str]) -> list[Column]:
    """Latest load first, then the tie-break columns ascending, NULLs last.

    Spark compares strings by code point, so the order is the same on every
    engine that compares binary UTF-8.
    """
    return [F.col(loaded_at).desc()] + [F.col(c).asc_nulls_last() for c in tiebreak]


def dedup_latest(df: DataFrame, key: str, loaded_at: str,
                 tiebreak: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: the winner of ``latest_first_order``.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most one row per key: a key with a
    third of all rows costs no more shuffle than any other.
    """
    rn = "__dedup_rank"
    w = Window.partitionBy(key).orderBy(*latest_first_order(loaded_at, tiebreak))
    return (df.where(F.col(key).isNotNull())
              .withColumn(rn, F.row_number().over(w))
              .where(F.col(rn) == 1)
              .drop(rn))


# Most identical losing copies of one row that a single task re-emits.
COPIES_PER_TASK = 1_000_000


def superseded_rows(df: DataFrame, kept: DataFrame, key: str,
                    copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Rows with a non-NULL key that ``dedup_latest`` did not keep.

    Each distinct row is counted, +1 per raw copy and -1 for the kept copy,
    with a map-side partial sum, so a large group of exact copies crosses the
    shuffle as a few counts; every losing copy is then returned once.  Copies
    are cut into chunks of ``copies_per_task`` at most, which are hashed to
    different tasks before they are re-emitted, so no task writes a hot group.
    """
    cols = df.columns
    n, chunk = "__copies", "__chunk"
    signed = (df.where(F.col(key).isNotNull()).withColumn(n, F.lit(1))
              .unionByName(kept.select(*cols).withColumn(n, F.lit(-1))))
    losing = signed.groupBy(*cols).agg(F.sum(n).alias(n)).where(F.col(n) > 0)
    chunks = (losing.withColumn(chunk, F.explode(F.expr(f"sequence(0L, ({n} - 1) div {copies_per_task})")))
              .withColumn(n, F.least(F.lit(copies_per_task).cast("bigint"),
                                     F.col(n) - F.col(chunk) * copies_per_task))
              .repartition(_task_count(df), key, chunk).drop(chunk))
    return chunks.select(*cols, F.explode(F.expr(f"sequence(1L, {n})")).alias(chunk)).drop(chunk)


def _task_count(df: DataFrame) -> int:
    """Tasks to spread hot chunks over: the session's shuffle partition count.

    An explicit count keeps adaptive execution from coalescing the few, small
    chunk rows back into one task.
    """
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return int(setting) if setting.isdigit() else df.sparkSession.sparkContext.defaultParallelism
