"""Shards for documents: a consistent-hash ring with bounded loads.

Every shard owns many points of a ring.  A row's key is hashed onto the ring
and goes to the shard of the next point clockwise; rows that find a shard full
continue clockwise to the next one with room.  Changing the number of shards
therefore moves few rows besides those that the balance itself moves.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.llm.words import mix

SHARDS = 24
#: Points of each shard on the ring; more points make smaller arcs, which are the unit of parallel work.
POINTS = 64


@dataclass(frozen=True)
class Ring:
    positions: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, shards: int, points: int = POINTS) -> Ring:
        keys = np.arange(shards * points, dtype=np.uint64)
        places = mix(mix(keys + np.uint64(1))).view(np.int64)
        order = np.argsort(places)
        return cls(places[order], (order // points).astype(int))

    def arcs(self, hashes: np.ndarray) -> np.ndarray:
        """Number of the first point at or after each hash, going round."""
        return np.searchsorted(self.positions, hashes) % len(self.positions)


def capacities(rows: int, shards: int, headroom: float = 0.0) -> list[int]:
    """Most rows of each shard.  Without headroom they add up to all rows and
    differ by one at most, so the shards end as balanced as whole rows allow."""
    if headroom:
        return [int(np.ceil(rows * (1 + headroom) / shards))] * shards
    return [rows // shards + (k < rows % shards) for k in range(shards)]


def fill(owners: list[int], counts: list[int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each arc go: (arc, first rank, last rank, shard, first slot).

    Each shard first takes rows of its own arc, then those that wait, as far as
    it has room; the rest waits for the next point.  The list is a small
    multiple of the number of points long, whatever the number of rows.
    """
    room, used, waiting, out = list(room), [0] * len(room), deque(), []

    def take(shard: int, arc: int, first: int, last: int) -> int:
        n = min(last - first + 1, room[shard])
        if n:
            out.append((arc, first, first + n - 1, shard, used[shard]))
            room[shard] -= n
            used[shard] += n
        return first + n

    lap = 0
    while lap == 0 or waiting:
        for arc, shard in enumerate(owners):
            if lap == 0 and counts[arc]:
                left = take(shard, arc, 1, counts[arc])
                if left <= counts[arc]:
                    waiting.append((arc, left, counts[arc]))
            while waiting and room[shard]:
                source, first, last = waiting.popleft()
                left = take(shard, source, first, last)
                if left <= last:
                    waiting.appendleft((source, left, last))
        lap += 1
    return out


def assign_shards(rows: DataFrame, key: str, shards: int = SHARDS, points: int = POINTS,
                  headroom: float = 0.0) -> DataFrame:
    """``rows`` with the columns shard (from 0) and slot (gapless from 0 in each shard).

    Rows with a null key are placed like any other; rows that are equal in
    every column may swap their slots.  The driver sees one count per arc.
    """
    ring = Ring.of(shards, points)

    @F.pandas_udf("int")
    def arc_of(hashes: pd.Series) -> pd.Series:
        return pd.Series(ring.arcs(hashes.to_numpy()).astype(np.int32))

    place = F.xxhash64(key)
    found = {r.arc: r["count"] for r in rows.select(arc_of(place).alias("arc")).groupBy("arc").count().collect()}
    counts = [found.get(k, 0) for k in range(len(ring.owners))]
    pieces = fill(ring.owners.tolist(), counts, capacities(sum(counts), shards, headroom))
    plan = rows.sparkSession.createDataFrame(
        pieces, "_arc int, _first long, _last long, shard int, _slot long")
    by_place = Window.partitionBy("_arc").orderBy("_place", *[F.col(c) for c in rows.columns])
    ranked = (rows.withColumns({"_place": place, "_arc": arc_of(place)})
              .withColumn("_rank", F.row_number().over(by_place).cast("long")))
    return (ranked.join(F.broadcast(plan), "_arc").where("_rank BETWEEN _first AND _last")
            .select(*rows.columns, "shard", (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table dealt into 24 shards whose row counts
    differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    slim = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(slim, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
