"""Approximate nearest neighbours over learned partitions.

On a bounded sample, the graph of each vector's nearest neighbours is cut into
partitions of nearly equal size that keep neighbours together, and a small
classifier learns the partition of a vector.  The classifier then places every
vector of the table in its likeliest partition and sends each query to several
likely ones, where its exact cosines are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors that partitions and classifier are learned from, at most.
SAMPLE = 8000
PARTITIONS = 32
#: Partitions searched for each query.
PROBES = 22
NEIGHBOURS = 10
#: Vectors that are compared with a block of queries at once.
BLOCK = 2048
#: Vectors of the sample that are compared with the whole sample at once.
SAMPLE_BLOCK = 256


@dataclass(frozen=True)
class Router:
    """weights: dimension + 1 x partition, the last row for the bias."""
    weights: np.ndarray

    def likeliest(self, unit: np.ndarray, n: int) -> np.ndarray:
        score = unit @ self.weights[:-1] + self.weights[-1]
        return np.argsort(-score, axis=1, kind="stable")[:, :n]


def balanced_partitions(unit: np.ndarray, partitions: int, rounds: int = 8) -> np.ndarray:
    """Cut the neighbour graph: each vector moves to the partition that holds
    most of its neighbours while that has room, those with most at stake first."""
    n, rng = len(unit), np.random.default_rng(5)
    near = np.concatenate([np.argpartition(-(unit[k:k + SAMPLE_BLOCK] @ unit.T), min(NEIGHBOURS, n - 1), axis=1)[:, :NEIGHBOURS + 1]
                           for k in range(0, n, SAMPLE_BLOCK)])
    centres = unit[rng.choice(n, partitions, replace=False)]
    room, own = int(np.ceil(1.1 * n / partitions)), None
    for _ in range(rounds):
        wish = unit @ centres.T
        if own is not None:
            votes = np.zeros((n, partitions))
            np.add.at(votes, (np.repeat(np.arange(n), near.shape[1]), own[near].ravel()), 1.0)
            wish = wish + votes
        best = np.sort(wish, axis=1)
        left, moved = np.full(partitions, room), np.empty(n, int)
        ranked = np.argsort(-wish, axis=1)
        for i in np.argsort(best[:, -2] - best[:, -1] if partitions > 1 else best[:, -1]):
            moved[i] = next(p for p in ranked[i] if left[p])
            left[moved[i]] -= 1
        own = moved
        centres = np.stack([unit[own == p].sum(axis=0) for p in range(partitions)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return own


def fit_router(unit: np.ndarray, own: np.ndarray, partitions: int, steps: int = 200, rate: float = 0.3) -> Router:
    """Softmax regression from vectors to partitions."""
    x = np.hstack([unit, np.ones((len(unit), 1))])
    told = np.eye(partitions)[own]
    weights = np.zeros((x.shape[1], partitions))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        score = x @ weights
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        gradient = x.T @ (told - chance / chance.sum(axis=1, keepdims=True)) / len(x) - 1e-5 * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        weights += rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return Router(weights)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and the vector in double precision, of rows whose vector has a
    direction: no null, no zero vector, no null or non-finite component."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
            .where(finite & F.exists("vector", lambda x: x != 0)))


def _matrix(batch: pa.RecordBatch, dimension: int) -> np.ndarray:
    return np.asarray(batch.column("vector").flatten()).reshape(-1, dimension)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # else squares of very large or small numbers are lost
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _blocks(router: Router, dimension: int, probes: int):
    """Rows of one partition packed together, as often as they are sent somewhere."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, x = np.asarray(batch.column("vec_id")), _matrix(batch, dimension)
            goals = router.likeliest(_unit(x), probes) if len(x) else np.empty((0, 1), int)
            out = []
            for part in np.unique(goals):
                at = np.flatnonzero((goals == part).any(axis=1))
                out += [(int(part), ids[k].tobytes(), x[k].tobytes())
                        for k in np.split(at, range(BLOCK, len(at), BLOCK))]
            parts, names, values = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.int32()), pa.array(names, pa.binary()), pa.array(values, pa.binary())],
                ["part", "ids", "vectors"])
    return run


def best_in_block(ids: np.ndarray, x: np.ndarray, own: int, query: np.ndarray, rough: np.ndarray,
                  k: int) -> list[tuple[int, float]]:
    """The k largest cosines, ties to the smaller id.

    ``rough`` narrows the rows down; scores are summed row by row, so that
    equal vectors tie exactly wherever they are stored.
    """
    at = np.flatnonzero(ids != own)
    if len(at) > k:
        at = at[rough[at] >= np.partition(rough[at], -k)[-k] - 1e-9]
    score = (x[at] * query).sum(axis=1)
    first = np.lexsort((ids[at], -score))[:k]
    return list(zip(ids[at][first].tolist(), score[first].tolist()))


def _search(dimension: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                x, q = (_unit(np.frombuffer(row[c], float).reshape(-1, dimension)) for c in ("vectors", "queries"))
                found = [(own, *hit) for own, query, rough in zip(asked.tolist(), q, q @ x.T)
                         for hit in best_in_block(ids, x, own, query, rough, k)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["query_id", "vec_id", "score"])
    return run


def learn_router(rows: DataFrame, sample: int, partitions: int) -> tuple[Router, int] | None:
    """The classifier and the dimension, from a sample chosen by a hash of vec_id."""
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()
    if not len(picked):
        return None
    sizes = picked.vector.map(len)
    dimension = int(sizes.mode()[0])
    unit = _unit(np.stack(picked.vector[sizes == dimension].to_numpy()))
    partitions = max(1, min(partitions, len(unit) // (4 * NEIGHBOURS)))
    return fit_router(unit, balanced_partitions(unit, partitions), partitions), dimension


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, sample: int = SAMPLE,
            partitions: int = PARTITIONS, probes: int = PROBES) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each query.

    Both inputs have vec_id and embedding; other columns are ignored.  Score is
    the cosine in double precision; ties go to the smaller vec_id, and a query
    never finds its own id.  Vectors without a direction (see ``usable``) and
    those whose length differs from the usual one take no part.
    """
    rows = usable(vectors)
    learned = learn_router(rows, sample, partitions)
    if learned is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    router, dimension = learned
    packed = "part int, ids binary, vectors binary"
    right = F.size("vector") == dimension
    stored = rows.where(right).mapInArrow(_blocks(router, dimension, 1), packed)
    asked = (usable(queries).where(right).mapInArrow(_blocks(router, dimension, probes), packed)
             .select("part", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")))
    found = (stored.join(asked, "part").select("ids", "vectors", "query_ids", "queries")
             .mapInArrow(_search(dimension, k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every fiftieth vector among the whole ``embeddings`` table."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
