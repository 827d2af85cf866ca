"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.storage import checkpointed, shuffle_joined


#: Links that a task holds at once.
HELD_LINKS = 500_000


def _stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Every node of the given links with the smallest node they connect it to."""
    ends = np.stack([np.concatenate([x.column(side).to_numpy() for x in batches]) for side in ("a", "b")])
    nodes, places = np.unique(ends, return_inverse=True)
    parent = list(range(len(nodes)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in places.reshape(ends.shape).T.tolist():
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    smallest = nodes[[root(x) for x in range(len(nodes))]]
    return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(smallest)], ["a", "b"])


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(x.num_rows for x in held) >= HELD_LINKS:
            yield _stars(held)
            held = []
    if held:
        yield _stars(held)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is
    its smallest node.

    Tasks first replace their own links by stars, which leaves short paths and
    few steps.  Each step gives a node the least label among its neighbours and then the
    label of that label, so chains shorten by half and stars end in one step.
    Labels are combined before the shuffle, which keeps a node with very many
    links from filling one task.
    """
    links = links.select("a", "b").distinct().mapInArrow(_shorten, "a long, b long")
    both = checkpointed(
        links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .union(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        .where("node != other").distinct())
    labels = checkpointed(both.groupBy("node").agg(F.min("other").alias("least"))
                          .select("node", F.least("node", "least").alias("component")))
    while True:
        near = (shuffle_joined(both, labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        stepped = (shuffle_joined(labels, near, "node")
                   .select("node", "component", F.least("component", "near").alias("step")))
        jump = labels.select(F.col("node").alias("step"), F.col("component").alias("beyond"))
        moved = checkpointed(
            shuffle_joined(stepped, jump, "step", "left")
            .select("node", F.least("step", "beyond").alias("component"),
                    (F.least("step", "beyond") < F.col("component")).alias("moved")))
        labels = moved.select("node", "component")
        if not moved.where("moved").limit(1).count():
            return labels
