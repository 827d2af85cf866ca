"""A manifest of a dataset: a Merkle tree per source, and one over the sources.

Every row is a leaf.  The root names the whole dataset, and the proof beside a
leaf (the other nodes of each run on its way up) lets anyone who holds that row
alone check that it belongs to the root.

Leaves are cut into aligned blocks, and a block computes its own subtree.  The
levels above are built by a butterfly exchange: in each round, groups of 16
blocks, one from each neighbouring subtree, swap the roots of their subtrees,
and every block hashes the common parent itself.  After the last round each
block knows all nodes above it, so no pass leads back down, and no task ever
holds more than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.llm.storage import checkpointed

FANOUT = 16
#: Levels of the tree that one block holds: 16 ** 2 leaves.
BLOCK_LEVELS = 2
#: The other nodes of one run: those before the own node and those after it, as joined digests.
STEPS = "array<struct<left: string, right: string>>"
LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the columns, each as ``-`` for null or its length in bytes, a colon and its text."""
    def field(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[field(F.col(c) if isinstance(c, str) else c) for c in columns]), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's digest leads to with the nodes of a proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of all nodes of a proof, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def block_levels(digests: list[str], leaves: int, fanout: int, levels: int) -> list[list[str]]:
    """The nodes of a block from its leaves upwards, in a tree with so many leaves."""
    out = [digests]
    for level in range(levels):
        if leaves > fanout ** level:
            below = out[-1]
            out.append([_hash("".join(below[i:i + fanout])) for i in range(0, len(below), fanout)])
    return out


def _roots(fanout: int, levels: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [block_levels(digests.as_py(), leaves.as_py(), fanout, levels)[-1][0]
                    for digests, leaves in zip(batch.column("digests"), batch.column("leaves"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("tree", "block", "leaves")), pa.array(tops, pa.string())],
                ["tree", "block", "leaves", "node"])
    return run


def _block_proofs(fanout: int, levels: int):
    """One row per leaf of each block, with the steps inside the block followed by those above it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            digests, above = row.column("digests")[0], row.column("above")[0].as_py()
            nodes = block_levels(digests.as_py(), row.column("leaves")[0].as_py(), fanout, levels)[:-1]
            runs = [["".join(x[i:i + fanout]) for i in range(0, len(x), fanout)] for x in nodes]
            left, right, ends = [], [], [0]
            for i in range(len(digests)):
                for level, joined in enumerate(runs):
                    parent, place = divmod(i // fanout ** level, fanout)
                    left.append(joined[parent][:64 * place])
                    right.append(joined[parent][64 * place + 64:])
                left += [step["left"] for step in above]
                right += [step["right"] for step in above]
                ends.append(len(left))
            steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(row.column("tree")[0], len(digests)), row.column("keys")[0].values, digests.values,
                 row.column("claims")[0].values, pa.repeat(row.column("roots")[0], len(digests)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)],
                ["tree", "key", "leaf", "claim", "roots", "proof"])
    return run


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with their place in their tree from 0, and the tree's number of leaves.

    Rows are sorted over all tasks at once, so a tree that holds most rows is
    numbered by many tasks: each counts its own, and only the counts are summed up.
    """
    order = ("tree", "key", "leaf")
    ordered = checkpointed(checkpointed(leaves).repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33)
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (ordered.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
            .select(F.col("tree").alias("of_tree"), "part", "first", F.sum("n").over(whole).alias("leaves"),
                    F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return (ordered.join(runs, F.col("tree").eqNullSafe(F.col("of_tree")) & (part == F.col("part")))
            .select("tree", "key", "leaf", "claim", "leaves", (F.col("before") + F.col("row") - F.col("first")).alias("place")))


def _exchange(tops: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Each block with the root of its tree and the steps above the block.

    In a round, a block meets the blocks at its own place in the neighbouring
    subtrees.  The last subtree may have fewer blocks; they stand in for the
    missing ones, so that nobody lacks a partner.
    """
    most = tops.agg(F.max("leaves")).first()[0] or 0
    size = fanout ** levels
    blocks = F.ceil(F.col("leaves") / size)
    known = tops.withColumn("above", F.array().cast(STEPS))
    span = 1
    while span * size < most:
        subtree = F.floor(F.col("block") / span)
        held = F.least(F.lit(span), blocks - subtree * span)
        reach = F.when(subtree % fanout == 0, held).otherwise(F.lit(span))
        own = F.col("block") % span
        meeting = Window.partitionBy("tree", F.floor(subtree / fanout), "seat")
        met = (known.withColumn("seat", F.explode(F.sequence(own, reach - 1, held)))
               .withColumn("met", F.sort_array(F.collect_list(F.struct(subtree.alias("subtree"), "node")).over(meeting)))
               .where(F.col("seat") == own))
        grows = F.col("leaves") > span * size

        def joined(nodes: Column) -> Column:
            return F.array_join(F.transform(nodes, lambda x: x["node"]), "")

        step = F.struct(joined(F.filter("met", lambda x: x["subtree"] < subtree)).alias("left"),
                        joined(F.filter("met", lambda x: x["subtree"] > subtree)).alias("right"))
        known = met.select("tree", "block", "leaves", F.when(grows, F.sha2(joined(F.col("met")), 256)).otherwise(F.col("node")).alias("node"),
                           F.when(grows, F.concat("above", F.array(step))).otherwise(F.col("above")).alias("above"))
        span *= fanout
    return known


def _trees(leaves: DataFrame, fanout: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """The trees over ``leaves`` (tree, key, leaf, claim) as two tables with a row per
    block: its leaves in order, and the root of its tree with the steps above the block."""
    blocks = checkpointed(
        _placed(leaves).groupBy("tree", F.floor(F.col("place") / fanout ** levels).alias("block"), "leaves")
        .agg(F.sort_array(F.collect_list(F.struct("place", "key", "leaf", "claim"))).alias("rows"))
        .select("tree", "block", "leaves", F.col("rows.key").alias("keys"), F.col("rows.leaf").alias("digests"),
                F.col("rows.claim").alias("claims")))
    tops = blocks.select("tree", "block", "leaves", "digests").mapInArrow(
        _roots(fanout, levels), "tree string, block long, leaves long, node string")
    known = _exchange(checkpointed(tops), fanout, levels)
    return blocks, checkpointed(known.select("tree", "block", F.array("node").alias("roots"), "above"))


def _proofs(blocks: DataFrame, known: DataFrame, fanout: int, levels: int) -> DataFrame:
    """One row per leaf: tree, key, leaf, claim, roots and proof."""
    known = known.withColumnsRenamed({"tree": "of_tree", "block": "of_block"})
    joined = blocks.join(known, F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("block") == F.col("of_block")))
    key = blocks.schema["keys"].dataType.elementType.simpleString()
    return joined.drop("of_tree", "of_block").mapInArrow(
        _block_proofs(fanout, levels),
        f"tree string, key {key}, leaf string, claim string, roots array<string>, proof {STEPS}")


def dataset_proofs(leaves: DataFrame, fanout: int = FANOUT, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Proofs for ``leaves``: tree (string), key, leaf (digest) and claim, a
    digest that someone holds for the leaf and wants to check, or null.

    Returns one row per leaf: tree, key, leaf, claim, subroot (of its tree),
    root (of all trees, ordered by name with null first) and proof (the steps
    from the leaf to the root).  Leaves are ordered by key, nulls first and
    equal keys by digest, so the order of rows doesn't matter; equal rows are
    leaves of their own.  An empty table gives no rows.
    """
    blocks, known = _trees(leaves, fanout, levels)
    nothing = F.lit(None).cast("string")
    subroots = (known.groupBy("tree").agg(F.min(F.col("roots")[0]).alias("leaf"))
                .select(F.lit("").alias("tree"), F.col("tree").alias("key"), "leaf", nothing.alias("claim")))
    over = _proofs(*_trees(subroots, fanout, levels), fanout, levels).select(
        F.col("key").alias("of_tree"), F.col("roots").alias("over_roots"), F.col("proof").alias("over"))
    known = known.join(over, F.col("tree").eqNullSafe(F.col("of_tree"))).select(
        "tree", "block", F.concat("roots", "over_roots").alias("roots"), F.concat("above", "over").alias("above"))
    return _proofs(blocks, known, fanout, levels).select(
        "tree", "key", "leaf", "claim", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "proof")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the whole ``documents`` table, checked against a copy.

    In the copy, documents whose id has a CRC-32 divisible by five lost their
    capital letters A to Z; ``verified`` tells which rows still lead to the root.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select(
        F.col("source").alias("tree"), F.col("doc_id").alias("key"),
        row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        F.when(changed, row_digest("doc_id", "source", "lang", "n_chars", F.translate("text", *LOWER))).alias("claim"))
    folded = dataset_proofs(leaves).withColumn("folded_root", fold(F.coalesce("claim", "leaf"), "proof"))
    return folded.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", proof_digest("proof").alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
