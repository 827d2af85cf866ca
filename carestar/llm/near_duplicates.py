"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard.

A document's set holds its distinct runs of five words.  Two fixed
permutations make the whole signature: the first scatters the set over the
positions of a ring, the second ranks the positions, and coordinate k is the
least rank seen with the ring turned by k.  Documents that agree on all
coordinates of a band become candidates, and full sets confirm each link.

With 36 bands of 5 coordinates, a pair at similarity 0.75 misses every band
with a chance of about 6 in 100,000, and closer pairs less often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.components import connected_components
from carestar.llm.storage import checkpointed, shuffle_joined
from carestar.llm.words import mix, run_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, BAND_ROWS = 36, 5
RING = 1 << 16
#: Least share of equal coordinates for a pair to be counted in full: 4.6 standard
#: errors below the similarity, which 2 in a million links miss.
LIKELY = 0.6
#: Documents that are compared with as many others at once.
BLOCK = 200
#: Shingles that a block of long documents holds, about.
BLOCK_SHINGLES = 250_000

_rng = np.random.default_rng(7919)
_SCATTER = _rng.permutation(RING)
_RANKS = _rng.permutation(RING).astype(np.uint16)
#: Row i holds the ranks of ring position i under every turn.
_TURNED = np.lib.stride_tricks.sliding_window_view(
    np.concatenate([_RANKS, _RANKS[:BANDS * BAND_ROWS]]), BANDS * BAND_ROWS)
_WEIGHTS = _rng.integers(1, 1 << 62, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)
_SALTS = _rng.integers(1, 1 << 62, BANDS, dtype=np.uint64)


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct word runs; a shorter text is one run."""
    words = word_hashes(text)
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else words


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash coordinates of a non-empty set."""
    places = np.unique(_SCATTER[(shingles >> np.uint64(48)).astype(np.int64)])
    least = np.full(BANDS * BAND_ROWS, RING - 1, np.uint16)
    for start in range(0, len(places), 2048):
        np.minimum(least, _TURNED[places[start:start + 2048]].min(axis=0), out=least)
    return least


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    rows = coordinates.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    return mix((rows * _WEIGHTS).sum(axis=1, dtype=np.uint64) + _SALTS).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands = [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            bands.append(band_keys(signature(shingles)) if len(shingles) else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
             pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "digest", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary()),
             pa.array([signature(x).tobytes() for x in sets], pa.binary())],
            ["doc_id", "shingles", "coordinates"])


def block_links(left: list[dict], right: list[dict]) -> list[tuple[int, int]]:
    """Links between two blocks that join different components.

    Pairs that share a band and agree on enough coordinates are counted in
    full.  Components joined on the way aren't compared again, so there are
    fewer links than documents.
    """
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    coordinates = np.stack([np.frombuffer(m["coordinates"], np.uint16) for m in right])
    sets = [np.frombuffer(m["shingles"], np.uint64) for m in right]
    links = []
    for own in left:
        same = coordinates == np.frombuffer(own["coordinates"], np.uint16)
        likely = same.mean(axis=1) >= LIKELY
        likely &= same.reshape(len(right), BANDS, BAND_ROWS).all(axis=2).any(axis=1)
        shingles = np.frombuffer(own["shingles"], np.uint64)
        for k in np.flatnonzero(likely).tolist():
            a, b = root(own["component"]), root(right[k]["component"])
            if a != b and similar(shingles, sets[k]):
                parent[a] = b
                links.append((own["component"], right[k]["component"]))
    return links


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch.column("block"), batch.column("other")):
            links = block_links(left.as_py(), right.as_py())
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the similarity, counted exactly."""
    a, b = sorted((a, b), key=len)
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * common >= SIMILARITY_PERCENT * (len(a) + len(b) - common)


def _keep_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = zip(batch.column("left"), batch.column("right"))
        keep = [similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64))
                for x, y in sets]
        yield batch.select(["doc_id", "leader", "met"]).filter(pa.array(keep, pa.bool_()))


def _close_sizes(a: str, b: str) -> Column:
    """Sets further apart in size than this can't be similar enough."""
    return 100 * F.least(a, b) >= SIMILARITY_PERCENT * F.greatest(a, b)


def _led(members: DataFrame) -> DataFrame:
    """Each document with the leaders of its buckets: doc_id, size, leader, leader_size, met.

    A bucket is led by the member that meets most others in all its buckets;
    the original of a group of edited copies is nearer to them than they are
    to each other, and so leads.  Documents that share a bucket share its leader.
    """
    met = members.groupBy("doc_id").agg(F.sum("n").alias("met"))
    members = shuffle_joined(members, met, "doc_id")
    order = F.struct((-F.col("met")).alias("met"), "doc_id", "size")
    leaders = members.groupBy("band").agg(F.min(order).alias("lead"))
    return (shuffle_joined(members, leaders, "band")
            .select("doc_id", "size", F.col("lead.doc_id").alias("leader"), F.col("lead.size").alias("leader_size"),
                    (-F.col("lead.met")).alias("met"))
            .where("doc_id != leader").distinct())


def _leader_links(led: DataFrame, sets: DataFrame) -> DataFrame:
    """The documents whose full sets are similar enough to those of their leaders."""
    sets = sets.select("doc_id", "shingles")
    close = led.where(_close_sizes("size", "leader_size")).select("doc_id", "leader", "met")
    of_leader = shuffle_joined(close, sets.withColumnsRenamed({"doc_id": "leader", "shingles": "right"}), "leader")
    return (shuffle_joined(of_leader, sets.withColumnRenamed("shingles", "left"), "doc_id")
            .select("doc_id", "leader", "met", "left", "right")
            .mapInArrow(_keep_similar, "doc_id long, leader long, met long"))


def _open_links(led: DataFrame, heads: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between the heads of documents that have a leader in common.

    The followers of a leader are cut into blocks, and blocks are compared with
    each other, so no task holds all of them.  A head with many followers gets
    blocks of its own, which aren't compared with each other.
    """
    placed = (shuffle_joined(led.select("leader", "doc_id", "size"), heads, "doc_id", "left")
              .withColumn("component", F.coalesce("head", "doc_id")).drop("head"))
    counts = checkpointed(placed.groupBy("leader", "component").agg(F.count("*").alias("n"), F.sum("size").alias("shingles")))
    mixed = counts.groupBy("leader").agg(F.count("*").alias("heads")).where("heads > 1").select("leader")
    large = F.when(F.col("n") >= BLOCK, F.col("component"))
    counts = shuffle_joined(counts, mixed, "leader").withColumn("alone", large)
    parts = counts.groupBy("leader", "alone").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK, F.sum("shingles") / BLOCK_SHINGLES)).alias("parts"))
    same = (F.col("c.leader") == F.col("p.leader")) & F.col("c.alone").eqNullSafe(F.col("p.alone"))
    cut = (shuffle_joined(counts.alias("c"), parts.alias("p"), same)
           .select("c.leader", "c.component", "c.alone", "p.parts"))
    dealt = shuffle_joined(placed, cut, ["leader", "component"]).withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    blocks = checkpointed(
        shuffle_joined(dealt, sets, "doc_id").groupBy("leader", "alone", "part")
        .agg(F.collect_list(F.struct("component", "coordinates", "shingles")).alias("block"))
        .withColumn("number", F.monotonically_increasing_id()))
    others = blocks.select("leader", F.col("alone").alias("other_alone"), F.col("number").alias("other_number"), F.col("block").alias("other"))
    return (shuffle_joined(blocks, others, "leader").where("number <= other_number AND (alone = other_alone) IS NOT TRUE")
            .select("block", "other").mapInArrow(_compare_blocks, "a long, b long"))


def _joined(links: DataFrame, heads: DataFrame, open_links: DataFrame) -> DataFrame:
    """(doc_id, component) for every linked document; the component is its smallest one.

    Only heads take part in the search for components: documents follow theirs.
    """
    follows = shuffle_joined(links, heads, "doc_id")
    between = follows.where("leader != head").select(F.col("head").alias("a"), F.col("leader").alias("b"))
    leading = shuffle_joined(heads, links.select(F.col("leader").alias("doc_id")).distinct(), "doc_id").select(
        F.col("doc_id").alias("a"), F.col("head").alias("b"))
    found = connected_components(between.union(leading).union(open_links)).select(F.col("node").alias("head"), F.col("component").alias("root"))
    leaders = links.select("leader", "leader").union(open_links.select("a", "a")).union(open_links.select("b", "b"))
    rooted = checkpointed(shuffle_joined(heads.union(leaders).distinct(), found, "head", "left")
                          .select("doc_id", F.coalesce("root", "head").alias("root")).distinct())
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component"))
    return shuffle_joined(rooted, smallest, "root").select("doc_id", "component")


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of five-word runs have a Jaccard
    similarity of 0.75 or more; component_id is the smallest doc_id that links
    reach, and the document that bears it is kept.  Texts that are null, empty
    or without words have an empty set and are linked with nothing.  Equal
    texts always share a component.  Rows without a doc_id are left out, and
    other columns of ``docs`` are ignored.

    Equal sets are folded into one representative before banding, so a group
    of exact copies costs one row.  In a bucket, members are first compared
    with one leader, not with each other.  Followers of a leader that this
    leaves apart are compared in blocks, by signature and then in full, which
    settles every candidate link; only links that join components leave a task.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    sketches = checkpointed(docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, digest binary, bands array<long>"))
    classes = checkpointed(
        sketches.where("n_shingles > 0").groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"),
             F.first("bands").alias("bands")))
    banded = classes.select(F.explode("bands").alias("band"), F.col("first_id").alias("doc_id"), "size")
    crowded = (banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"))
    members = checkpointed(shuffle_joined(banded, crowded, "band"))
    led = checkpointed(_led(members))
    sets = checkpointed(shuffle_joined(docs, members.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"])
                        .mapInArrow(_sets, "doc_id long, shingles binary, coordinates binary"))

    links = checkpointed(_leader_links(led, sets))
    heads = checkpointed(links.groupBy("doc_id").agg(F.max_by("leader", F.struct("met", -F.col("leader"))).alias("head")))
    found = _joined(links, heads, checkpointed(_open_links(led, heads, sets))).withColumnRenamed("doc_id", "first_id")

    of_class = (shuffle_joined(classes.select("digest", "first_id"), found, "first_id", "left")
                .select("digest", F.coalesce("component", "first_id").alias("component")))
    full, empty = sketches.where("n_shingles > 0"), sketches.where("n_shingles = 0")
    rows = (shuffle_joined(full, of_class, "digest").select("doc_id", "n_shingles", "component")
            .union(empty.select("doc_id", "n_shingles", "doc_id")))
    return rows.select("doc_id", "n_shingles", F.col("component").alias("component_id"),
                       (F.col("doc_id") == F.col("component")).alias("kept"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicate_components(spark.read.parquet(f"{folder}/documents.parquet"))
