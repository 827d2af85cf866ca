"""Packing tokenised documents into training sequences of a fixed length.

Sum-of-squares packing: pieces are placed from the longest to the shortest, each
into the open sequence that leaves the smallest sum of squared counts of open
sequences per residual gap, so that gaps of every size stay in stock.  A new
sequence is opened only where a piece fits no open one.

Pieces of equal length are interchangeable, so the plan needs only how many
there are of each length.  It places at most ``PLANNED`` pieces; where there are
more, each planned sequence stands for many alike, and what the division leaves
over is planned again.  The pieces then look up their place by length and rank.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carestar.llm.storage import checkpointed

SEQUENCE = 1024
END = 2
VOCABULARY_FILE = "byte_bpe_50k.json"
#: Most pieces that the plan places one by one.
PLANNED = 1 << 17
#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as itself and the others as characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Token ids by a byte-level vocabulary in the format of the ``tokenizers`` library.

    ``tiktoken`` gives the same ids in a sixth of the time; it refuses runs of
    more than about a million white-space characters, which ``tokenizers`` encodes.
    """

    def __init__(self, vocabulary: str):
        content, symbols = json.loads(vocabulary), _byte_of_symbol()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(symbols[c] for c in token): k for token, k in content["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._whole = Tokenizer.from_str(vocabulary)

    def __call__(self, text: str | None) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    """The encoder of a Python worker, which outlives its tasks."""
    return Encoder(vocabulary)


def _cut(vocabulary: str, sequence: int, with_ids: bool):
    """Pieces of each document; only the first may be shorter than a sequence where there are several."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = _encoder(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(sequence + 1, np.int64)
        for batch in batches:
            rows, tokens = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py()), END).astype("<u4")
                ends = [*range(len(ids), 0, -sequence)][::-1]
                for piece, (start, end) in enumerate(zip([0, *ends], ends)):
                    length = end - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:end]), task, int(seen[length])))
                    seen[length] += 1
                    if with_ids:
                        tokens.append(ids[start:end].astype(np.int32))
            columns = list(zip(*rows)) or [[]] * 7
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            if with_ids:
                arrays, names = [*arrays, pa.array(tokens, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(arrays, names)
    return run


def place_by_squares(lengths: list[int], sequence: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray, int]:
    """For pieces in the given order, their sequence and offset, and the number of sequences."""
    counts, open_by_gap = np.zeros(sequence + 1, np.int64), [[] for _ in range(sequence + 1)]
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for k, length in enumerate(lengths):
        old = counts[length:sequence]
        if old.any():
            # Squares change by this and 2: one count less at the old gap and, unless it closes, one more at the new.
            change = 2 * (counts[:sequence - length] - old)
            change[0] = -2 * old[0] - 1
            gap = length + int(np.where(old > 0, change, np.iinfo(np.int64).max).argmin())
            counts[gap] -= 1
            target = open_by_gap[gap].pop()
        else:
            gap, target, used = sequence, used, used + 1
        bins[k], offsets[k] = target, sequence - gap
        if gap > length:
            counts[gap - length] += 1
            open_by_gap[gap - length].append(target)
    return bins, offsets, used


def plan(histogram: dict[int, int], sequence: int = SEQUENCE, planned: int = PLANNED) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, given the number of each.

    Each entry covers pieces of one length with consecutive ranks from
    ``first``; they lie at ``offset`` in consecutive sequences from ``into``.
    The number of entries is bounded by ``planned`` and the logarithm of the
    number of pieces, not by the number itself.
    """
    left = {length: n for length, n in histogram.items() if n and length < sequence}
    ranks = dict.fromkeys(left, 0)
    full = histogram.get(sequence, 0)
    entries, used = [(sequence, 0, 0, 0)] if full else [], full
    while left:
        copies = -(-sum(left.values()) // planned)
        lengths = [length for length in sorted(left, reverse=True) for _ in range(left[length] // copies)]
        bins, offsets, n = place_by_squares(lengths, sequence)
        for length, target, offset in zip(lengths, bins.tolist(), offsets.tolist()):
            entries.append((length, ranks[length], used + target * copies, offset))
            ranks[length] += copies
        used += n * copies
        left = {length: n % copies for length, n in left.items() if n % copies}
    table = np.array(sorted(entries), np.int64).reshape(-1, 4)
    return dict(zip(("length", "first", "into", "offset"), table.T))


def _look_up(entries: dict[str, np.ndarray]):
    keys = (entries["length"] << 48) + entries["first"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(entries["into"][at] + rank - entries["first"][at]),
                 pa.array(entries["offset"][at])], [*kept, "sequence_id", "offset"])
    return run


def pack(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE, with_ids: bool = False, planned: int = PLANNED) -> DataFrame:
    """One row per piece of a document: doc_id, piece (from 0), start, length,
    ids_crc32, ids if wanted, and its place: sequence_id and offset.

    A document is its text's token ids and one end token; a null or empty text is
    the end token alone.  Only documents longer than a sequence are cut, into
    whole sequences after a first piece that may be shorter.  Places in a
    sequence have no gaps.  Rows with a null or repeated doc_id are packed like
    any other, and other columns are ignored.  ``vocabulary`` is the content of
    the vocabulary file.
    """
    schema = PIECES + (", ids array<int>" if with_ids else "")
    pieces = checkpointed(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _cut(vocabulary, sequence, with_ids), schema.replace("ids_crc32 long", "ids_crc32 long, task int, nth long")))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = checkpointed(pieces.groupBy("task", "length").agg(F.count("*").alias("n")))
    # One count per length, so never more than the length of a sequence.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["task", "length"]).select(
        *[c for c in pieces.columns if c not in ("task", "nth")], (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(_look_up(plan(histogram, sequence, planned)), schema + ", sequence_id long, offset long")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The token ids of each sequence, with the documents they come from, from pieces with ids."""
    return (placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids"))).alias("held"))
            .select("sequence_id", F.flatten("held.ids").alias("ids"), F.col("held.doc_id").alias("doc_ids"),
                    F.col("held.offset").alias("offsets")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 1,024 tokens, by
    the vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        vocabulary = file.read()
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
