"""Passages repeated across documents, found by seed and extend.

Seeds: of every 26 consecutive 25-word runs, the one with the least hash is an
anchor, so two documents that share 50 words share an anchor inside them.
Documents are joined on their anchors.  Extension: a shared anchor grows both
ways to each 50-word window that it seeds; equal windows are matched by hash,
and neighbouring matches merge into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.storage import checkpointed
from carestar.llm.words import run_hashes, sliding_min, word_hashes, word_spans

PASSAGE_WORDS = 50
SEED_WORDS = 25


def window_seeds(words: np.ndarray, length: int) -> np.ndarray:
    """For each window of so many words, the least hash of its seed-length runs."""
    seeds = run_hashes(words, min(SEED_WORDS, length))
    width = length - min(SEED_WORDS, length) + 1
    return sliding_min(seeds, width) if len(words) >= length else seeds[:0]


def _rows(ids: list, values: list[np.ndarray], names: list[str], **more: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each value, with the id of the list that it is from."""
    counts = [len(x) for x in values]
    columns = [np.repeat(np.array(ids, np.int64), counts)] + [
        np.concatenate(x) if x else np.empty(0, np.int64) for x in (values, *more.values())]
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in columns], names)


def _anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(window_seeds(word_hashes(x.as_py(), lower=False), length))
                     for x in batch.column("text")]
            yield _rows(batch.column("doc_id").to_pylist(), found, ["doc_id", "anchor"])
    return run


def _windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, hashes = [], []
            batch = batch.filter(batch.column("anchors").is_valid())
            for text, anchors in zip(batch.column("text"), batch.column("anchors")):
                words = word_hashes(text.as_py(), lower=False)
                shared = np.asarray(anchors.values).view(np.uint64)
                at = np.flatnonzero(np.isin(window_seeds(words, length), shared))
                starts.append(at)
                hashes.append(run_hashes(words, length)[at])
            yield _rows(batch.column("doc_id").to_pylist(), starts, ["doc_id", "start", "content"], hashes=hashes)
    return run


def repeated_windows(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """(doc_id, start) of every window of ``length`` words whose word sequence
    also occurs in a document with a smaller doc_id.

    A passage that very many documents share is reduced to its first document
    before and after the shuffle, never paired with itself.  The join of texts
    is an outer one so that its shuffle of ``docs`` equals that of a caller who
    joins the result to the same texts; Spark then shuffles them once.
    """
    anchors = checkpointed(docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
                           .mapInArrow(_anchors(length), "doc_id long, anchor long"))
    shared = (anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("anchor"))
    seeded = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    windows = docs.join(seeded, "doc_id", "left").mapInArrow(
        _windows(length), "doc_id long, start long, content long")
    first = windows.groupBy("content").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    later = first.where("low < high").select("content", "low")
    return windows.join(later, "content").where("doc_id > low").select("doc_id", "start")


def maximal_repeats(windows: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """(doc_id, spans): the windows of each document merged where they overlap
    or touch; a span is its first word and the word after its last."""
    starts = F.array_sort(F.collect_set("start"))
    grouped = windows.groupBy("doc_id").agg(starts.alias("starts"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for value in batch.column("starts"):
                at = np.asarray(value.values)
                cut = np.flatnonzero(np.diff(at) > length) + 1
                spans.append([{"first": int(x[0]), "after": int(x[-1]) + length} for x in np.split(at, cut)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())])))],
                ["doc_id", "spans"])

    return grouped.mapInArrow(merge, "doc_id long, spans array<struct<first: long, after: long>>")


def without_spans(text: str | None, spans: list[dict] | None, layout: bool = False) -> tuple[int, int, str]:
    """Word count, removed words, and the kept words joined by one space; with
    ``layout``, the text as it is but for the spans."""
    data = (text or "").encode("utf-8", "surrogatepass")
    starts, ends = word_spans(data)
    keep = np.ones(len(starts), bool)
    for span in spans or ():
        keep[span["first"]:span["after"]] = False
    if layout:
        cuts = [(int(starts[span["first"]]), int(ends[span["after"] - 1])) for span in spans or ()]
        kept = b"".join(data[a:b] for a, b in zip([0, *(b for _, b in cuts)], [*(a for a, _ in cuts), len(data)]))
    else:
        kept = b" ".join(data[a:b] for a, b in zip(starts[keep].tolist(), ends[keep].tolist()))
    return len(starts), int((~keep).sum()), kept.decode("utf-8", "surrogatepass")


def _cut(layout: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [without_spans(text.as_py(), spans.as_py(), layout)
                    for text, spans in zip(batch.column("text"), batch.column("spans"))]
            counts, removed, kept = zip(*done) if done else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("doc_id", "text", "row")], pa.array(counts, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "text", "row", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS, carry: tuple[str, ...] = (),
                             layout: bool = False) -> DataFrame:
    """One row per document: doc_id, text, row, n_words, n_removed, kept_text.

    A word goes when a window of ``length`` words that covers it also occurs
    in a document with a smaller doc_id; the first document keeps the passage.
    Words are compared as written.  Null and empty texts have no words and
    keep an empty text; a document shorter than a window keeps every word.
    Rows without a doc_id keep every word too.  ``row`` holds the columns of
    ``docs`` named in ``carry``; others are left behind.  kept_text has one
    space between words, or with ``layout`` the white space of the text.
    """
    row = F.struct(*carry) if carry else F.lit(None).cast("boolean")
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", row.alias("row"))
    spans = maximal_repeats(repeated_windows(whole, length), length)
    schema = (whole.select("doc_id", "text", "row").schema
              .add("n_words", "long").add("n_removed", "long").add("kept_text", "string"))
    return whole.join(spans, "doc_id", "left").mapInArrow(_cut(layout), schema)


def document_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed as repeats in the whole ``documents`` table, with a
    checksum of what each document keeps."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
