"""Benchmark passages inside training documents, by winnowing.

Of the hashes of five consecutive words inside a ten-word window, the least is
the window's fingerprint.  Training and benchmark windows are joined on it and
each hit is extended to the full window by comparing its words, so every span
of ten shared words is found.  Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.plain_words import plain_words
from carestar.llm.storage import checkpointed

WINDOW_WORDS = 10
SEED_WORDS = 5
#: Benchmark windows that are sent to every executor at most (about 50 MB);
#: a larger benchmark is joined by shuffling fingerprints.
BROADCAST_WINDOWS = 200_000


def _fingerprints(texts: DataFrame, length: int) -> DataFrame:
    """One row for each window of so many words: its first word and fingerprint;
    a text without a window has one row of nulls, which no join matches.

    The outer form of explode keeps the optimizer from filtering on the array's
    size, for which it would split the text again for every word.
    """
    size = min(SEED_WORDS, length)
    rest = "".join(f", get(words, i + {j})" for j in range(1, size))
    others = "".join(f", get(seeds, i + {j})" for j in range(1, length - size + 1))
    least = f"least(seed{others})" if others else "seed"
    return (texts.withColumn("seeds", F.expr(f"transform(words, (word, i) -> xxhash64(word{rest}))"))
            .withColumn("prints", F.expr(
                f"transform(slice(seeds, 1, greatest(size(words) - {length - 1}, 0)), (seed, i) -> {least})"))
            .select("*", F.posexplode_outer("prints").alias("start", "print")).drop("seeds", "prints"))


def _windows(items: DataFrame, length: int) -> DataFrame:
    """Each item's windows; an item shorter than a window is one window."""
    whole = items.where(F.size("words") >= length if length == WINDOW_WORDS else F.size("words") == length)
    return _fingerprints(whole, length).where("print IS NOT NULL").select(
        "item_id", "print", F.slice("words", F.col("start") + 1, length).alias("passage"))


def window_lengths(items: DataFrame) -> list[int]:
    """Ten words, and the lengths of the items that are shorter."""
    short = (items.select(F.size("words").alias("n")).where(f"n > 0 AND n < {WINDOW_WORDS}")
             .distinct().collect())
    return sorted({WINDOW_WORDS, *(row.n for row in short)})


def benchmark_hits(docs: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """(doc_id, start, passage) of every place in a document where a window of
    some benchmark item occurs; both inputs have a ``words`` column."""
    found = None
    for length in lengths:
        wanted = _windows(items, length).select("print", "passage").distinct()
        texts = _fingerprints(docs, length)
        passage = F.slice("words", F.col("start") + 1, length)
        if wanted.count() <= BROADCAST_WINDOWS:
            hits = (texts.join(F.broadcast(wanted), "print").where(passage == F.col("passage"))
                    .select("doc_id", "start", "passage"))
        else:
            seeded = texts.select("doc_id", "start", "print").join(wanted.select("print").distinct(), "print")
            hits = (seeded.join(docs, "doc_id").select("doc_id", "start", "print", passage.alias("passage"))
                    .join(wanted, ["print", "passage"]).select("doc_id", "start", "passage"))
        found = hits if found is None else found.union(hits)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, item_ids,
    contaminated.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored.  A document word counts as hit when it lies in an occurrence
    of ten consecutive words of an item, or of a whole shorter item.  Null and
    wordless texts match nothing.  Equal items are all reported; items without
    an item_id and documents without a doc_id are left out.
    """
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", plain_words("text").alias("words"))
    items = (benchmark.where("item_id IS NOT NULL")
             .select("item_id", plain_words("text").alias("words")).distinct())
    lengths = window_lengths(items)
    hits = checkpointed(benchmark_hits(texts, items, lengths).distinct())
    covered = (hits.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.size("passage") - 1)).alias("word"))
               .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    passages = None
    for length in lengths:
        one = _windows(items, length).select("item_id", "passage")
        passages = one if passages is None else passages.union(one)
    of_items = (hits.select("doc_id", "passage").distinct().join(passages.distinct(), "passage")
                .select("doc_id", F.col("item_id").cast("string").alias("item")).distinct()
                .groupBy("doc_id").agg(F.array_sort(F.collect_list("item")).alias("item_ids")))
    counted = texts.select("doc_id", F.size("words").cast("long").alias("n_words"))
    return (counted.join(covered, "doc_id", "left").join(of_items, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("item_ids", F.expr("array()")).cast("array<string>").alias("item_ids"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table, with a checksum of
    the items found in each document."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        "contaminated")
