"""Document likelihoods from a hidden Markov language model.

The model walks through latent states, one per word, and each state emits
symbols.  Frequent words are symbols of their own; every other word belongs to
the symbol of its last letters, inside which it has its share by count, so any
text has a likelihood.  Baum-Welch learns the states: tasks count expected
emissions and moves over their part of the corpus, Spark adds the counts up,
and the driver only sees the totals of a fixed number of symbols.  Scoring is
the scaled forward recursion over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.storage import checkpointed
from carestar.llm.words import word_and_ending_hashes

STATES = 8
ITERATIONS = 5
#: Frequent words with a symbol of their own, and symbols for the endings of all others.
FREQUENT, ENDINGS = 8191, 2048
ENDING_BYTES = 3
#: Counts of so many words are sent to every task; those of other words are joined.
NEAR_WORDS = 200_000
#: Words of a training stretch, and stretches worked on at once.
STRETCH, STRETCHES = 64, 2048
#: Stands for the end of a text.
END = 0
SYMBOLS = FREQUENT + 1 + ENDINGS


def tokens(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with the end of the text, and the ending class of each."""
    words, endings = word_and_ending_hashes(text, ENDING_BYTES)
    return (np.append(words.view(np.int64), END),
            np.append((endings % np.uint64(ENDINGS)).astype(np.int64), 0))


def _batch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [tokens(x.as_py()) for x in batch.column("text")] or [(np.empty(0, np.int64),) * 2]
        words, first, n = np.unique(np.concatenate([x[0] for x in parts]), return_index=True, return_counts=True)
        endings = np.concatenate([x[1] for x in parts])[first]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (words, endings, n)], ["word", "ending", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts, summed per batch before the shuffle."""
    return (docs.select("text").mapInArrow(_batch_counts, "word long, ending long, n long")
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


@dataclass(frozen=True)
class Vocabulary:
    """What every task knows of the training words: hashes of the most common
    ones in order, their counts and symbols (-1: by ending), the totals, and the
    base-10 logarithm of the weight of each ending's words."""
    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    total: int
    distinct: int
    ending_log: np.ndarray
    symbol_counts: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        ends = F.when(F.col("word") == END, 0).otherwise(1)
        near = counts.orderBy(ends, F.desc("n"), "word").limit(NEAR_WORDS).toPandas()
        near["symbol"] = np.where(np.arange(len(near)) <= FREQUENT, np.arange(len(near)), -1)
        own = near[near.symbol >= 0]
        by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
        n, v = np.zeros(ENDINGS), np.zeros(ENDINGS)
        n[by_ending.ending], v[by_ending.ending] = by_ending.n, by_ending.v
        np.subtract.at(n, own.ending.to_numpy(), own.n.to_numpy())
        np.subtract.at(v, own.ending.to_numpy(), 1)
        symbol_counts = np.concatenate([np.zeros(FREQUENT + 1), n])
        symbol_counts[own.symbol] = own.n
        near = near.sort_values("word")
        return cls(near.word.to_numpy(np.int64), near.n.to_numpy(float), near.symbol.to_numpy(np.int64),
                   int(by_ending.n.sum()), int(by_ending.v.sum()), np.log10(n + 0.5 * (v + 1)), symbol_counts)

    def encode(self, text: str | None) -> dict:
        words, endings = tokens(text)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            near = self.words[at] == words
            counts, symbols = np.where(near, self.counts[at], 0), np.where(near, self.symbols[at], -1)
        else:
            near, counts, symbols = np.zeros(len(words), bool), np.zeros(len(words)), np.full(len(words), -1)
        rare = symbols < 0
        logs = np.log10(counts + 0.5)
        return {"symbols": np.where(rare, FREQUENT + 1 + endings, symbols).astype(np.uint16).tobytes(),
                "n_tokens": len(words), "n_near": int(near.sum()), "near_log": float(logs[near].sum()),
                "rare_log": float(logs[near & rare].sum() - self.ending_log[endings[rare]].sum()),
                "far": words[~near]}


ENCODED = ("doc_id long, held_out boolean, symbols binary, n_tokens long, n_near long, "
           "near_log double, rare_log double, far array<long>")


def _encode(vocabulary: Vocabulary):
    types = {"symbols": pa.binary(), "n_tokens": pa.int64(), "n_near": pa.int64(),
             "near_log": pa.float64(), "rare_log": pa.float64(), "far": pa.list_(pa.int64())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [vocabulary.encode(x.as_py()) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("held_out"),
                 *[pa.array([r[name] for r in rows], kind) for name, kind in types.items()]],
                ["doc_id", "held_out", *types])
    return run


@dataclass(frozen=True)
class Hmm:
    start: np.ndarray  # by state
    moves: np.ndarray  # from state x to state
    emits: np.ndarray  # symbol x state

    @classmethod
    def first(cls, symbol_counts: np.ndarray, states: int) -> Hmm:
        """States that differ by chance, each inclined to stay."""
        share = np.random.default_rng(11).lognormal(0, 0.7, (SYMBOLS, states)) * cls.shares(symbol_counts)[:, None]
        moves = np.full((states, states), 0.1 / max(states - 1, 1))
        np.fill_diagonal(moves, 0.9)
        return cls(np.full(states, 1 / states), moves / moves.sum(axis=1, keepdims=True), share / share.sum(axis=0))

    @staticmethod
    def shares(symbol_counts: np.ndarray) -> np.ndarray:
        return (symbol_counts + 0.5) / (symbol_counts + 0.5).sum()

    def log10_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Of whole symbol sequences, all texts one step at a time."""
        lengths = np.array([len(x) for x in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        first = (np.cumsum(lengths) - lengths)[order]
        flat, active = np.concatenate(texts), np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        state, out = np.tile(self.start, (len(texts), 1)), np.zeros(len(texts))
        for t, n in enumerate(active):
            state = (state[:n] @ self.moves if t else state[:n]) * self.emits[flat[first[:n] + t]]
            scale = state.sum(axis=1)
            out[:n] += np.log10(scale)
            state /= scale[:, None]
        result = np.empty(len(texts))
        result[order] = out
        return result

    def expected_counts(self, symbols: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Expected emissions (a row for each symbol), moves (a row for each
        state) and starts (the last row) in stretches of equal length."""
        n, length = symbols.shape
        states = len(self.start)
        emits = np.where(real[:, :, None], self.emits[symbols], 1.0)
        forward = np.empty(emits.shape)
        state = np.tile(self.start, (n, 1))
        for t in range(length):
            state = (state @ self.moves if t else state) * emits[:, t]
            state = forward[:, t] = state / state.sum(axis=1, keepdims=True)
        out = np.zeros((SYMBOLS + states + 1, states))
        chance, backward = np.empty(emits.shape), np.ones((n, states))
        for t in range(length - 1, -1, -1):
            both = forward[:, t] * backward
            chance[:, t] = both / both.sum(axis=1, keepdims=True)
            if t:
                ahead = emits[:, t] * backward
                backward = ahead @ self.moves.T
                scale = real[:, t] / (forward[:, t - 1] * backward).sum(axis=1)
                out[SYMBOLS:-1] += self.moves * ((forward[:, t - 1] * scale[:, None]).T @ ahead)
                backward /= backward.sum(axis=1, keepdims=True)
        out[-1] = chance[:, 0].sum(axis=0)
        flat, kept = symbols[real], chance[real]
        for s in range(states):
            out[:SYMBOLS, s] = np.bincount(flat, kept[:, s], SYMBOLS)
        return out


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint16) for x in batch.column("symbols")]


def _expected(model: Hmm):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SYMBOLS + len(model.start) + 1, len(model.start)))
        for batch in batches:
            pieces = [x[k:k + STRETCH] for x in _texts(batch) for k in range(0, len(x), STRETCH)]
            for k in range(0, len(pieces), STRETCHES):
                part = pieces[k:k + STRETCHES]
                real = np.arange(STRETCH) < np.array([len(x) for x in part])[:, None]
                symbols = np.zeros(real.shape, np.int64)
                symbols[real] = np.concatenate(part)
                total += model.expected_counts(symbols, real)
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows), *[pa.array(total[rows, s]) for s in range(total.shape[1])]],
            ["row", *[f"s{s}" for s in range(total.shape[1])]])
    return run


def baum_welch(encoded: DataFrame, symbol_counts: np.ndarray, states: int = STATES,
               iterations: int = ITERATIONS) -> Hmm:
    """Learn the states from every encoded text."""
    model, shares = Hmm.first(symbol_counts, states), Hmm.shares(symbol_counts)
    names = [f"s{s}" for s in range(states)]
    schema = ", ".join(["row long", *[f"{x} double" for x in names]])
    for _ in range(iterations):
        sums = (encoded.select("symbols").mapInArrow(_expected(model), schema)
                .groupBy("row").agg(*[F.sum(x).alias(x) for x in names]).toPandas())
        total = np.zeros((SYMBOLS + states + 1, states))
        total[sums["row"]] = sums[names]
        emits = total[:SYMBOLS] + shares[:, None]
        moves, start = total[SYMBOLS:-1] + 0.1, total[-1] + 0.1
        model = Hmm(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    return model


def _likelihoods(model: Hmm):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.log10_likelihoods(_texts(batch)) if batch.num_rows else np.empty(0)
            kept = [c for c in batch.schema.names if c != "symbols"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(scores)], [*kept, "hmm_log"])
    return run


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score.

    ``docs`` has doc_id, text and held_out; the model learns from the rows that
    aren't held out.  Tokens are the words and one end, so a null or empty text
    has one token.  Both scores are base-10 logarithms of the text's
    probability: base_score by word counts alone, score by the model.  Rows
    without a doc_id are left out; a null held_out counts as held out.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text", F.coalesce("held_out", F.lit(True)).alias("held_out"))
    counts = checkpointed(word_counts(docs.where("NOT held_out")))
    vocabulary = Vocabulary.of(counts)
    encoded = checkpointed(docs.mapInArrow(_encode(vocabulary), ENCODED).withColumn("row", F.monotonically_increasing_id()))
    model = baum_welch(encoded.where("NOT held_out"), vocabulary.symbol_counts)

    far = (encoded.select("row", F.explode("far").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
           .join(counts.select("word", "n"), "word", "left").groupBy("row")
           .agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("far_log"),
                F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_far")))
    near = encoded.select("row", "doc_id", "held_out", "symbols", "n_tokens", "n_near", "near_log", "rare_log").mapInArrow(
        _likelihoods(model), "row long, doc_id long, held_out boolean, n_tokens long, n_near long, near_log double, "
                             "rare_log double, hmm_log double")
    far_log = F.coalesce("far_log", F.lit(0.0))
    weight = float(np.log10(vocabulary.total + 0.5 * (vocabulary.distinct + 1)))
    return near.join(far, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_near") + F.coalesce("n_far", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("near_log") + far_log - F.col("n_tokens") * weight).alias("base_score"),
        (F.col("hmm_log") + F.col("rare_log") + far_log).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document, learned from four folds of five."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return score_documents(docs.select("doc_id", "text", (fold == 1).alias("held_out")))
