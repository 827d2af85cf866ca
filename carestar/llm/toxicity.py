"""Toxic passages and document scores from a linear-chain conditional random field.

Words and their first letters that are far more common in toxic than in clean
training documents label the words of toxic documents.  A two-state field
learns from these labelled words how strongly each feature and the state of
the word before speak for a toxic word.  Forward-backward marginals then give
each word's probability in its whole text; a document's score is the largest.

Words without any learned feature all act alike, so a run of them is one power
of a 2 x 2 matrix and only the words that matter are visited.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.storage import checkpointed
from carestar.llm.words import LOWER, PUNCTUATION, plain_word_hashes, run_hashes, word_spans

PREFIX_BYTES = 4
#: Labelled documents of each class that the field learns from, at most.
SAMPLE_PER_CLASS = 4000
#: A feature counts from so many toxic documents, and when it is so many times
#: likelier in them than in clean ones.
LEAST_DOCUMENTS, LEAST_RATIO = 4, 60
#: The chance that a harmless feature is spread like that must be below one in
#: so many times the documents of the sample.
CHANCE = 10
#: Words of a training window; after as many plain words the state before has no influence left.
WINDOW = 32
FORGOTTEN = 128

#: Copies are told by the least hash of their runs of so many words.
COPY_WORDS = 3

_PREFIX_SALT = np.uint64(0x5DEECE66D1234567)


def word_features(text: str | None) -> np.ndarray:
    """Two feature hashes for each word: the word and its first letters."""
    words, prefixes = plain_word_hashes(text, PREFIX_BYTES)
    return np.stack([words, prefixes ^ _PREFIX_SALT], axis=1)


@dataclass(frozen=True)
class Field:
    """features: sorted hashes; weights: theirs, with 0 at the end for none;
    bias: of any toxic word; moves[i, j]: factor for state j after state i."""
    features: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.features):
            return np.zeros(hashes.shape, np.int64)
        at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        return np.where(self.features[at] == hashes, at, len(self.features))

    def marginals(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the words with a learned feature, and their probabilities of being toxic."""
        known = self.lookup(word_features(text))
        at = np.flatnonzero((known < len(self.features)).any(axis=1))
        if not len(at):
            return at, np.empty(0)
        plain = self.moves * [1.0, np.exp(self.bias)]
        runs = self._runs(plain)
        gaps = np.minimum(np.diff(np.concatenate([[-1], at, [len(known)]])) - 1, FORGOTTEN)
        emits = np.exp(np.clip(self.bias + self.weights[known[at]].sum(axis=1), -50, 50))
        forward, state = np.empty((len(at), 2)), np.array([1.0, 0.0])
        for k, toxic in enumerate(emits):
            state = state @ runs[gaps[k]] @ self.moves * [1.0, toxic]
            state = forward[k] = state / state.sum()
        backward = runs[gaps[-1]].sum(axis=1)
        out = np.empty(len(at))
        for k in range(len(at) - 1, -1, -1):
            both = forward[k] * backward
            out[k] = both[1] / both.sum()
            backward = runs[gaps[k]] @ (self.moves @ (np.array([1.0, emits[k]]) * backward))
            backward = backward / backward.sum()
        return at, out

    def _runs(self, plain: np.ndarray) -> list[np.ndarray]:
        runs = [np.eye(2)]
        for _ in range(FORGOTTEN):
            step = runs[-1] @ plain
            runs.append(step / step.sum())
        return runs

    def plain_probability(self) -> float:
        """Of a word without learned features in a clean text."""
        toxic = self.moves[0, 1] * np.exp(self.bias)
        return float(toxic / (self.moves[0, 0] + toxic))


def fit_field(known: np.ndarray, toxic: np.ndarray, weight: np.ndarray, features: np.ndarray,
              steps: int = 150, rate: float = 0.2, penalty: float = 0.05) -> Field:
    """Maximise the penalised likelihood of labelled windows by gradient steps.

    known: window x word x 2 feature indexes; toxic: window x word labels.
    """
    n = len(features)
    theta = np.zeros(n + 1 + 4)  # feature weights, bias, moves
    theta[n] = -3.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    before = np.concatenate([np.zeros((len(toxic), 1), int), toxic[:, :-1]], axis=1)
    for step in range(1, steps + 1):
        weights, moves = np.append(theta[:n], 0.0), np.exp(theta[n + 1:].reshape(2, 2))
        emits = np.stack([np.ones(toxic.shape), np.exp(theta[n] + weights[known].sum(axis=2))], axis=2)
        forward = np.empty(emits.shape)
        state = np.tile([1.0, 0.0], (len(toxic), 1))
        for t in range(toxic.shape[1]):
            state = (state @ moves) * emits[:, t]
            state = forward[:, t] = state / state.sum(axis=1, keepdims=True)
        backward = np.ones((len(toxic), 2))
        gradient = np.zeros_like(theta)
        counts = np.zeros((2, 2))
        error = np.empty(toxic.shape)
        for t in range(toxic.shape[1] - 1, -1, -1):
            both = forward[:, t] * backward
            error[:, t] = toxic[:, t] - both[:, 1] / both.sum(axis=1)
            ahead = emits[:, t] * backward
            past = forward[:, t - 1] if t else np.tile([1.0, 0.0], (len(toxic), 1))
            pair = past[:, :, None] * moves * ahead[:, None, :]
            counts -= (weight[:, None, None] * pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            backward = ahead @ moves.T
            backward /= backward.sum(axis=1, keepdims=True)
        np.add.at(counts, (before, toxic), np.broadcast_to(weight[:, None], toxic.shape))
        error *= weight[:, None]
        gradient[:n] = sum(np.bincount(known[:, :, k].ravel(), error.ravel(), n + 1)[:n] for k in (0, 1))
        gradient[n], gradient[n + 1:] = error.sum(), counts.ravel()
        gradient -= penalty * theta
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        theta = theta + rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return Field(features, np.append(theta[:n], 0.0), float(theta[n]), np.exp(theta[n + 1:].reshape(2, 2)))


def _copy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal for copies of a text, edited ones included with few exceptions."""
    for batch in batches:
        keys = []
        for text in batch.column("text"):
            words = plain_word_hashes(text.as_py(), PREFIX_BYTES)[0]
            keys.append(int(run_hashes(words, min(COPY_WORDS, len(words))).view(np.int64).min()) if len(words) else 0)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(keys, pa.int64())], ["doc_id", "text", "toxic", "copy_key"])


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = [np.unique(word_features(x.as_py())) for x in batch.column("text")]
        toxic = np.repeat(np.asarray(batch.column("toxic")), [len(x) for x in own])
        features, at = np.unique(np.concatenate(own) if own else np.empty(0, np.uint64), return_inverse=True)
        bad = np.bincount(at, toxic, len(features)).astype(np.int64)
        every = np.bincount(at, minlength=len(features))
        yield pa.RecordBatch.from_arrays(
            [pa.array(features.view(np.int64)), pa.array(bad), pa.array(every - bad)], ["feature", "bad", "good"])


def _labelled_windows(features: np.ndarray):
    """Windows of the sample as feature indexes; the many without any learned
    feature are counted, not listed."""
    field = Field(features, np.zeros(len(features) + 1), 0.0, np.ones((2, 2)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, labels, plain = [], [], 0
            for text, toxic in zip(batch.column("text"), batch.column("toxic")):
                known = field.lookup(word_features(text.as_py()))
                fill = -len(known) % WINDOW
                known = np.pad(known, ((0, fill), (0, 0)), constant_values=len(features)).reshape(-1, WINDOW * 2)
                told = (known < len(features)).any(axis=1)
                out += known[told].tolist()
                labels += [toxic.as_py()] * int(told.sum())
                plain += int((~told).sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array([*out, []], pa.list_(pa.int64())), pa.array([*labels, 0], pa.int32()),
                 pa.array([1] * len(out) + [plain], pa.int64())], ["known", "toxic", "n"])
    return run


def unlikelihood(bad: str, good: str, n_bad: int, n_good: int) -> Column:
    """A bound (Chernoff's) on how unlikely so many toxic documents are among
    those with a feature, if it has nothing to do with toxicity: the chance is
    at most e to the minus this."""
    every = F.col(bad) + F.col(good)

    def part(own: str, n: int) -> Column:
        expected = every * (max(n, 1) / max(n_bad + n_good, 1))
        return F.when(F.col(own) > 0, F.col(own) * F.log(F.col(own) / expected)).otherwise(0.0)

    return part(bad, n_bad) + part(good, n_good)


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Field:
    """A field learned from at most ``per_class`` toxic and as many clean
    documents, chosen by a hash of the doc_id.  Copies in this sample count
    once; else the ordinary words of a toxic text with many copies would seem toxic.

    Without toxic labels it has no features and every score is the same low one.
    """
    clean = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    pick = [clean.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    labelled = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(pick[0].union(pick[1])), "doc_id")
    sample = checkpointed(
        labelled.mapInArrow(_copy_keys, "doc_id long, text string, toxic int, copy_key long")
        .groupBy("toxic", "copy_key").agg(F.min_by("text", "doc_id").alias("text")).select("text", "toxic"))
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_bad, n_good = sizes.get(1, 0), sizes.get(0, 0)
    told = (F.col("bad") >= LEAST_DOCUMENTS) & (F.col("bad") * n_good >= LEAST_RATIO * n_bad * F.col("good")) & (
        unlikelihood("bad", "good", n_bad, n_good) >= math.log(CHANCE * max(n_bad + n_good, 1)))
    chosen = (sample.mapInArrow(_feature_counts, "feature long, bad long, good long")
              .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
              .where(told).select("feature").collect())
    features = np.sort(np.array([r.feature for r in chosen], np.int64).view(np.uint64))
    rows = sample.mapInArrow(_labelled_windows(features), "known array<long>, toxic int, n long").collect()
    none = [len(features)] * (WINDOW * 2)
    known = np.array([r.known for r in rows if r.known] + [none]).reshape(-1, WINDOW, 2)
    told = np.array([r.toxic for r in rows if r.known] + [0])
    weight = np.array([1.0] * (len(known) - 1) + [max(1.0, sum(r.n for r in rows if not r.known))])
    toxic = (known < len(features)).any(axis=2) & (told[:, None] == 1)
    return fit_field(known, toxic.astype(int), weight, features)


def passages(text: str, at: np.ndarray) -> list[dict]:
    """Character offsets of the words with these indexes."""
    data = text.encode("utf-8", "surrogatepass").translate(LOWER)
    starts, ends = word_spans(data, PUNCTUATION)
    letters = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    return [{"start": int(letters[starts[k]]) - 1, "end": int(letters[ends[k] - 1])} for k in at]


def score(docs: DataFrame, field: Field) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and toxic_words, the start
    and end of each word that is likelier toxic than not.

    Only the text is used.  Null, empty and wordless texts get the score of a
    plain word.
    """
    lowest = field.plain_probability()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, found = [], []
            for value in batch.column("text"):
                text = value.as_py()
                at, likely = field.marginals(text)
                scores.append(float(max(likely.max(), lowest)) if len(at) else lowest)
                bad = at[likely >= 0.5]
                found.append(passages(text, bad) if len(bad) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(scores, pa.float64()),
                 pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "score", "toxic_words"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, score double, toxic_words array<struct<start: long, end: long>>")


def held_out(folds: int, fold: int):
    """Whether a document belongs to the fold that training leaves out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds of five."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(5, 0))
    return score(docs, train(docs, labels)).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
