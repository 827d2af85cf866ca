"""Phrases whose words occur together far more often than apart, per language.

Toivonen mining: a sample of the documents proposes frequent phrases.  A pass
over all documents then counts every phrase whose two longest parts were
proposed, which covers the proposals and their negative border.  Where a phrase
outside the proposals turns out frequent, longer phrases around it may have been
missed, so another pass counts those, until no frequent phrase is left outside.

These passes count 64-bit keys, because most phrases occur once and never need
their text.  The last pass counts the frequent ones by text, so that phrases
which share a key are told apart.  Proposals travel as a bitmap of fixed size;
where phrases share a bit, more are counted than necessary, and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.llm.storage import checkpointed
from carestar.llm.words import LOWER, mix, span_hashes, word_spans

LEAST, LONGEST = 30, 4
#: A longer phrase replaces the phrases in it that occur without it in less than a fifth of all cases.
COVERED_PERCENT = 80
TOP = 2000
NO_LANGUAGE = "und"
#: One in so many documents proposes phrases.
SAMPLE = 4
#: Share of the count expected in the sample at which a phrase is proposed.
LOWERED = 0.4
#: Bits of the bitmap: 16 MB.
BITS = 27
#: Bytes of text whose phrases are counted together.
BLOCK = 1 << 18
#: Copies of each part's count, so that a part of many phrases is looked up by many tasks.
SALTS = 16

_BREAK = np.zeros(256, bool)
_BREAK[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[[0x20, 0x09]] = True

def text_blocks(texts: Iterable[str | None], size: int) -> Iterator[bytes]:
    """The texts in lower case, joined and cut only where no phrase can go on."""
    held, total = [], 0
    for text in texts:
        data = (text or "").encode().translate(LOWER)
        while len(data) > size:
            end = size
            while end < len(data) and not _BREAK[data[end]]:
                end += 1
            yield data[:end]
            data = data[end:]
        if total + len(data) > size:
            yield b"\n".join(held)
            held, total = [], 0
        held.append(data)
        total += len(data) + 1
    yield b"\n".join(held)


def _spaced_words(data: bytes) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The words with one space after each, their starts and ends there, and the piece of text each is in."""
    starts, ends = word_spans(data, _BETWEEN)
    pieces = np.cumsum(_BREAK[np.frombuffer(data, np.uint8)], dtype=np.int32)[starts] if len(starts) else starts
    lengths = ends - starts + 1
    after = np.cumsum(lengths)
    index = np.arange(after[-1] if len(after) else 0) + np.repeat(starts - after + lengths, lengths)
    spaced = np.frombuffer(data + b" ", np.uint8)[index]
    spaced[after - 1] = 0x20
    return spaced.tobytes(), after - lengths, after - 1, pieces


def _texts_at(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    index = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    content = np.frombuffer(data, np.uint8)[index] if len(index) else np.empty(0, np.uint8)
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content))


def _is_set(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    places = (keys >> np.uint64(64 - BITS)).astype(np.int64)
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def _runs(data: bytes, language: int, longest: int) -> Iterator[tuple]:
    """By number of words, the key of each run of words and whether it is a phrase."""
    text, starts, ends, pieces = _spaced_words(data)
    sizes = [len(starts) - words for words in range(min(longest, len(starts)))]
    if sizes:
        # One call for all lengths, because each call goes over all bytes of the text.
        hashes = span_hashes(text, np.concatenate([starts[:n] for n in sizes]), np.concatenate([ends[-n:] for n in sizes]))
        keys = np.split(mix(hashes ^ np.uint64(language)), np.cumsum(sizes)[:-1])
    for k, n in enumerate(sizes):
        yield k + 1, keys[k], pieces[:n] == pieces[k:], (text, starts[:n], ends[k:])


def _by_key(longest: int, proposed: Broadcast | None, before: Broadcast | None):
    """Counts of the phrases with both parts in ``proposed``, unless both were in
    ``before`` already; without these bitmaps, of all phrases."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, then = (x and np.frombuffer(x.value, np.uint8) for x in (proposed, before))
        for _, language, block in _blocks(batches):
            parts_now = parts_then = None
            for words, keys, counted, _ in _runs(block, language, longest):
                if then is not None:
                    counted &= ~(parts_then[:-1] & parts_then[1:]) if words > 1 else False
                    parts_then = _is_set(then, keys)
                if now is not None:
                    counted &= parts_now[:-1] & parts_now[1:] if words > 1 else True
                    parts_now = _is_set(now, keys)
                found, counts = np.unique(keys[counted], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), words, np.int32)), pa.array(found.view(np.int64)), pa.array(counts)], ["words", "key", "f"])
    return run


def _by_text(longest: int, wanted: Broadcast):
    """Counts of the wanted phrases with their texts; a phrase of no words counts all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(wanted.value, np.uint8)
        for lang, language, block in _blocks(batches):
            for words, keys, phrase, (text, starts, ends) in _runs(block, language, longest):
                at = np.flatnonzero(phrase & _is_set(bitmap, keys))
                _, first, counts = np.unique(keys[at], return_index=True, return_counts=True)
                at = at[first]
                rows = [(words, _texts_at(text, starts[at], ends[at]), counts)]
                if words == 1:
                    rows.append((0, pa.array([""]), np.array([len(keys)])))
                for length, phrases, n in rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(n)), pa.array(np.full(len(n), length, np.int32)), phrases, pa.array(n)],
                        ["lang", "words", "phrase", "f"])
    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, int, bytes]]:
    """Blocks of text with their language and a number for it."""
    for batch in batches:
        for lang in batch.column("lang").unique():
            name = lang.as_py().encode()
            language = int(span_hashes(name, np.array([0]), np.array([len(name)]))[0])
            own = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            for block in text_blocks((text.as_py() for text in own), BLOCK):
                yield lang, language, block


def _frequent_keys(texts: DataFrame, longest: int, least: int, proposed: Broadcast | None = None,
                   before: Broadcast | None = None) -> DataFrame:
    return (texts.mapInArrow(_by_key(longest, proposed, before), "words int, key long, f long")
            .groupBy("words", "key").agg(F.sum("f").alias("f")).where(F.col("f") >= least))


def _bitmap(keys: DataFrame) -> np.ndarray:
    """The bits of the keys; tasks build the bitmap's pages, and only pages with a bit come to the driver."""
    bits = np.zeros(1 << (BITS - 3), np.uint8)
    bit = F.shiftrightunsigned("key", 64 - BITS) + 1
    pages = keys.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    for row in pages.collect():
        page = np.frombuffer(row["bits"], np.uint8)
        bits[(row["page"] - 1) * len(page):row["page"] * len(page)] = page
    return bits


def phrase_counts(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times or more
    in its language: lang, words, phrase and f.  A row of no words holds the
    number of all words of the language."""
    texts = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.xxhash64("doc_id").alias("draw"))
    sample = texts.where(F.pmod("draw", F.lit(SAMPLE)) == 0).select("text", "lang")
    texts, broadcast = texts.select("text", "lang"), docs.sparkSession.sparkContext.broadcast
    bits = _bitmap(_frequent_keys(sample, longest - 1, max(1, int(least * LOWERED / SAMPLE))))
    frequent, before, closed = np.zeros_like(bits), None, False
    while not closed:
        proposed = broadcast(bits.tobytes())
        keys = checkpointed(_frequent_keys(texts, longest, least, proposed, before))
        frequent |= _bitmap(keys)
        grown = bits | _bitmap(keys.where(F.col("words") < longest))
        closed, bits, before = (grown == bits).all(), grown, proposed
    return (texts.mapInArrow(_by_text(longest, broadcast(frequent.tobytes())), "lang string, words int, phrase string, f long")
            .groupBy("lang", "words", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("words") == 0)))


def _joined(words: str, start, length):
    return F.array_join(F.slice(words, start, length), " ")


def scored_phrases(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with their weakest cut: a (the phrase's count),
    l and r (those of its parts), cut (words of the first part) and score, which
    is ``2,000,000 * a / (l + r)`` rounded down."""
    many = counts.where("words > 1").withColumn("split", F.split("phrase", " "))
    cuts = many.select("lang", "words", "phrase", "f", "split", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    parts = cuts.select("lang", "words", "phrase", "f", "cut", F.explode(F.array(
        F.struct(F.lit(True).alias("first"), _joined("split", F.lit(1), F.col("cut")).alias("part")),
        F.struct(F.lit(False).alias("first"), _joined("split", F.col("cut") + 1, F.col("words") - F.col("cut")).alias("part")))).alias("p"))
    parts = parts.select("*", "p.*", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).alias("salt"))
    known = counts.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("f").alias("part_f"),
                                             F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)")).alias("salt"))
    sides = (parts.join(known, ["lang", "part", "salt"]).groupBy("lang", "words", "phrase", F.col("f").alias("a"), "cut")
             .agg(F.sum(F.when(F.col("first"), F.col("part_f"))).alias("l"), F.sum(F.when(~F.col("first"), F.col("part_f"))).alias("r")))
    score = F.expr("2000000BD * CAST(a AS DECIMAL(20, 0)) div (CAST(l AS DECIMAL(20, 0)) + CAST(r AS DECIMAL(20, 0)))")
    return (sides.groupBy("lang", "words", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
            .select("lang", "words", "phrase", "a", "weakest.*"))


def _without_covered(phrases: DataFrame) -> DataFrame:
    """The phrases that no longer phrase replaces."""
    lengths = phrases.where("words > 2").select(
        "lang", "a", "words", F.split("phrase", " ").alias("split"), F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inside = lengths.select("lang", "a", "split", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
    within = (inside.groupBy("lang", _joined("split", F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("within")))
    return (phrases.join(within, ["lang", "phrase"], "left")
            .where(F.expr(f"within IS NULL OR 100BD * within < {COVERED_PERCENT}BD * a")).drop("within"))


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """The phrases of each language: lang, words, phrase, a, score, cut, l, r and n (all words of the language).

    Texts are compared with A-Z in lower case, and phrases don't cross
    ``. , ; : ! ?`` or line breaks.  Phrases of two to ``longest`` words that
    occur ``least`` times count; those that mostly occur inside a longer one are
    left out.  A null language is ``und``; null and empty texts have no words,
    repeated rows count again, and other columns are ignored.
    """
    counts = checkpointed(phrase_counts(docs, least, longest))
    # One row per language.
    totals = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return _without_covered(checkpointed(scored_phrases(counts))).join(totals, "lang")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the whole ``documents`` table."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (collocations(spark.read.parquet(f"{folder}/documents.parquet"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
