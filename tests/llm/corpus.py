"""Small invented corpora for the tests, with copies, shared passages and odd rows."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

VOCABULARY = [f"{a}{b}" for a in ("lor", "vel", "mit", "san", "quo", "zür", "Ta", "pri") for b in ("em", "a", "is", "onde", "ø", "ul")]


LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def words(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(VOCABULARY) + str(rng.randrange(40)) for _ in range(n)]


def documents() -> dict[int, str | None]:
    """Texts by doc_id: exact and edited copies, a chain of edits, passages that
    several documents share, and texts that are missing, empty, short or long."""
    rng = random.Random(3)
    texts: dict[int, str | None] = {k: " ".join(words(rng, rng.randrange(30, 200))) for k in range(1, 41)}
    for k in range(41, 49):
        texts[k] = texts[k - 40].upper()
    chain = words(rng, 120)
    for k in range(50, 58):  # each differs from the one before by one word
        texts[k] = " ".join(chain)
        chain[10 + 12 * (k - 50)] = f"edit{k}"
    passage, line = " ".join(words(rng, 63)), " ".join(words(rng, 49))
    for k in range(60, 75):
        texts[k] = "\n".join([" ".join(words(rng, 20)), passage if k % 2 else line, " ".join(words(rng, k))])
    texts |= {80: None, 81: "", 82: " \n\t ", 83: "one two three", 84: "One two three", 85: "ONE  two three", 86: "\x0b\x0c,;!",
              87: " ".join(words(rng, 40_000)), 88: "same " * 300, 89: "same " * 200}
    return texts


def table(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """A documents table whose other columns hold nulls and clash with names that operators use."""
    rows = [(k, t, None, "web", k, "x", 0.5) for k, t in texts.items()]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, words long, component string, score double").repartition(3)


def rows_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
