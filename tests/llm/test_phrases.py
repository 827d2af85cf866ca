"""Phrase mining against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from carestar.llm import phrases
from tests.llm.corpus import LOWER


def plain_collocations(rows: list[tuple], least: int, longest: int) -> dict[tuple[str, str], tuple]:
    counts: Counter = Counter()
    totals: Counter = Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(w)
            counts.update((lang or "und", tuple(w[i:i + n])) for n in range(1, longest + 1) for i in range(len(w) - n + 1))
    found = {key: f for key, f in counts.items() if len(key[1]) > 1 and f >= least}
    within: dict[tuple, int] = {}
    for (lang, w), f in found.items():
        for n in range(2, len(w)):
            for i in range(len(w) - n + 1):
                key = (lang, w[i:i + n])
                within[key] = max(within.get(key, 0), f)
    out = {}
    for (lang, w), a in found.items():
        if 100 * within.get((lang, w), 0) < 80 * a:
            score, cut = min((2_000_000 * a // (counts[lang, w[:k]] + counts[lang, w[k:]]), k) for k in range(1, len(w)))
            out[lang, " ".join(w)] = (a, counts[lang, w[:cut]], counts[lang, w[cut:]], totals[lang], score)
    return out


def corpus() -> list[tuple]:
    """Made-up texts with set phrases, overlapping repeats, odd spaces and the same words in two languages."""
    rng = random.Random(6)
    vocabulary = [f"w{k}" for k in range(25)] + ["New York", "as\twell  as", "État-major général", "a a a", "x, y"]
    rows = [(k, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 60))) + rng.choice(["", ".", "\n", "  "]), rng.choice(["en", "fr", None]))
            for k in range(400)]
    return rows + [(400, None, "en"), (401, "", None), (402, " \t.,", "en"), (None, "new york", "en"), (403, "a " * 3000, "fr"),
                   (7, "New York", "en"), (7, "New York", "en")]


@pytest.mark.parametrize("least, longest, block", [(30, 4, phrases.BLOCK), (8, 4, 50), (5, 3, 1000)])
def test_collocations_equal_plain_counting(spark, monkeypatch, least, longest, block):
    rows = corpus()
    monkeypatch.setattr(phrases, "BLOCK", block)
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS words", "'x' AS phrase").repartition(5)
    found = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in phrases.collocations(df, least, longest).collect()}
    assert found == plain_collocations(rows, least, longest) and len(found) > 10


def test_phrases_missing_from_the_sample_are_found(spark, monkeypatch):
    """No document is drawn, so every phrase comes from a later pass."""
    rows = corpus()
    monkeypatch.setattr(phrases, "SAMPLE", 1 << 40)
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in phrases.collocations(df).collect()}
    assert found == plain_collocations(rows, 30, 4)


def test_scores_beyond_64_bits_are_exact(spark):
    huge = 9_000_000_000_000_001
    counts = spark.createDataFrame([("en", 2, "a b", huge), ("en", 1, "a", huge), ("en", 1, "b", huge + 1)],
                                   "lang string, words int, phrase string, f long")
    assert phrases.scored_phrases(counts).first().score == 2_000_000 * huge // (2 * huge + 1)


def test_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
