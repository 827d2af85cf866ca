"""The corpus pipeline on a small corpus with one case for each stage."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.corpus import words


def test_cut_texts_keep_their_lines(spark, scratch):
    passage = " ".join(words(random.Random(9), 60))
    texts = {1: passage, 2: f"def a():\n\treturn  1\n\n{passage}\n    the end\n", 3: f"{passage}\n{passage} é\n"}
    docs = spark.createDataFrame([(k, t, None, "web", len(t)) for k, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, scratch).collect()}
    assert {k: r.text for k, r in found.items()} == {
        1: passage, 2: "def a():\n\treturn  1\n\n\n    the end\n", 3: " é\n"}
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_near_duplicates_are_dropped_without_a_broadcast(spark, scratch):
    """What is broadcast goes through the driver's memory, and here it grows with the documents."""
    rng = random.Random(4)
    base = words(rng, 60)
    texts = {k: " ".join([*base[:60 - k % 20], *words(rng, k % 20)]) for k in range(60)} | {60: " ".join(words(rng, 60)), 61: None}
    docs = spark.createDataFrame([(k, t, None, "web", len(t or "")) for k, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")
    try:
        kept = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert {0, 60, 61} <= kept and not kept & {1, 2, 20, 40}


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, scratch):
    # Made-up texts: "grubface" stands for an insult.
    rng = random.Random(8)
    texts = {k: " ".join(words(rng, 40) + ["grubface"] * (k < 20) + words(rng, 40)) for k in range(80)}
    passage, item = " ".join(words(rng, 60)), " ".join(words(rng, 15))
    texts |= {100: texts[50], 101: f"{texts[51]} more", 102: " ".join([*words(rng, 40), passage]), 103: " ".join([passage, *words(rng, 40)]),
              104: f"before {item} after", 105: None, 106: "", 107: "a few words"}
    spark.createDataFrame([(k, t, None, "web", len(t or "")) for k, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k < 20)) for k in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    encoded = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(encoded) == set(texts) - set(range(20)) - {100, 101, 104}
    assert all(r.restored for r in encoded.values())
    assert encoded[103].n_pieces < 0.6 * encoded[102].n_pieces
