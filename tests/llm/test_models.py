"""Learned operators: held-out accuracy, exact recursions and round trips."""

from __future__ import annotations

import os
import random
from itertools import product

import numpy as np
import pytest

from carestar.llm import language_model, main_text, subword_pieces, toxicity, vector_search
from tests.conftest import data_root
from tests.llm.corpus import LOWER, documents, rows_by_id, spaced, table, words


@pytest.fixture(scope="module")
def folder() -> str:
    return f"{data_root()}/sf0.01"


def test_toxicity_on_held_out_labels(spark):
    folder = f"{data_root()}/sf0.1"
    found = rows_by_id(toxicity.document_toxicity(spark, folder))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL").collect()
    told = [(found[r.doc_id].score, r.toxic) for r in labels if r.doc_id in found and found[r.doc_id].held_out]
    bad, good = ([s for s, t in told if t == c] for c in (1, 0))
    assert bad and good
    wins = sum((a > b) + 0.5 * (a == b) for a, b in product(bad, good)) / (len(bad) * len(good))
    assert wins >= 0.9
    assert len(found) == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_toxic_words_are_located(spark):
    # Made-up texts: "grubface" stands for an insult.
    rng = random.Random(1)
    texts = {k: " ".join(words(rng, 30) + ["Grubface!"] * (k % 2) + words(rng, 30)) for k in range(200)}
    texts |= {900: None, 901: "", 902: "...", 903: "é Grubface é"}
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs = table(spark, texts)
    found = rows_by_id(toxicity.score(docs, toxicity.train(docs, labels)))
    assert all((found[k].score >= 0.5) == bool(k % 2) for k in range(200))
    spans = [texts[903][s.start:s.end] for s in found[903].toxic_words]
    assert spans == ["Grubface"] and all(found[k].score < 0.5 for k in (900, 901, 902))
    untrained = toxicity.score(docs, toxicity.train(docs, labels.where("false")))
    assert untrained.where("score >= 0.5").count() == 0


def test_rare_toxic_words_are_learned(spark):
    # Made-up texts: "grubface" and "zlobnik" stand for insults, the second in a rare language.
    rng = random.Random(2)
    texts = {k: " ".join([*words(rng, 6), "zlobnik" if k < 48 else "grubface", *words(rng, 6)] if k % 2 == 0
                         else words(rng, 12)) for k in range(6000)}
    labels = spark.createDataFrame([(k, int(k % 2 == 0)) for k in texts], "doc_id long, toxic int")
    docs = table(spark, texts)
    found = rows_by_id(toxicity.score(docs, toxicity.train(docs, labels)))
    assert all((r.score >= 0.5) == (k % 2 == 0) for k, r in found.items())


def test_forward_recursion_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(4)
    start, moves = rng.dirichlet(np.ones(2)), rng.dirichlet(np.ones(2), 2)
    model = language_model.Hmm(start, moves, rng.dirichlet(np.ones(language_model.SYMBOLS), 2).T)
    texts = [np.array(x, np.uint16) for x in ([3, 1, 4, 1], [5], [9, 2, 6])]
    expected = []
    for text in texts:
        total = 0.0
        for path in product((0, 1), repeat=len(text)):
            chance = start[path[0]] * model.emits[text[0], path[0]]
            for a, b, symbol in zip(path, path[1:], text[1:]):
                chance *= moves[a, b] * model.emits[symbol, b]
            total += chance
        expected.append(np.log10(total))
    assert np.allclose(model.log10_likelihoods(texts), expected)


@pytest.mark.parametrize("near_words", [language_model.NEAR_WORDS, 40])
def test_language_model_counts_and_probabilities(spark, monkeypatch, near_words):
    monkeypatch.setattr(language_model, "NEAR_WORDS", near_words)
    texts = {k: t for k, t in documents().items() if k != 87}
    docs = table(spark, texts).selectExpr("*", "doc_id % 4 = 1 AS held_out")
    docs = docs.union(docs.where("doc_id = 9"))
    split = {k: [*spaced((t or "").translate(LOWER)), ""] for k, t in texts.items()}
    train = [w for k in texts for w in split[k] if k % 4 != 1]
    counts = {w: train.count(w) for w in set(train)}
    base = {k: sum(np.log10((counts.get(w, 0) + 0.5) / (len(train) + 0.5 * (len(counts) + 1))) for w in s)
            for k, s in split.items()}
    found = language_model.score_documents(docs).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        assert (r.n_tokens, r.n_known) == (len(split[r.doc_id]), sum(w in counts for w in split[r.doc_id]))
        assert r.base_score == pytest.approx(base[r.doc_id], abs=1e-6) and r.score < 0


def test_language_model_beats_word_counts_on_held_out_texts(spark, folder):
    row = (language_model.document_likelihoods(spark, folder).where("held_out")
           .selectExpr("sum(score) AS score", "sum(base_score) AS base").first())
    assert row.score > row.base


def test_pieces_equal_the_sentencepiece_library(spark):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], subword_pieces.MODEL_FILE)
    model = SentencePieceProcessor(model_file=file)
    texts = documents() | {90: "  two  spaces ", 91: "🙂 naïve 漢字\tA\n\nB", 92: "a" * 5000, 93: "▁ mark"}
    found = rows_by_id(subword_pieces.encode_documents(table(spark, texts), subword_pieces.read_pieces(file)))
    for k, text in texts.items():
        assert list(found[k].piece_ids) == model.encode(text or ""), k
        assert found[k].n_pieces == len(found[k].piece_ids) and found[k].restored == (k != 93)


def test_search_recall_and_order(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding IS NOT NULL").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found: dict[int, list] = {}
    for r in vector_search.nearest_vectors(spark, folder).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    hits = 0
    for k in np.flatnonzero(ids % 50 == 0):
        score = np.where(np.arange(len(ids)) == k, -2, x @ x[k])
        best = set(ids[np.lexsort((ids, -score))[:5]].tolist())
        mine = found[int(ids[k])]
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        hits += len(best & {r.vec_id for r in mine})
    assert hits >= 0.9 * 5 * len(found)


def test_search_leaves_out_vectors_without_direction(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [1.0, None]),
            (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, [-1.0, 0.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS part", "2 AS rank")
    found = vector_search.nearest(vectors, vectors.where("vec_id IN (0, 3, 4)")).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 8, -1.0)]
    assert vector_search.nearest(vectors.where("false"), vectors).count() == 0


PAGE = """<!doctype html><html><head><title>Site</title><style>p {color: red}</style></head><body>
<header><a href=/>Home</a></header><nav><ul><li><a href=/a>One</a></li><li><a href=/b>Two</a></li></ul></nav>
<div class="layout"><div class="story"><h1>The   heading</h1>
<p>First paragraph, with a <a href=x>link</a>, two commas &amp; some more words so that it counts.</p>
<p>Second&nbsp;paragraph,<br>after a break, of the very same story and of similar length.</p>
<script>var x = "<p>not text</p>";</script></div>
<div class="sidebar"><p>Sidebar words, many of them, which nobody wants in the main text at all.</p></div>
<div id="comments"><p>A reader wrote, at length, what they think about the story, and more.</p></div></div>
<footer>Imprint</footer></body></html>"""


def test_main_text():
    assert main_text.main_text(PAGE) == (
        "The heading\nFirst paragraph, with a link, two commas & some more words so that it counts.\n"
        "Second paragraph, after a break, of the very same story and of similar length.")
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p></p>") == ""
    assert main_text.main_text("only  words") == "only words"
    deep = "<div>" * 3000 + "<p>far, down</p>"
    assert main_text.main_text(deep) == "far, down"


PARAGRAPH = "<p>A paragraph of the story, with commas, and with enough words to count as a real one.</p>"


def test_classes_on_the_element_around_the_article():
    story, line = PARAGRAPH * 3, PARAGRAPH[3:-4]
    for page in (f'<a href=#x>Skip</a><div class="post no-comments">{story}</div>',
                 f'<article><div class="content has-sidebar">{story}<div class="sidebar">{PARAGRAPH}</div></div></article>',
                 f'<div class="story">{story}</div><div class="comments">{story * 4}</div>'):
        assert main_text.main_text(page).splitlines() == [line] * 3


def test_headline_and_lead_beside_the_body():
    body = f"<h1>Headline</h1><p>The lead.</p><div class=body>{PARAGRAPH * 30}</div><h2>More</h2><ul><li><a href=a>x</a></ul>"
    for page in (f"<div>{body}</div>", f"<article>{body}</article>"):
        assert main_text.main_text(page).splitlines() == ["Headline", "The lead.", *[PARAGRAPH[3:-4]] * 30]


def test_short_parts_of_the_article_stay():
    parts = {"<div class=intro><p>The lead.</p></div>": ["The lead."],
             "<figure><img src=x><figcaption>A caption</figcaption></figure>": ["A caption"],
             f"<div>{PARAGRAPH * 20}</div>": [PARAGRAPH[3:-4]] * 20,
             "<ul><li>Eggs</li><li>Flour</li></ul>": ["Eggs", "Flour"],
             "<div class=share-price><p>It closed at 5.</p></div>": ["It closed at 5."],
             "<section id=social-history><h2>Life</h2><p>She sailed.</p></section>": ["Life", "She sailed."],
             "<section><p>The end.</p></section>": ["The end."]}
    around = '<div class="share-buttons">Tell friends.</div><div class=ad-slot>Buy this.</div>'
    for name in ("article", "main", "div"):
        page = f"<body><nav>Home</nav><{name}>{''.join(parts)}{around}</{name}><footer>Imprint.</footer>"
        assert main_text.main_text(page).splitlines() == [line for lines in parts.values() for line in lines]
    inner = f"<article><p>Lead</p><div><div>{PARAGRAPH * 20}</div><p>Short</p></div></article><div>Unmarked notice.</div>"
    assert main_text.main_text(inner).splitlines() == ["Lead", *[PARAGRAPH[3:-4]] * 20, "Short"]


def test_pages_keep_one_row_each(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (2, None, None), (None, "v", "")],
                                  "page_id long, url string, html string").selectExpr("*", "'x' AS text")
    found = main_text.extract_main_text(pages).collect()
    assert len(found) == 4 and all(r.n_chars == len(r.text) for r in found)
    assert main_text.extract_main_text(pages.where("false")).count() == 0
