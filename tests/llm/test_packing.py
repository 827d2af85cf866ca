"""Packing: token ids, whole documents, gapless sequences and their number."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from carestar.llm import packing
from tests.llm.corpus import documents, table


@pytest.fixture(scope="module")
def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def test_ids_equal_the_tokenizers_library(vocabulary):
    encode, plain = packing.Encoder(vocabulary), Tokenizer.from_str(vocabulary)
    rng = random.Random(8)
    alphabet = " \n\t\x00\x0b\x1f\x85 'sll019²٣éßжあ한👍🏽́,.;<|>aZ"
    texts = ["", "<|endoftext|>", "a<|endoftext|> b<|endoftext", " " * 1_200_000 + "x", "^" * 50_000]
    texts += ["".join(rng.choices(alphabet, k=60)) for _ in range(500)]
    for text in texts:
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert encode(None).tolist() == []


@pytest.mark.parametrize("sequence, planned", [(1024, packing.PLANNED), (64, 40)])
def test_documents_survive_packing(spark, vocabulary, sequence, planned):
    texts = documents()
    plain = Tokenizer.from_str(vocabulary)
    whole = {k: [*plain.encode(t or "", add_special_tokens=False).ids, packing.END] for k, t in texts.items()}
    placed = packing.pack(table(spark, texts), vocabulary, sequence, with_ids=True, planned=planned).cache()
    rows = sorted(placed.collect(), key=lambda r: (r.doc_id, r.piece))
    joined: dict[int, list[int]] = {k: [] for k in texts}
    for r in rows:
        assert (r.start, r.length) == (len(joined[r.doc_id]), len(r.ids))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        assert r.length == sequence or r.piece == 0
        joined[r.doc_id] += r.ids
    assert joined == whole
    assert all(sum(r.doc_id == k for r in rows) == -(-len(ids) // sequence) for k, ids in whole.items())

    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for held in by_sequence.values():
        end = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= sequence
    sequences = {r.sequence_id: r.ids for r in packing.packed_sequences(placed).collect()}
    assert sequences == {k: [i for r in sorted(held, key=lambda r: r.offset) for i in r.ids] for k, held in by_sequence.items()}


def squares(gaps: list[int]) -> int:
    return sum(gaps.count(g) ** 2 for g in set(gaps) if g)


def test_each_piece_goes_where_squares_are_least():
    rng = random.Random(4)
    lengths = sorted((rng.randrange(1, 30) for _ in range(300)), reverse=True)
    bins, offsets, used = packing.place_by_squares(lengths, 30)
    gaps: list[int] = []
    for length, target, offset in zip(lengths, bins, offsets):
        options = [squares(gaps[:k] + [g - length] + gaps[k + 1:]) for k, g in enumerate(gaps) if g >= length]
        if target == len(gaps):
            assert not options
            gaps.append(30)
        assert offset == 30 - gaps[target]
        gaps[target] -= length
        assert not options or squares(gaps) == min(options)
    assert used == len(gaps)


@pytest.mark.parametrize("pieces", [5_000, 400_000])
def test_few_sequences_are_needed(pieces):
    rng = np.random.default_rng(2)
    lengths = np.clip(rng.lognormal(5.5, 1, pieces), 1, 1024).astype(int)
    histogram = dict(enumerate(np.bincount(lengths).tolist()))
    entries = packing.plan(histogram, planned=20_000)
    keys = entries["length"] << 48 | entries["first"]
    wanted = np.concatenate([(length << 48) + np.arange(n) for length, n in histogram.items()])
    at = np.searchsorted(keys, wanted, "right") - 1
    sequences = entries["into"][at] + (wanted & (1 << 48) - 1) - entries["first"][at]
    filled = np.bincount(sequences, wanted >> 48)
    assert (entries["length"][at] == wanted >> 48).all() and filled.max() <= 1024
    assert len(np.unique(sequences)) <= 1.005 * -(-lengths.sum() // 1024) + 1


def test_empty_table_has_no_pieces(spark, vocabulary):
    assert packing.pack(table(spark, {1: "x"}).where("false"), vocabulary).count() == 0
