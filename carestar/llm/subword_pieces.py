"""SentencePiece encoding and decoding of texts with a given BPE model.

The distinct words of a batch form one text with a suffix array.  Binary
search finds all occurrences of every piece of the vocabulary at once; each
occurrence is an edge from its first to its last position.  Edges are sorted
by position and relaxed: the last piece before a position is the one that
follows its own predecessor unchanged, that is, merging the two pieces' letters
in the model's order leaves the border between them.  This gives exactly the
pieces that merging the whole word would give.

Spaces become a mark at the front of the next word, no piece reaches from a
letter over a mark, and so words can be encoded one by one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, islice
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Characters of text whose words are indexed together.
SLICE = 4_000_000
#: Encoded words that a worker keeps for the next slice; beyond that it starts anew.
REMEMBERED = 500_000
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a model by id, each with its score; higher scores merge first."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(k), model.get_score(k)) for k in range(model.vocab_size())]


class Pieces:
    """A vocabulary prepared for encoding and decoding."""

    def __init__(self, scored: list[tuple[str, float]]) -> None:
        self.texts = pieces = [p for p, _ in scored]
        byte = {k: int(p[3:5], 16) for k, p in enumerate(pieces) if re.fullmatch("<0x[0-9A-F]{2}>", p)}
        self.byte_ids = {b: k for k, b in byte.items()}
        special = {"<unk>", "<s>", "</s>", "<pad>"}
        self.ids = {p: k for k, p in enumerate(pieces) if k not in byte and p not in special}
        self.costs = {p: -scored[k][1] for p, k in self.ids.items()}
        self.data = [bytes([byte[k]]) if k in byte else b"" if p in special else p.replace(MARK, " ").encode()
                     for k, p in enumerate(pieces)]
        self.longest = max(map(len, self.ids), default=1)
        self.unknown = len(pieces)  # an edge over a letter that no piece has
        self.codes = np.zeros((len(self.ids), self.longest), np.int64)
        self.sizes = np.array([len(p) for p in self.ids], np.int64)
        for row, p in enumerate(self.ids):
            self.codes[row, :len(p)] = [ord(c) for c in p]
        self.numbers = np.array(list(self.ids.values()), np.int64)
        self.borders, self.holds = np.array([-1]), np.array([True])
        self._forget()

    def border_holds(self, left: int, right: int) -> bool:
        """Whether merging the letters of two pieces keeps the border between them."""
        if self.unknown in (left, right):
            return True
        parts, border = [*self.texts[left], *self.texts[right]], len(self.texts[left])
        while True:
            least, at = min(((self.costs.get(a + b, inf), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))),
                            default=(inf, 0))
            if least == inf:
                return True
            if at + 1 == border:
                return False
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            border -= at + 1 < border

    def borders_hold(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The same for arrays; each pair of pieces is merged once in a worker's life."""
        keys = left * (self.unknown + 1) + right
        at = np.minimum(np.searchsorted(self.borders, keys), len(self.borders) - 1)
        new = np.unique(keys[self.borders[at] != keys])
        if len(new):
            found = [self.border_holds(*divmod(k, self.unknown + 1)) for k in new.tolist()]
            place = np.searchsorted(self.borders, new)
            self.borders, self.holds = np.insert(self.borders, place, new), np.insert(self.holds, place, found)
            at = np.searchsorted(self.borders, keys)
        return self.holds[at]

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and vocabulary row of every occurrence of a piece in a text of
        code points, by binary search in its suffix array."""
        letters = np.unique(text)
        bits = max(1, int(len(letters)).bit_length())
        per_key = 62 // bits
        keys = -(-self.longest // per_key)
        coded = np.concatenate([np.searchsorted(letters, text) + 1, np.zeros(keys * per_key, np.int64)])

        def pack(columns: list[np.ndarray]) -> list[np.ndarray]:
            out = []
            for k in range(0, len(columns), per_key):
                key = np.zeros_like(columns[0])
                for column in columns[k:k + per_key]:
                    key = (key << bits) | column
                out.append(key)
            return out

        suffixes = pack([coded[k:k + len(text)] for k in range(keys * per_key)])
        order = np.lexsort(suffixes[::-1])
        suffixes = [x[order] for x in suffixes]
        at = np.minimum(np.searchsorted(letters, self.codes), len(letters) - 1)
        inside = np.arange(self.longest) < self.sizes[:, None]
        possible = np.flatnonzero(((letters[at] == self.codes) | ~inside).all(axis=1))
        at, inside = at[possible] + 1, inside[possible]

        def below(fill: int, equal: bool) -> np.ndarray:
            """How many suffixes come before each piece followed by ``fill``."""
            padded = np.where(inside, at, fill)
            goal = pack([padded[:, k] if k < self.longest else np.full(len(padded), fill) for k in range(keys * per_key)])
            low, high = np.zeros(len(padded), np.int64), np.full(len(padded), len(text))
            while (low < high).any():
                middle = np.minimum((low + high) // 2, len(text) - 1)
                less, same = np.zeros(len(padded), bool), np.ones(len(padded), bool)
                for suffix, own in zip(suffixes, goal):
                    less |= same & (suffix[middle] < own)
                    same &= suffix[middle] == own
                go = (less | (same & equal)) & (low < high)
                low, high = np.where(go, middle + 1, low), np.where(go | (low >= high), high, middle)
            return low

        first, last = below(0, False), below((1 << bits) - 1, True)
        counts = last - first
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return order[np.repeat(first, counts) + within], np.repeat(possible, counts)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all words in a row, and how many each word has."""
        lengths = np.array([len(w) for w in words], np.int64)
        text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        begins = np.cumsum(lengths + 1) - lengths - 1
        offset = np.arange(len(text)) - np.repeat(begins, lengths + 1)
        starts, rows = self.occurrences(text)
        ends, ids = starts + self.sizes[rows], self.numbers[rows]
        alone = np.ones(len(text), bool)
        alone[starts[self.sizes[rows] == 1]] = False
        alone[begins + lengths] = False
        odd = np.flatnonzero(alone)
        starts, ends = np.concatenate([starts, odd]), np.concatenate([ends, odd + 1])
        ids = np.concatenate([ids, np.full(len(odd), self.unknown)])
        level = offset[starts] + ends - starts
        order = np.argsort(level, kind="stable")
        starts, ends, ids, level = starts[order], ends[order], ids[order], level[order]
        last, back = np.full(len(text) + 1, -1), np.zeros(len(text) + 1, np.int64)
        cuts = np.flatnonzero(np.diff(level)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(level)]):
            s, before = starts[a:b], last[starts[a:b]]
            good = offset[s] == 0
            inner = np.flatnonzero(~good & (before >= 0))
            good[inner] = self.borders_hold(before[inner], ids[a:b][inner])
            last[ends[a:b][good]], back[ends[a:b][good]] = ids[a:b][good], s[good]
        return self._walk_back(text, begins, lengths, last, back)

    def _walk_back(self, text, begins, lengths, last, back) -> tuple[np.ndarray, np.ndarray]:
        at, word, found = begins + lengths, np.arange(len(lengths)), []
        while len(word):
            found.append((word, last[at], at))
            at = back[at]
            more = at > begins[word]
            at, word = at[more], word[more]
        word, ids, at = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((at, word))
        word, ids, at = word[order], ids[order], at[order]
        odd = np.flatnonzero(ids == self.unknown)
        if len(odd):  # letters without a piece are spelt in bytes
            spelt = [chr(c).encode("utf-8", "surrogatepass") for c in text[at[odd] - 1].tolist()]
            times = np.ones(len(ids), np.int64)
            times[odd] = [len(x) for x in spelt]
            where = (np.cumsum(times) - times)[odd]
            word, ids = np.repeat(word, times), np.repeat(ids, times)
            for k, data in zip(where, spelt):
                ids[k:k + len(data)] = [self.byte_ids.get(b, 0) for b in data]
        return ids.astype(np.int32), np.bincount(word, minlength=len(lengths))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and the offset of each text's first
        one, with the total at the end; null and empty texts have none."""
        if len(self.index) > REMEMBERED:
            self._forget()
        known = len(self.index)
        split = [[self.index.setdefault(w, len(self.index)) for w in WORD.findall(MARK + t.replace(" ", MARK))] if t else []
                 for t in texts]
        if len(self.index) > known:
            ids, sizes = self.encode_words(list(islice(self.index, known, None)))
            self.ids_in_row = np.concatenate([self.ids_in_row, ids])
            self.word_sizes = np.concatenate([self.word_sizes, sizes])
        begins = np.cumsum(self.word_sizes) - self.word_sizes
        words = np.fromiter(chain.from_iterable(split), np.int64)
        sizes = self.word_sizes[words]
        total = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(begins[words] - total[:-1], sizes) + np.arange(total[-1])
        return self.ids_in_row[at], total[np.cumsum([0, *map(len, split)])]

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids_in_row, self.word_sizes = np.empty(0, np.int32), np.empty(0, np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the mark that encoding puts first."""
        return b"".join([self.data[k] for k in ids.tolist()]).decode("utf-8", "replace").removeprefix(" ")


def _slices(texts: pa.Array) -> Iterator[list[str | None]]:
    part, size = [], 0
    for value in texts:
        part.append(value.as_py())
        size += len(part[-1] or "")
        if size >= SLICE:
            yield part
            part, size = [], 0
    if part:
        yield part


_prepared: dict[int, Pieces] = {}


def prepared(pieces: list[tuple[str, float]]) -> Pieces:
    """The vocabulary, prepared once in each worker."""
    key = hash(tuple(pieces))
    if key not in _prepared:
        _prepared[key] = Pieces(pieces)
    return _prepared[key]


def encode_documents(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """One row per document: doc_id, n_pieces, piece_ids, restored.

    restored tells whether decoding gives the text back; only a text that
    holds the mark for spaces itself doesn't.  Null and empty texts have no
    pieces.  Rows with a null doc_id stay; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = prepared(pieces)
        for batch in batches:
            done = 0
            for texts in _slices(batch.column("text")):
                ids, offsets = model.encode(texts)
                restored = [model.decode(ids[a:b]) == (t or "") for a, b, t in zip(offsets, offsets[1:], texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(texts)).cast(pa.int64()),
                     pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                     pa.array(restored)],
                    ["doc_id", "n_pieces", "piece_ids", "restored"])
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_pieces long, piece_ids array<int>, restored boolean")


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Pieces of the whole ``documents`` table; the model file defaults to the
    one in the folder that TOKENIZER_DIR names."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), read_pieces(model_file))
