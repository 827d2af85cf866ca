"""Words of a text as arrays of 64-bit hashes, for operators that work in numpy.

Words are maximal runs of anything but space and the control characters from
tab to carriage return.  Separators are ASCII, so the UTF-8 bytes can be cut
without decoding them.
"""

from __future__ import annotations

import numpy as np

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
#: Separators of plain words: all of ASCII but digits and lower-case letters.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:128] = True
PUNCTUATION[[*range(0x30, 0x3A), *range(0x61, 0x7B)]] = False
#: Upper-case A-Z to lower case; every other byte stays.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Bytes hashed at once; longer texts are cut at a separator, so memory stays bounded.
BLOCK = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            self.up, self.down = _powers(_BASE, size), _powers(_INVERSE, size)
        return self.up[:n], self.down[:n]


_powers_of_base = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: bytes, separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of a text's bytes."""
    inside = np.empty(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_not(separator[np.frombuffer(data, np.uint8)], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _blocks(data: bytes):
    start = 0
    while len(data) - start > BLOCK:
        end = start + BLOCK
        while end < len(data) and not SEPARATOR[data[end]]:
            end += 1
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(text: str | None, lower: bool = True) -> np.ndarray:
    """One hash per word, in order; a missing text has no words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return np.concatenate([_hashes(x, *word_spans(x)) for x in _blocks(data.translate(LOWER) if lower else data)])


def plain_word_hashes(text: str | None, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """For each plain word, in lower case, its hash and that of its first bytes."""
    words, starts_of_words = [], []
    for block in _blocks((text or "").encode("utf-8", "surrogatepass").translate(LOWER)):
        starts, ends = word_spans(block, PUNCTUATION)
        words.append(_hashes(block, starts, ends))
        starts_of_words.append(_hashes(block, starts, np.minimum(starts + prefix, ends)))
    return np.concatenate(words), np.concatenate(starts_of_words)


def word_and_ending_hashes(text: str | None, ending: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word, in lower case, its hash and that of its last bytes."""
    words, endings = [], []
    for block in _blocks((text or "").encode("utf-8", "surrogatepass").translate(LOWER)):
        starts, ends = word_spans(block)
        words.append(_hashes(block, starts, ends))
        endings.append(_hashes(block, np.maximum(ends - ending, starts), ends))
    return np.concatenate(words), np.concatenate(endings)


def _hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _powers_of_base(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[np.frombuffer(data, np.uint8)] * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of so many consecutive words, by its first word."""
    n = len(words)
    if n < length:
        return np.empty(0, np.uint64)
    up, down = _powers_of_base(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words * up[:-1], out=total[1:])
    return mix((total[length:] - total[:n + 1 - length]) * down[:n + 1 - length])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each window of so many consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span; equal text has the same hash in every buffer."""
    return _hashes(data, starts, ends)
