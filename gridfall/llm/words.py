"""Words of UTF-8 texts as 64-bit hashes, found with NumPy on the raw bytes.

Equal hashes stand for equal words. Two different words of a corpus of 10^9 distinct
ones share a hash with a chance of about 3 %, and a match of several words in a row by
chance is out of the question.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (a bijection, so equal keys stay equal and others differ)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(count, base, dtype=np.uint64))])


class Alphabet:
    """Which bytes belong to words. Letters A-Z count as a-z; bytes from 0x80 are those of other characters."""

    def __init__(self, separators: list[int]):
        lower = np.arange(256)
        lower[65:91] += 32
        self.inside = np.ones(256, dtype=bool)
        self.inside[separators] = False
        self.inside[65:91] = self.inside[97:123]
        self.codes = np.where(self.inside, mixed(lower.astype(np.uint64) + np.uint64(1)), np.uint64(0))


#: Words are runs of letters, digits and characters beyond ASCII.
LETTERS = Alphabet([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Words are runs without white space.
BLANKS = Alphabet([0x20, *range(0x09, 0x0E)])

_UP = _powers(_BASE, _BLOCK)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _BLOCK)


def word_hashes(text: np.ndarray, alphabet: Alphabet) -> np.ndarray:
    """Hash of every word of ``text`` (an array of bytes), in order, as uint64."""
    global _UP, _DOWN
    parts, at = [], 0
    while at < len(text):
        end = min(len(text), at + _BLOCK)
        if end < len(text):  # cut a long text between words
            gaps = np.flatnonzero(~alphabet.inside[text[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                more = np.flatnonzero(~alphabet.inside[text[end:]])
                end = end + int(more[0]) + 1 if len(more) else len(text)
        piece = text[at:end]
        if len(piece) >= len(_UP):
            _UP, _DOWN = _powers(_BASE, len(piece)), _powers(pow(_BASE, -1, 1 << 64), len(piece))
        inside = np.zeros(len(piece) + 2, dtype=bool)
        inside[1:-1] = alphabet.inside[piece]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(alphabet.codes[piece] * _UP[: len(piece)], out=sums[1:])
        parts.append((sums[edges[1::2]] - sums[edges[::2]]) * _DOWN[edges[::2]])
        at = end
    return mixed(np.concatenate(parts)) if parts else np.zeros(0, dtype=np.uint64)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words, in order; empty if there are fewer words."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + words[i : i + count]
    return mixed(total)


def byte_views(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of every text of an Arrow column without copying them; null as empty."""
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    known = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield raw[ends[i] : ends[i + 1]] if known[i] else raw[:0]
