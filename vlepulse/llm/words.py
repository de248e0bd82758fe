"""Splitting texts into words and hashing words and n-grams, for whole Arrow batches at once."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_WINDOW = 1 << 20


class Words(NamedTuple):
    """Words of some texts: 64-bit hash, byte range in ``data``; ``first[i]:first[i+1]`` are those of text i."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def byte_table(excluded: str) -> np.ndarray:
    """True for each byte that belongs to a word, given the ASCII characters that do not."""
    table = np.ones(256, bool)
    table[list(excluded.encode("ascii"))] = False
    return table


#: Words end at a space or at one of the control characters 9 to 13.
SPACED = byte_table(" \t\n\x0b\x0c\r")
#: Words are runs of digits, letters a to z and characters beyond ASCII; use with ``fold=True``.
ALPHANUMERIC = byte_table("".join(chr(c) for c in range(128) if not (chr(c).isdigit() or "a" <= chr(c) <= "z")))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    made = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps, dtype=np.uint64))
    return made[0], made[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that low bits and order are as good as random."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(_STEP)
    h ^= h >> np.uint64(29)
    h *= np.uint64(_BASE)
    return h ^ (h >> np.uint64(32))


def split_words(texts: pa.Array, word_bytes: np.ndarray = SPACED, fold: bool = False) -> Words:
    """Find and hash the words of ``texts`` (no nulls). ``fold`` lower-cases A to Z first."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if fold:
        lower = np.arange(256, dtype=np.uint8)
        lower[65:91] += 32
        data = lower[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    ends = inside[:-1] & ~inside[1:]
    before = cuts[cuts > 0] - 1
    ends[before] = inside[before]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(_hashes(data, start, end), start, end, np.searchsorted(start, offsets), data)


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of each byte range, by differences of running sums over stretches of the data."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        base = start[at]
        to = max(at + 1, int(np.searchsorted(end, base + _WINDOW, side="right")))
        size = int(end[to - 1] - base)
        up, down = _powers(max(_WINDOW, 1 << (size - 1).bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[base:base + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        s, e = start[at:to] - base, end[at:to] - base
        out[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return mixed(out)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive hashes, built by doubling; shorter by n - 1."""
    out, done, block, width = None, 0, hashes, 1
    while True:
        if n & width:
            if out is None:
                out, done = block, width
            else:
                size = len(hashes) - done - width + 1
                if size <= 0:
                    return np.zeros(0, np.uint64)
                shift = np.uint64(pow(_STEP, width, 1 << 64))
                out, done = out[:size] * shift + block[done:done + size], done + width
        width *= 2
        if width > n:
            return mixed(out)
        size = len(hashes) - width + 1
        if size <= 0:
            return np.zeros(0, np.uint64)
        shift = np.uint64(pow(_STEP, width // 2, 1 << 64))
        block = block[:size] * shift + block[width // 2:width // 2 + size]


def room(first: np.ndarray) -> np.ndarray:
    """For each word, the number of words from it to the end of its text, itself included."""
    return np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])


def winnowed(hashes: np.ndarray, window: int, gram: int) -> np.ndarray:
    """For each run of ``window`` words, the least hash of the ``gram``-word grams in it."""
    grams = ngram_hashes(hashes, gram)
    size = max(0, len(hashes) - window + 1)
    least = grams[:size].copy()
    for shift in range(1, window - gram + 1):
        np.minimum(least, grams[shift:size + shift], out=least)
    return least


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
