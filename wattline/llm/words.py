"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than white space (0x20 and 0x09 to 0x0D), with A-Z in
lower case. All texts of an Arrow slice are handled as one byte array, so the cost
is a few vector operations per byte."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
CODES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64, endpoint=False)
BASE = 0x9E3779B97F4A7C1B  # odd and 3 modulo 8: order matters down to the lowest bits
UNIT = np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        x = np.full(n, base, np.uint64)
        x[0] = 1
        out.append(np.cumprod(x, dtype=np.uint64))
    return out[0], out[1]


class Words(NamedTuple):
    """Words in text order. ``doc`` is the row of the text; ``start`` and ``end`` are places in ``data``."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts (null: empty) and where each text starts and ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64), data, offsets)
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edge = offsets[offsets < n]
    first[edge] = inside[edge]
    edge = offsets[offsets > 0] - 1
    last[edge] = inside[edge]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _powers(1 << max(19, int(n - 1).bit_length()))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(CODES[data] * power[:n], out=total[1:])
    value = mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))
    return Words(np.searchsorted(offsets, start, side="right") - 1, start, end, value, data, offsets)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(doc, hash) of every distinct run of ``size`` words, sorted by both.

    A text of fewer words has its whole sequence as its one shingle."""
    doc, word = words.doc, words.hash
    if not len(doc):
        return doc, word
    count = np.bincount(doc, minlength=len(words.offsets) - 1)
    begin = np.cumsum(count) - count
    place = np.flatnonzero((np.arange(len(doc)) == begin[doc]) | (np.arange(len(doc)) - begin[doc] <= count[doc] - size))
    length = np.minimum(count[doc[place]], size)
    value = np.empty(len(place), np.uint64)
    for n in range(1, size + 1):
        spots = np.flatnonzero(length == n)
        run = np.zeros(len(spots), np.uint64)
        for k in range(n if len(spots) else 0):
            run = (run ^ (run >> np.uint64(31))) * np.uint64(BASE) + word[place[spots] + k] + UNIT
        value[spots] = mix(run)
    doc = doc[place]
    cuts = np.searchsorted(doc, np.arange(len(count) + 1))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        value[a:b].sort()
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    return doc[new], value[new]
