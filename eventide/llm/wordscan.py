"""Find and hash the words of many texts at once, on their UTF-8 bytes with NumPy.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; none of these bytes occurs inside a multi-byte character.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) ^ np.uint64(0x2545F4914F6CDD1D)


class Words(NamedTuple):
    data: np.ndarray   # all bytes, texts joined by a line feed
    start: np.ndarray  # first byte of each word
    end: np.ndarray    # byte after each word
    first: np.ndarray  # index of each text's first word, plus the total at the end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def find_words(texts: list[bytes]) -> Words:
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = np.empty(len(data) + 1, bool)
    space[0] = True
    np.take(_SPACE, data, out=space[1:])
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[0::2], edges[1::2]
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(data, start, end, np.searchsorted(start, bounds))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of every word: a polynomial over its bytes, then mixed."""
    if not len(words.start):
        return np.empty(0, np.uint64)
    length = words.end - words.start
    inside = np.repeat(words.start - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
    first = np.concatenate([[0], np.cumsum(length)[:-1]])
    position = np.arange(len(inside)) - np.repeat(first, length)
    powers = np.ones(int(length.max()), np.uint64)
    powers[1:] = _STEP
    np.multiply.accumulate(powers, out=powers)
    return mix(np.add.reduceat(_BYTE[words.data[inside]] * powers[position], first) + length.astype(np.uint64))


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` consecutive words, by its first word."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total *= _STEP
        total += hashes[i:i + count]
    return mix(total)
