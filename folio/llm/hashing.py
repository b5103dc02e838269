"""Hashes of words and of byte strings, worked out for whole arrays at once.

A string's hash is a polynomial in an odd base modulo 2^64. From running sums
over a buffer, the hash of any of its substrings follows in constant time,
whatever its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

# Bytes of text handled at a time inside a task.
CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_GAP = re.compile(rb"[\x20\x09-\x0D]")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(size, np.uint64)
    ones[1:] = _BASE
    back = np.ones(size, np.uint64)
    back[1:] = pow(_BASE, -1, 2**64)
    return np.cumprod(ones), np.cumprod(back)


def forget_powers() -> None:
    """Drop the tables of powers, some 60 MB."""
    _powers.cache_clear()


class Buffer:
    """Bytes whose substrings can be hashed."""

    def __init__(self, data: bytes):
        self.codes = np.frombuffer(data, np.uint8)
        size = max(2 * CHUNK, 1 << len(data).bit_length())
        power, self.back = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[self.codes] * power[:len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def grams(self, length: int) -> np.ndarray:
        """The hash of every substring of ``length`` bytes, in order."""
        n = max(0, len(self.codes) - length + 1)
        return mix((self.sums[length:length + n] - self.sums[:n]) * self.back[:n])


def _pieces(data: bytes) -> Iterator[bytes]:
    """A long text cut at white space, about every ``CHUNK`` bytes."""
    begin = 0
    while len(data) - begin > CHUNK and (gap := _GAP.search(data, begin + CHUNK)):
        yield data[begin:gap.start()]
        begin = gap.start()
    yield data[begin:]


def word_hashes(texts: Iterable[str]) -> Iterator[np.ndarray]:
    """Per text, the hashes of its words with A to Z lower-cased."""
    waiting: list[list[np.ndarray]] = []
    parts: list[bytes] = []
    owners: list[list[np.ndarray]] = []
    size = 0

    def work() -> None:
        buffer = Buffer(b" ".join(parts) + b" ")
        gap = (buffer.codes == 32) | ((buffer.codes >= 9) & (buffer.codes <= 13))
        edges = np.flatnonzero(np.diff(np.concatenate(([True], gap)).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        bounds = np.cumsum([len(part) + 1 for part in parts])
        for owner, own in zip(owners, np.split(buffer.hashes(starts, ends), np.searchsorted(starts, bounds)[:-1])):
            owner.append(own)
        parts.clear()
        owners.clear()

    for text in texts:
        mine: list[np.ndarray] = []
        waiting.append(mine)
        for piece in _pieces(text.encode("utf-8").lower()):
            parts.append(piece)
            owners.append(mine)
            size += len(piece)
            if size >= CHUNK:
                work()
                size = 0
        if not parts:
            yield from map(np.concatenate, waiting)
            waiting = []
    if parts:
        work()
    yield from map(np.concatenate, waiting)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` words, in order; a shorter text is
    one run, and no words give no run."""
    if not len(words):
        return words
    if len(words) < length:
        length = len(words)
    n = len(words) - length + 1
    total = np.full(n, length, np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + words[i:i + n]
    return mix(total)
