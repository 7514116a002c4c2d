"""Texts as NumPy arrays: UTF-8 bytes of many texts in one buffer, their words and hashes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each value that changes all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> np.ndarray:
    """The first n powers of an odd multiplier, modulo 2**64."""
    out = np.full(n, _STEP, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def slices(texts: Sequence[str], most_bytes: int = 1 << 21) -> Iterator[tuple[int, "TextBytes"]]:
    """The texts in order, as buffers of about ``most_bytes``; a text is never cut."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass") if text else b""
        if held and size + len(raw) > most_bytes:
            yield first, TextBytes(held)
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield first, TextBytes(held)


class TextBytes:
    """Encoded texts in one buffer, each with a space before it and one after the last."""

    def __init__(self, raw: list[bytes]):
        self.n = len(raw)
        self.bytes = np.frombuffer(b" " + b" ".join(raw) + b" ", dtype=np.uint8)
        sizes = np.array([len(r) + 1 for r in raw], dtype=np.int64)
        self.edges = np.concatenate([[0], np.cumsum(sizes)])  # text i lies in edges[i] + 1 : edges[i + 1]

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        space = SPACES[self.bytes]
        change = np.flatnonzero(space[1:] != space[:-1]) + 1
        return change[0::2], change[1::2]

    @cached_property
    def first_words(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.word_spans[0], self.edges)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        start, end = self.word_spans
        if not len(start):
            return np.zeros(0, dtype=np.uint64)
        length = end - start
        first = np.cumsum(length) - length
        place = np.arange(first[-1] + length[-1]) - np.repeat(first, length)
        codes = _CODES[self.bytes[~SPACES[self.bytes]]] * powers(int(length.max()))[place]
        return mix(np.add.reduceat(codes, first))
