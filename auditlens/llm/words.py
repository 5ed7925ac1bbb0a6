"""Words of many texts at once: spans and 64-bit hashes, computed over the raw UTF-8 bytes.

Texts arrive as an Arrow string array. Splitting and hashing run in numpy over the
array's byte buffer, so no Python object is made for a word. Callers work in
``slices`` of a few megabytes, which bounds memory however long a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEPS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
    up, down = np.full(size, _STEP), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@lru_cache(maxsize=4)
def _byte_values(lower: bool, seed: int) -> np.ndarray:
    """One pseudo-random 64-bit value per byte; with ``lower``, A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(1000 * (seed + 1)))
    if lower:
        values[65:91] = values[97:123]
    return values


def separated_by(separators: tuple[int, ...]) -> np.ndarray:
    """A table telling for each byte whether it belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


BETWEEN_WHITE_SPACE = separated_by(WHITE_SPACE)


@dataclass
class Words:
    """Words of consecutive texts. ``first[t]:first[t + 1]`` are text t's words."""

    data: np.ndarray  # the texts' bytes, one after another
    text_start: np.ndarray  # where each text starts in data, and where the last one ends
    start: np.ndarray  # byte position of each word's start in data
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower: bool = False, seed: int = 0) -> np.ndarray:
        """A 64-bit hash per word; ``lower`` treats A-Z as a-z, another seed gives independent hashes."""
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        size = 1 << max(SLICE_BYTES.bit_length(), int(len(self.data) + 1).bit_length())
        up, down = _powers(size)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_byte_values(lower, seed)[self.data] * up[: len(self.data)], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * down[self.start])

    def windows(self, hashes: np.ndarray, length: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hash every run of ``length`` words inside one text.

        Returns the hashes and the index of each run's first word. Seeds 0 and 1 give
        independent hashes.
        """
        n = len(hashes) - length + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        total = hashes[:n].copy()
        for k in range(1, length):
            total *= _WORD_STEPS[seed]
            total += hashes[k : k + n]
        last = np.repeat(self.first[1:], self.counts())[:n]
        at = np.flatnonzero(np.arange(length, n + length) <= last)
        return mix(total[at]), at


def split_words(
    data: np.ndarray, text_start: np.ndarray, in_word: np.ndarray = BETWEEN_WHITE_SPACE, kinds: np.ndarray | None = None
) -> Words:
    """Find the words of the texts that lie in ``data`` between the positions ``text_start``.

    With ``kinds``, a number per byte, words are also cut between two neighbours whose
    numbers are 1 and 2.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = in_word[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    if kinds is not None:
        kind = kinds[data]
        cut = np.flatnonzero(kind[1:] * kind[:-1] == 2) + 1
        begins[cut] = ends[cut - 1] = True
    edge = text_start[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = inside[edge + 1]
    ends[edge - 1] = inside[edge]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, text_start, start, end, np.searchsorted(start, text_start))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and each text's start; a null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    start = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or start[-1] == start[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[start[0] : start[-1]], start - start[0]


def slices(
    texts: pa.Array,
    size: int = SLICE_BYTES,
    in_word: np.ndarray = BETWEEN_WHITE_SPACE,
    kinds: np.ndarray | None = None,
) -> Iterator[tuple[int, int, Words]]:
    """Go through an array's texts in runs of about ``size`` bytes, whole texts only.

    Yields the first text's index, the one after the last, and their words.
    """
    data, start = text_bytes(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(start, start[i] + size, side="right")) - 1)
        yield i, j, split_words(data[start[i] : start[j]], start[i : j + 1] - start[i], in_word, kinds)
        i = j


def stretches(data: np.ndarray, text_start: np.ndarray, no_cut_after: np.ndarray) -> Words:
    """Cut texts before each space, unless ``no_cut_after`` holds for the byte before it. Every byte stays."""
    begins = np.zeros(len(data), dtype=bool)
    begins[1:] = (data[1:] == 0x20) & ~no_cut_after[data[:-1]]
    begins[text_start[:-1][np.diff(text_start) > 0]] = True
    start = np.flatnonzero(begins)
    return Words(data, text_start, start, np.r_[start[1:], len(data)][: len(start)], np.searchsorted(start, text_start))
