"""Token ids of words, encoded once per distinct word.

Both supported tokenizers never join characters across the places where callers cut
a text, so a text's tokens are its words' tokens in a row. Natural text repeats its
words, hence most of them are looked up, by 64-bit hash, instead of encoded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


class Vocabulary:
    """Grows with the words seen; forgets them all once ``limit`` are known, which bounds memory."""

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], limit: int = 1 << 21):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.places = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int32)
        self.pool = np.zeros(1 << 16, dtype=np.uint32)
        self.used = 0

    def look_up(self, hashes: np.ndarray, word: Callable[[int], str]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place in ``pool`` and its number of tokens; ``word(i)`` gives word i's text."""
        if len(self.keys) > self.limit:
            self._clear()
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), dtype=bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == distinct[inside]
        new = np.flatnonzero(~known)
        if len(new):
            tokens = self.encode([word(i) for i in first[new].tolist()])
            sizes = np.fromiter(map(len, tokens), dtype=np.int32, count=len(new))
            total = int(sizes.sum())
            if self.used + total > len(self.pool):
                self.pool = np.concatenate([self.pool[: self.used], np.zeros(self.used + 2 * total, dtype=np.uint32)])
            self.pool[self.used : self.used + total] = np.fromiter((t for ids in tokens for t in ids), np.uint32, total)
            places = self.used + np.cumsum(sizes) - sizes
            self.used += total
            self.places = np.insert(self.places, at[new], places)
            self.sizes = np.insert(self.sizes, at[new], sizes)
            self.keys = np.insert(self.keys, at[new], distinct[new])
            at = np.searchsorted(self.keys, distinct)
        return self.places[at][back], self.sizes[at][back]
