"""SetSketch registers: mergeable summaries of sets that also tell how similar two sets are.

Each register holds the least of one hash function over a set's elements, truncated to
exponentially spaced steps. Registers of a union are the larger of each pair. Two sets
agree in a register about as often as their Jaccard similarity, so groups of registers
serve as search keys, and the registers of two sets together with the sets' sizes give
a likelihood for each similarity.
"""

from __future__ import annotations

import numpy as np

BASE = 1.001
_OFFSET = 8000
_RNG = np.random.default_rng(2024)
_FACTORS = _RNG.integers(0, 1 << 32, 4096, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 1 << 32, 4096, dtype=np.uint64).astype(np.uint32)


def registers(elements: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """``count`` registers for each run of 32-bit element hashes; runs begin at ``first``."""
    least = np.empty((len(first), count), dtype=np.uint32)
    if len(first):
        for k in range(count):
            least[:, k] = np.minimum.reduceat(elements * _FACTORS[k] + _SHIFTS[k], first)
    exponential = -np.log1p(-(least + 0.5) / 4294967296.0)
    return np.clip(_OFFSET - np.floor(np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def _order_probability(x: np.ndarray) -> np.ndarray:
    return -np.log(1 - x * (BASE - 1) / BASE) / np.log(BASE)


def similarity(larger: np.ndarray, smaller: np.ndarray, equal: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of set pairs.

    ``larger``, ``smaller`` and ``equal`` count the registers in which a's value is above,
    below and at b's.
    """
    share_a = (size_a / (size_a + size_b))[:, None]
    share_b = 1 - share_a
    highest = np.minimum(share_a / share_b, share_b / share_a)
    tried = highest * np.linspace(0, 1, 201)[None, :]
    above = np.maximum(_order_probability(share_a - share_b * tried), 1e-12)
    below = np.maximum(_order_probability(share_b - share_a * tried), 1e-12)
    same = np.maximum(1 - above - below, 1e-12)
    fit = larger[:, None] * np.log(above) + smaller[:, None] * np.log(below) + equal[:, None] * np.log(same)
    return tried[np.arange(len(tried)), fit.argmax(axis=1)]
