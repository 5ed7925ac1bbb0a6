"""A small convolutional network over a text's bytes, in numpy.

Every byte is described by fixed codes. Learned filters of ``WIDTH`` bytes slide over
the whole text. Their responses are averaged within chunks of ``2 * BLOCK`` bytes that
overlap by half, a learned layer describes each chunk, and the largest value of each
output over all chunks gives, combined by weights, one probability. However long a text
is, every byte counts and one bad stretch can decide.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, fields

import numpy as np

WIDTH = 4
FILTERS = 16
UNITS = 32
BLOCK = 128
CODES = 12


def _byte_codes() -> np.ndarray:
    """Classes of bytes, and pseudo-random signs that tell single bytes apart."""
    groups = (string.ascii_lowercase, string.ascii_uppercase, string.digits, " ", "\n", ".,;:!?'\"")
    codes = np.zeros((256, CODES), dtype=np.float32)
    for i, group in enumerate(groups):
        codes[list(group.encode()), i] = 1
    codes[128:, len(groups)] = 1
    signs = np.random.default_rng(7).choice([-0.5, 0.5], size=(256, CODES - len(groups) - 1))
    codes[:, len(groups) + 1 :] = signs
    return codes


_BYTE_CODES = _byte_codes()


@dataclass
class Weights:
    filters: np.ndarray
    filter_bias: np.ndarray
    units: np.ndarray
    unit_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, seed: int = 0) -> Weights:
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.standard_normal(shape) / shape[0] ** 0.5).astype(np.float32)
        zeros = lambda n: np.zeros(n, dtype=np.float32)
        return cls(
            normal(WIDTH * CODES, FILTERS) * 2, zeros(FILTERS), normal(FILTERS, UNITS) * 2, zeros(UNITS), normal(UNITS), zeros(1)
        )

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]


@dataclass
class Layout:
    """Where blocks and chunks of several texts lie. A text has one chunk at least."""

    block_start: np.ndarray
    block_size: np.ndarray
    chunk_size: np.ndarray
    paired: np.ndarray  # whether a block's chunk includes the next block
    text_first: np.ndarray  # each text's first block

    @classmethod
    def of(cls, text_start: np.ndarray) -> Layout:
        length = np.diff(text_start)
        blocks = np.maximum(1, -(-length // BLOCK))
        first = np.r_[0, np.cumsum(blocks)]
        text = np.repeat(np.arange(len(length)), blocks)
        start = text_start[text] + (np.arange(first[-1]) - first[text]) * BLOCK
        size = np.minimum(BLOCK, text_start[text + 1] - start)
        paired = np.r_[text[1:] == text[:-1], False]
        whole = size + np.where(paired, np.r_[size[1:], 0], 0)
        return cls(start, size, np.maximum(whole, 1), paired, first[:-1])


def _block_sums(rows: np.ndarray, at: Layout) -> np.ndarray:
    padded = np.concatenate([rows, np.zeros((1, rows.shape[1]), rows.dtype)])
    sums = np.add.reduceat(padded, at.block_start, axis=0)
    sums[at.block_size == 0] = 0
    return sums


def _chunk_means(blocks: np.ndarray, at: Layout) -> np.ndarray:
    sums = blocks.copy()
    sums[:-1][at.paired[:-1]] += blocks[1:][at.paired[:-1]]
    return sums / at.chunk_size[:, None].astype(np.float32)


def _following(data: np.ndarray, text_start: np.ndarray) -> list[np.ndarray]:
    """Each byte and the ones after it, ``WIDTH`` in all; past the end of its text stand zeros."""
    out, start, end = [data], text_start[:-1], text_start[1:]
    for k in range(1, WIDTH):
        later = np.r_[data[k:], np.zeros(min(k, len(data)), np.uint8)]
        for back in range(1, k + 1):
            later[end[end - back >= start] - back] = 0
        out.append(later)
    return out


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def pair_tables(w: Weights) -> list[np.ndarray]:
    """Filter responses of every two neighbouring bytes, so that scoring only looks them up."""
    single = [_BYTE_CODES @ w.filters[k * CODES : (k + 1) * CODES] for k in range(WIDTH)]
    tables = [(single[k][:, None] + single[k + 1][None, :]).reshape(-1, FILTERS) for k in range(0, WIDTH, 2)]
    tables[0] = tables[0] + w.filter_bias
    return tables


def score(data: np.ndarray, text_start: np.ndarray, w: Weights, tables: list[np.ndarray]) -> np.ndarray:
    """One probability per text of ``data``, which depends on that text alone."""
    # An empty text closes the last one: the padding that _block_sums adds would change the order of its sums.
    text_start = np.r_[text_start, text_start[-1]]
    at = Layout.of(text_start)
    following = [b.astype(np.uint16) for b in _following(data, text_start)]
    response = np.take(tables[0], following[0] * np.uint16(256) + following[1], axis=0)
    for k, table in enumerate(tables[1:], 1):
        response += np.take(table, following[2 * k] * np.uint16(256) + following[2 * k + 1], axis=0)
    np.maximum(response, 0, out=response)
    units = np.maximum(_layer(_chunk_means(_block_sums(response, at), at), w.units) + w.unit_bias, 0)
    return _probability((np.maximum.reduceat(units, at.text_first, axis=0) * w.output).sum(axis=1) + w.bias)[:-1]


def _layer(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``rows @ weights``, each row summed in the same order whatever others stand beside it."""
    out = np.zeros((len(rows), weights.shape[1]), dtype=np.float32)
    for column, weight in zip(rows.T, weights):
        out += column[:, None] * weight
    return out


def _gradients(data: np.ndarray, text_start: np.ndarray, labels: np.ndarray, w: Weights) -> list[np.ndarray]:
    at = Layout.of(text_start)
    x = np.concatenate([_BYTE_CODES[b] for b in _following(data, text_start)], axis=1)
    response = np.maximum(x @ w.filters + w.filter_bias, 0)
    means = _chunk_means(_block_sums(response, at), at)
    units = np.maximum(means @ w.units + w.unit_bias, 0)
    pooled = np.maximum.reduceat(units, at.text_first, axis=0)
    error = ((_probability(pooled @ w.output + w.bias) - labels) / len(labels)).astype(np.float32)

    text = np.repeat(np.arange(len(labels)), np.diff(np.r_[at.text_first, len(units)]))
    winner = (units == pooled[text]) & (units > 0)
    d_units = winner * (error[:, None] * w.output)[text]
    d_means = d_units @ w.units.T / at.chunk_size[:, None]
    d_blocks = d_means.copy()
    d_blocks[1:][at.paired[:-1]] += d_means[:-1][at.paired[:-1]]
    d_response = np.repeat(d_blocks, at.block_size, axis=0) * (response > 0)
    return [
        x.T @ d_response,
        d_response.sum(0),
        means.T @ d_units,
        d_units.sum(0),
        pooled.T @ error,
        error.sum(keepdims=True),
    ]


def _batches(order: np.ndarray, sizes: np.ndarray, batch: int, limit: int) -> list[np.ndarray]:
    """Runs of ``order`` of at most ``batch`` texts and about ``limit`` bytes."""
    out, first, total = [], 0, 0
    for i, k in enumerate(order):
        if i > first and (i - first == batch or total + sizes[k] > limit):
            out.append(order[first:i])
            first, total = i, 0
        total += sizes[k]
    return [*out, order[first:]]


def fit(texts: list[bytes], labels: np.ndarray, epochs: int = 10, batch: int = 32, rate: float = 0.01, seed: int = 0) -> Weights:
    """Learn the weights by gradient descent with momentum and per-weight steps (Adam).

    Without any text, every score is 0.5.
    """
    w, rng = Weights.start(seed), np.random.default_rng(seed)
    if not texts:
        w.output[:] = 0
        return w
    sizes = np.array([len(t) for t in texts])
    first, second = ([np.zeros_like(a) for a in w.arrays()] for _ in range(2))
    steps = 0
    for epoch in range(epochs):
        groups = _batches(rng.permutation(len(texts)), sizes, batch, 1 << 18)
        for i, chosen in enumerate(groups):
            data = np.frombuffer(b"".join(texts[k] for k in chosen), dtype=np.uint8)
            start = np.cumsum([0, *(len(texts[k]) for k in chosen)])
            steps += 1
            pace = rate * (1 - (epoch + i / len(groups)) / epochs) * (1 - 0.999**steps) ** 0.5 / (1 - 0.9**steps)
            for a, g, m, v in zip(w.arrays(), _gradients(data, start, labels[chosen], w), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                a -= (pace * m / (np.sqrt(v) + 1e-7)).astype(np.float32)
    return w
