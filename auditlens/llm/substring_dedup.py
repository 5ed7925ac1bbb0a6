"""Remove passages that an earlier document already holds.

A window is a run of ``WINDOW`` words. Words covered by a window that also starts in a
document with a smaller key are removed, so the first copy of a passage stays.

Most windows are unique, and a count-min sketch keeps them out of the exact comparison.
Documents are dealt by a hash of their key into chunks of a few megabytes. Each chunk
sketches which cells of a large hash space its windows fall into. The sketches are merged
by ranges of that space: a cell that two documents touch may hold a repeated window, any
other can not. Collisions only overestimate, so no repeated window is lost. Each
chunk learns its suspicious cells as one bit each, and sends the windows in them, with the
smallest key that holds each, to be grouped exactly by a 96-bit hash. One more bit
each tells the chunk which windows an earlier document holds elsewhere.

Everything that is shuffled besides the texts is a few bytes per window, and grows in
proportion to the documents. Each chunk sends a message to each range, so beyond
``GROWING_BYTES`` of text both grow with the square root of it, and with them the memory of a
task: at a hundred times as much text, ten times. A message then holds the same number of
windows at every size. A passage that most documents share reaches the exact step
once per chunk, not once per document.

Defined cases: NULL and empty texts have no words; a NULL key comes after all others;
rows with equal keys are one document as far as removal goes; an empty table gives an
empty result. Keys are integers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.words import mix, slices
from auditlens.session import ship_package

WINDOW = 13
CHUNK_BYTES = 8 << 20
#: Bytes of text per range of the sketch, and cells in a range: about twenty cells per window.
RANGE_BYTES = 6 << 20
RANGE_CELLS = 1 << 24
#: Text from which on chunks and ranges become larger, not only more.
GROWING_BYTES = 1 << 40

_NO_KEY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class _Layout:
    """How many chunks and ranges there are, and how many cells each range has."""

    chunks: int
    ranges: int
    cells: int

    @classmethod
    def of(cls, text_bytes: int) -> _Layout:
        larger = max(1.0, (text_bytes / GROWING_BYTES) ** 0.5)
        return cls(
            1 + int(text_bytes / (CHUNK_BYTES * larger)),
            1 + int(text_bytes / (RANGE_BYTES * larger)),
            int(RANGE_CELLS * larger),
        )


def _spread(numbers: np.ndarray) -> bytes:
    """The numbers' bytes by significance, which lets sorted numbers compress."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T).tobytes()


def _gather(spread: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(spread, dtype=np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _rows(columns: dict[str, list], kinds: dict[str, pa.DataType]) -> pa.Table:
    return pa.table({name: pa.array(columns[name], kind) for name, kind in kinds.items()})


@dataclass
class _Chunk:
    """The windows of a chunk's documents, ordered by hash and then by key."""

    hashes: np.ndarray
    checks: np.ndarray
    keys: np.ndarray
    text: np.ndarray  # row of each window's document
    at: np.ndarray  # index of each window's first word in its document

    @classmethod
    def of(cls, keys: pa.ChunkedArray, texts: pa.ChunkedArray, window: int, checks: bool) -> _Chunk:
        keys = keys.cast(pa.int64()).fill_null(_NO_KEY).to_numpy()
        parts = []
        for i, j, words in slices(pa.chunked_array(texts, type=texts.type).combine_chunks()):
            single = words.hashes()
            hashes, at = words.windows(single, window)
            check = (words.windows(single, window, seed=1)[0] >> np.uint64(32)).astype(np.uint32) if checks else hashes[:0]
            text = np.searchsorted(words.first, at, side="right") - 1
            parts.append((hashes, check, (text + i).astype(np.int32), (at - words.first[text]).astype(np.int32)))
        hashes, check, text, at = (np.concatenate(p) for p in zip(*parts))
        order = np.argsort(hashes, kind="stable")
        hashes, text, at = hashes[order], text[order], at[order]
        return cls(hashes, check[order] if checks else check, keys[text], text, at)

    def cells(self, layout: _Layout) -> tuple[np.ndarray, np.ndarray]:
        """Sketch range and cell of each window; both rise with the hash."""
        half, low = np.uint64(32), np.uint64(0xFFFFFFFF)
        ranges = np.uint64(layout.ranges)
        # The hash as a fraction, times the number of ranges; 32 bits stay behind the point.
        place = (self.hashes >> half) * ranges + ((self.hashes & low) * ranges >> half)
        return (place >> half).astype(np.int64), ((place & low) * np.uint64(layout.cells) >> half).astype(np.uint32)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of rows with equal values begin."""
    if not len(columns[0]):
        return np.zeros(0, dtype=np.int64)
    change = np.zeros(len(columns[0]), dtype=bool)
    change[0] = True
    for c in columns:
        change[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(change)


def _per_range(ranges: np.ndarray) -> list[tuple[int, int, int]]:
    first = _starts(ranges)
    return [(int(ranges[a]), int(a), int(b)) for a, b in zip(first, np.r_[first[1:], len(ranges)])]


def _answers(replies: pa.Table, size: int) -> np.ndarray:
    """One flag per number that a chunk sent, in the order of its ranges."""
    flags = [np.zeros(0, dtype=bool)]
    for reply in sorted(replies.to_pylist(), key=lambda r: r["range"]):
        flags.append(np.unpackbits(np.frombuffer(reply["bits"], np.uint8), count=reply["size"]).astype(bool))
    out = np.concatenate(flags)
    if len(out) != size:
        raise RuntimeError("a chunk's documents changed between two reads of the input")
    return out


_SKETCH = {"range": pa.int64(), "chunk": pa.int64(), "cells": pa.binary()}
_SUSPECTS = {"range": pa.int64(), "chunk": pa.int64(), "hashes": pa.binary(), "checks": pa.binary(), "keys": pa.binary()}
_REPLY = {"chunk": pa.int64(), "range": pa.int64(), "size": pa.int64(), "bits": pa.binary()}


def _cells_of(chunk: _Chunk, layout: _Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Range, cell and first window of each cell touched, and whether two documents touch it."""
    part, cell = chunk.cells(layout)
    first = _starts(part, cell)
    if not len(first):
        return part, cell, first, first.astype(bool)
    several = np.minimum.reduceat(chunk.keys, first) != np.maximum.reduceat(chunk.keys, first)
    return part[first], cell[first], first, several


def _suspects_of(chunk: _Chunk, layout: _Layout, replies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows in suspicious cells: their rows, where each distinct one begins, and its least key."""
    part, _, first, _ = _cells_of(chunk, layout)
    suspicious = np.repeat(_answers(replies, len(part)), np.diff(np.r_[first, len(chunk.hashes)]))
    rows = np.flatnonzero(suspicious)
    begin = _starts(chunk.hashes[rows], chunk.checks[rows])
    least = np.minimum.reduceat(chunk.keys[rows], begin) if len(begin) else chunk.keys[:0]
    return rows, begin, least


def _kept_texts(texts: pa.ChunkedArray, text: np.ndarray, at: np.ndarray, window: int) -> tuple[list, np.ndarray, np.ndarray]:
    """Drop the words covered by windows; returns the texts left, all words and removed words."""
    order = np.lexsort((at, text))
    text, at = text[order], at[order]
    kept, counts, removed = [], [], []
    for i, j, words in slices(texts.combine_chunks()):
        a, b = np.searchsorted(text, (i, j))
        start = words.first[text[a:b] - i] + at[a:b]
        cover = np.zeros(len(words.start) + 1, dtype=np.int64)
        np.add.at(cover, start, 1)
        np.add.at(cover, start + window, -1)
        keep = np.cumsum(cover[:-1]) == 0
        owner = np.repeat(np.arange(j - i), words.counts())[keep]
        first, end = words.start[keep], words.end[keep]
        inner = np.r_[owner[1:] == owner[:-1], False][: len(owner)]
        edges = np.zeros(len(words.data) + 2, dtype=np.int8)
        edges[first] += 1
        edges[end] -= 1
        chosen = np.cumsum(edges[:-2], dtype=np.int8).astype(bool)
        data = words.data.copy()
        data[end[inner]], chosen[end[inner]] = 0x20, True
        size = np.bincount(owner, weights=end - first + inner, minlength=j - i).astype(np.int64)
        offsets = pa.py_buffer(np.r_[0, np.cumsum(size)].astype(np.int64))
        kept.append(pa.Array.from_buffers(pa.large_string(), j - i, [None, offsets, pa.py_buffer(data[chosen])]))
        counts.append(words.counts())
        removed.append(words.counts() - np.bincount(owner, minlength=j - i))
    return kept, np.concatenate(counts), np.concatenate(removed)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: ``n_words``, ``n_removed``, and ``text``, the words left joined by spaces."""
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    layout = _Layout.of(size)
    dealt = docs.select(
        F.pmod(F.xxhash64(F.col(key)), F.lit(layout.chunks)).alias("chunk"),
        F.col(key).alias("key"),
        F.col(text).cast("string").alias("text"),
    )

    def sketch(table: pa.Table) -> pa.Table:
        chunk = _Chunk.of(table["key"], table["text"], window, checks=False)
        part, cell, _, several = _cells_of(chunk, layout)
        out = {"range": [], "chunk": [], "cells": []}
        for r, a, b in _per_range(part):
            out["range"].append(r)
            out["chunk"].append(table["chunk"][0].as_py())
            out["cells"].append(_spread(cell[a:b] * np.uint32(2) + several[a:b]))
        return _rows(out, _SKETCH)

    def merge(table: pa.Table) -> pa.Table:
        touched = np.zeros(layout.cells, dtype=np.uint8)
        sketches = [_gather(c.as_py(), np.uint32) for c in table["cells"]]
        for s in sketches:
            cell = s >> np.uint32(1)
            touched[cell] = np.minimum(2, touched[cell] + 1 + (s & np.uint32(1)).astype(np.uint8))
        bits = [_bits(touched[s >> np.uint32(1)] > 1) for s in sketches]
        return _rows(
            {"chunk": table["chunk"].to_pylist(), "range": table["range"].to_pylist(), "size": list(map(len, sketches)), "bits": bits},
            _REPLY,
        )

    def suspects(table: pa.Table, replies: pa.Table) -> pa.Table:
        out = {name: [] for name in _SUSPECTS}
        if table.num_rows:
            chunk = _Chunk.of(table["key"], table["text"], window, checks=True)
            rows, begin, least = _suspects_of(chunk, layout, replies)
            hashes, checks = chunk.hashes[rows][begin], chunk.checks[rows][begin]
            part = chunk.cells(layout)[0][rows][begin]
            for r, a, b in _per_range(part):
                out["range"].append(r)
                out["chunk"].append(table["chunk"][0].as_py())
                out["hashes"].append(_spread(hashes[a:b]))
                out["checks"].append(_spread(checks[a:b]))
                out["keys"].append(_spread(least[a:b]))
        return _rows(out, _SUSPECTS)

    def group(table: pa.Table) -> pa.Table:
        hashes = [_gather(x.as_py(), np.uint64) for x in table["hashes"]]
        every = np.concatenate(hashes)
        checks = np.concatenate([_gather(x.as_py(), np.uint32) for x in table["checks"]])
        keys = np.concatenate([_gather(x.as_py(), np.int64) for x in table["keys"]])
        order = np.lexsort((keys, checks, every))
        first = _starts(every[order], checks[order])
        least = np.repeat(keys[order][first], np.diff(np.r_[first, len(order)]))
        earlier = np.zeros(len(order), dtype=bool)
        earlier[order] = keys[order] > least
        sizes = list(map(len, hashes))
        bits = [_bits(part) for part in np.split(earlier, np.cumsum(sizes)[:-1])]
        return _rows(
            {"chunk": table["chunk"].to_pylist(), "range": table["range"].to_pylist(), "size": sizes, "bits": bits}, _REPLY
        )

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return out_schema.empty_table()
        chunk = _Chunk.of(table["key"], table["text"], window, checks=True)
        first_round = replies.filter(pa.compute.equal(replies["step"], 1))
        rows, begin, least = _suspects_of(chunk, layout, first_round)
        elsewhere = _answers(replies.filter(pa.compute.equal(replies["step"], 2)), len(begin))
        each = np.diff(np.r_[begin, len(rows)])
        gone = rows[np.repeat(elsewhere, each) | (chunk.keys[rows] > np.repeat(least, each))]
        kept, n_words, n_removed = _kept_texts(table["text"], chunk.text[gone], chunk.at[gone], window)
        texts = pa.chunked_array(kept, pa.large_string()).cast(pa.string())
        return pa.Table.from_arrays([table["key"], pa.array(n_words), pa.array(n_removed), texts], schema=out_schema)

    from pyspark.sql.pandas.types import to_arrow_type

    key_type = docs.schema[key].dataType
    out_schema = pa.schema(
        [(key, to_arrow_type(key_type)), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]
    )
    reply = "chunk long, range long, size long, bits binary"
    by_chunk = dealt.groupBy("chunk")
    sketches = by_chunk.applyInArrow(sketch, "range long, chunk long, cells binary")
    suspicious = sketches.groupBy("range").applyInArrow(merge, reply)
    found = by_chunk.cogroup(suspicious.groupBy("chunk")).applyInArrow(
        suspects, "range long, chunk long, hashes binary, checks binary, keys binary"
    )
    earlier = found.groupBy("range").applyInArrow(group, reply)
    replies = suspicious.withColumn("step", F.lit(1)).unionByName(earlier.withColumn("step", F.lit(2)))
    return by_chunk.cogroup(replies.groupBy("chunk")).applyInArrow(
        remove, f"{key} {key_type.simpleString()}, n_words long, n_removed long, text string"
    )
