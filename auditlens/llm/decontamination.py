"""Find passages of benchmark items in documents, copied, edited or paraphrased.

Every run of ``SEED_WORDS`` words of an item is a seed. A document that shares a seed with an
item is compared with it by Smith-Waterman alignment of their words around the seeds, which
tolerates replaced, added and missing words. A passage cannot score more than the number of
the item's words found there, so most pairs are dropped by counting words, which loses none.

Rare seeds find an item. Common seeds, which more than ``COMMON_SHARE`` of the documents and more than
``COMMON_DOCS`` of them hold, would bring in many pairs for nothing. They are left out where an item can spare them: where even a passage with as
many words replaced or left out as its score allows must still hold one of the rare seeds. Items
with too many common seeds for that are looked up by all of theirs.

An item counts as found at ``MIN_SCORE`` of its length, or at ``EXCERPT_WORDS`` words of it however long
it is. Items of fewer than ``MIN_ITEM_WORDS`` words count only if a document holds all their
words in a row, and those shorter than a seed match nothing: they stand in texts by chance.

A passage of nine or more words that reaches ``MIN_SCORE`` with words replaced or left out
always keeps a run of three. One with a word added after every second word does not, and
is not found.

Items are taken in blocks of ``ITEMS_PER_BLOCK``; each block is two passes over the documents, one to
count seeds and one to find passages, so a task's memory depends on neither table's size.
Seeds and items travel with the task, documents are never shuffled.

Defined cases: NULL and empty texts match nothing; repeated rows are reported each; documents
and items may have NULL keys; an empty table on either side gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.words import Words, slices
from auditlens.session import ship_package

SEED_WORDS = 3
MIN_ITEM_WORDS = 8
MIN_SCORE = 0.6
EXCERPT_WORDS = 25
COMMON_SHARE = 0.001
COMMON_DOCS = 100
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
ITEMS_PER_BLOCK = 20_000


def _item_words(texts: pa.Array) -> list[np.ndarray]:
    """Word hashes of every item, letter case aside."""
    out = []
    for _, _, words in slices(texts):
        out += np.split(words.hashes(lower=True), words.first[1:-1])
    return out


def _seeds(items: list[np.ndarray]) -> np.ndarray:
    """(seed hash, item, place) for each run of ``SEED_WORDS`` words."""
    hashes = np.concatenate([np.zeros(0, np.uint64), *items])
    first = np.cumsum([0, *map(len, items)])
    words = Words(np.zeros(0, np.uint8), first, hashes, hashes, first)
    runs, at = words.windows(hashes, SEED_WORDS)
    item = np.searchsorted(first, at, side="right") - 1
    out = np.empty(len(runs), dtype=[("seed", np.uint64), ("item", np.int64), ("at", np.int64)])
    out["seed"], out["item"], out["at"] = runs, item, at - first[item]
    return out


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``count`` of them, one range after another."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def align(passage: np.ndarray, item: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of two word sequences: its score, and where it lies in the passage.

    The score is 1 per equal word, less for replaced, added and missing ones. Scores are
    computed one passage word at a time for all item words at once: a gap in the item
    costs the same for each word, so the best one ends where the running maximum of
    score plus distance says.
    """
    slope = GAP * np.arange(len(item) + 1)
    score, begin = np.zeros(len(item) + 1), np.zeros(len(item) + 1, dtype=np.int64)
    best, found = 0.0, (0, 0)
    columns = np.arange(len(item) + 1)
    for i, word in enumerate(passage):
        start = np.full(len(item) + 1, i + 1)
        diagonal = score[:-1] + np.where(item == word, MATCH, MISMATCH)
        from_diagonal = np.where(score[:-1] > 0, begin[:-1], i)
        row = np.maximum(score + GAP, 0.0)
        start[row > 0] = begin[row > 0]
        better = diagonal > row[1:]
        row[1:][better], start[1:][better] = diagonal[better], from_diagonal[better]
        lifted = row - slope
        source = np.maximum.accumulate(np.where(lifted >= np.maximum.accumulate(lifted), columns, 0))
        gapped = lifted[source] + slope
        row, start = np.where(gapped > row, gapped, row), np.where(gapped > row, start[source], start)
        score, begin = row, start
        top = int(score.argmax())
        if score[top] > best:
            best, found = float(score[top]), (int(begin[top]), i + 1)
    return best, *found


def _document_hits(words: Words, hashes: np.ndarray, seeds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text that holds seeds: its number, and seed index and word index of each; ``seeds`` is sorted."""
    runs, at = words.windows(hashes, SEED_WORDS)
    low = np.searchsorted(seeds, runs)
    inside = np.flatnonzero(low < len(seeds))
    inside = inside[seeds[low[inside]] == runs[inside]]
    low, at = low[inside], at[inside]
    each = np.searchsorted(seeds, runs[inside], side="right") - low
    text = np.searchsorted(words.first, at, side="right") - 1
    begins = np.flatnonzero(np.r_[True, text[1:] != text[:-1]]) if len(text) else []
    for a, b in zip(begins, [*begins[1:], len(text)]):
        yield int(text[a]), _ranges(low[a:b], each[a:b]), np.repeat(at[a:b], each[a:b])


class _Items:
    """The items of a block and their seeds, sorted by hash."""

    def __init__(self, items: list[np.ndarray], min_score: float) -> None:
        self.words = items
        self.size = size = np.array([len(w) for w in items], dtype=np.int64)
        self.first = np.cumsum(self.size) - self.size
        # Rounding must not turn away a score that equals the threshold.
        self.needed = np.where(size < MIN_ITEM_WORDS, size, np.minimum(min_score * size, EXCERPT_WORDS)) - 1e-9
        #: Added words that a passage can have and still reach the score.
        self.reach = np.maximum((self.size - self.needed) / -GAP, 0).astype(np.int64)
        self.vocabulary, self.numbers = np.unique(np.concatenate([np.zeros(0, np.uint64), *items]), return_inverse=True)
        seeds = _seeds(items)
        self.seeds = seeds[np.argsort(seeds["seed"], kind="stable")]
        self.hashes = np.ascontiguousarray(self.seeds["seed"])

    def without_common(self, common: np.ndarray) -> None:
        """Leave out ``common`` seeds, given by their hashes, of items that are found without them."""
        is_common = np.isin(self.hashes, common)
        item = self.seeds["item"]
        # An edit costs a match and the penalty, and breaks up to SEED_WORDS runs.
        edits = np.floor((self.size - self.needed) / (MATCH - MISMATCH))
        surviving = self.size - SEED_WORDS + 1 - SEED_WORDS * edits
        spared = np.bincount(item[is_common], minlength=len(self.size)) < surviving
        kept = ~is_common | ~spared[item]
        self.seeds, self.hashes = self.seeds[kept], self.hashes[kept]

    def possible(self, item: np.ndarray, passage: np.ndarray) -> np.ndarray:
        """Whether the words of a passage include enough of each item's to reach the score."""
        held = np.zeros(len(self.vocabulary) + 1, dtype=bool)
        place = np.searchsorted(self.vocabulary, passage)
        place[place == len(self.vocabulary)] = 0
        held[place[self.vocabulary[place] == passage]] = True
        size = self.size[item]
        found = held[self.numbers[_ranges(self.first[item], size)]]
        return np.add.reduceat(found, np.cumsum(size) - size, dtype=np.int64) >= self.needed[item]

    def leaks(self, words: Words) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, item, score, first word, last word) of the best passage of every item that a text holds."""
        hashes = words.hashes(lower=True)
        for t, seed, at in _document_hits(words, hashes, self.hashes):
            begin, end = words.first[t], words.first[t + 1]
            item = self.seeds["item"][seed]
            held, which = np.unique(item, return_inverse=True)
            likely = self.possible(held, hashes[begin:end])[which]
            # Where the item would start in the document if nothing was added or left out.
            item, start = item[likely], (at - self.seeds["at"][seed])[likely]
            order = np.lexsort((start, item))
            item, start = item[order], start[order]
            apart = np.r_[True, (np.diff(item) != 0) | (np.diff(start) > self.reach[item[1:]])] if len(item) else []
            begins = np.flatnonzero(apart)
            best: dict[int, tuple[float, int, int]] = {}
            for a, b in zip(begins, [*begins[1:], len(item)]):
                k = int(item[a])
                low = max(begin, start[a] - self.reach[k])
                high = min(end, start[b - 1] + self.size[k] + self.reach[k])
                if np.isin(self.words[k], hashes[low:high]).sum() < self.needed[k]:
                    continue
                score, first, last = align(hashes[low:high], self.words[k])
                if score >= self.needed[k]:
                    found = (score / len(self.words[k]), int(low - begin) + first, int(low - begin) + last - 1)
                    best[k] = max(best.get(k, found), found)
            yield from ((t, k, *found) for k, found in best.items())


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """One row per document and item whose passage it holds.

    ``score`` is the alignment score over the item's words, 1 for a full copy;
    ``first_word`` and ``last_word`` bound the passage in the document.
    """
    ship_package(docs.sparkSession)
    types = docs.schema[key].dataType.simpleString(), benchmark.schema[item_key].dataType.simpleString()
    schema = f"{key} {types[0]}, {item_key} {types[1]}, score double, first_word long, last_word long"
    texts = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))
    items = benchmark.select(F.col(item_key).alias("_key"), F.col(item_text).cast("string").alias("_text"))
    blocks = _blocks(items)
    found = [_scan_block(texts, block, schema, min_score) for block in blocks]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def _blocks(items: DataFrame) -> Iterator[pa.Table]:
    """The benchmark, ``ITEMS_PER_BLOCK`` items at a time."""
    rows = items.count()
    parts = -(-rows // ITEMS_PER_BLOCK)
    if parts <= 1:
        return iter([items.toArrow()] if rows else [])
    dealt = items.repartition(parts).checkpoint()
    return (dealt.where(F.spark_partition_id() == p).toArrow() for p in range(parts))


def _common_seeds(texts: DataFrame, seeds: np.ndarray) -> np.ndarray:
    """Those of the ``seeds`` that many documents hold."""
    seeds = np.unique(seeds)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(len(seeds), dtype=np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, _, words in slices(batch.column(0)):
                for _, seed, _ in _document_hits(words, words.hashes(lower=True), seeds):
                    held[np.unique(seed)] += 1
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, some]), pa.array(np.r_[rows, held[some]])], ["seed", "docs"])

    counts = texts.select("_text").mapInArrow(count, "seed long, docs long").groupBy("seed").agg(F.sum("docs").alias("docs"))
    counts = counts.toArrow()  # one row per seed of the block at most; number -1 counts the documents
    seed, held = counts["seed"].to_numpy(), counts["docs"].to_numpy()
    common = held > max(COMMON_DOCS, COMMON_SHARE * held[seed == -1].sum())
    return seeds[seed[common & (seed >= 0)]]


def _scan_block(texts: DataFrame, block: pa.Table, schema: str, min_score: float) -> DataFrame:
    item_keys = block.column(0).combine_chunks()
    items = _item_words(pa.chunked_array(block.column(1)).combine_chunks())
    known = _Items([w if len(w) >= SEED_WORDS else w[:0] for w in items], min_score)
    known.without_common(_common_seeds(texts, known.hashes))
    names = [part.split(" ")[0] for part in schema.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i + t, *found) for i, _, words in slices(batch.column(1)) for t, *found in known.leaks(words)]
            if rows:
                text, item, *rest = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text)), item_keys.take(pa.array(item)), *map(pa.array, rest)], names
                )

    return texts.mapInArrow(scan, schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark passage. Documents with a NULL key stand or fall together."""
    leaks = find_leaks(docs, benchmark, key, text, **options).select(F.col(key).alias("_leaking")).distinct()
    return docs.join(leaks, F.col(key).eqNullSafe(F.col("_leaking")), "left_anti")
