"""Pack documents into training sequences of a fixed number of tokens, in their order.

The token stream of each input partition is cut into windows of at most ``size``
tokens. A window may end where a document ends, which is free, where a sentence
ends, which costs ``SENTENCE_CUT`` tokens of padding, or, only inside stretches longer
than a window, anywhere else. Dynamic programming finds the cuts with the least
padding and penalties: the best cost of ending a window at boundary j is the least
cost among the boundaries up to ``size`` tokens before it, kept in a monotone queue,
so each boundary enters and leaves the queue once.

No data is shuffled. Cuts are planned over stretches of about ``STRETCH`` tokens, and
the last window of a stretch opens the next, so memory does not grow with the partition.
The tokens left at a partition's end fill sequences whose lengths are powers of two,
which need no padding, where that is cheaper than one padded sequence.

Defined cases: a NULL text is empty and packs as its end token alone; repeated rows are
packed each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.vocabulary import Vocabulary
from auditlens.llm.words import BETWEEN_WHITE_SPACE, Words, slices
from auditlens.session import ship_package

SENTENCE_CUT = 32
FREE_CUT = 256
STRETCH = 1 << 20


def _kinds() -> np.ndarray:
    """1 for ASCII letters and digits, 2 for punctuation that always stands apart from them.

    An apostrophe may open a contraction and a bar belongs to special tokens.
    """
    kinds = np.zeros(256, dtype=np.uint8)
    for b in range(0x21, 0x7F):
        kinds[b] = 1 if chr(b).isalnum() else 2 if chr(b) not in "'|" else 0
    return kinds


_KINDS = _kinds()
_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))


def best_cuts(position: np.ndarray, penalty: np.ndarray, size: int) -> np.ndarray:
    """Choose boundaries so that windows hold at most ``size`` tokens at the least total cost.

    Each window costs ``size`` and its closing boundary's penalty, which orders plans just
    as padding plus penalties does. The first and last boundary are always chosen; no
    two neighbours may lie further apart than ``size``.
    """
    at, extra = position.tolist(), penalty.tolist()
    cost, back = [0] * len(at), [0] * len(at)
    queue = deque([0])
    for j in range(1, len(at)):
        reach = at[j] - size
        while at[queue[0]] < reach:
            queue.popleft()
        back[j] = i = queue[0]
        cost[j] = c = cost[i] + size + extra[j]
        while queue and cost[queue[-1]] >= c:
            queue.pop()
        queue.append(j)
    chosen, j = [], len(at) - 1
    while j:
        chosen.append(at[j])
        j = back[j]
    return np.array([at[0], *reversed(chosen)], dtype=np.int64)


def _bridge(position: np.ndarray, penalty: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Add costly boundaries inside stretches that are longer than a window."""
    wide = np.flatnonzero(np.diff(position) > size)
    if not len(wide):
        return position, penalty
    step = max(1, size // 16)
    added = np.concatenate([np.arange(position[i] + step, position[i + 1], step) for i in wide.tolist()])
    both = np.r_[position, added]
    order = np.argsort(both, kind="stable")
    return both[order], np.r_[penalty, np.full(len(added), FREE_CUT)][order]


def _last_windows(length: int, size: int) -> list[int]:
    """Lengths for the tokens left at the end: powers of two, or one padded window."""
    powers = [1 << b for b in range(length.bit_length() - 1, -1, -1) if length >> b & 1]
    return powers if (len(powers) - 1) * FREE_CUT < size - length else [length]


class _Packer:
    """One partition's token stream: what has come in and isn't written yet."""

    def __init__(self, size: int, partition: int):
        self.size, self.sequence = size, partition << 40
        self.ids = np.zeros(0, dtype=np.uint32)
        self.base = 0  # stream position of ids[0]
        self.parts: list[np.ndarray] = []
        self.waiting = 0
        self.cuts: list[np.ndarray] = []
        self.prices: list[np.ndarray] = []
        self.keys: list[pa.Array] = []
        self.starts: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []
        self.end = 0

    def add(self, keys: pa.Array, ids: np.ndarray, lengths: np.ndarray, sentences: np.ndarray) -> None:
        """Append documents: their tokens, lengths, and sentence ends counted from the first."""
        ends = np.cumsum(lengths)
        cuts = np.r_[ends, sentences]
        order = np.argsort(cuts, kind="stable")
        self.cuts.append(cuts[order] + self.end)
        self.prices.append(np.r_[np.zeros(len(ends), np.int64), np.full(len(sentences), SENTENCE_CUT)][order])
        self.parts.append(ids)
        self.keys.append(keys)
        self.starts.append(self.end + ends - lengths)
        self.lengths.append(lengths)
        self.end += len(ids)
        self.waiting += len(ids)

    def flush(self, final: bool) -> pa.RecordBatch | None:
        """Write all windows but the last, and that one too at the end."""
        if not self.end - self.base:
            return None
        self.ids, self.parts, self.waiting = np.concatenate([self.ids, *self.parts]), [], 0
        position, penalty = np.r_[self.base, np.concatenate(self.cuts)], np.r_[0, np.concatenate(self.prices)]
        edges = best_cuts(*_bridge(position, penalty, self.size), self.size)
        if final:
            edges = np.r_[edges[:-1], edges[-2] + np.cumsum(_last_windows(int(edges[-1] - edges[-2]), self.size))]
        else:
            edges = edges[:-1]
        if len(edges) < 2:
            return None
        keys, starts, lengths = pa.concat_arrays(self.keys), np.concatenate(self.starts), np.concatenate(self.lengths)
        upto = edges[-1]
        begin = np.unique(np.r_[edges[:-1], starts[(starts >= edges[0]) & (starts < upto)]])
        doc = np.searchsorted(starts, begin, side="right") - 1
        window = np.searchsorted(edges, begin, side="right") - 1
        stop = np.r_[begin[1:], upto]
        ids = self.ids[: upto - self.base]
        offsets = np.r_[begin, upto] - self.base
        tokens = pa.Array.from_buffers(
            pa.binary(), len(begin), [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids)]
        )
        out = pa.RecordBatch.from_arrays(
            [
                keys.take(pa.array(doc)),
                pa.array(begin - starts[doc]),
                pa.array(stop - begin),
                tokens,
                pa.array(lengths[doc]),
                pa.array(self.sequence + window),
                pa.array(begin - edges[window]),
            ],
            ["key", *_COLUMNS],
        )
        self.sequence += len(edges) - 1
        self.ids, self.base = self.ids[upto - self.base :].copy(), int(upto)
        later = position > upto
        self.cuts, self.prices = [position[later]], [penalty[later]]
        open_ = starts + lengths > upto
        self.keys, self.starts, self.lengths = [keys.filter(pa.array(open_))], [starts[open_]], [lengths[open_]]
        return out


_COLUMNS = ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def _tokens(words: Words, vocabulary: Vocabulary, end_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' ids with the end token after each, the texts' lengths, and where sentences end."""
    text = lambda i: words.data[words.start[i] : words.end[i]].tobytes().decode("utf-8", "replace")
    places, sizes = vocabulary.look_up(words.hashes(), text)
    doc = np.repeat(np.arange(len(words.first) - 1), words.counts())
    sums = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
    ids = np.full(sums[-1] + len(words.first) - 1, end_id, dtype=np.uint32)
    each = np.arange(sums[-1])
    ids[each + np.repeat(doc, sizes)] = vocabulary.pool[each + np.repeat(places - sums[:-1], sizes)]
    closes = _SENTENCE_END[words.data[words.end - 1]] if len(words.end) else np.zeros(0, dtype=bool)
    closes[words.first[1:][words.counts() > 0] - 1] = False
    return ids, np.diff(sums[words.first]) + 1, (sums[1:] + doc)[closes]


def pack(
    docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``start`` and ``length`` place the piece in its document's ``doc_tokens`` tokens, ``ids``
    holds its token ids as little-endian unsigned 32-bit numbers, and ``offset`` is where it
    stands in sequence ``sequence_id``. Sequences keep the documents' order.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as f:
        model = f.read()
    schema = (
        f"{key} {docs.schema[key].dataType.simpleString()}, start long, length long, ids binary, "
        "doc_tokens long, sequence_id long, offset long"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(model)
        encode = lambda texts: [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]
        vocabulary, packer = Vocabulary(encode), _Packer(size, TaskContext.get().partitionId())
        named = lambda batch: batch.rename_columns([key, *_COLUMNS])
        for batch in batches:
            for i, j, words in slices(batch.column(0 + 1), in_word=BETWEEN_WHITE_SPACE, kinds=_KINDS):
                packer.add(batch.column(0).slice(i, j - i), *_tokens(words, vocabulary, end_id))
                if packer.waiting >= STRETCH and (out := packer.flush(final=False)):
                    yield named(out)
        if out := packer.flush(final=True):
            yield named(out)

    return docs.select(F.col(key), F.col(text).cast("string").alias("_text")).mapInArrow(run, schema)
