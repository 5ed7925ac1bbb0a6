"""Align two tokenizers' tokens of the same texts, and count which tokens meet corpus-wide.

Tokenizer A works on bytes, tokenizer B is a SentencePiece model, which puts a space before a
text; A is given that space too. Wherever tokens of both end at the same byte, a group of
tokens closes; an A and a B token are linked if their bytes overlap. A pair's count is the
number of documents that link it.

Most groups are one token of each, with the same bytes. An array made once maps every A
token to its twin in B. Links between twins are counted in a vector with one number per A
token, and only the other pairs are counted by the pair and shuffled.

Texts are cut before spaces that follow a visible character. Neither tokenizer joins bytes
across such a cut, so a distinct stretch is encoded once while it is remembered. Whole runs of
texts are then aligned at once, from the places where their tokens end.

To look pairs up, tasks are sent the counts of the most common ones, at most ``SENT_PAIRS``.
A pair that is not among them is joined by the pair; it is rare, so no task gets many.

Defined cases: NULL and empty texts have no tokens, nor have texts that either tokenizer changes,
such as those that hold the character U+2581; repeated rows are counted each; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.stored import stored
from auditlens.llm.vocabulary import Vocabulary
from auditlens.llm.words import SLICE_BYTES, Words, stretches, text_bytes
from auditlens.session import ship_package

SENT_PAIRS = 2_000_000
#: Pairs that a task gathers before it passes their counts on.
HELD_PAIRS = 4_000_000
#: Distinct stretches that a Python process remembers.
KNOWN_STRETCHES = 500_000

#: Marks a remembered id as one of tokenizer B, and a stretch that it does not keep as it is.
_IN_B = 1 << 31
_UNREADABLE = (1 << 32) - 1


def _no_cut_after() -> np.ndarray:
    """Bytes after which a space does not begin a new stretch: white space, or the last byte of a wide one."""
    table = np.zeros(256, dtype=bool)
    table[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = True
    wide = "\u0085      　" + "".join(map(chr, range(0x2000, 0x200B)))
    table[[c.encode()[-1] for c in wide]] = True
    return table


_NO_CUT_AFTER = _no_cut_after()


class Tokenizers:
    """Both tokenizers, each token's bytes, and the twin that an A token has in B (-1 if none)."""

    def __init__(self, a_model: str, b_model: bytes):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(a_model)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        self.a_bytes = [_byte_level(self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())]
        self.b_bytes = [piece_bytes(self.b, i) for i in range(self.b.get_piece_size())]
        self.space = self.b.piece_to_id("▁")
        ids = {}
        for i, piece in enumerate(self.b_bytes):
            if not self.b.is_byte(i) or piece not in ids:
                ids[piece] = i
        self.twin = np.array([ids.get(t, -1) for t in self.a_bytes], dtype=np.int64)

    def encode(self, stretches: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both tokenizers' ids. A stretch starts with a space, which tokenizer B adds by itself."""
        a = [e.ids for e in self.a.encode_batch_fast(stretches, add_special_tokens=False)]
        b = self.b.encode([s[1:] for s in stretches], num_threads=1)
        return a, [ids or [self.space] for ids in b]


def _byte_level(token: str) -> bytes:
    """A token of a byte-level vocabulary as the bytes it stands for."""
    return b"".join(_BYTES.get(c, c.encode()) for c in token)


def _byte_characters() -> dict[str, bytes]:
    """Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): bytes([b]) for b in plain} | {chr(0x100 + i): bytes([b]) for i, b in enumerate(rest)}


_BYTES = _byte_characters()


def piece_bytes(model, i: int) -> bytes:
    """The text that a SentencePiece token stands for."""
    piece = model.id_to_piece(i)
    if model.is_byte(i):
        return bytes([int(piece[3:5], 16)])
    return b"" if model.is_control(i) or model.is_unknown(i) else piece.replace("▁", " ").encode()


def _digits(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every number below ``size`` as its decimal digits, one row per place from the left, and its length."""
    texts = np.arange(size).astype("S10").view(np.uint8).reshape(size, 10)
    return np.ascontiguousarray(texts.T), (texts > 0).sum(axis=1)


class _Aligner:
    """Encodes stretches, each distinct one once while it is remembered, and aligns their tokens."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.vocabulary = Vocabulary(self._encode, KNOWN_STRETCHES)
        self.a_size, self.b_size = (np.array(list(map(len, t))) for t in (tokenizers.a_bytes, tokenizers.b_bytes))
        self.digits, self.n_digits = _digits(max(len(self.a_size), len(self.b_size)))

    def _encode(self, stretches: list[str]) -> list[list[int]]:
        """Each stretch's A ids, then its B ids with the highest bit set; ``_UNREADABLE`` if B changes it."""
        piece = self.tokenizers.b_bytes.__getitem__
        return [
            a + [j | _IN_B for j in b] if b"".join(map(piece, b)) == s.encode() else [_UNREADABLE]
            for s, a, b in zip(stretches, *self.tokenizers.encode(stretches))
        ]

    def align(self, words: Words) -> Aligned:
        """Align the tokens of several texts."""
        text = lambda i: words.data[words.start[i] : words.end[i]].tobytes().decode("utf-8", "replace")
        places, sizes = self.vocabulary.look_up(words.hashes(), text)
        sizes = sizes.astype(np.int64)
        ids = self.vocabulary.pool[np.arange(sizes.sum()) + np.repeat(places - np.cumsum(sizes) + sizes, sizes)]
        n = len(words.first) - 1
        owner = np.repeat(np.repeat(np.arange(n), words.counts()), sizes)
        readable = np.bincount(owner[ids == _UNREADABLE], minlength=n) == 0
        ids, owner = ids[readable[owner]], owner[readable[owner]]
        in_b = ids >= _IN_B
        a, b = ids[~in_b].astype(np.int64), (ids[in_b] & (_IN_B - 1)).astype(np.int64)
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        # Both tokenizers' bytes are the same, so each place where a token ends closes one link.
        ends = np.zeros(a_end[-1] + 1 if len(a) else 0, dtype=bool)
        ends[a_end] = ends[b_end] = True
        end = np.flatnonzero(ends)
        a_at, b_at = np.searchsorted(a_end, end), np.searchsorted(b_end, end)
        closes = (a_end[a_at] == end) & (b_end[b_at] == end)
        a_owner = owner[~in_b]
        texts = self._groups(a, b, a_at[closes] + 1, b_at[closes] + 1, a_owner, n)
        count = lambda owners: np.bincount(owners, minlength=n)
        link_owner = a_owner[a_at]
        return Aligned(texts, count(a_owner), count(owner[in_b]), count(link_owner[closes]), a[a_at], b[b_at], link_owner)

    def _groups(self, a: np.ndarray, b: np.ndarray, a_upto: np.ndarray, b_upto: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
        """Each text's groups written out; group g ends before A token ``a_upto[g]`` and B token ``b_upto[g]``."""
        a_group = np.repeat(np.arange(len(a_upto)), np.diff(a_upto, prepend=0))
        b_group = np.repeat(np.arange(len(b_upto)), np.diff(b_upto, prepend=0))
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.r_[0, b_upto][a_group]] = a
        order[np.arange(len(b)) + a_upto[b_group]] = b
        length = self.n_digits[order]
        start = np.cumsum(length + 1) - length - 1
        out = np.full(length.sum() + len(order), ord(","), dtype=np.uint8)
        for k in range(length.max(initial=0)):
            long = length > k
            out[start[long] + k] = self.digits[k][order[long]]
        after = start + length
        last = a_upto + b_upto - 1
        out[after[a_upto + np.r_[0, b_upto[:-1]] - 1] if len(last) else last] = ord("|")
        out[after[last]] = ord(";")
        # A text ends with its last group, whose closing mark is left out.
        text_last = last[np.searchsorted(owner[a_upto - 1], np.arange(n), side="right") - 1] if len(last) else np.zeros(n, np.int64)
        has = np.bincount(owner, minlength=n) > 0
        edges = np.zeros(n + 1, dtype=np.int64)
        edges[1:][has] = after[text_last[has]] + 1
        edges = np.maximum.accumulate(edges)
        out = np.delete(out, edges[1:][has] - 1)
        edges[1:] -= np.cumsum(has)
        return pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(edges), pa.py_buffer(out)]).cast(pa.string())


@dataclass(frozen=True)
class Aligned:
    """Several texts' groups and token numbers, and every link with its text's index."""

    groups: pa.Array
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    a: np.ndarray
    b: np.ndarray
    owner: np.ndarray


@lru_cache(maxsize=1)
def _aligner(*models: str | bytes) -> _Aligner:
    """Kept by the Python process, so that later tasks know the stretches of earlier ones."""
    return _Aligner(Tokenizers(*models))


def _lists(n: int, owner: np.ndarray, values: np.ndarray) -> pa.Array:
    """Values as one list per text; they stand in the order of their texts."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)), pa.array(values))


def _models(a_path: str, b_path: str) -> tuple[str, bytes]:
    with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
        return a.read(), b.read()


_ALIGNED = ("n_a", "n_b", "n_groups", "n_links", "groups", "a_ids", "b_ids", "times")


def align(docs: DataFrame, a_path: str, b_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its token, group and link numbers, its groups and its linked pairs.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``. ``a_ids``, ``b_ids`` and ``times`` list each linked pair
    once, with how often the document links it.
    """
    ship_package(docs.sparkSession)
    models = _models(a_path, b_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models)
        for batch in batches:
            data, start = text_bytes(batch.column(1))
            i = 0
            while i < batch.num_rows:
                j = max(i + 1, int(np.searchsorted(start, start[i] + SLICE_BYTES, side="right")) - 1)
                found = aligner.align(stretches(data[start[i] : start[j]], start[i : j + 1] - start[i], _NO_CUT_AFTER))
                n, pairs = j - i, found.owner << 40 | found.a << 20 | found.b
                pairs, times = np.unique(pairs, return_counts=True)
                lists = pairs >> 20 & 0xFFFFF, pairs & 0xFFFFF, times
                numbers = found.n_a, found.n_b, found.n_groups, np.bincount(found.owner, minlength=n)
                columns = [
                    batch.column(0).slice(i, n),
                    *(pa.array(x.astype(np.int64)) for x in numbers),
                    found.groups,
                    *(_lists(n, pairs >> 40, x.astype(np.int32)) for x in lists),
                ]
                yield pa.RecordBatch.from_arrays(columns, [key, *_ALIGNED])
                i = j

    schema = (
        f"{key} {docs.schema[key].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
        "groups string, a_ids array<int>, b_ids array<int>, times array<int>"
    )
    spaced = F.when(F.octet_length(text) > 0, F.concat(F.lit(" "), F.col(text).cast("string")))
    return docs.select(F.col(key), spaced.alias("_text")).mapInArrow(run, schema)


def _flat(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(batch.schema.get_field_index(name)).flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def pair_counts(aligned: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """In how many documents each pair is linked: ``a_id``, ``b_id`` and ``docs``."""
    twin = Tokenizers(*_models(a_path, b_path)).twin

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twins, others, held = np.zeros(len(twin), dtype=np.int64), [], 0
        for batch in batches:
            a, b = _flat(batch, "a_ids"), _flat(batch, "b_ids")
            same = twin[a] == b
            twins += np.bincount(a[same], minlength=len(twin))
            others.append(a[~same] << 32 | b[~same])
            held += len(others[-1])
            if held > HELD_PAIRS:
                yield counted(np.concatenate(others))
                others, held = [], 0
        if held:
            yield counted(np.concatenate(others))
        seen = np.flatnonzero(twins)
        yield batch_of(seen, twin[seen], twins[seen])

    def counted(pairs: np.ndarray) -> pa.RecordBatch:
        pairs, docs = np.unique(pairs, return_counts=True)
        return batch_of(pairs >> 32, pairs & 0xFFFFFFFF, docs)

    def batch_of(a: np.ndarray, b: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(docs.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["a_id", "b_id", "docs"])

    partial = aligned.select("a_ids", "b_ids").mapInArrow(count, "a_id int, b_id int, docs long")
    return partial.groupBy("a_id", "b_id").agg(F.sum("docs").alias("docs"))


def _common(counts: DataFrame, limit: int) -> DataFrame:
    """The pairs that at least 2^k documents link, with the smallest k that leaves ``limit`` at most."""
    sizes = counts.groupBy(F.length(F.bin("docs")).alias("bits")).count().orderBy(F.desc("bits")).collect()  # 64 rows at most
    total, least = 0, 1 << 62
    for size in sizes:
        total += size["count"]
        if total > limit:
            break
        least = 1 << (size.bits - 1)
    return counts.where(F.col("docs") >= least)


def _sums(edges: np.ndarray, values: np.ndarray) -> pa.Array:
    sums = np.r_[0, np.cumsum(values)]
    return pa.array(sums[edges[1:]] - sums[edges[:-1]])


_LOOKED_UP = ("row", "at", "n_best", "count_sum", "a_ids", "b_ids", "times")


def _look_up(
    pairs: np.ndarray, docs: np.ndarray, best: np.ndarray
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sum up each document's links whose pairs are among ``pairs``, and list the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, times = (_flat(batch, c) for c in ("a_ids", "b_ids", "times"))
            links = batch.column(batch.schema.get_field_index("a_ids")).value_lengths().to_numpy(zero_copy_only=False)
            edges = np.r_[0, np.cumsum(links)]
            key = a << 32 | b
            at = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
            found = pairs[at] == key
            count = docs[at] * found
            owner = np.repeat(np.arange(len(links)), links)[~found]
            columns = [
                batch.column(0),
                batch.column(1),
                _sums(edges, times * (found & (count == best[a]))),
                _sums(edges, times * count),
                *(_lists(len(links), owner, x[~found].astype(np.int32)) for x in (a, b, times)),
            ]
            yield pa.RecordBatch.from_arrays(columns, _LOOKED_UP)

    return run


def with_pair_counts(aligned: DataFrame, a_path: str, b_path: str, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Add to an alignment how common its links are, and drop the lists of pairs.

    ``count_sum`` adds up the links' counts. ``n_best`` is the number of links whose pair has
    the highest count that its A token has with any B token.
    """
    lists = ["a_ids", "b_ids", "times"]
    others = F.struct(*(c for c in aligned.columns if c not in lists))
    rows = stored(aligned.select(others.alias("row"), F.monotonically_increasing_id().alias("at"), *lists), "alignment")
    counts = stored(pair_counts(rows, a_path, b_path), "pair-counts")
    highest = counts.groupBy("a_id").agg(F.max("docs").alias("best"))  # one row per token of A's vocabulary at most
    tokens = highest.toArrow()
    best = np.zeros(max(tokens["a_id"].to_pylist(), default=0) + 1, dtype=np.int64)
    best[tokens["a_id"].to_numpy()] = tokens["best"].to_numpy()

    common = _common(counts, sent_pairs).toArrow()
    pairs = common["a_id"].to_numpy().astype(np.int64) << 32 | common["b_id"].to_numpy()
    order = np.argsort(pairs)
    look_up = _look_up(np.r_[-1, pairs[order]], np.r_[0, common["docs"].to_numpy()[order]], best)
    result = "row {}, at long, n_best long, count_sum long, a_ids array<int>, b_ids array<int>, times array<int>"
    summed = rows.mapInArrow(look_up, result.format(rows.schema["row"].dataType.simpleString()))
    if len(pairs) < counts.count():
        summed = stored(summed, "partly-summed")
        rest = summed.select("at", F.explode(F.arrays_zip(*lists)).alias("link")).select(
            "at", F.col("link.a_ids").alias("a_id"), F.col("link.b_ids").alias("b_id"), "link.times"
        )
        rest = rest.join(counts, ["a_id", "b_id"]).join(F.broadcast(highest), "a_id")
        more = rest.groupBy("at").agg(
            F.sum(F.when(F.col("docs") == F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
            F.sum(F.col("times") * F.col("docs")).alias("more_sum"),
        )
        summed = summed.join(more, "at", "left").select(
            "row",
            (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
            (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
        )
    return summed.select("row.*", "n_best", "count_sum")
