"""Exact token counts of whole texts and of all their prefixes.

A token sequence that BPE gives to a text also is what it gives to the text of the first k
tokens alone. The byte at which the k-th token ends therefore tells the longest prefix of k
tokens, for every k at once: one pass adds up the tokens' lengths, after which truncation and
budget questions are look-ups. A token that ends inside a character, as single bytes do, counts
as ending before that character.

Texts are cut before spaces. The SentencePiece models in question hold no piece with a space after
another character, so no token spans such a cut, and each distinct stretch is encoded once.
The character U+2581 is a space to these models, and is taken as one.

Defined cases: a NULL text is empty and has no tokens; repeated rows each get a
result; an empty table gives an empty result. Strings that look like special tokens
are ordinary text, as in the library's default.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.token_alignment import piece_bytes
from auditlens.llm.vocabulary import Vocabulary
from auditlens.llm.words import SLICE_BYTES, Words, stretches, text_bytes
from auditlens.session import ship_package

_SPACE = np.arange(256) == 0x20
_BAR = "▁"


def _token_ends(words: Words, vocabulary: Vocabulary, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each token ends in the data, and the number of each text's first token."""
    text = lambda i: words.data[words.start[i] : words.end[i]].tobytes().decode("utf-8", "replace")
    places, sizes = vocabulary.look_up(words.hashes(), text)
    sums = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
    ids = vocabulary.pool[np.arange(sums[-1]) + np.repeat(places - sums[:-1], sizes)]
    ends = np.cumsum(lengths[ids])
    whole = (np.r_[words.data, 0x20][ends] & 0xC0) != 0x80
    return np.maximum.accumulate(np.where(whole, ends, 0)), sums[words.first]


def _with_bars(ends: np.ndarray, text: str) -> np.ndarray:
    """Byte positions in a text whose bars were read as spaces, as positions in the text itself."""
    data = text.encode()
    bars, at = [], data.find(_BAR.encode())
    while at >= 0:
        bars.append(at - 2 * len(bars))
        at = data.find(_BAR.encode(), at + 3)
    return ends + 2 * np.searchsorted(bars, ends)


def token_counts(
    docs: DataFrame,
    model_path: str,
    budget: int,
    key: str = "doc_id",
    text: str = "text",
    keep_prefixes: bool = False,
) -> DataFrame:
    """One row per document: ``n_bytes``, ``n_tokens`` and ``fitting_bytes``.

    ``fitting_bytes`` is the length of the longest prefix that has at most ``budget`` tokens. With
    ``keep_prefixes``, ``prefix_bytes`` holds that length for every number of tokens from 1 on, for
    use with ``fitting``.
    """
    ship_package(docs.sparkSession)
    with open(model_path, "rb") as f:
        model = f.read()
    schema = f"{key} {docs.schema[key].dataType.simpleString()}, n_bytes long, n_tokens long, fitting_bytes long"
    if keep_prefixes:
        schema += ", prefix_bytes array<int>"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        space = [library.piece_to_id(_BAR)]
        lengths = np.array([len(piece_bytes(library, i)) for i in range(library.get_piece_size())], dtype=np.int64)
        # The library puts a space before each text, so a stretch's own first one is left out.
        vocabulary = Vocabulary(lambda texts: [ids or space for ids in library.encode([t[1:] for t in texts], num_threads=1)])
        for batch in batches:
            data, start = text_bytes(batch.column(1))
            i = 0
            while i < batch.num_rows:
                j = max(i + 1, int(np.searchsorted(start, start[i] + SLICE_BYTES, side="right")) - 1)
                words = stretches(data[start[i] : start[j]], start[i : j + 1] - start[i], _SPACE)
                ends, first = _token_ends(words, vocabulary, lengths)
                tokens = np.diff(first)
                ends = np.maximum(ends - np.repeat(words.text_start[:-1] + 1, tokens), 0)
                for t, original in enumerate(batch.column(2).slice(i, j - i).to_pylist()):
                    if original is not None:
                        ends[first[t] : first[t + 1]] = _with_bars(ends[first[t] : first[t + 1]], original)
                last = first[:-1] + np.minimum(tokens, budget) - 1
                fitting = np.where((tokens > 0) & (budget > 0), np.r_[ends, 0][last], 0)
                columns = [batch.column(0).slice(i, j - i), batch.column(3).slice(i, j - i), pa.array(tokens), pa.array(fitting)]
                if keep_prefixes:
                    columns.append(pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ends.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)
                i = j

    names = [key, "n_bytes", "n_tokens", "fitting_bytes"] + ["prefix_bytes"] * keep_prefixes
    column = F.col(text).cast("string")
    bar = F.lit(_BAR)
    return docs.select(
        F.col(key),
        F.when(F.octet_length(column) > 0, F.concat(F.lit(" "), F.replace(column, bar, F.lit(" ")))).alias("_text"),
        F.when(F.contains(column, bar), column).alias("_original"),
        F.coalesce(F.octet_length(column), F.lit(0)).cast("long").alias("_bytes"),
    ).mapInArrow(count, schema)


def fitting(budget: Column | int, prefix_bytes: str = "prefix_bytes") -> Column:
    """Bytes of the longest stored prefix within a token budget, 0 if none fits."""
    budget = F.lit(budget) if isinstance(budget, int) else budget
    at = F.least(budget, F.size(prefix_bytes)) - 1
    return F.when(at >= 0, F.get(prefix_bytes, at)).otherwise(0).cast("long")
