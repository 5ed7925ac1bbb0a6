"""Score documents for quality with a byte-level convolutional network.

The network is trained on the driver, on at most ``TRAINING_ROWS`` labelled documents of at
most ``TRAINING_BYTES`` each, chosen by a hash of their key. Scoring runs in the executors and
reads every byte of every document. A quarter of all keys is held out of training, so
that accuracy can be measured on it.

Defined cases: NULL and empty texts are scored as a text without content; without usable
labels every score is 0.5; repeated rows are scored alike; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm import convolution
from auditlens.llm.words import text_bytes
from auditlens.session import ship_package

TRAINING_ROWS = 3000
TRAINING_BYTES = 200_000
SCORING_BYTES = 1 << 18


def held_out(key: str) -> Column:
    """Whether a key belongs to the quarter that training never sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text") -> convolution.Weights:
    """Learn from labelled documents outside the held-out quarter."""
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & ~held_out(key))
        .select(F.col(key).alias("key"), F.col(label).cast("float").alias("label"))
        .dropDuplicates(["key"])
        .orderBy(F.xxhash64("key"), "key")
        .limit(TRAINING_ROWS)
    )
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    rows = (
        texts.where(F.octet_length("text") <= TRAINING_BYTES)
        .join(F.broadcast(chosen), "key")  # at most TRAINING_ROWS rows
        .groupBy("key")
        .agg(F.min(F.struct("text", "label")).alias("row"))
        .orderBy("key")
        .select("row.text", "row.label")
        .toArrow()
    )
    texts, labels = rows["text"].to_pylist(), rows["label"].to_numpy().astype(np.float32)
    return convolution.fit([t.encode() for t in texts], labels)


def score(docs: DataFrame, weights: convolution.Weights, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its ``score``, from 0 to 1."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = convolution.pair_tables(weights)
        for batch in batches:
            data, start = text_bytes(batch.column(1))
            scores, i = np.zeros(batch.num_rows), 0
            while i < batch.num_rows:
                j = max(i + 1, int(np.searchsorted(start, start[i] + SCORING_BYTES, side="right")) - 1)
                scores[i:j] = convolution.score(data[start[i] : start[j]], start[i : j + 1] - start[i], weights, tables)
                i = j
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], [key, "score"])

    schema = f"{key} {docs.schema[key].dataType.simpleString()}, score double"
    return docs.select(F.col(key), F.col(text).cast("string").alias("_text")).mapInArrow(run, schema)
