"""Group documents that are near copies of each other.

A document is the set of its distinct runs of ``SHINGLE_WORDS`` words. Two documents are
linked when their sets' Jaccard similarity is at least ``SIMILARITY``, and a group is what
links connect.

1. Equal sets form one class, so exact copies cost one row each and are never paired.
2. SetSketch registers, ``BAND_ROWS`` at a time, are search keys: classes that share one are
   candidates. Two sets at the threshold share none of ``BANDS`` keys about five times in a
   million.
3. Each class is compared with the least class of each of its keys, so the number of
   comparisons is at most that of keys. Register likelihoods drop clear misses, and the
   full sets decide.
4. Where a key's classes are still in different groups, the registers of those classes are
   compared block by block inside the tasks, and the full sets decide likely links there.
   Only links that join two groups leave a task.

Classes, keys, links and groups stay in Spark, written to the session's shared folder
between steps.

Defined cases: a text of fewer than ``SHINGLE_WORDS`` words is one run of all its words; NULL,
empty and white-space texts have an empty set and a group of their own; repeated rows share a
group; an empty table gives an empty result. Keys are integers; rows without a key get no
group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm import set_sketch
from auditlens.llm.components import components
from auditlens.llm.words import Words, mix, slices
from auditlens.session import new_work_dir, ship_package

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
REGISTERS = 512
#: Likeliest similarity below which a pair is dropped unseen: four standard errors under the threshold.
LEAST_ESTIMATE = SIMILARITY_PERCENT / 100 - 4 * (0.75 * 0.25 / REGISTERS) ** 0.5
#: Classes, and shingles of all of them, that one block of a key holds at most on average.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 21

_HASH_BITS = np.uint64(48)
_MOST_ROWS = 1 << 16


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes of all texts, where each text's begin, and which texts have any."""
    hashes = words.hashes(lower=True)
    runs, at = words.windows(hashes, SHINGLE_WORDS)
    text = np.searchsorted(words.first, at, side="right") - 1
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = np.zeros(len(short), dtype=np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        more = counts[short] > k
        whole[more] = mix(whole[more] + hashes[words.first[short[more]] + k])
    runs, text = np.r_[runs, whole], np.r_[text, short]
    distinct = np.unique((text.astype(np.uint64) << _HASH_BITS) | (runs >> np.uint64(16)))
    text = (distinct >> _HASH_BITS).astype(np.int64)
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]]) if len(text) else text
    return distinct & np.uint64((1 << 48) - 1), first, text[first]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, _MOST_ROWS):
            yield batch.slice(i, _MOST_ROWS)


def _pack(sets: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(sets.view(np.uint8).reshape(-1, 8)[:, :6])


def _unpack(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), dtype=np.uint8)
    out[:, :6] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, 6)
    return out.reshape(-1).view(np.uint64)


def _classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: its key, the size and class of its set, and the search keys of its registers."""
    for batch in _pieces(batches):
        for i, j, words in slices(batch.column(1)):
            sets, first, text = _shingles(words)
            sizes, class_, keys = np.zeros(j - i, np.int64), np.zeros(j - i, np.int64), np.zeros((j - i, BANDS), np.uint64)
            if len(first):
                sizes[text] = np.diff(np.r_[first, len(sets)])
                class_[text] = mix(np.add.reduceat(mix(sets), first) + sizes[text].astype(np.uint64)).view(np.int64)
                values = set_sketch.registers(sets.astype(np.uint32), first, BANDS * BAND_ROWS)
                bands = np.ascontiguousarray(values).view(np.uint64).reshape(len(first), BANDS)
                keys[text] = mix(mix(bands) + np.arange(BANDS, dtype=np.uint64))
            offsets = pa.array(np.where(sizes > 0, BANDS, 0).cumsum() - np.where(sizes > 0, BANDS, 0), pa.int32())
            flat = pa.array(keys[sizes > 0].reshape(-1).view(np.int64))
            lists = pa.ListArray.from_arrays(pa.concat_arrays([offsets, pa.array([len(flat)], pa.int32())]), flat)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(i, j - i), pa.array(sizes), pa.array(class_), lists], ["key", "size", "class", "bands"]
            )


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per class: its full set and all its registers."""
    for batch in _pieces(batches):
        for i, _, words in slices(batch.column(1)):
            sets, first, text = _shingles(words)
            last = np.r_[first[1:], len(sets)]
            values = set_sketch.registers(sets.astype(np.uint32), first, REGISTERS)
            packed = _pack(sets)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(text + i)),
                    pa.array(last - first),
                    pa.array([v.tobytes() for v in values], pa.binary()),
                    pa.array([packed[a:b].tobytes() for a, b in zip(first, last)], pa.binary()),
                ],
                ["class", "size", "registers", "shingles"],
            )


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets reach the threshold."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size_a, size_b = (batch.column(n).to_numpy() for n in ("size_a", "size_b"))
        a, b = (
            np.frombuffer(b"".join(batch.column(n).to_pylist()), np.uint16).reshape(-1, REGISTERS)
            for n in ("registers_a", "registers_b")
        )
        likely = set_sketch.similarity((a > b).sum(1), (a < b).sum(1), (a == b).sum(1), size_a, size_b) >= LEAST_ESTIMATE
        linked = np.zeros(batch.num_rows, dtype=bool)
        sets = batch.column("shingles_a"), batch.column("shingles_b")
        for i in np.flatnonzero(likely).tolist():
            linked[i] = _linked(*(_unpack(s[i].as_py()) for s in sets))
        yield pa.RecordBatch.from_arrays([batch.column(n).filter(pa.array(linked)) for n in ("a", "b")], ["a", "b"])


def _linked(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= SIMILARITY_PERCENT * (len(a) + len(b) - common)


def _across_groups(table: pa.Table) -> pa.Table:
    """Links that join a key's groups; classes that a link has joined are not compared again."""
    order = table.sort_by("class")
    class_, group, center, block, size = (order[n].to_numpy() for n in ("class", "component", "center", "own_block", "size"))
    group = group.copy()
    values = np.frombuffer(b"".join(order["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
    sets = [_unpack(s) for s in order["shingles"].to_pylist()]
    low, high = order["low_block"][0].as_py(), order["high_block"][0].as_py()
    band = order["band"][0].as_py()
    found = []
    for i in range(len(class_) - 1):
        others = np.arange(i + 1, len(class_))
        wanted = (group[others] != group[i]) & (class_[i] != center[i])
        if low != high:
            wanted &= block[others] != block[i]
        others = others[wanted]
        if not len(others):
            continue
        equal = values[others] == values[i]
        # A pair that shares an earlier key is compared there.
        earlier = equal[:, : band * BAND_ROWS].reshape(len(others), band, BAND_ROWS).all(2).any(1)
        same = equal.sum(1)
        near = ~earlier & (same >= (LEAST_ESTIMATE - 0.05) * REGISTERS)
        others, same = others[near], same[near]
        above = (values[i] > values[others]).sum(1)
        likely = set_sketch.similarity(above, REGISTERS - same - above, same, np.full(len(others), size[i]), size[others])
        for j in others[likely >= LEAST_ESTIMATE].tolist():
            if group[i] != group[j] and _linked(sets[i], sets[j]):
                found.append((class_[i], class_[j]))
                group[group == group[j]] = group[i]
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``n_shingles``, and ``component_id``, the least key in its group."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "near-duplicates")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    sets = written(texts.mapInArrow(_classify, "key long, size long, class long, bands array<long>"), "classes")

    keyed = sets.select("class", F.posexplode("bands").alias("band", "bucket"))
    shared = keyed.groupBy("bucket").agg(F.min("class").alias("center"), F.max("class").alias("other")).where("center != other")
    members = written(keyed.join(shared.select("bucket", "center"), "bucket").distinct(), "members")

    needed = members.select("class").distinct()
    first = sets.join(needed, "class", "left_semi").groupBy("class").agg(F.min("key").alias("key"))
    full = written(
        texts.join(first, "key").dropDuplicates(["class"]).select("class", "text").mapInArrow(
            _describe, "class long, size long, registers binary, shingles binary"
        ),
        "sets",
    )

    side = lambda s: full.select(*[F.col(c).alias(f"{c}_{s}") for c in full.columns]).withColumnRenamed(f"class_{s}", s)
    to_centers = members.where("class != center").select(F.col("center").alias("a"), F.col("class").alias("b")).distinct()
    links = written(
        to_centers.join(side("a"), "a").join(side("b"), "b").mapInArrow(_confirm, "a long, b long"), "links"
    )
    groups = written(components(links), "groups")

    placed = members.join(groups, members["class"] == groups["node"], "left").select(
        "bucket", "band", "center", "class", F.coalesce("component", "class").alias("component")
    )
    # Keys that still have several groups, and how many blocks their classes fill.
    open_keys = (
        placed.join(full.select("class", "size"), "class")
        .groupBy("bucket")
        .agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.count(F.lit(1)).alias("classes"),
            F.sum("size").alias("shingles"),
        )
        .where("low != high AND classes > 2")
        .select("bucket", F.ceil(F.greatest(F.col("classes") / BLOCK, F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    in_blocks = (
        placed.join(open_keys, "bucket")
        .withColumn("own_block", own)
        .withColumn("with_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low_block": F.least("own_block", "with_block"), "high_block": F.greatest("own_block", "with_block")})
        .drop("with_block", "blocks")
        .join(full, "class")
    )
    across = in_blocks.groupBy("bucket", "low_block", "high_block").applyInArrow(_across_groups, "a long, b long")
    final = components(links.unionByName(across))

    # Keys of one group, least first: summed up per class before groups meet.
    by_class = sets.where("size > 0").groupBy("class").agg(F.min("key").alias("key"))
    named = by_class.join(final, by_class["class"] == final["node"], "left").select(
        "class", "key", F.coalesce("component", "class").alias("component")
    )
    least = named.groupBy("component").agg(F.min("key").alias("component_id"))
    classes = named.join(least, "component").select("class", "component_id")
    return sets.select("key", "size", F.when(F.col("size") > 0, F.col("class")).alias("class")).join(classes, "class", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the least key of their group, unchanged.

    Rows without a key stay, and so do all rows that share the kept key.
    """
    others = near_duplicates(docs, key, text).where(F.col("component_id") != F.col(key)).select(F.col(key)).distinct()
    return docs.join(others, key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
