"""Ready-made jobs ``(spark, data_dir) -> DataFrame`` over the documents table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm import (
    decontamination,
    exact_dedup,
    license_scan,
    line_dedup,
    merkle,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    substring_dedup,
    token_alignment,
    token_counts,
)
from auditlens.llm.columns import lower_ascii, text_of
from auditlens.plans.tables import raw


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule measures, and whether it and its host pass."""
    judged = quality_rules.judge(raw(spark, data_dir, "documents"), columns=["doc_id"])
    return judged.select("row.doc_id", "measures.*", "base_failed", "kept")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence phrases and notices that every document holds."""
    return license_scan.scan(raw(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight, and its shard once a ninth is added."""
    tree = sharding.balanced_tree(8)
    rows = raw(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_of()) + 1).cast("long").alias("size"),
        F.crc32(text_of().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), sharding.with_new_shard(tree)).alias("grown_shard"),
    )
    return sharding.assign(rows, "doc_id", tree).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def token_counted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's exact token count, that of its prefixes, and whether it exceeds a 4096-token budget."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts.token_counts(raw(spark, data_dir, "documents"), model, budget=4096, keep_prefixes=True)
    over = (F.col("n_tokens") > 4096).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over, "fitting_bytes", "prefix_bytes")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in the packed training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(raw(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    cleaned = line_dedup.remove_boilerplate(raw(spark, data_dir, "documents"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a benchmark item's passage, and where."""
    return decontamination.find_leaks(raw(spark, data_dir, "documents"), raw(spark, data_dir, "benchmark"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, and whether training could have seen it."""
    docs = raw(spark, data_dir, "documents")
    weights = quality_classifier.train(docs, raw(spark, data_dir, "labels"), "quality")
    return quality_classifier.score(docs, weights).select(
        "doc_id",
        quality_classifier.held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document an earlier document already holds, and a digest of the rest."""
    cleaned = substring_dedup.remove_repeats(raw(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def grouped_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies, and whether it is the one to keep."""
    groups = near_dedup.near_duplicates(raw(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def grouped_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of exact copies, and whether it is the one to keep."""
    docs = raw(spark, data_dir, "documents")
    digest = F.sha2(lower_ascii(text_of()).cast("binary"), 256)
    groups = exact_dedup.group_copies(docs.select("doc_id", "text", digest.alias("text_sha256")))
    return groups.select("row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256")


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens overlap in every document, and how common those pairs are."""
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligned = token_alignment.align(raw(spark, data_dir, "documents"), *tokenizers)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups")
    return token_alignment.with_pair_counts(aligned, *tokenizers).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def proven_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the dataset's hash tree, checked on a copy in which some rows were altered."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = raw(spark, data_dir, "documents")
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False))
    changed = merkle.leaf([F.col("n_chars") + 1 if f == "n_chars" else F.col(f) for f in fields])
    docs = docs.withColumn("altered_leaf", F.when(altered, changed))
    proofs = merkle.proofs(merkle.build(docs, fields, keep=["doc_id", "altered_leaf"]))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step.left, step.right)), "")
    folded = merkle.fold(F.coalesce("row.altered_leaf", "leaf"), F.col("path"))
    return proofs.select(
        "row.doc_id", "leaf", "subroot", "root", merkle.digest(siblings).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
