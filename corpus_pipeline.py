"""Turn raw documents into packed training sequences.

Documents that fail the quality rules go first. Boilerplate lines are then cut, one document
of each group of near copies stays, documents that hold benchmark passages go, and the
rest is packed into sequences of 4096 tokens. Each stage reads what the one before it
wrote, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm import decontamination, line_dedup, near_dedup, packing, quality_rules
from auditlens.plans.tables import raw
from auditlens.session import new_work_dir


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, as does their source."""
    return quality_rules.keep_good(docs)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that many sources share; every document stays."""
    cleaned = line_dedup.remove_boilerplate(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return cleaned.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark passage."""
    return decontamination.without_leaks(docs, raw(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", cut_boilerplate),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    folder = new_work_dir(spark, "corpus")
    docs = raw(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
