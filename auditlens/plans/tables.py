"""Locating the input tables inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlens.sources.audit import load_audit_log, read_audit_log


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit log in its stored form (time filters push down)."""
    return load_audit_log(spark, table_path(data_dir, "audit_log"))


def audit_log_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_audit_log(spark, table_path(data_dir, "audit_log"))


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
