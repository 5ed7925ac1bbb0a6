"""Small tables that a step leaves for the next ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder under the session's shared folder, and read it from there."""
    folder = new_work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def sent_if_small(table: DataFrame, rows: int) -> DataFrame:
    """Have joins send a stored table to every task if it has at most ``rows`` rows; else they shuffle."""
    return F.broadcast(table) if table.count() <= rows else table
