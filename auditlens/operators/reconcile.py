"""Comparing two feeds of the same events, event by event.

Whole rows are compared by fingerprint: a 64-bit hash of the row written as JSON with its
map entries in order. Each feed thus sends one short row per event through the shuffle,
whatever its rows hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, TimestampNTZType, TimestampType

from auditlens.functions.params import last_entries
from auditlens.functions.time import epoch_micros
from auditlens.sources.increment import NormalisedBatch


def _comparable(name: str, dtype: DataType) -> Column:
    """A column in a form whose JSON text is the same exactly where its value is."""
    column = F.col(name)
    if isinstance(dtype, MapType):
        return F.array_sort(F.map_entries(last_entries(column)))
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return epoch_micros(column, dtype)  # JSON would cut it to milliseconds
    return column


def fingerprint(df: DataFrame, columns: list[str]) -> Column:
    """A hash of the named columns. NULLs count as values; the order of map entries doesn't matter."""
    row = F.struct(*(_comparable(c, df.schema[c].dataType).alias(c) for c in columns))
    return F.xxhash64(F.to_json(row, {"ignoreNullFields": "false"}))


def reconcile(log: DataFrame, batch: NormalisedBatch) -> DataFrame:
    """Per storage date, how many events only one feed has, both have, and both have but not alike.

    An event in both counts under the log's date. ``unreadable`` counts the events whose row in the
    second feed could not be read; if the log has them, they also count in ``log_only``.
    """
    columns = [c for c in log.columns if c in batch.good.columns]

    def events(df: DataFrame, feed: str, mark: Column) -> DataFrame:
        return df.select("event_id", "event_date", F.lit(feed).alias("feed"), mark.alias("mark"))

    both = (
        events(log, "log", fingerprint(log, columns))
        .unionByName(events(batch.good, "second", fingerprint(batch.good, columns)))
        .unionByName(events(batch.quarantine, "unreadable", F.lit(0).cast("long")))
    )
    of = lambda feed, column: F.max(F.when(F.col("feed") == feed, F.col(column)))
    matched = both.groupBy("event_id").agg(
        F.coalesce(of("log", "event_date"), F.max("event_date")).alias("event_date"),
        of("log", "mark").alias("log"),
        of("second", "mark").alias("second"),
        of("unreadable", "mark").isNotNull().alias("unreadable"),
    )
    has_log, has_second = F.col("log").isNotNull(), F.col("second").isNotNull()
    return matched.groupBy("event_date").agg(
        F.count_if(has_log & ~has_second).alias("log_only"),
        F.count_if(has_second & ~has_log).alias("increment_only"),
        F.count_if(has_log & has_second).alias("shared"),
        F.count_if(F.col("log") != F.col("second")).alias("differing"),
        F.count_if("unreadable").alias("unreadable"),
    )
