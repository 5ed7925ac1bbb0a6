"""Streaming the audit log, and the second feed, into one de-duplicated table stored by date.

Each micro-batch is collapsed to one row per event, then only the events the
table does not already hold are appended.  Copies of an event share its
date, so the check reads just the ``event_id`` column of the date folders the
batch touches.  A batch replayed after a stop finds its events already there
and appends nothing, and a late copy, however late, is still recognised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from auditlens.sinks.landing import append_new_events
from auditlens.sources.increment import normalise_increment
from auditlens.streaming.sources import run_to_end


def stream_land(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Land a stream of audit rows into ``table``, resuming from ``checkpoint``."""
    spark = stream.sparkSession

    def land(batch: DataFrame, batch_id: int) -> None:
        append_new_events(spark, table, batch)

    return run_to_end(stream.writeStream.foreachBatch(land), checkpoint, trigger)


def stream_upsert(
    stream: DataFrame, table: str, quarantine: str, checkpoint: str, columns: list[str], trigger: dict | None = None
):
    """Normalise a stream of second-feed rows, quarantine unreadable ones and add new events to ``table``.

    Quarantined rows of a batch are written under its batch id, replacing
    that folder, so a replayed batch does not repeat them.
    """
    spark = stream.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        parts = normalise_increment(batch)
        parts.quarantine.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        append_new_events(spark, table, parts.good.select(*columns))

    return run_to_end(stream.writeStream.foreachBatch(upsert), checkpoint, trigger)


def read_landed_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The landed table, columns in the given schema's order."""
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())
