"""Silence where a workspace normally logs: a broken feed, or tampering."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from auditlens.functions.time import MICROS_PER_HOUR, hour_index, hour_start
from auditlens.operators.detections import as_of_micros


def log_gaps(
    df: DataFrame, *, as_of: str | _dt.datetime | None = None, days: int = 28, min_missing: float = 5
) -> DataFrame:
    """Runs of whole clock hours without an event of a workspace that would normally hold some.

    ``expected_events`` adds up, over the hours of the gap, the mean count in the same hour of the
    ``days`` days before; days without events count 0. A gap may reach up to ``as_of``. Copies of an
    event count once. After the counts, a task holds at most one row per hour of a workspace.
    """
    end = as_of_micros(as_of) // MICROS_PER_HOUR
    hour = hour_index(F.col("event_time"), df.schema["event_time"].dataType)
    counts = (
        df.select("workspace_id", hour.alias("hour"), "event_id")
        .where(F.col("hour") < end)
        .distinct()
        .groupBy("workspace_id", "hour")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    # Every hour's events are expected again in the same hour of the days that follow.
    later = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("day")
    hours = (
        counts.select("workspace_id", "hour", "events", later)
        .select(
            "workspace_id",
            (F.col("hour") + 24 * F.col("day")).alias("hour"),
            F.when(F.col("day") == 0, F.col("events")).alias("seen"),
            F.when(F.col("day") > 0, F.col("events")).alias("expected"),
        )
        .where(F.col("hour") < end)
        .groupBy("workspace_id", "hour")
        .agg(F.sum("seen").alias("seen"), F.sum("expected").alias("expected"))
    )
    in_order = Window.partitionBy("workspace_id").orderBy("hour")
    last_seen = F.last(F.when(F.col("seen").isNotNull(), F.col("hour")), True).over(in_order)
    missing = F.sum(F.when(F.col("seen").isNull(), F.col("expected")))
    gaps = (
        hours.withColumn("last_seen", last_seen)
        .groupBy("workspace_id", "last_seen")
        .agg((F.coalesce(missing, F.lit(0)) / F.lit(float(days))).alias("expected_events"))
        .withColumn("until", F.lead("last_seen", 1, end).over(Window.partitionBy("workspace_id").orderBy("last_seen")))
        .withColumn("hours", F.col("until") - F.col("last_seen") - 1)
    )
    return gaps.where((F.col("hours") > 0) & (F.col("expected_events") >= min_missing)).select(
        "workspace_id",
        hour_start(F.col("last_seen") + 1).alias("gap_start"),
        hour_start(F.col("until")).alias("gap_end"),
        "hours",
        "expected_events",
    )
