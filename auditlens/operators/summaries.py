"""Summaries of the audit log for dashboards and for choosing search values.

Each is one grouped aggregate.  Counts, sums, minima and maxima are combined
map-side before the shuffle, so a key that holds a third of the log still
sends one partial row per task.  Distinct counts are planned by Spark as a
first aggregate on (key, value), which spreads a hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from auditlens.functions.params import effective_workspace, email
from auditlens.functions.predicates import is_config_edit, is_denied, is_destructive
from auditlens.functions.time import hour_index, hour_start, utc_wall_time


def _count_if(condition: Column) -> Column:
    return F.count(F.when(condition, F.lit(1)))


def _time_bounds(df: DataFrame, first: str, last: str) -> list[Column]:
    """Least and greatest event_time as UTC wall time, computed on the stored value."""
    dtype = df.schema["event_time"].dataType
    return [
        utc_wall_time(F.col(f"_{first}"), dtype).alias(first),
        utc_wall_time(F.col(f"_{last}"), dtype).alias(last),
    ]


def top_actors(df: DataFrame, k: int = 20) -> DataFrame:
    """Actors with the most events; tied actors share a rank, so ties at the edge may give more than k.

    Counting is a grouped aggregate.  Ranks follow from how many actors share each
    of the k highest counts, so at most k rows are ranked in one task, however many
    actors are tied.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    counts = (
        df.where(email().isNotNull())
        .groupBy(email().alias("email"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    highest = counts.groupBy("events").agg(F.count(F.lit(1)).alias("actors")).orderBy(F.desc("events")).limit(k)
    above = Window.orderBy(F.desc("events")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = highest.select("events", (F.coalesce(F.sum("actors").over(above), F.lit(0)) + 1).alias("rank"))
    leaders = counts.join(ranks.where(F.col("rank") <= k), "events")
    return leaders.select("email", "events", F.col("rank").cast("int").alias("rank")).orderBy("rank", "email")


def denied_ratio_by_action(df: DataFrame) -> DataFrame:
    """Per service and action: requests with a status, how many were refused, and the ratio."""
    grouped = df.groupBy("service_name", "action_name").agg(
        F.count(F.col("response.status_code")).alias("events"),
        _count_if(is_denied()).alias("denied"),
    )
    return grouped.withColumn(
        "ratio",
        F.when(F.col("events") > 0, F.col("denied").cast("double") / F.col("events")),
    )


def workspace_activity_summary(df: DataFrame) -> DataFrame:
    """Per workspace (the request's own when present): events, actors, denials, destructive actions, edits."""
    grouped = df.groupBy(effective_workspace().alias("workspace_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(email()).alias("actors"),
        _count_if(is_denied()).alias("denied"),
        _count_if(is_destructive()).alias("destructive"),
        _count_if(is_config_edit()).alias("config_edits"),
        F.min("event_time").alias("_first_seen"),
        F.max("event_time").alias("_last_seen"),
    )
    return grouped.select(
        "workspace_id", "events", "actors", "denied", "destructive", "config_edits",
        *_time_bounds(df, "first_seen", "last_seen"),
    )


def actor_first_last_seen(df: DataFrame) -> DataFrame:
    """Per actor: event count, first and last appearance, workspaces and addresses used."""
    address = F.col("source_ip_address")
    grouped = (
        df.where(email().isNotNull())
        .groupBy(email().alias("email"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_time").alias("_first_seen"),
            F.max("event_time").alias("_last_seen"),
            F.count_distinct(F.col("workspace_id").cast("string")).alias("workspaces"),
            F.count_distinct(F.when(address != "", address)).alias("addresses"),
        )
    )
    return grouped.select("email", "events", *_time_bounds(df, "first_seen", "last_seen"), "workspaces", "addresses")


def service_action_catalog(df: DataFrame) -> DataFrame:
    """Every (service, action) pair in the log, with counts and first and last times."""
    grouped = df.groupBy("service_name", "action_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(email()).alias("actors"),
        F.min("event_time").alias("_first_seen"),
        F.max("event_time").alias("_last_seen"),
    )
    return grouped.select(
        "service_name", "action_name", "events", "actors", *_time_bounds(df, "first_seen", "last_seen")
    )


def source_ip_activity(df: DataFrame) -> DataFrame:
    """Per source address (exact text): events, actors, denials, first and last appearance."""
    grouped = (
        df.where(F.col("source_ip_address").isNotNull())
        .groupBy("source_ip_address")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct(email()).alias("actors"),
            _count_if(is_denied()).alias("denied"),
            F.min("event_time").alias("_first_seen"),
            F.max("event_time").alias("_last_seen"),
        )
    )
    return grouped.select(
        "source_ip_address", "events", "actors", "denied", *_time_bounds(df, "first_seen", "last_seen")
    )


def hourly_counts(df: DataFrame) -> DataFrame:
    """Events per UTC clock hour (as an hour index) and service."""
    dtype = df.schema["event_time"].dataType
    return df.where(F.col("event_time").isNotNull()).select(
        hour_index(F.col("event_time"), dtype).alias("hour"),
        "service_name",
        email().alias("email"),
        is_denied().alias("denied"),
    )


def hourly_service_counts(df: DataFrame) -> DataFrame:
    """Events, denials and distinct actors per UTC clock hour and service."""
    grouped = hourly_counts(df).groupBy("hour", "service_name").agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(F.col("denied")).alias("denied"),
        F.count_distinct("email").alias("actors"),
    )
    return grouped.select(
        hour_start(F.col("hour")).alias("window_start"),
        hour_start(F.col("hour") + 1).alias("window_end"),
        "service_name",
        "events",
        "denied",
        "actors",
    )


def actor_daily_activity(df: DataFrame) -> DataFrame:
    """Per stored date, actor (NULL included) and workspace: events, denials, destructive actions, services."""
    return df.groupBy(
        "event_date", email().alias("email"), F.col("workspace_id").cast("string").alias("workspace_id")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(is_denied()).alias("denied"),
        _count_if(is_destructive()).alias("destructive"),
        F.count_distinct("service_name").alias("services"),
    )


def securable_denials(df: DataFrame) -> DataFrame:
    """Refused requests per requested object over the whole log."""
    from auditlens.functions.params import securable

    rows = df.where(is_denied()).select(securable().alias("securable"), email().alias("email"), "event_time")
    grouped = (
        rows.where(F.col("securable").isNotNull())
        .groupBy("securable")
        .agg(
            F.count(F.lit(1)).alias("denials"),
            F.count_distinct("email").alias("actors"),
            F.min("event_time").alias("_first_denied"),
            F.max("event_time").alias("_last_denied"),
        )
    )
    return grouped.select("securable", "denials", "actors", *_time_bounds(df, "first_denied", "last_denied"))
