"""Streamed summaries kept as per-batch partial aggregates.

A summary is split into a *partial* step, run on each micro-batch, and a
*merge* step that combines all partials into the current result.  Each
batch's partial is written to ``partials/batch=<id>``, replacing that folder,
so a batch replayed after a stop overwrites its own earlier output instead of
adding to it.  Partials are much smaller than the rows they summarise, and
reading the merged result is a batch aggregate over them.

Every ``FOLD_EVERY`` batches, all partials so far are added up into one and written to
``folded/<id>``.  Later reads take the latest such folder and the batches after it, so
they do not slow down as a stream runs on.  A fold counts once its ``complete`` file is
there, which is written last; one cut short is written again with its batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from auditlens.functions.params import email
from auditlens.functions.predicates import is_denied
from auditlens.functions.time import hour_index, hour_start, utc_wall_time
from auditlens.operators import detections as det
from auditlens.operators.evidence import lists_from_counts, merge_value_counts, value_counts
from auditlens.streaming.sources import run_to_end


FOLD_EVERY = 50
_FOLDED = "up_to long"

#: How partials add up, by column; all other columns are keys.
_ADDED_UP = {"n": F.sum, "events": F.sum, "denied": F.sum, "first": F.min, "last": F.max}


@dataclass(frozen=True)
class StreamedSummary:
    """A summary as a partial step per batch and a merge step over all partials.

    Partials hold keys and the columns that ``_ADDED_UP`` names.
    """

    name: str
    partial: Callable[[DataFrame], dict[str, DataFrame]]
    merge: Callable[[dict[str, DataFrame]], DataFrame]
    emit: Callable[[dict[str, DataFrame], dict[str, DataFrame]], DataFrame] | None = None
    # Column each batch's partials are stored by, so later reads can prune folders.
    stored_by: str | None = None


def run_summary(stream: DataFrame, summary: StreamedSummary, root: str, trigger: dict | None = None):
    """Keep ``summary``'s partials for every batch of ``stream`` under ``root``.

    When the summary emits results, each batch also writes those it makes final to
    ``root/emitted/batch=<id>``. Late rows change a result that is out already; it is then
    emitted again, and the one of the latest batch holds.
    """
    spark = stream.sparkSession
    schemas = _part_schemas(spark, summary, stream.schema)

    def step(batch: DataFrame, batch_id: int) -> None:
        parts = summary.partial(batch)
        for part, frame in parts.items():
            _write_partial(frame, summary, f"{root}/{part}/batch={batch_id}")
        if summary.emit is not None:
            touched = {
                part: spark.read.schema(schema)
                .option("basePath", f"{root}/{part}/batch={batch_id}")
                .parquet(f"{root}/{part}/batch={batch_id}")
                for part, schema in schemas.items()
            }
            earlier = _read_partials(spark, root, schemas, batch_id)
            summary.emit(earlier, touched).write.mode("overwrite").parquet(f"{root}/emitted/batch={batch_id}")
        if (batch_id + 1) % FOLD_EVERY == 0:
            _fold(spark, summary, root, schemas, batch_id)

    return run_to_end(stream.writeStream.foreachBatch(step), f"{root}/checkpoint", trigger)


def _write_partial(frame: DataFrame, summary: StreamedSummary, path: str) -> None:
    by = summary.stored_by
    if by in frame.columns:
        # Few files per folder, while a busy folder's rows are still split over tasks.
        frame.hint("rebalance", by).write.mode("overwrite").partitionBy(by).parquet(path)
    else:
        frame.write.mode("overwrite").parquet(path)


def _add_up(partials: DataFrame) -> DataFrame:
    """One row per key, of the same columns and types."""
    keys = [c for c in partials.columns if c not in _ADDED_UP]
    values = [_ADDED_UP[c](c).alias(c) for c in partials.columns if c in _ADDED_UP]
    return partials.groupBy(*keys).agg(*values).select(*partials.columns) if values else partials.distinct()


def _fold(spark: SparkSession, summary: StreamedSummary, root: str, schemas: dict[str, StructType], batch_id: int) -> None:
    """Add up all partials up to a batch into one."""
    for part, rows in _read_partials(spark, root, schemas, batch_id + 1).items():
        _write_partial(_add_up(rows), summary, f"{root}/folded/{batch_id}/{part}")
    done = spark.createDataFrame([(batch_id,)], _FOLDED).coalesce(1)
    done.write.mode("overwrite").parquet(f"{root}/folded/{batch_id}/complete")


def _last_fold(spark: SparkSession, root: str, before: int | None) -> int:
    """The latest batch, of those before the given one, up to which partials are added up; -1 without any."""
    try:
        folds = spark.read.schema(_FOLDED).parquet(f"{root}/folded/*/complete")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1
    last = folds.where(F.lit(True) if before is None else F.col("up_to") < before).agg(F.max("up_to")).first()[0]
    return -1 if last is None else last


def _part_schemas(spark: SparkSession, summary: StreamedSummary, rows: StructType) -> dict[str, StructType]:
    """Each part's schema. Batches without a match leave no file to read it from."""
    return {part: frame.schema for part, frame in summary.partial(spark.createDataFrame([], rows)).items()}


def _read_partials(
    spark: SparkSession, root: str, schemas: dict[str, StructType], before: int | None = None
) -> dict[str, DataFrame]:
    """The partials of all batches, or of those before the given one, added up as far as a fold reaches."""
    folded = _last_fold(spark, root, before)
    wanted = F.col("batch") > folded
    if before is not None:
        wanted &= F.col("batch") < before

    def read(part: str, schema: StructType) -> DataFrame:
        # Named here because Spark finds no batch numbers while all batches are empty.
        numbered = StructType([*schema.fields, StructField("batch", LongType())])
        rows = spark.read.schema(numbered).option("basePath", f"{root}/{part}").parquet(f"{root}/{part}")
        rows = rows.where(wanted).select(*schema.names)
        if folded < 0:
            return rows
        path = f"{root}/folded/{folded}/{part}"
        return rows.unionByName(spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.names))

    return {part: read(part, schema) for part, schema in schemas.items()}


def read_summary(spark: SparkSession, summary: StreamedSummary, root: str, rows: StructType) -> DataFrame:
    """The current result of a streamed summary: the merge of all partials so far.

    ``rows`` is the schema of the streamed rows.
    """
    return summary.merge(_read_partials(spark, root, _part_schemas(spark, summary, rows)))


# --- denied-access bursts, over the whole log ------------------------------------------


def _burst_partial(batch: DataFrame) -> dict[str, DataFrame]:
    rows = det.denied_access_rows(batch, hours=None)
    hour = hour_index(F.col("event_time"), batch.schema["event_time"].dataType)
    latest = batch.agg(F.max(hour).alias("hour"), F.count(F.lit(1)).alias("events")).where("hour IS NOT NULL")
    return {"counts": value_counts(rows, det.BURST_KEYS, det.BURST_LISTS), "latest": latest}


def _burst_merge(parts: dict[str, DataFrame]) -> DataFrame:
    merged = merge_value_counts(parts["counts"], det.BURST_KEYS)
    return det.burst_findings_from_lists(lists_from_counts(merged, det.BURST_KEYS, det.BURST_LISTS))


def _burst_emit(earlier: dict[str, DataFrame], touched: dict[str, DataFrame]) -> DataFrame:
    """Findings of the hours that a batch closes, and again those its late rows change.

    An hour closes when an event of a later hour arrives. Partials are stored by hour, and
    the hours a batch touches are few (bounded by the clock, not by rows), so only those
    hour folders of earlier batches are read.
    """
    counts = earlier["counts"].unionByName(touched["counts"])
    before, now = (parts["latest"].agg(F.max("hour")).first()[0] for parts in (earlier, touched))
    hour = F.col("hour")
    was_closed, closes = hour.isNull(), F.lit(False)
    if before is not None:
        was_closed |= hour < before
    if now is not None:
        closes = hour < now if before is None else (hour >= before) & (hour < now)

    keys = touched["counts"].where(was_closed).select(*det.BURST_KEYS).distinct()
    hours = [r[0] for r in keys.select("hour").distinct().collect()]
    same = reduce(and_, [counts[k].eqNullSafe(keys[k]) for k in det.BURST_KEYS])
    changed = counts.where(hour.isNull() | hour.isin(hours)).join(keys, same, "left_semi")
    return _burst_merge({"counts": counts.where(closes).unionByName(changed)})


DENIED_BURSTS = StreamedSummary("denied_access_bursts", _burst_partial, _burst_merge, _burst_emit, stored_by="hour")


# --- destructive activity, over the whole log ------------------------------------------


def _destructive_partial(batch: DataFrame) -> dict[str, DataFrame]:
    rows = det.destructive_rows(batch, days=None)
    return {"counts": rows.groupBy(*det.DESTRUCTIVE_KEYS).agg(F.count(F.lit(1)).alias("n"))}


def _destructive_merge(parts: dict[str, DataFrame]) -> DataFrame:
    return parts["counts"].groupBy(*det.DESTRUCTIVE_KEYS).agg(
        F.sum("n").cast("bigint").alias("num_destructive_activities")
    )


DESTRUCTIVE = StreamedSummary("destructive_activity", _destructive_partial, _destructive_merge)


# --- configuration changes, over the whole log -----------------------------------------


def _config_partial(batch: DataFrame) -> dict[str, DataFrame]:
    rows = det.config_edit_rows(batch, hours=None)
    return {"counts": rows.groupBy(*det.CONFIG_KEYS).agg(F.count(F.lit(1)).alias("n"))}


def _config_merge(parts: dict[str, DataFrame]) -> DataFrame:
    counts = parts["counts"]
    dtype = counts.schema["event_time"].dataType
    merged = counts.groupBy(*det.CONFIG_KEYS).agg(F.sum("n").cast("bigint").alias("total"))
    return merged.select(utc_wall_time(F.col("event_time"), dtype).alias("event_time"), *det.CONFIG_KEYS[1:], "total")


CONFIG_CHANGES = StreamedSummary("config_changes", _config_partial, _config_merge)


# --- hourly service counts ----------------------------------------------------------------


def _hourly_partial(batch: DataFrame) -> dict[str, DataFrame]:
    dtype = batch.schema["event_time"].dataType
    rows = batch.where(F.col("event_time").isNotNull()).select(
        hour_index(F.col("event_time"), dtype).alias("hour"),
        "service_name",
        email().alias("email"),
        is_denied().alias("denied"),
    )
    counts = rows.groupBy("hour", "service_name").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("denied"), F.lit(1))).alias("denied")
    )
    actors = rows.where(F.col("email").isNotNull()).select("hour", "service_name", "email").distinct()
    return {"counts": counts, "actors": actors}


def _hourly_merge(parts: dict[str, DataFrame]) -> DataFrame:
    counts = parts["counts"].groupBy("hour", "service_name").agg(
        F.sum("events").cast("bigint").alias("events"), F.sum("denied").cast("bigint").alias("denied")
    )
    actors = parts["actors"].groupBy("hour", "service_name").agg(F.count_distinct("email").alias("actors"))
    joined = counts.join(actors, ["hour", "service_name"], "left")
    return joined.select(
        hour_start(F.col("hour")).alias("window_start"),
        hour_start(F.col("hour") + 1).alias("window_end"),
        "service_name",
        "events",
        "denied",
        F.coalesce(F.col("actors"), F.lit(0)).alias("actors"),
    )


HOURLY_SERVICE_COUNTS = StreamedSummary("hourly_service_counts", _hourly_partial, _hourly_merge)


# --- actor profiles ------------------------------------------------------------------------


def _actor_partial(batch: DataFrame) -> dict[str, DataFrame]:
    rows = batch.where(email().isNotNull()).select(
        email().alias("email"), "event_time", F.col("workspace_id").cast("string").alias("workspace_id"),
        "source_ip_address",
    )
    counts = rows.groupBy("email").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    workspaces = rows.select("email", "workspace_id").where(F.col("workspace_id").isNotNull()).distinct()
    addresses = (
        rows.select("email", F.col("source_ip_address").alias("address"))
        .where(F.col("address").isNotNull() & (F.col("address") != ""))
        .distinct()
    )
    return {"counts": counts, "workspaces": workspaces, "addresses": addresses}


def _actor_merge(parts: dict[str, DataFrame]) -> DataFrame:
    counts = parts["counts"]
    dtype = counts.schema["first"].dataType
    merged = counts.groupBy("email").agg(
        F.sum("events").cast("bigint").alias("events"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    workspaces = parts["workspaces"].groupBy("email").agg(F.count_distinct("workspace_id").alias("workspaces"))
    addresses = parts["addresses"].groupBy("email").agg(F.count_distinct("address").alias("addresses"))
    joined = merged.join(workspaces, "email", "left").join(addresses, "email", "left")
    return joined.select(
        "email",
        "events",
        utc_wall_time(F.col("first"), dtype).alias("first_seen"),
        utc_wall_time(F.col("last"), dtype).alias("last_seen"),
        F.coalesce(F.col("workspaces"), F.lit(0)).alias("workspaces"),
        F.coalesce(F.col("addresses"), F.lit(0)).alias("addresses"),
    )


ACTOR_PROFILES = StreamedSummary("actor_first_last_seen", _actor_partial, _actor_merge)
