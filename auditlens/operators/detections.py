"""Security detections over the audit log.

Three detections, each a function ``fn(df, *, as_of=None, ...)`` that takes
the audit log in either form (``auditlens.sources.audit``) and returns its
findings as a DataFrame:

1. ``denied_access_bursts`` - an actor refused data-access credentials more
   than 15 times within one clock hour of the last 24 hours.
2. ``destructive_activity`` - delete and trash actions per day, actor,
   workspace, service and action over the last 90 days.
3. ``config_changes`` - workspace configuration edits of the last 24 hours,
   identical edits collapsed into a count.

``as_of`` is the moment "now" means; one value is shared by every detection of
a run, and it defaults to the current time.  Look-backs have a lower bound
only, so rows dated after ``as_of`` count; filter the input first to replay
history.  Time bounds are literals compared with the stored column, so the
Parquet scan skips row groups outside them.

Related views of the same rows: ``denied_access_hourly_groups`` (every group
before the threshold), ``denied_access_sessions`` (gap-based bursts that may
straddle an hour), ``denied_access_evidence`` (the raw events behind each
finding), ``destructive_by_workspace`` and ``config_change_history``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from auditlens.functions.params import (
    effective_workspace,
    email,
    error_message,
    request_param,
    securable,
    status_code,
)
from auditlens.functions.predicates import (
    DATA_ACCESS_ACTIONS,
    DENIED_STATUSES,
    is_config_edit,
    is_data_access,
    is_denied,
    is_destructive,
    is_human_actor,
    stored_on_or_after,
    within_days,
    within_hours,
)
from auditlens.functions.time import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    epoch_micros_of,
    hour_index,
    hour_start,
    utc_wall_time,
    wall_from_micros,
)
from auditlens.operators.evidence import count_with_lists

BURST_THRESHOLD = 15
LOOKBACK_HOURS = 24
DESTRUCTIVE_LOOKBACK_DAYS = 90
SESSION_GAP_MINUTES = 10


def as_of_micros(as_of: str | _dt.datetime | None) -> int:
    """Epoch microseconds of ``as_of`` read as UTC; the current time when None."""
    if as_of is None:
        as_of = _dt.datetime.now(_dt.timezone.utc)
    return epoch_micros_of(as_of)


def _time_type(df: DataFrame):
    return df.schema["event_time"].dataType


# ---------------------------------------------------------------------------
# 1. Denied data-access bursts


def denied_access_rows(
    df: DataFrame,
    *,
    as_of: str | _dt.datetime | None = None,
    hours: int | None = LOOKBACK_HOURS,
    actions=DATA_ACCESS_ACTIONS,
    statuses=DENIED_STATUSES,
    date_slack_days: int | None = None,
) -> DataFrame:
    """The refused data-access requests a burst is made of, with their evidence.

    ``hours=None`` drops the look-back bound (the whole log).  With
    ``date_slack_days`` set, the look-back also bounds the storage date, so a
    table stored by ``event_date`` is pruned to the last few date folders.
    """
    dtype = _time_type(df)
    condition = is_data_access(actions) & is_denied(statuses)
    if hours is not None:
        now = as_of_micros(as_of)
        condition = condition & within_hours(df, now, hours)
        if date_slack_days is not None:
            condition = condition & stored_on_or_after(now - hours * MICROS_PER_HOUR, date_slack_days)
    return df.where(condition).select(
        F.col("event_id"),
        F.col("event_time"),
        hour_index(F.col("event_time"), dtype).alias("hour"),
        email().alias("email"),
        request_param("metastore_id").alias("metastore_id"),
        effective_workspace().alias("workspace_id"),
        F.col("action_name"),
        securable().alias("securable"),
        status_code().alias("status_code"),
        error_message().alias("error_message"),
    )


BURST_KEYS = ["hour", "email", "metastore_id"]
BURST_LISTS = {
    "workspace_ids": "workspace_id",
    "action_names": "action_name",
    "securables": "securable",
    "errors": "error_message",
}


def _window_columns() -> list[Column]:
    return [
        hour_start(F.col("hour")).alias("window_start"),
        hour_start(F.col("hour") + 1).alias("window_end"),
    ]


def burst_findings(rows: DataFrame, threshold: int = BURST_THRESHOLD, evidence: bool = True) -> DataFrame:
    """Group denied rows by clock hour, actor and metastore; keep groups above ``threshold``."""
    if evidence:
        grouped = count_with_lists(rows, BURST_KEYS, BURST_LISTS, total="total")
    else:
        grouped = rows.groupBy(*BURST_KEYS).agg(F.count(F.lit(1)).alias("total"))
        grouped = grouped.select(
            *BURST_KEYS, *(F.lit(None).cast("string").alias(n) for n in BURST_LISTS), "total"
        )
    return burst_findings_from_lists(grouped, threshold)


def burst_findings_from_lists(grouped: DataFrame, threshold: int = BURST_THRESHOLD) -> DataFrame:
    """Findings from groups that already carry their count and evidence lists."""
    return (
        grouped.where(F.col("total") > threshold)
        .select(*_window_columns(), "email", "metastore_id", *BURST_LISTS, "total")
        .orderBy(F.desc("total"), "window_start", "email", "metastore_id")
    )


def denied_access_bursts(
    df: DataFrame,
    *,
    as_of: str | _dt.datetime | None = None,
    hours: int = LOOKBACK_HOURS,
    threshold: int = BURST_THRESHOLD,
    evidence: bool = True,
    date_slack_days: int | None = None,
) -> DataFrame:
    """Actors refused data-access credentials more than ``threshold`` times in a clock hour.

    Columns: window_start, window_end, email, metastore_id, workspace_ids,
    action_names, securables, errors, total; ordered by total descending.
    ``evidence=False`` skips the four lists when only counts are wanted;
    ``date_slack_days`` enables date-folder pruning (see ``denied_access_rows``).
    """
    rows = denied_access_rows(df, as_of=as_of, hours=hours, date_slack_days=date_slack_days)
    return burst_findings(rows, threshold, evidence)


def denied_access_hourly_groups(
    df: DataFrame, *, as_of: str | _dt.datetime | None = None, hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Every hourly group of refused data-access requests, before any threshold.

    For tuning the burst threshold: total rows and distinct actions per group.
    """
    rows = denied_access_rows(df, as_of=as_of, hours=hours)
    grouped = rows.groupBy(*BURST_KEYS).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("action_name").alias("actions"),
    )
    return grouped.select(*_window_columns(), "email", "metastore_id", "total", "actions")


def denied_access_evidence(
    df: DataFrame,
    *,
    as_of: str | _dt.datetime | None = None,
    hours: int = LOOKBACK_HOURS,
    threshold: int = BURST_THRESHOLD,
) -> DataFrame:
    """The raw events behind each burst finding, one row per event.

    Findings are found from counts alone, then joined back to their rows on
    the group key with NULL matching NULL.  Adaptive execution broadcasts the
    findings when they are small and splits a skewed group otherwise.
    """
    dtype = _time_type(df)
    rows = denied_access_rows(df, as_of=as_of, hours=hours)
    findings = (
        rows.groupBy(*BURST_KEYS)
        .agg(F.count(F.lit(1)).alias("total"))
        .where(F.col("total") > threshold)
        .select(*(F.col(k).alias(f"f_{k}") for k in BURST_KEYS))
    )
    condition = None
    for k in BURST_KEYS:
        term = rows[k].eqNullSafe(findings[f"f_{k}"])
        condition = term if condition is None else condition & term
    joined = rows.join(findings, condition, "inner")
    return joined.select(
        hour_start(F.col("hour")).alias("window_start"),
        "event_id",
        utc_wall_time(F.col("event_time"), dtype).alias("event_time"),
        "email",
        "metastore_id",
        "workspace_id",
        "action_name",
        "status_code",
        "error_message",
    )


def denied_access_sessions(
    df: DataFrame,
    *,
    as_of: str | _dt.datetime | None = None,
    hours: int = LOOKBACK_HOURS,
    gap_minutes: int = SESSION_GAP_MINUTES,
    threshold: int = BURST_THRESHOLD,
) -> DataFrame:
    """Bursts of refused requests separated by quiet gaps, per actor and metastore.

    A burst is a maximal run of an actor's rows, ordered by time, in which each
    row comes at most ``gap_minutes`` after the previous one; bursts of more
    than ``threshold`` rows are kept.  Unlike clock hours, a burst may straddle
    an hour boundary.

    Sorting one actor's rows in one task would put a flooding actor's rows in
    a single task.  Instead runs are first found within each (actor, hour),
    in parallel; only the first and last run of each hour can continue across
    a boundary, so the stitching pass sees at most two runs per actor and hour.
    """
    dtype = _time_type(df)
    gap = gap_minutes * 60 * MICROS_PER_SECOND
    rows = denied_access_rows(df, as_of=as_of, hours=hours)
    key = ["email", "metastore_id"]
    # Repeated rows share a time; count them once per (key, time).
    points = rows.groupBy(*key, "hour", epoch_micros(F.col("event_time"), dtype).alias("t")).agg(
        F.count(F.lit(1)).alias("n")
    )
    in_hour = Window.partitionBy(*key, "hour").orderBy("t")
    local = (
        points.withColumn("prev", F.lag("t").over(in_hour))
        .withColumn("starts", F.when(F.col("prev").isNull() | (F.col("t") - F.col("prev") > gap), 1).otherwise(0))
        .withColumn("run", F.sum("starts").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
    )
    runs = local.groupBy(*key, "hour", "run").agg(
        F.min("t").alias("start"), F.max("t").alias("last"), F.sum("n").alias("total")
    )
    per_hour = Window.partitionBy(*key, "hour")
    runs = runs.withColumn("runs_in_hour", F.max("run").over(per_hour))
    edge = (F.col("run") == 1) | (F.col("run") == F.col("runs_in_hour"))

    interior = runs.where(~edge).select(*key, "start", "last", "total")

    along = Window.partitionBy(*key).orderBy("start")
    edges = (
        runs.where(edge)
        .withColumn("prev_last", F.lag("last").over(along))
        .withColumn(
            "starts",
            F.when(F.col("prev_last").isNull() | (F.col("start") - F.col("prev_last") > gap), 1).otherwise(0),
        )
        .withColumn("session", F.sum("starts").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*key, "session")
        .agg(F.min("start").alias("start"), F.max("last").alias("last"), F.sum("total").alias("total"))
        .select(*key, "start", "last", "total")
    )
    bursts = interior.unionByName(edges).where(F.col("total") > threshold)
    return bursts.select(
        wall_from_micros(F.col("start")).alias("burst_start"),
        wall_from_micros(F.col("last") + F.lit(gap)).alias("burst_end"),
        "email",
        "metastore_id",
        F.col("total").cast("bigint").alias("total"),
    )


# ---------------------------------------------------------------------------
# 2. Destructive activity


def destructive_rows(
    df: DataFrame, *, as_of: str | _dt.datetime | None = None, days: int | None = DESTRUCTIVE_LOOKBACK_DAYS
) -> DataFrame:
    """Delete and trash actions by people (not the system actor) in the look-back.

    ``days=None`` drops the date bound (the whole log).
    """
    condition = is_human_actor() & is_destructive()
    if days is not None:
        condition = within_days(as_of_micros(as_of), days) & condition
    return df.where(condition).select(
        "event_date",
        email().alias("email"),
        effective_workspace().alias("workspace_id"),
        "service_name",
        "action_name",
    )


DESTRUCTIVE_KEYS = ["event_date", "email", "workspace_id", "service_name", "action_name"]


def destructive_activity(
    df: DataFrame, *, as_of: str | _dt.datetime | None = None, days: int = DESTRUCTIVE_LOOKBACK_DAYS
) -> DataFrame:
    """Destructive actions per day, actor, workspace, service and action.

    Columns: event_date, email, workspace_id, service_name, action_name,
    num_destructive_activities; newest day first.
    """
    rows = destructive_rows(df, as_of=as_of, days=days)
    return (
        rows.groupBy(*DESTRUCTIVE_KEYS)
        .agg(F.count(F.lit(1)).alias("num_destructive_activities"))
        .orderBy(F.desc("event_date"), "email", "workspace_id", "service_name", "action_name")
    )


def destructive_by_workspace(
    df: DataFrame, *, as_of: str | _dt.datetime | None = None, days: int = DESTRUCTIVE_LOOKBACK_DAYS
) -> DataFrame:
    """Destructive activity rolled up per workspace and service, with actor and day counts."""
    rows = destructive_rows(df, as_of=as_of, days=days)
    return rows.groupBy("workspace_id", "service_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("email").alias("actors"),
        F.count_distinct("event_date").alias("days"),
        F.max("event_date").alias("last_date"),
    )


# ---------------------------------------------------------------------------
# 3. Workspace configuration changes


CONFIG_KEYS = ["event_time", "email", "workspace_id", "workspaceConfKeys", "workspaceConfValues"]


def config_edit_rows(
    df: DataFrame,
    *,
    as_of: str | _dt.datetime | None = None,
    hours: int | None = LOOKBACK_HOURS,
    date_slack_days: int | None = None,
) -> DataFrame:
    """Configuration edits in the look-back, with the keys and values they set.

    ``hours=None`` drops the look-back bound (the whole log).  ``event_time``
    keeps its stored type; callers convert it after aggregating.
    ``date_slack_days`` enables date-folder pruning as in ``denied_access_rows``.
    """
    condition = is_config_edit()
    if hours is not None:
        now = as_of_micros(as_of)
        condition = condition & within_hours(df, now, hours)
        if date_slack_days is not None:
            condition = condition & stored_on_or_after(now - hours * MICROS_PER_HOUR, date_slack_days)
    return df.where(condition).select(
        "event_time",
        email().alias("email"),
        F.col("workspace_id").cast("string").alias("workspace_id"),
        request_param("workspaceConfKeys").alias("workspaceConfKeys"),
        request_param("workspaceConfValues").alias("workspaceConfValues"),
    )


def collapse_config_edits(rows: DataFrame) -> DataFrame:
    """Identical edits (same instant, actor, workspace, keys and values) as one row with a count."""
    dtype = rows.schema["event_time"].dataType
    grouped = rows.groupBy(*CONFIG_KEYS).agg(F.count(F.lit(1)).alias("total"))
    return grouped.select(
        utc_wall_time(F.col("event_time"), dtype).alias("event_time"),
        *CONFIG_KEYS[1:],
        "total",
    ).orderBy(F.desc("event_time"), "email", "workspace_id", "workspaceConfKeys", "workspaceConfValues")


def config_changes(
    df: DataFrame,
    *,
    as_of: str | _dt.datetime | None = None,
    hours: int = LOOKBACK_HOURS,
    date_slack_days: int | None = None,
) -> DataFrame:
    """Workspace configuration edits of the last ``hours``, identical edits collapsed.

    Columns: event_time, email, workspace_id, workspaceConfKeys,
    workspaceConfValues, total; newest first.  Keys and values are whole
    strings; comma-joined lists are not split.
    """
    return collapse_config_edits(config_edit_rows(df, as_of=as_of, hours=hours, date_slack_days=date_slack_days))


def config_change_history(df: DataFrame) -> DataFrame:
    """Every configuration edit in the log, identical edits collapsed."""
    return collapse_config_edits(config_edit_rows(df, hours=None))


# ---------------------------------------------------------------------------
# Running detections by number


@dataclass(frozen=True)
class Detection:
    number: int
    name: str
    description: str
    run: Callable[..., DataFrame]


# The detections in their fixed order; users select them by 1-based number.
# The names are the ones findings are reported under.
DETECTIONS = (
    Detection(
        1,
        "repeated_unauthorized_uc_data_requests",
        "Actors refused data-access credentials in bursts within one clock hour.",
        denied_access_bursts,
    ),
    Detection(
        2,
        "destructive_activities_last_90_days",
        "Delete and trash actions per day, actor, workspace, service and action.",
        destructive_activity,
    ),
    Detection(
        3,
        "changes_to_workspace_configuration",
        "Workspace configuration edits of the last day, identical edits counted once.",
        config_changes,
    ),
)


def select_detections(selection: int = 0) -> tuple[Detection, ...]:
    """Detections for a selection: 0 means all, 1 to 3 one of them."""
    if isinstance(selection, bool) or not isinstance(selection, int):
        raise ValueError(f"detection selection must be an integer, got {selection!r}")
    if selection == 0:
        return DETECTIONS
    if 1 <= selection <= len(DETECTIONS):
        return (DETECTIONS[selection - 1],)
    raise ValueError(f"invalid detection number {selection}; choose 0 for all or 1 to {len(DETECTIONS)}")


def detection_results(
    df: DataFrame, selection: int = 0, *, as_of: str | _dt.datetime | None = None
) -> dict[str, DataFrame]:
    """Findings of the selected detections, by name, all with one ``as_of``."""
    chosen = select_detections(selection)
    moment = as_of if as_of is not None else _dt.datetime.now(_dt.timezone.utc)
    return {d.name: d.run(df, as_of=moment) for d in chosen}


def run_detections(df: DataFrame, selection: int = 0, *, as_of: str | _dt.datetime | None = None) -> DataFrame:
    """One row per selected detection: number, name and how many findings it has.

    The selection is checked before any data is read.  The bursts detection is
    counted without building its evidence lists, which do not change the count.
    """
    chosen = select_detections(selection)
    moment = as_of if as_of is not None else _dt.datetime.now(_dt.timezone.utc)
    parts = []
    for d in chosen:
        if d.run is denied_access_bursts:
            found = denied_access_bursts(df, as_of=moment, evidence=False)
        else:
            found = d.run(df, as_of=moment)
        parts.append(
            found.agg(F.count(F.lit(1)).alias("findings")).select(
                F.lit(d.number).cast("int").alias("number"),
                F.lit(d.name).alias("name"),
                F.col("findings"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
