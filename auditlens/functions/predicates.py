"""Boolean column builders used by search and the detections.

Equality is exact and case-sensitive, and a NULL operand never matches.
Values are always bound as literals, never pasted into query text, so a quote
in a value is just a character.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.params import email, status_code
from auditlens.functions.time import MICROS_PER_HOUR, epoch_micros_of, literal_like

# Actions that hand out credentials for, or run queries on, governed data.
DATA_ACCESS_ACTIONS = (
    "generateTemporaryTableCredential",
    "generateTemporaryPathCredential",
    "generateTemporaryVolumeCredential",
    "deltaSharingQueryTable",
    "deltaSharingQueryTableChanges",
)

# Response statuses that mean the request was refused.
DENIED_STATUSES = (401, 403)

# Substrings of the lower-cased action name that mark a destructive action.
DESTRUCTIVE_WORDS = ("delete", "trash")

# Actors whose destructive actions are the platform's own housekeeping.
SYSTEM_ACTORS = ("System-User",)

# The action that records an edit of a workspace's configuration.
CONFIG_EDIT_ACTION = "workspaceConfEdit"


def by_user(value: str) -> Column:
    return email() == F.lit(value)


def by_service(value: str) -> Column:
    return F.col("service_name") == F.lit(value)


def by_action(value: str) -> Column:
    return F.col("action_name") == F.lit(value)


def by_source_ip(value: str) -> Column:
    return F.col("source_ip_address") == F.lit(value)


def after_time(df: DataFrame, value: str | _dt.datetime, column: str = "event_time") -> Column:
    """Event time strictly later than a UTC instant (a bare date is its midnight)."""
    dtype = df.schema[column].dataType
    return F.col(column) > literal_like(dtype, epoch_micros_of(value))


def at_or_after(df: DataFrame, micros: int, column: str = "event_time") -> Column:
    """Event time at or after an instant given in epoch microseconds."""
    dtype = df.schema[column].dataType
    return F.col(column) >= literal_like(dtype, micros)


def within_hours(df: DataFrame, as_of_micros: int, hours: int, column: str = "event_time") -> Column:
    """Event at or after ``as_of`` minus ``hours``; no upper bound."""
    return at_or_after(df, as_of_micros - hours * MICROS_PER_HOUR, column)


def stored_on_or_after(micros: int, slack_days: int, column: str = "event_date") -> Column:
    """Storage date no earlier than the UTC date of an instant, less ``slack_days``.

    Added next to an event-time bound, this lets Spark skip whole date folders
    of a table stored by ``event_date``.  It is only safe when an event is
    never stored more than ``slack_days`` before its own date, so callers opt in.
    """
    moment = _dt.datetime(1970, 1, 1) + _dt.timedelta(microseconds=micros)
    return F.col(column) >= F.lit(moment.date() - _dt.timedelta(days=slack_days))


def within_days(as_of_micros: int, days: int, column: str = "event_date") -> Column:
    """Stored date at or after the UTC date of ``as_of`` minus ``days``."""
    as_of = _dt.datetime(1970, 1, 1) + _dt.timedelta(microseconds=as_of_micros)
    cutoff = as_of.date() - _dt.timedelta(days=days)
    return F.col(column) >= F.lit(cutoff)


def is_data_access(actions=DATA_ACCESS_ACTIONS) -> Column:
    return F.col("action_name").isin(*actions)


def is_denied(statuses=DENIED_STATUSES) -> Column:
    return status_code().isin(*statuses)


def is_destructive(words=DESTRUCTIVE_WORDS) -> Column:
    lowered = F.lower(F.col("action_name"))
    return reduce(or_, (lowered.contains(w) for w in words))


def is_human_actor(excluded=SYSTEM_ACTORS) -> Column:
    """Email present and not one of the system actors (exact case)."""
    return email().isNotNull() & ~email().isin(*excluded)


def is_config_edit(action: str = CONFIG_EDIT_ACTION) -> Column:
    return F.col("action_name") == F.lit(action)


def all_of(predicates: list[Column]) -> Column:
    return reduce(and_, predicates)
