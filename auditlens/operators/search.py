"""Searching the audit log with optional filters.

``search`` ANDs the filters that are set; an empty string means unset, and a
search with no filter at all is refused, since it would return the whole log.
Values are bound as literals, so ``o'hara@x`` matches literally and never
changes the query.  Filters are plain column comparisons, so Catalyst pushes
them into the Parquet scan, including the nested ``user_identity.email``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.params import error_message, securable, status_code
from auditlens.functions.predicates import (
    after_time,
    all_of,
    by_action,
    by_service,
    by_source_ip,
    by_user,
)
from auditlens.functions.time import utc_wall_time

# The search filters in the order their predicates are listed.
SEARCH_FILTERS = ("user", "service", "action", "after", "source_ip")


def _is_set(value) -> bool:
    return value is not None and value != ""


def search_predicates(
    df: DataFrame,
    *,
    user: str | None = None,
    service: str | None = None,
    action: str | None = None,
    after: str | _dt.datetime | None = None,
    source_ip: str | None = None,
) -> list[Column]:
    """The predicates of the filters that are set, in filter order."""
    predicates = []
    if _is_set(user):
        predicates.append(by_user(user))
    if _is_set(service):
        predicates.append(by_service(service))
    if _is_set(action):
        predicates.append(by_action(action))
    if _is_set(after):
        predicates.append(after_time(df, after))
    if _is_set(source_ip):
        predicates.append(by_source_ip(source_ip))
    return predicates


def search(
    df: DataFrame,
    *,
    user: str | None = None,
    service: str | None = None,
    action: str | None = None,
    after: str | _dt.datetime | None = None,
    source_ip: str | None = None,
) -> DataFrame:
    """Rows matching every filter that is set; all columns unchanged.

    ``after`` keeps events strictly later than that UTC instant; a bare date
    means its midnight, which is itself excluded.
    """
    predicates = search_predicates(
        df, user=user, service=service, action=action, after=after, source_ip=source_ip
    )
    if not predicates:
        raise ValueError("at least one search filter must be set")
    return df.where(all_of(predicates))


def actor_timeline(
    df: DataFrame, *, user: str, after: str | _dt.datetime
) -> DataFrame:
    """One actor's events after a time, newest first, with outcome and object lifted out."""
    dtype = df.schema["event_time"].dataType
    rows = df.where(by_user(user) & after_time(df, after))
    return rows.select(
        "event_id",
        utc_wall_time(F.col("event_time"), dtype).alias("event_time"),
        F.col("workspace_id").cast("string").alias("workspace_id"),
        "source_ip_address",
        "service_name",
        "action_name",
        status_code().alias("status_code"),
        error_message().alias("error_message"),
        securable().alias("securable"),
    ).orderBy(F.desc("event_time"), "event_id")


__all__ = ["SEARCH_FILTERS", "search", "search_predicates", "actor_timeline"]
