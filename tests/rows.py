"""Building small audit-log tables by hand, in the stored schema."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql.types import (
    DateType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AUDIT_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("account_id", StringType()),
        StructField("workspace_id", StringType()),
        StructField("version", StringType()),
        StructField("event_time", TimestampType()),
        StructField("event_date", DateType()),
        StructField("source_ip_address", StringType()),
        StructField("user_agent", StringType()),
        StructField("session_id", StringType()),
        StructField(
            "user_identity", StructType([StructField("email", StringType()), StructField("subject_name", StringType())])
        ),
        StructField("service_name", StringType()),
        StructField("action_name", StringType()),
        StructField("request_id", StringType()),
        StructField("request_params", MapType(StringType(), StringType())),
        StructField(
            "response",
            StructType(
                [
                    StructField("status_code", IntegerType()),
                    StructField("error_message", StringType()),
                    StructField("result", StringType()),
                ]
            ),
        ),
        StructField("audit_level", StringType()),
        StructField(
            "identity_metadata", StructType([StructField("run_by", StringType()), StructField("run_as", StringType())])
        ),
    ]
)

_ids = itertools.count(1)


def utc(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def event(
    time: str,
    *,
    email: str | None = "a@x",
    action: str = "getTable",
    service: str = "unityCatalog",
    status: int | None = 200,
    error: str | None = None,
    params: dict | None = None,
    workspace: str = "100",
    ip: str | None = "10.0.0.1",
    event_id: str | None = None,
    date: dt.date | None = None,
) -> tuple:
    moment = utc(time)
    return (
        event_id or f"e{next(_ids)}",
        "acct",
        workspace,
        "2.0",
        moment,
        date or moment.date(),
        ip,
        "agent",
        "session",
        (email, None),
        service,
        action,
        "req",
        params if params is not None else {},
        (status, error, None),
        "WORKSPACE_LEVEL",
        None,
    )


def frame(spark, events: list[tuple]):
    return spark.createDataFrame(events, AUDIT_SCHEMA)
