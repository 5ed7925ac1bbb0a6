"""Export as JSON lines in the open security schema OCSF, which monitoring systems load directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.functions.params import email, error_message, last_entries, status_code
from auditlens.functions.time import floor_div
from auditlens.operators.quality import dedupe_events
from auditlens.operators.timelines import event_micros

# OCSF 1.1, class API Activity, with an activity that the schema has no number for.
VERSION = "1.1.0"
CATEGORY, CLASS, OTHER_ACTIVITY, INFORMATIONAL = 6, 6003, 99, 1
UNKNOWN, SUCCESS, FAILURE = 0, 1, 2

OCSF_SCHEMA = """
metadata struct<uid string, version string, product struct<name string>>,
class_uid int, category_uid int, activity_id int, type_uid int, severity_id int, activity_name string,
time bigint, status_id int, status_detail string,
api struct<operation string, service struct<name string>, request struct<uid string>, response struct<code int>>,
actor struct<user struct<name string>, session struct<uid string>>,
src_endpoint struct<ip string>, http_request struct<user_agent string>,
unmapped struct<account_id string, workspace_id string, request_params map<string, string>>
"""


def ocsf_events(df: DataFrame, *, product: str = "audit log") -> DataFrame:
    """Each event once, in the shape of OCSF's class API Activity.

    ``unmapped`` holds what the schema has no place for; a repeated parameter has its last value.
    """
    named = lambda **fields: F.struct(*(F.col(c).alias(n) if isinstance(c, str) else c.alias(n) for n, c in fields.items()))
    status = F.when(status_code() < 400, SUCCESS).when(status_code() >= 400, FAILURE).otherwise(UNKNOWN)
    return dedupe_events(df).select(
        named(uid="event_id", version=F.lit(VERSION), product=named(name=F.lit(product))).alias("metadata"),
        F.lit(CLASS).alias("class_uid"),
        F.lit(CATEGORY).alias("category_uid"),
        F.lit(OTHER_ACTIVITY).alias("activity_id"),
        F.lit(CLASS * 100 + OTHER_ACTIVITY).alias("type_uid"),
        F.lit(INFORMATIONAL).alias("severity_id"),
        F.col("action_name").alias("activity_name"),
        floor_div(event_micros(df), 1000).alias("time"),
        status.alias("status_id"),
        error_message().alias("status_detail"),
        named(
            operation="action_name",
            service=named(name="service_name"),
            request=named(uid="request_id"),
            response=named(code=status_code()),
        ).alias("api"),
        named(user=named(name=email()), session=named(uid="session_id")).alias("actor"),
        named(ip=F.nullif(F.col("source_ip_address"), F.lit(""))).alias("src_endpoint"),
        named(user_agent="user_agent").alias("http_request"),
        named(
            account_id="account_id", workspace_id="workspace_id", request_params=last_entries(F.col("request_params"))
        ).alias("unmapped"),
    )


def export_ocsf(df: DataFrame, path: str, *, compression: str = "gzip") -> None:
    """Write the log to a folder of JSON lines, one per event, replacing it. NULL fields are left out.

    Every line repeats the schema's field names, so the files are compressed, about tenfold; pass
    ``compression="none"`` for a system that loads plain text only.
    """
    ocsf_events(df).write.mode("overwrite").json(path, compression=compression)


def read_ocsf(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported folder back, nested as written."""
    return spark.read.schema(OCSF_SCHEMA).json(path)
