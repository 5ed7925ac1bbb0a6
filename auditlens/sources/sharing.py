"""Replies of a table-sharing server and the profiles used to ask for them.

A table query to a Delta Sharing server is answered with newline-delimited
JSON: a ``protocol`` line, a ``metaData`` line and one ``file`` line per data
file the reply grants, or a single error object.  Replies are stored one line
per row (``response_id``, ``line_no``, ``line``), so all parsing is Spark JSON
functions over a column: lines are parsed where they are stored, in parallel,
and a reply with hundreds of files is no harder than one with one.

Signed URLs and bearer tokens are credentials.  Nothing here logs them, and
profile validation never returns the token.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from auditlens.functions.json import is_json_object
from auditlens.functions.time import epoch_micros_of, wall_from_micros, wall_literal, utc_wall_time

_FILE_LINE = (
    "struct<file:struct<url:string,id:string,partitionValues:map<string,string>,"
    "size:string,stats:string,expirationTimestamp:string>,errorCode:string,message:string>"
)
_STATS = "struct<numRecords:string,minValues:map<string,string>,maxValues:map<string,string>>"
_PROFILE = "struct<shareCredentialsVersion:string,bearerToken:string,endpoint:string,expirationTime:string>"


def utc_wall_from_text(text: Column) -> Column:
    """An ISO date-time read as UTC: with a zone or offset it is converted, without one it is UTC already."""
    zoned = text.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    return F.when(zoned, utc_wall_time(text.try_cast("timestamp"), TimestampType())).otherwise(
        text.try_cast("timestamp_ntz")
    )


def _parsed_lines(manifest: DataFrame) -> DataFrame:
    line = F.col("line")
    return manifest.select(
        "response_id",
        "profile_id",
        "requested_at",
        "line_no",
        "line",
        (F.trim(line) == "").alias("empty"),
        is_json_object(line).alias("is_object"),
        F.from_json(line, _FILE_LINE).alias("j"),
        F.json_object_keys(line).alias("keys"),
    )


def _is_file_key(col: Column) -> Column:
    return F.coalesce(F.array_contains(col, "file"), F.lit(False))


def shared_table_files(manifest: DataFrame) -> DataFrame:
    """The data files each reply grants, one row per (response_id, file id).

    A file listed twice in one reply keeps the copy with the lower line_no.
    Fields that are missing or unreadable are NULL.
    """
    parsed = _parsed_lines(manifest)
    f = F.col("j.file")
    url = f["url"]
    files = parsed.where(F.col("is_object") & url.isNotNull() & (url != ""))
    stats = F.from_json(f["stats"], _STATS)
    rows = files.select(
        "response_id",
        f["id"].alias("file_id"),
        url.alias("url"),
        F.try_to_date(F.try_element_at(f["partitionValues"], F.lit("event_date"))).alias("event_date"),
        f["size"].try_cast("bigint").alias("size"),
        stats["numRecords"].try_cast("bigint").alias("num_records"),
        utc_wall_from_text(F.try_element_at(stats["minValues"], F.lit("event_time"))).alias("min_time"),
        utc_wall_from_text(F.try_element_at(stats["maxValues"], F.lit("event_time"))).alias("max_time"),
        wall_from_micros(f["expirationTimestamp"].try_cast("bigint") * 1000).alias("expires_at"),
        "line_no",
    )
    first = rows.groupBy("response_id", "file_id").agg(
        F.min(F.struct("line_no", "url", "event_date", "size", "num_records", "min_time", "max_time", "expires_at")).alias("r")
    )
    return first.select(
        "response_id",
        "file_id",
        "r.url",
        "r.event_date",
        "r.size",
        "r.num_records",
        "r.min_time",
        "r.max_time",
        "r.expires_at",
        F.col("r.line_no").alias("line_no"),
    )


def share_response_status(manifest: DataFrame) -> DataFrame:
    """Each reply classified as ``ok``, ``empty`` or ``error``, with its file and record totals.

    ``bad_lines`` counts non-empty lines that are not JSON objects, and
    ``file`` lines without a url; empty lines count nowhere.
    """
    parsed = _parsed_lines(manifest)
    url = F.col("j.file.url")
    has_url = url.isNotNull() & (url != "")
    is_error = F.col("is_object") & F.coalesce(F.array_contains(F.col("keys"), "errorCode"), F.lit(False))
    bad = (~F.col("empty") & ~F.col("is_object")) | (F.col("is_object") & _is_file_key(F.col("keys")) & ~has_url)
    per_reply = parsed.groupBy("response_id").agg(
        F.first("profile_id").alias("profile_id"),
        F.first("requested_at").alias("requested_at"),
        F.max(is_error.cast("int")).alias("_error"),
        F.max(F.when(is_error, F.col("j.errorCode"))).alias("error_code"),
        F.max((F.col("is_object") & has_url).cast("int")).alias("_files"),
        F.count(F.when(bad, F.lit(1))).alias("bad_lines"),
    )
    totals = shared_table_files(manifest).groupBy("response_id").agg(
        F.count_distinct("file_id").alias("files"), F.sum("num_records").alias("records")
    )
    dtype = manifest.schema["requested_at"].dataType
    joined = per_reply.join(totals, "response_id", "left")
    status = F.when(F.col("_error") == 1, F.lit("error")).when(F.col("_files") == 1, F.lit("ok")).otherwise(F.lit("empty"))
    return joined.select(
        "response_id",
        "profile_id",
        utc_wall_time(F.col("requested_at"), dtype).alias("requested_at"),
        status.alias("status"),
        "error_code",
        F.coalesce(F.col("files"), F.lit(0)).alias("files"),
        "records",
        "bad_lines",
    )


def prune_files(files: DataFrame, cutoff: str | _dt.datetime) -> DataFrame:
    """Files that can hold events at or after ``cutoff``, judged by their statistics.

    A file is dropped only when its latest event time is known and earlier
    than the cutoff.  The partition date is not used, since an event's storage
    date may differ from its own date.
    """
    limit = wall_literal(epoch_micros_of(cutoff))
    kept = files.where(~F.coalesce(F.col("max_time") < limit, F.lit(False)))
    return kept.select("response_id", "file_id", "url", "event_date", "num_records")


# Profile checks in the order they are applied; the first that fails names the status.
PROFILE_STATUSES = ("malformed", "unsupported", "incomplete", "expired", "ok")


def validate_share_profiles(profiles: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """Check each saved profile for what a bearer-token request needs, and for expiry at ``as_of``.

    Returns profile_id, file_name, status, endpoint (one trailing '/' removed)
    and expires_at; the bearer token is never part of the output.
    """
    content = F.col("content")
    ok_json = is_json_object(content)
    p = F.from_json(content, _PROFILE)
    version = p["shareCredentialsVersion"].try_cast("int")
    token, endpoint = p["bearerToken"], p["endpoint"]
    expires = utc_wall_from_text(p["expirationTime"])
    limit = wall_literal(epoch_micros_of(as_of))
    status = (
        F.when(~ok_json, F.lit("malformed"))
        .when(F.coalesce(version != 1, F.lit(True)), F.lit("unsupported"))
        .when(F.coalesce(token == "", F.lit(True)) | F.coalesce(endpoint == "", F.lit(True)), F.lit("incomplete"))
        .when(F.coalesce(expires <= limit, F.lit(False)), F.lit("expired"))
        .otherwise(F.lit("ok"))
    )
    trimmed = F.when(endpoint.endswith("/"), endpoint.substr(F.lit(1), F.length(endpoint) - 1)).otherwise(endpoint)
    return profiles.select(
        "profile_id",
        "file_name",
        status.alias("status"),
        F.when(ok_json, trimmed).alias("endpoint"),
        F.when(ok_json, expires).alias("expires_at"),
    )
