"""Reading the audit log and conforming its schema once, at the edge.

Audit files come from more than one feed, and the feeds disagree on encodings:
``workspace_id`` may be text or a number, ``request_params`` a map, a struct
or JSON text, ``event_time`` a zoned or a zone-less timestamp.  ``conform``
rewrites those columns into one form with a single projection; every other
column and struct field passes through unchanged, in its place.

Two forms are offered:

* the *stored* form (``load_audit_log``) keeps ``event_time`` as it is stored,
  so that time filters stay plain column comparisons that Parquet can skip
  row groups with;
* the *analysis* form (``read_audit_log``) also turns ``event_time`` into its
  UTC wall time as ``timestamp_ntz``, independent of the session time zone.

Every operator in this package accepts either form.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType

from auditlens.functions.params import last_entries
from auditlens.functions.time import utc_instant, utc_wall_time

AUDIT_COLUMNS = (
    "event_id",
    "account_id",
    "workspace_id",
    "version",
    "event_time",
    "event_date",
    "source_ip_address",
    "user_agent",
    "session_id",
    "user_identity",
    "service_name",
    "action_name",
    "request_id",
    "request_params",
    "response",
    "audit_level",
    "identity_metadata",
)

# Struct fields that the operators read, with their types.
STRUCT_FIELDS = {
    "user_identity": (("email", "string"), ("subject_name", "string")),
    "response": (("status_code", "int"), ("error_message", "string"), ("result", "string")),
    "identity_metadata": (("run_by", "string"), ("run_as", "string")),
}

PARAMS_TYPE = "map<string,string>"


def params_as_map(col: Column, dtype: DataType, collapse_repeats: bool = True) -> Column:
    """Request parameters of any encoding as ``map<string,string>``.

    JSON text is parsed by its top-level keys; strings stay bare, JSON null
    becomes a NULL value, and nested values keep their JSON text.  Text that is
    not a JSON object gives NULL.  A struct goes through JSON with its NULL
    fields kept, so it yields the same map as the equivalent text.  With
    ``collapse_repeats``, a key given more than once keeps only its last entry,
    as in a JSON object; lookups (``request_param``) read the last entry
    either way, so jobs that only look keys up can skip the rewrite.
    """
    finish = last_entries if collapse_repeats else (lambda c: c)
    if isinstance(dtype, MapType):
        if isinstance(dtype.keyType, StringType) and isinstance(dtype.valueType, StringType):
            return finish(col)
        return finish(
            F.map_from_arrays(
                F.transform(F.map_keys(col), lambda k: k.cast("string")),
                F.transform(F.map_values(col), lambda v: v.cast("string")),
            )
        )
    if isinstance(dtype, StringType):
        return finish(F.from_json(col, PARAMS_TYPE))
    if isinstance(dtype, StructType):
        return finish(F.from_json(F.to_json(col, {"ignoreNullFields": "false"}), PARAMS_TYPE))
    raise TypeError(f"unsupported request_params type: {dtype.simpleString()}")


def _conform_struct(name: str, dtype: DataType) -> Column:
    wanted = dict(STRUCT_FIELDS[name])
    if not isinstance(dtype, StructType):
        raise TypeError(f"{name} must be a struct, got {dtype.simpleString()}")
    present = {f.name: f.dataType.simpleString() for f in dtype.fields}
    if all(present.get(f) == t for f, t in wanted.items()):
        return F.col(name)
    parts = []
    for field in present:
        value = F.col(name).getField(field)
        if field in wanted:
            value = value.cast(wanted[field])
        parts.append(value.alias(field))
    for field, ftype in wanted.items():
        if field not in present:
            parts.append(F.lit(None).cast(ftype).alias(field))
    return F.when(F.col(name).isNull(), F.lit(None)).otherwise(F.struct(*parts))


def conform(df: DataFrame, time: str = "keep", collapse_repeats: bool = True) -> DataFrame:
    """Rewrite the columns whose encoding varies between feeds, in place.

    ``time`` chooses the form of ``event_time``: ``"keep"`` leaves it as
    stored, ``"wall"`` gives its UTC wall time (``timestamp_ntz``) and
    ``"instant"`` a zoned timestamp.  ``collapse_repeats`` keeps one entry per
    request-parameter key (see ``params_as_map``).
    """
    columns = []
    for field in df.schema.fields:
        name, dtype = field.name, field.dataType
        col = F.col(name)
        if name == "workspace_id" and not isinstance(dtype, StringType):
            col = col.cast("string")
        elif name == "request_params":
            if isinstance(dtype, MapType) and dtype.simpleString() == "map<string,string>" and not collapse_repeats:
                columns.append(col)
                continue
            col = params_as_map(col, dtype, collapse_repeats)
        elif name in STRUCT_FIELDS:
            col = _conform_struct(name, dtype)
        elif name == "event_time" and time == "wall":
            col = utc_wall_time(col, dtype)
        elif name == "event_time" and time == "instant":
            col = utc_instant(col, dtype)
        elif name == "event_date" and dtype.simpleString() != "date":
            col = col.cast("date")
        else:
            columns.append(col)
            continue
        columns.append(col.alias(name))
    return df.select(*columns)


def _paths(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def load_audit_log(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Every file of the audit log in the stored form; time filters push down.

    Request parameters keep any repeated keys, since lookups read the last entry.
    """
    return conform(spark.read.parquet(*_paths(paths)), time="keep", collapse_repeats=False)


def read_audit_log(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Every file of the audit log, normalised, with ``event_time`` as UTC wall time."""
    return conform(spark.read.parquet(*_paths(paths)), time="wall")
