"""Reading a table shared over the Delta Sharing protocol as a Spark data source.

    register_source(spark)
    df = (spark.read.format("auditlens_share")
          .option("profile", "/path/config.share")
          .option("share", "audit_logs").option("schema", "audit").option("table", "logging")
          .load())

The driver sends one table query to the sharing server and reads the reply's
file lines; every file the reply grants becomes one input partition, and the
executors download and decode their files in parallel, yielding Arrow
batches.  Every file is read, not only the first.  Signed URLs expire; a task whose
URL is refused asks the server for a new one.

With ``.option("filter_hints", "true")``, search predicates Spark pushes to
the source (equality and ``>``) are sent as predicate hints, so that the
server can skip files; Spark still applies every filter itself, so a server
that ignores hints changes nothing.  Spark only pushes filters to Python
sources when ``spark.sql.python.filterPushdown.enabled`` is true, so that
setting must be on as well.

The bearer token and the signed URLs are credentials: they never appear in
options, logs or error messages.  The HTTP exchange goes through a transport,
``module:function`` named by the ``transport`` option, so that another client
(or a recorded reply, in tests) can stand in for the default one.
"""

from __future__ import annotations

import datetime as _dt
import importlib
import io
import json
import shutil
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from auditlens.session import ship_package

SOURCE_NAME = "auditlens_share"

#: How object stores answer a signed URL that has expired.
EXPIRED_STATUS = (400, 401, 403)

#: A download is passed on to disk in parts of this size.
COPIED_BYTES = 8 << 20


class SharingError(RuntimeError):
    """A sharing request failed; the message never holds a token or a signed URL."""


def http_transport(method: str, url: str, token: str | None, body: bytes | None) -> tuple[int, bytes | BinaryIO]:
    """Default transport: one HTTPS request with a bearer token.

    A data file is copied to the task's disk in small parts and returned open, so that its
    size does not matter to the task's memory; it is gone once closed.
    """
    import urllib.error
    import urllib.request

    request = urllib.request.Request(url, data=body, method=method)
    if token:
        request.add_header("Authorization", f"Bearer {token}")
    if body is not None:
        request.add_header("Content-Type", "application/json; charset=utf-8")
    try:
        with urllib.request.urlopen(request, timeout=120) as reply:
            if method != "GET":
                return reply.status, reply.read()
            file = tempfile.TemporaryFile()
            shutil.copyfileobj(reply, file, COPIED_BYTES)
            file.seek(0)
            return reply.status, file
    except urllib.error.HTTPError as err:
        return err.code, b""


def _load_transport(name: str):
    module, _, attr = name.partition(":")
    return getattr(importlib.import_module(module), attr)


@dataclass(frozen=True)
class Profile:
    endpoint: str
    token: str


def read_profile(text: str, now: _dt.datetime | None = None) -> Profile:
    """Parse a bearer-token profile, refusing malformed, unsupported, incomplete or expired ones."""
    try:
        content = json.loads(text)
    except ValueError:
        raise SharingError("profile is not valid JSON") from None
    if not isinstance(content, dict):
        raise SharingError("profile is not a JSON object")
    if content.get("shareCredentialsVersion") != 1:
        raise SharingError("only bearer-token profiles (version 1) are supported")
    token, endpoint = content.get("bearerToken"), content.get("endpoint")
    if not token or not endpoint:
        raise SharingError("profile lacks a bearer token or an endpoint")
    expiry = content.get("expirationTime")
    if expiry:
        moment = _dt.datetime.fromisoformat(expiry.replace("Z", "+00:00"))
        if moment.tzinfo is None:
            moment = moment.replace(tzinfo=_dt.timezone.utc)
        if moment <= (now or _dt.datetime.now(_dt.timezone.utc)):
            raise SharingError("profile has expired")
    return Profile(endpoint.rstrip("/"), token)


def _file_key(entry: dict) -> str:
    return entry.get("id") or entry["url"]


def parse_reply(body: bytes) -> tuple[str | None, list[dict]]:
    """The schema string and the file entries of a newline-delimited JSON reply."""
    schema, files, seen = None, [], set()
    for raw in body.decode("utf-8").splitlines():
        if not raw.strip():
            continue
        try:
            line = json.loads(raw)
        except ValueError:
            raise SharingError("reply holds a line that is not JSON") from None
        if not isinstance(line, dict):
            continue
        if "errorCode" in line:
            raise SharingError(f"server refused the query: {line.get('errorCode')}")
        if "metaData" in line:
            schema = line["metaData"].get("schemaString")
        entry = line.get("file")
        if isinstance(entry, dict) and entry.get("url"):
            key = _file_key(entry)
            if key not in seen:
                seen.add(key)
                files.append(entry)
    return schema, files


@dataclass(frozen=True)
class FilePartition(InputPartition):
    file: str
    url: str
    partition_values: tuple


def _quote(value) -> str:
    return "'" + str(value).replace("'", "''") + "'"


def hint_for(filter_) -> str | None:
    """A predicate hint for a pushed filter, or None when it has no hint form."""
    from pyspark.sql.datasource import EqualTo, GreaterThan

    column = ".".join(filter_.attribute)
    if isinstance(filter_, EqualTo):
        return f"{column} = {_quote(filter_.value)}"
    if isinstance(filter_, GreaterThan):
        return f"{column} > {_quote(filter_.value)}"
    return None


class SharedTableReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.options = options
        self.schema = schema
        self.hints: list[str] = []
        # Tasks may need it for new URLs, and the file may lie where only the driver reads.
        self.profile = stored_profile(options)

    def partitions(self):
        _, files = query_table(self.profile, self.options, self.hints)
        return [
            FilePartition(_file_key(f), f["url"], tuple(sorted((f.get("partitionValues") or {}).items()))) for f in files
        ]

    def read(self, partition: FilePartition) -> Iterator:
        import pyarrow.parquet as pq

        if partition is None:
            # A reply that grants no files is an empty table.
            return
        transport = _load_transport(self.options.get("transport", f"{__name__}:http_transport"))
        status, body = transport("GET", partition.url, None, None)
        if status in EXPIRED_STATUS:
            _, files = query_table(self.profile, self.options, self.hints)
            for url in [f["url"] for f in files if _file_key(f) == partition.file]:
                status, body = transport("GET", url, None, None)
        if status // 100 != 2:
            raise SharingError(f"file download failed with status {status}")
        file = pq.ParquetFile(io.BytesIO(body) if isinstance(body, bytes) else body)
        wanted = [name for name in self.schema.fieldNames() if name in file.schema_arrow.names]
        values = dict(partition.partition_values)
        for group in range(file.num_row_groups):
            for batch in file.iter_batches(row_groups=[group], columns=wanted):
                yield _conform_batch(batch, self.schema, values)


class HintingSharedTableReader(SharedTableReader):
    """A reader that also turns pushed filters into predicate hints."""

    def pushFilters(self, filters):
        for f in filters:
            hint = hint_for(f)
            if hint:
                self.hints.append(hint)
        # Spark re-applies every filter; hints only let the server skip files.
        yield from filters


def _conform_batch(batch, schema: StructType, partition_values: dict):
    """The table's columns in its types.

    A column the file lacks has the reply's partition value, or else NULL: files
    written before a column was added do not hold it.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_type

    arrays, names = [], []
    for field in schema.fields:
        target = to_arrow_type(field.dataType)
        if field.name in batch.schema.names:
            column = batch.column(batch.schema.get_field_index(field.name))
        else:
            value = partition_values.get(field.name)
            column = pa.nulls(batch.num_rows, target) if value is None else pa.repeat(value, batch.num_rows)
        if column.type != target:
            column = column.cast(target)
        arrays.append(column)
        names.append(field.name)
    return pa.RecordBatch.from_arrays(arrays, names=names)


def stored_profile(options: dict) -> Profile:
    """The profile in the file that the options name."""
    with open(options["profile"], encoding="utf-8") as handle:
        return read_profile(handle.read())


def query_table(profile: Profile, options: dict, hints: list[str]) -> tuple[str | None, list[dict]]:
    """Send one table query and return the reply's schema string and files."""
    transport = _load_transport(options.get("transport", f"{__name__}:http_transport"))
    url = (
        f"{profile.endpoint}/shares/{options['share']}/schemas/{options['schema']}"
        f"/tables/{options['table']}/query"
    )
    request = {}
    if hints:
        request["predicateHints"] = hints
    status, body = transport("POST", url, profile.token, json.dumps(request).encode("utf-8"))
    if status // 100 != 2:
        raise SharingError(f"table query failed with status {status}")
    return parse_reply(body)


class SharedTableSource(DataSource):
    """``spark.read.format("auditlens_share")``: a shared table, one partition per file."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        schema_string, _ = query_table(stored_profile(self.options), self.options, [])
        if not schema_string:
            raise SharingError("reply carries no table schema")
        return StructType.fromJson(json.loads(schema_string))

    def reader(self, schema: StructType) -> DataSourceReader:
        options = dict(self.options)
        if options.get("filter_hints", "false").lower() == "true":
            return HintingSharedTableReader(options, schema)
        return SharedTableReader(options, schema)


def register_source(spark, ship: bool = True) -> None:
    """Register the ``auditlens_share`` data source with the session, shipping the package first."""
    if ship:
        ship_package(spark)
    spark.dataSource.register(SharedTableSource)
