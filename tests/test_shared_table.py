"""Reading a shared table through the data source, with a local stand-in for the server."""

import io
import json
import os
import tempfile
import urllib.error
import urllib.request

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from auditlens.sources import shared_table
from auditlens.sources.shared_table import SharingError, register_source

# A made-up token for the test only.
TOKEN = "dummy-token-123"


def _setup(spark, sf001, reply_lines=None, expiry="2999-01-01T00:00:00Z"):
    root = tempfile.mkdtemp(prefix="share-")
    table = pq.read_table(os.path.join(sf001, "audit_log.parquet"))
    size = -(-table.num_rows // 3)
    schema = spark.read.parquet(os.path.join(sf001, "audit_log.parquet")).schema
    lines = ['{"protocol":{"minReaderVersion":1}}', json.dumps({"metaData": {"schemaString": schema.json()}})]
    for i in range(3):
        path = os.path.join(root, f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        lines.append(json.dumps({"file": {"url": f"file://{path}", "id": f"f{i}", "partitionValues": {}, "size": 1}}))
    lines.append(lines[-1])  # a file listed twice is read once
    query = os.path.join(root, "api", "shares", "s", "schemas", "d", "tables", "t", "query")
    os.makedirs(os.path.dirname(query))
    with open(query, "w") as handle:
        handle.write("\n".join(reply_lines if reply_lines is not None else lines) + "\n")
    profile = os.path.join(root, "config.share")
    with open(profile, "w") as handle:
        json.dump({"shareCredentialsVersion": 1, "bearerToken": TOKEN, "endpoint": f"file://{root}/api/", "expirationTime": expiry}, handle)
    register_source(spark)
    spark.sparkContext.addPyFile(os.path.join(os.path.dirname(os.path.abspath(__file__)), "local_sharing.py"))
    reader = (
        spark.read.format("auditlens_share")
        .option("profile", profile)
        .option("share", "s")
        .option("schema", "d")
        .option("table", "t")
        .option("transport", "local_sharing:transport")
    )
    return reader, query


def test_every_file_is_read(spark, sf001):
    reader, _ = _setup(spark, sf001)
    df = reader.load()
    assert df.rdd.getNumPartitions() == 3
    expected = spark.read.parquet(os.path.join(sf001, "audit_log.parquet"))
    assert df.count() == expected.count()
    assert sorted(r.event_id for r in df.select("event_id").collect()) == sorted(
        r.event_id for r in expected.select("event_id").collect()
    )


def test_search_filters_become_hints(spark, sf001):
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        reader, query = _setup(spark, sf001)
        df = reader.option("filter_hints", "true").load().where("service_name = 'unityCatalog'")
        expected = spark.read.parquet(os.path.join(sf001, "audit_log.parquet")).where("service_name = 'unityCatalog'")
        assert df.count() == expected.count()
        with open(query + ".request") as handle:
            assert json.load(handle) == {"predicateHints": ["service_name = 'unityCatalog'"]}
    finally:
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "false")


def test_a_reply_without_files_is_empty(spark, sf001):
    schema = spark.read.parquet(os.path.join(sf001, "audit_log.parquet")).schema
    reader, _ = _setup(spark, sf001, ['{"protocol":{}}', json.dumps({"metaData": {"schemaString": schema.json()}})])
    assert reader.load().count() == 0


@pytest.mark.parametrize(
    "lines,expiry",
    [(['{"errorCode":"FORBIDDEN","message":"no"}'], "2999-01-01T00:00:00Z"), (None, "2000-01-01T00:00:00Z")],
)
def test_failures_do_not_reveal_credentials(spark, sf001, lines, expiry):
    reader, _ = _setup(spark, sf001, lines, expiry)
    with pytest.raises(Exception) as caught:
        reader.load().count()
    assert TOKEN not in str(caught.value) and "file://" not in str(caught.value)
    assert isinstance(caught.value, SharingError) or "SharingError" in str(caught.value)


def test_an_older_file_without_a_column_reads_it_as_null(spark, sf001):
    reader, query = _setup(spark, sf001)
    path = os.path.join(query.split("/api/")[0], "part-0.parquet")
    older = pq.read_table(path).drop_columns(["audit_level"])
    pq.write_table(older, path, row_group_size=100)
    df = reader.load()
    expected = spark.read.parquet(os.path.join(sf001, "audit_log.parquet"))
    assert df.count() == expected.count()
    assert df.where("audit_level IS NULL").count() == older.num_rows


def test_a_task_asks_for_a_new_url_when_its_own_has_expired(spark, sf001):
    reader, query = _setup(spark, sf001)
    with open(query) as handle:
        reply = handle.read()
    with open(query, "w") as handle:
        handle.write(reply.replace('.parquet"', '.parquet?expired"'))
    expected = spark.read.parquet(os.path.join(sf001, "audit_log.parquet"))
    assert reader.load().count() == expected.count()


def test_files_are_read_over_http_in_small_parts(spark, monkeypatch):
    """A made-up server behind the standard library's opener: one table query, then one signed URL."""
    table = pa.table({"event_id": [f"e{i}" for i in range(5000)], "n": range(5000)})
    stored = io.BytesIO()
    pq.write_table(table, stored, row_group_size=1000)
    schema = spark.createDataFrame([], "event_id string, n long").schema
    reply = json.dumps({"metaData": {"schemaString": schema.json()}}) + "\n" + json.dumps({"file": {"url": "https://store/f?sig=x", "id": "f"}})
    requests, parts = [], []

    class Reply(io.BytesIO):
        status = 200

        def read(self, size=-1):
            parts.append(size)
            return super().read(size)

    def urlopen(request, timeout):
        requests.append((request.get_method(), request.full_url, request.get_header("Authorization")))
        if request.full_url.endswith("gone"):
            raise urllib.error.HTTPError(request.full_url, 404, "gone", {}, None)
        return Reply(reply.encode() if request.get_method() == "POST" else stored.getvalue())

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    monkeypatch.setattr(shared_table, "COPIED_BYTES", 4096)
    profile = os.path.join(tempfile.mkdtemp(prefix="share-"), "config.share")
    with open(profile, "w") as handle:
        json.dump({"shareCredentialsVersion": 1, "bearerToken": TOKEN, "endpoint": "https://server/api"}, handle)
    reader = shared_table.SharedTableReader({"profile": profile, "share": "s", "schema": "d", "table": "t"}, schema)
    (partition,) = reader.partitions()
    assert pa.Table.from_batches(reader.read(partition)).equals(table)
    assert requests == [
        ("POST", "https://server/api/shares/s/schemas/d/tables/t/query", f"Bearer {TOKEN}"),
        ("GET", "https://store/f?sig=x", None),
    ]
    assert set(parts[1:]) == {4096}
    assert shared_table.http_transport("GET", "https://store/gone", None, None) == (404, b"")
