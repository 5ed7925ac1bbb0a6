"""Parsing sharing-server replies and checking saved profiles."""

import datetime as dt
import json

from auditlens.sources import sharing

REQUESTED = dt.datetime(2024, 11, 30, 12, 0, tzinfo=dt.timezone.utc)


def _file(fid, url="https://files.example/f?sig=x", date="2024-11-29", records=10, max_time="2024-11-29T23:00:00.000Z"):
    stats = json.dumps({"numRecords": records, "minValues": {"event_time": "2024-11-29T00:00:00.000Z"}, "maxValues": {"event_time": max_time}})
    body = {"id": fid, "partitionValues": {"event_date": date}, "size": 100, "stats": stats, "expirationTimestamp": 1732971600000}
    if url is not None:
        body["url"] = url
    return json.dumps({"file": body})


def manifest(spark, replies):
    rows = []
    for response_id, lines in replies.items():
        for n, line in enumerate(lines):
            rows.append((response_id, 7, REQUESTED, n, line))
    return spark.createDataFrame(rows, "response_id long, profile_id long, requested_at timestamp, line_no int, line string")


def test_files_and_statuses(spark):
    protocol = '{"protocol":{"minReaderVersion":1}}'
    replies = {
        1: [protocol, '{"metaData":{}}', _file("a"), _file("a"), _file("b", records=5), _file("c", url=None), "", '{"file": {"url": "x"'],
        2: [protocol, '{"metaData":{}}'],
        3: ['{"errorCode":"FORBIDDEN","message":"no"}'],
    }
    df = manifest(spark, replies)
    files = {(r.response_id, r.file_id): r for r in sharing.shared_table_files(df).collect()}
    assert sorted(files) == [(1, "a"), (1, "b")]
    a = files[(1, "a")]
    assert a.line_no == 2 and a.num_records == 10 and str(a.event_date) == "2024-11-29"
    assert str(a.max_time) == "2024-11-29 23:00:00" and str(a.expires_at) == "2024-11-30 13:00:00"
    status = {r.response_id: r for r in sharing.share_response_status(df).collect()}
    assert (status[1].status, status[1].files, status[1].records, status[1].bad_lines) == ("ok", 2, 15, 2)
    assert (status[2].status, status[2].files, status[2].records) == ("empty", 0, None)
    assert (status[3].status, status[3].error_code) == ("error", "FORBIDDEN")
    assert str(status[1].requested_at) == "2024-11-30 12:00:00"


def test_pruning_keeps_files_that_may_hold_late_events(spark):
    replies = {1: [_file("old", max_time="2024-11-28T00:00:00Z"), _file("new"), _file("nostats", records=None, max_time=None)]}
    files = sharing.shared_table_files(manifest(spark, replies))
    kept = sorted(r.file_id for r in sharing.prune_files(files, "2024-11-29 00:00:00").collect())
    assert kept == ["new", "nostats"]


def test_profiles(spark):
    # Made-up profiles with a dummy token, for the test only.
    token = "dummy-token-000"
    good = {"shareCredentialsVersion": 1, "bearerToken": token, "endpoint": "https://s.example/api/", "expirationTime": "2025-01-01T00:00:00.000Z"}
    cases = [
        (1, json.dumps(good), "ok"),
        (2, json.dumps({**good, "expirationTime": "2024-12-01T00:30:00Z"}), "expired"),
        (3, json.dumps({k: v for k, v in good.items() if k != "bearerToken"}), "incomplete"),
        (4, json.dumps({**good, "shareCredentialsVersion": 2}), "unsupported"),
        (5, json.dumps(good)[:-5], "malformed"),
        (6, json.dumps({k: v for k, v in good.items() if k != "expirationTime"}), "ok"),
        (7, json.dumps({**good, "bearerToken": ""}), "incomplete"),
    ]
    df = spark.createDataFrame([(i, f"p{i}", c) for i, c, _ in cases], "profile_id long, file_name string, content string")
    out = sharing.validate_share_profiles(df, "2024-12-01 00:30:00").collect()
    got = {r.profile_id: r for r in out}
    for i, _, status in cases:
        assert got[i].status == status, i
    assert got[1].endpoint == "https://s.example/api" and str(got[1].expires_at) == "2025-01-01 00:00:00"
    assert got[5].endpoint is None
    assert all(token not in str(r) for r in out)
