"""Streaming jobs: final results equal the batch versions, and stops and replays change nothing."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from auditlens.operators import detections as det
from auditlens.operators.summaries import actor_first_last_seen, hourly_service_counts
from auditlens.plans import streams
from auditlens.plans.tables import raw
from auditlens.streaming import summaries
from auditlens.streaming.alerts import stream_search_alerts
from auditlens.streaming.landing import append_new_events, read_landed_table
from auditlens.streaming.sources import file_stream
from tests.rows import AUDIT_SCHEMA, event, frame


def _split(source, folder, parts):
    """Copy a Parquet table into ``parts`` files of the input folder."""
    table = pq.read_table(source)
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"audit_log-{i}.parquet")
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


def _staged(sf001, parts=3):
    root = tempfile.mkdtemp(prefix="stream-")
    staging, inbox = os.path.join(root, "staging"), os.path.join(root, "inbox")
    os.makedirs(staging)
    os.makedirs(inbox)
    files = _split(os.path.join(sf001, "audit_log.parquet"), staging, parts)
    return root, inbox, files


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_replayed_batch_adds_nothing(spark, sf001):
    table = os.path.join(tempfile.mkdtemp(prefix="replay-"), "audit")
    rows = raw(spark, sf001, "audit_log").limit(500)
    append_new_events(spark, table, rows)
    once = read_landed_table(spark, table, rows.schema).count()
    append_new_events(spark, table, rows)
    assert read_landed_table(spark, table, rows.schema).count() == once


def test_summaries_over_several_batches_equal_the_batch_answer(spark, sf001):
    root, inbox, files = _staged(sf001)
    for f in files:
        os.link(f, os.path.join(inbox, os.path.basename(f)))
    schema = raw(spark, sf001, "audit_log").schema
    log = raw(spark, sf001, "audit_log")
    cases = [
        (summaries.HOURLY_SERVICE_COUNTS, hourly_service_counts(log)),
        (summaries.DESTRUCTIVE, det.destructive_activity(log, days=None)),
        (summaries.CONFIG_CHANGES, det.config_change_history(log)),
        (summaries.DENIED_BURSTS, det.denied_access_bursts(log, hours=None)),
        (summaries.ACTOR_PROFILES, actor_first_last_seen(log)),
    ]
    for summary, expected in cases:
        out = os.path.join(root, summary.name)
        summaries.run_summary(file_stream(spark, inbox, "audit_log-*.parquet", schema, max_files_per_trigger=1), summary, out)
        got = summaries.read_summary(spark, summary, out, schema)
        assert _rows(got.select(*expected.columns)) == _rows(expected), summary.name
        if summary.emit is not None:
            emitted = spark.read.parquet(os.path.join(out, "emitted")).drop("batch")
            # Findings of closed hours are out, and the last version of each has the final count.
            final = {(r.window_start, r.email, r.metastore_id): r.total for r in expected.collect()}
            latest = {}
            for r in emitted.collect():
                key = (r.window_start, r.email, r.metastore_id)
                latest[key] = max(latest.get(key, 0), r.total)
            assert latest == final


@pytest.mark.parametrize("summary", [summaries.HOURLY_SERVICE_COUNTS, summaries.DENIED_BURSTS, summaries.ACTOR_PROFILES])
def test_folded_batches_are_not_read_again(spark, sf001, monkeypatch, summary):
    monkeypatch.setattr(summaries, "FOLD_EVERY", 2)
    root, inbox, files = _staged(sf001, parts=5)
    for f in files:
        os.link(f, os.path.join(inbox, os.path.basename(f)))
    schema = raw(spark, sf001, "audit_log").schema
    out = os.path.join(root, "out")
    summaries.run_summary(file_stream(spark, inbox, "audit_log-*.parquet", schema, max_files_per_trigger=1), summary, out)
    assert sorted(os.listdir(f"{out}/folded")) == ["1", "3"]
    expected = summary.merge(summary.partial(raw(spark, sf001, "audit_log")))
    for part in summary.partial(raw(spark, sf001, "audit_log")):
        for batch in range(4):
            os.rename(f"{out}/{part}/batch={batch}", f"{root}/{part}-{batch}")
    assert _rows(summaries.read_summary(spark, summary, out, schema)) == _rows(expected)
    # A fold without its last file was cut short; the one before it serves.
    os.rename(f"{out}/folded/3/complete", f"{root}/complete")
    for part in summary.partial(raw(spark, sf001, "audit_log")):
        for batch in (2, 3):
            os.rename(f"{root}/{part}-{batch}", f"{out}/{part}/batch={batch}")
    assert _rows(summaries.read_summary(spark, summary, out, schema)) == _rows(expected)


def test_search_alerts_are_delivered_once(spark, sf001):
    root, inbox, files = _staged(sf001)
    schema = raw(spark, sf001, "audit_log").schema
    sink, checkpoint = os.path.join(root, "alerts"), os.path.join(root, "cp")
    filters = {"service": "unityCatalog", "action": "updatePermissions"}
    os.link(files[0], os.path.join(inbox, os.path.basename(files[0])))
    stream_search_alerts(file_stream(spark, inbox, "audit_log-*.parquet", schema), sink, checkpoint, **filters)
    for f in files[1:]:
        os.link(f, os.path.join(inbox, os.path.basename(f)))
    stream_search_alerts(file_stream(spark, inbox, "audit_log-*.parquet", schema), sink, checkpoint, **filters)
    from auditlens.operators.search import search

    expected = search(raw(spark, sf001, "audit_log"), **filters)
    assert _rows(spark.read.schema(schema).parquet(sink)) == _rows(expected)


STREAM_JOBS = [
    streams.stream_denied_access_bursts_job,
    streams.stream_hourly_service_counts_job,
    streams.stream_search_alerts_job,
    streams.stream_land_audit_log_job,
]


def _folder_table(sf001, rows=None, parts=3):
    """A data folder whose audit log is a folder of several files."""
    root = tempfile.mkdtemp(prefix="many-")
    folder = os.path.join(root, "audit_log.parquet")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(sf001, "audit_log.parquet"))
    table = table if rows is None else table.filter(rows(table))
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i}.parquet"))
    return root


@pytest.mark.parametrize("job", STREAM_JOBS, ids=lambda job: job.__name__)
def test_a_table_of_many_files_streams_like_one_file(spark, sf001, job):
    key = lambda df: sorted(str(r) for r in df.drop("request_params").collect())
    assert key(job(spark, _folder_table(sf001))) == key(job(spark, sf001))


def test_batches_without_a_match_give_an_empty_summary(spark, sf001):
    quiet = _folder_table(sf001, rows=lambda t: pc.equal(t["action_name"], "getTable"))
    assert streams.stream_denied_access_bursts_job(spark, quiet).count() == 0


def test_a_job_started_again_in_its_folder_resumes(spark, sf001):
    data = _folder_table(sf001)
    work = os.path.join(tempfile.mkdtemp(prefix="resume-"), "work")
    first = _rows(streams.stream_hourly_service_counts_job(spark, data, work))
    batches = sorted(os.listdir(os.path.join(work, "counts")))
    assert _rows(streams.stream_hourly_service_counts_job(spark, data, work)) == first
    assert sorted(os.listdir(os.path.join(work, "counts"))) == batches


def test_bursts_are_emitted_when_their_hour_closes(spark):
    root = tempfile.mkdtemp(prefix="closing-")
    denied = lambda minute: event(
        f"2024-11-30 10:{minute:02}:00", action="generateTemporaryTableCredential", status=403, params={"metastore_id": "m"}
    )
    batches = [
        [denied(m) for m in range(10)],
        [denied(m) for m in range(10, 16)],
        [event("2024-11-30 11:00:00")],
        [event("2024-11-30 12:00:00")],
        [denied(59)],
    ]
    emitted = []
    for i, rows in enumerate(batches):
        frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/inbox")
        summaries.run_summary(file_stream(spark, f"{root}/inbox", schema=AUDIT_SCHEMA), summaries.DENIED_BURSTS, f"{root}/out")
        emitted.append([r.total for r in spark.read.parquet(f"{root}/out/emitted/batch={i}").collect()])
    # The late request of the last batch corrects the finding that is out.
    assert emitted == [[], [], [16], [], [17]]
