"""Boundary cases of the detections, on rows built by hand."""

import pytest
from pyspark.sql import functions as F

from auditlens.operators import detections as det
from tests.rows import event, frame

AS_OF = "2024-01-31 00:30:00"


def denial(time, **kw):
    kw.setdefault("action", "generateTemporaryTableCredential")
    kw.setdefault("status", 403)
    kw.setdefault("params", {"metastore_id": "ms"})
    return event(time, **kw)


def bursts(spark, rows):
    return det.denied_access_bursts(frame(spark, rows), as_of=AS_OF).collect()


def test_fifteen_denials_do_not_fire_but_sixteen_do(spark):
    assert bursts(spark, [denial("2024-01-30 10:05:00") for _ in range(15)]) == []
    found = bursts(spark, [denial("2024-01-30 10:05:00") for _ in range(16)])
    assert len(found) == 1
    assert str(found[0].window_start) == "2024-01-30 10:00:00"
    assert str(found[0].window_end) == "2024-01-30 11:00:00"
    assert found[0].total == 16


def test_bursts_split_by_an_hour_boundary_do_not_fire(spark):
    rows = [denial("2024-01-30 10:59:59") for _ in range(10)] + [denial("2024-01-30 11:00:00") for _ in range(10)]
    assert bursts(spark, rows) == []


def test_rows_before_the_cutoff_are_left_out(spark):
    rows = [denial("2024-01-30 00:29:59") for _ in range(4)] + [denial("2024-01-30 00:30:00") for _ in range(16)]
    (found,) = bursts(spark, rows)
    assert str(found.window_start) == "2024-01-30 00:00:00" and found.total == 16


def test_null_actor_and_future_rows_still_fire(spark):
    assert len(bursts(spark, [denial("2024-01-30 10:05:00", email=None) for _ in range(16)])) == 1
    assert len(bursts(spark, [denial("2024-02-01 10:05:00") for _ in range(16)])) == 1


def test_other_actions_and_statuses_do_not_count(spark):
    rows = [denial("2024-01-30 10:05:00", action="getTable") for _ in range(16)]
    rows += [denial("2024-01-30 10:05:00", status=500) for _ in range(16)]
    assert bursts(spark, rows) == []


def test_evidence_lists_keep_duplicates_in_code_point_order(spark):
    errors = ["b", None, "a", "a"] + ["B"] * 12
    rows = [denial("2024-01-30 10:05:00", error=e) for e in errors]
    (found,) = bursts(spark, rows)
    assert found.errors == ",".join(["B"] * 12 + ["a", "a", "b"])
    rows = [denial("2024-01-30 10:05:00", error=None) for _ in range(16)]
    (found,) = bursts(spark, rows)
    assert found.errors is None


def test_workspace_prefers_the_request_parameter(spark):
    rows = [denial("2024-01-30 10:05:00", params={"metastore_id": "ms", "workspace_id": "900"}) for _ in range(8)]
    rows += [denial("2024-01-30 10:05:00", workspace="100") for _ in range(8)]
    (found,) = bursts(spark, rows)
    assert found.workspace_ids == ",".join(["100"] * 8 + ["900"] * 8)


def test_securable_takes_the_first_present_key_and_empty_counts(spark):
    keys = ["table_full_name", "volume_full_name", "name", "url", "table_url", "table_id", "volume_id"]
    rows = []
    for i in range(len(keys) + 1):
        params = {"metastore_id": "ms", **{k: k.upper() for k in keys[i:]}}
        rows += [denial("2024-01-30 10:05:00", params=params)] * 2
    rows += [denial("2024-01-30 10:05:00", params={"metastore_id": "ms", "table_full_name": "", "name": "n"})]
    (found,) = bursts(spark, rows)
    assert found.securables == ",".join(["", *sorted(k.upper() for k in keys for _ in range(2))])


def test_destructive_activity_rules(spark):
    rows = [
        event("2024-01-20 10:00:00", action=a) for a in ("delete", "permanentDelete", "moveToTrash", "undelete", "remove")
    ]
    rows += [event("2024-01-20 10:00:00", action="delete", email=e) for e in ("System-User", None, "system-user")]
    rows += [event("2023-11-01 10:00:00", action="delete"), event("2023-11-02 10:00:00", action="delete")]
    found = det.destructive_activity(frame(spark, rows), as_of=AS_OF).collect()
    counted = sorted((str(r.event_date), r.email, r.action_name, r.num_destructive_activities) for r in found)
    assert counted == [
        ("2023-11-02", "a@x", "delete", 1),
        ("2024-01-20", "a@x", "delete", 1),
        ("2024-01-20", "a@x", "moveToTrash", 1),
        ("2024-01-20", "a@x", "permanentDelete", 1),
        ("2024-01-20", "a@x", "undelete", 1),
        ("2024-01-20", "system-user", "delete", 1),
    ]


def test_config_changes_collapse_identical_edits_only(spark):
    params = {"workspaceConfKeys": "k1,k2", "workspaceConfValues": "v", "workspace_id": "900"}
    rows = [event("2024-01-30 12:00:00", action="workspaceConfEdit", params=params) for _ in range(2)]
    rows += [event("2024-01-30 12:00:00.000001", action="workspaceConfEdit", params=params)]
    found = det.config_changes(frame(spark, rows), as_of=AS_OF).collect()
    assert [(str(r.event_time), r.total, r.workspace_id, r.workspaceConfKeys) for r in found] == [
        ("2024-01-30 12:00:00.000001", 1, "100", "k1,k2"),
        ("2024-01-30 12:00:00", 2, "100", "k1,k2"),
    ]


def test_results_are_sorted_by_their_key(spark):
    rows = [denial("2024-01-30 10:05:00", email="a") for _ in range(16)]
    rows += [denial("2024-01-30 11:05:00", email="b") for _ in range(20)]
    assert [r.total for r in bursts(spark, rows)] == [20, 16]


@pytest.mark.parametrize("selection", [-1, 4, "1", True])
def test_invalid_selection_fails_before_reading(selection):
    with pytest.raises(ValueError):
        det.select_detections(selection)


def test_run_detections_counts_each(spark):
    rows = [denial("2024-01-30 10:05:00") for _ in range(16)] + [event("2024-01-20 10:00:00", action="delete")]
    counts = {r.number: (r.name, r.findings) for r in det.run_detections(frame(spark, rows), 0, as_of=AS_OF).collect()}
    assert counts == {
        1: ("repeated_unauthorized_uc_data_requests", 1),
        2: ("destructive_activities_last_90_days", 1),
        3: ("changes_to_workspace_configuration", 0),
    }
    only = det.run_detections(frame(spark, rows), 2, as_of=AS_OF).collect()
    assert [(r.number, r.findings) for r in only] == [(2, 1)]


def test_sessions_catch_bursts_across_an_hour_boundary(spark):
    rows = [denial("2024-01-30 10:59:00") for _ in range(10)] + [denial("2024-01-30 11:05:00") for _ in range(10)]
    rows += [denial("2024-01-30 11:20:00")]  # more than ten minutes later: a new burst
    found = det.denied_access_sessions(frame(spark, rows), as_of=AS_OF).collect()
    assert [(str(r.burst_start), str(r.burst_end), r.total) for r in found] == [
        ("2024-01-30 10:59:00", "2024-01-30 11:15:00", 20)
    ]


def test_evidence_returns_the_rows_of_each_finding(spark):
    rows = [denial("2024-01-30 10:05:00", email=None) for _ in range(16)] + [denial("2024-01-30 10:05:00", email="b")]
    found = det.denied_access_evidence(frame(spark, rows), as_of=AS_OF)
    assert found.count() == 16
    assert found.where(F.col("email").isNotNull()).count() == 0


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from auditlens.plans import monitoring

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = sorted(monitoring.denied_access_bursts_job(spark, sf001).collect())
        in_utc += sorted(monitoring.config_changes_job(spark, sf001).collect())
        spark.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
        elsewhere = sorted(monitoring.denied_access_bursts_job(spark, sf001).collect())
        elsewhere += sorted(monitoring.config_changes_job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert in_utc == elsewhere
