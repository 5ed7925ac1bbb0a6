"""Export to the open security schema: a round trip over odd values, made up for the test."""

import json

from auditlens.sinks.ocsf import export_ocsf, read_ocsf
from tests.rows import event, frame


def test_events_survive_the_export(spark, tmp_path):
    text = 'line\nbreak, "quote" \\ \r\u2028é'
    rows = [
        event("2024-01-01 00:00:00.123999", event_id="a", status=403, error=text, params={"x": None, "": text}, ip=""),
        event("2024-01-01 00:00:00", event_id="b"),
        event("2024-01-01 00:00:00", event_id="b"),
        event("1969-12-31 23:59:59.999999", event_id="c", status=None, email=None),
    ]
    path = str(tmp_path / "export")
    export_ocsf(frame(spark, rows[1:2]), path)
    export_ocsf(frame(spark, rows), path)
    found = {r.metadata.uid: r for r in read_ocsf(spark, path).collect()}
    assert sorted(found) == ["a", "b", "c"]
    assert {k: (r.time, r.status_id, r.status_detail) for k, r in found.items()} == {
        "a": (1704067200123, 2, text),
        "b": (1704067200000, 1, None),
        "c": (-1, 0, None),
    }
    assert found["a"].unmapped.request_params == {"x": None, "": text}
    assert found["a"].src_endpoint.ip is None and found["b"].src_endpoint.ip == "10.0.0.1"
    lines = [json.loads(r.value) for r in spark.read.text(path).collect()]
    assert len(lines) == 3 and all(e["class_uid"] == 6003 and e["type_uid"] == 600399 for e in lines)


def test_repeated_field_names_take_little_space(spark, tmp_path):
    log = frame(spark, [event("2024-01-01 00:00:00", event_id=f"e{i}") for i in range(2000)]).coalesce(1)
    sizes = {}
    for name, options in {"default": {}, "plain": {"compression": "none"}}.items():
        path = tmp_path / name
        export_ocsf(log, str(path), **options)
        sizes[name] = sum(f.stat().st_size for f in path.glob("part-*"))
        assert read_ocsf(spark, str(path)).select("metadata.uid").distinct().count() == 2000
    assert sizes["default"] * 5 < sizes["plain"]
