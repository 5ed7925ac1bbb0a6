"""Cell rendering, CSV and report round trips, and landed snapshots."""

import os
import tempfile

from pyspark.sql import functions as F
from auditlens.sinks.render import render_cells
from tests.rows import event, frame


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="sink-"), name)


def test_cells_render_as_text(spark):
    rows = [event("2024-01-15 10:00:00.120000", params={"b": "2", "a": "1"}, error=None, email=None)]
    (row,) = render_cells(frame(spark, rows)).collect()
    assert row.event_time == "2024-01-15 10:00:00.12"
    assert row.request_params == "a: 1, b: 2"
    assert row.response == "status_code: 200, error_message: <nil>, result: <nil>"
    assert row.user_identity == "email: <nil>, subject_name: <nil>"
    assert row.identity_metadata == "<nil>"
    assert row.event_date == "2024-01-15"
    (empty,) = render_cells(frame(spark, [event("2024-01-15 10:00:00", params={})])).collect()
    assert empty.request_params == "" and empty.event_time == "2024-01-15 10:00:00"


def test_detection_export_needs_one_detection(spark, sf001):
    import pytest

    from auditlens.plans.exports import export_detection_csv

    with pytest.raises(ValueError):
        export_detection_csv(spark, sf001, 0, _fresh("csv"))
    back = export_detection_csv(spark, sf001, 3, _fresh("csv"))
    assert back.columns == ["event_time", "email", "workspace_id", "workspaceConfKeys", "workspaceConfValues", "total"]


def test_a_repeated_map_key_reads_and_renders_its_last_entry(spark):
    from auditlens.functions.params import last_entries, request_param
    from auditlens.sinks.render import cell_text

    text = spark.createDataFrame([('{"k": "a", "j": null, "k": "b"}',)], "t string")
    maps = text.select(F.from_json("t", "map<string,string>").alias("request_params"))
    dtype = maps.schema["request_params"].dataType
    row = maps.select(
        request_param("k").alias("k"),
        request_param("j").alias("j"),
        request_param("missing").alias("missing"),
        last_entries(F.col("request_params")).alias("clean"),
        cell_text(F.col("request_params"), dtype).alias("text"),
    ).first()
    assert (row.k, row.j, row.missing) == ("b", None, None)
    assert row.clean == {"k": "b", "j": None}
    assert row.text == "j: <nil>, k: b"
