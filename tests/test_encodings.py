"""Results do not depend on how a feed encodes its columns, or on how rows are partitioned."""

from pyspark.sql import functions as F

from auditlens.functions.params import request_param
from auditlens.functions.time import utc_wall_time
from auditlens.operators import detections as det
from auditlens.operators.summaries import workspace_activity_summary
from auditlens.plans.tables import raw
from auditlens.sources.audit import conform

AS_OF = "2024-12-01 00:30:00"


def _variants(log):
    """The same rows with request_params as JSON text and as a struct, workspace_id as bigint, zone-less times."""
    keys = ["metastore_id", "workspace_id", "table_full_name", "volume_full_name", "name", "url", "table_url",
            "table_id", "volume_id", "workspaceConfKeys", "workspaceConfValues"]
    as_text = log.withColumn("request_params", F.to_json("request_params"))
    as_struct = log.withColumn("request_params", F.struct(*(request_param(k).alias(k) for k in keys)))
    numeric = log.withColumn("workspace_id", F.col("workspace_id").cast("bigint"))
    zoneless = log.withColumn("event_time", utc_wall_time(F.col("event_time"), log.schema["event_time"].dataType))
    return {"text": as_text, "struct": as_struct, "numeric": numeric, "zoneless": zoneless, "spread": log.repartition(7)}


def _results(df):
    df = conform(df)
    return {
        "bursts": sorted(det.denied_access_bursts(df, as_of=AS_OF).collect()),
        "destructive": sorted(det.destructive_activity(df, as_of=AS_OF).collect()),
        "config": sorted(det.config_changes(df, as_of=AS_OF).collect()),
        "sessions": sorted(det.denied_access_sessions(df, as_of=AS_OF).collect()),
    }


def test_feed_encodings_give_the_same_findings(spark, sf001):
    # Some rows hold a request parameter twice; every encoding keeps the last
    # entry as the value, so those rows are compared too.
    log = raw(spark, sf001, "audit_log")
    expected = _results(log)
    assert expected["bursts"] and expected["destructive"] and expected["config"]
    for name, variant in _variants(log).items():
        got = _results(variant)
        for key in expected:
            assert got[key] == expected[key], (name, key)


def test_summaries_ignore_workspace_encoding(spark, sf001):
    log = raw(spark, sf001, "audit_log")
    numeric = conform(log.withColumn("workspace_id", F.col("workspace_id").cast("bigint")))
    assert sorted(workspace_activity_summary(numeric).collect()) == sorted(workspace_activity_summary(conform(log)).collect())
