"""The normalised audit log: columns, types and times, whatever encoding the files use."""

import datetime as dt

from pyspark.sql import functions as F

from auditlens.session import new_work_dir
from auditlens.sources.audit import AUDIT_COLUMNS, read_audit_log
from tests.rows import event, frame

TYPES = {
    "workspace_id": "string",
    "event_time": "timestamp_ntz",
    "event_date": "date",
    "user_identity": "struct<email:string,subject_name:string>",
    "request_params": "map<string,string>",
    "response": "struct<status_code:int,error_message:string,result:string>",
    "identity_metadata": "struct<run_by:string,run_as:string>",
}


def test_every_encoding_reads_alike(spark):
    rows = [event("2024-03-10 07:30:00.123456", params={"a": "1", "b": None}), event("2024-07-01 00:00:00", params={})]
    stored = frame(spark, rows).withColumn("extra", F.lit(7))
    zone = spark.conf.get("spark.sql.session.timeZone")
    encoded = stored.withColumns(
        {
            "workspace_id": F.col("workspace_id").cast("long"),
            "event_time": F.to_utc_timestamp("event_time", zone).cast("timestamp_ntz"),
            "request_params": F.to_json("request_params", {"ignoreNullFields": "false"}),
        }
    )
    read = []
    for df in (stored, encoded):
        path = new_work_dir(spark, "encodings")
        df.write.parquet(path)
        log = read_audit_log(spark, path)
        types = dict(log.dtypes)
        assert log.columns == [*AUDIT_COLUMNS, "extra"] and {c: types[c] for c in TYPES} == TYPES
        read.append({r.event_id: r for r in log.collect()})
    assert read[0] == read[1]
    first = read[0][rows[0][0]]
    assert (first.event_time, first.workspace_id) == (dt.datetime(2024, 3, 10, 7, 30, 0, 123456), "100")
    assert (first.request_params, first.extra) == ({"a": "1", "b": None}, 7)


def test_the_whole_log_is_read(spark, sf0001):
    path = f"{sf0001}/audit_log.parquet"
    log, stored = read_audit_log(spark, path), spark.read.parquet(path)
    assert log.count() == stored.count()
    earliest = stored.select(F.min(F.unix_micros("event_time"))).first()[0]
    assert log.agg(F.min("event_time")).first()[0] == dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=earliest)
