"""Jobs that write search results and findings as CSV folders and text reports."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.operators.detections import detection_results, select_detections
from auditlens.operators.search import search
from auditlens.plans.tables import audit_log, raw
from auditlens.session import new_work_dir
from auditlens.sinks.files import export_csv, read_csv_export, report_blocks, write_report
from auditlens.sinks.landing import read_table
from auditlens.sinks.ocsf import export_ocsf, read_ocsf
from auditlens.sinks.pseudonyms import write_pseudonymised

MONITOR_AS_OF = "2024-12-01 00:30:00"


def search_export_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    found = search(raw(spark, data_dir, "audit_log"), service="clusters", action="delete")
    path = new_work_dir(spark, "search-export")
    export_csv(found, path)
    return read_csv_export(spark, path)


def search_record_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    found = search(raw(spark, data_dir, "audit_log"), action="workspaceConfEdit")
    path = new_work_dir(spark, "search-report")
    write_report(found, path)
    return report_blocks(found)


def export_detection_csv(spark: SparkSession, data_dir: str, selection: int, path: str) -> DataFrame:
    """Write one detection's findings to a CSV folder and read them back."""
    chosen = select_detections(selection)
    if len(chosen) != 1:
        raise ValueError("a CSV export holds one detection's findings: choose 1, 2 or 3")
    (detection,) = chosen
    findings = detection_results(audit_log(spark, data_dir), selection, as_of=MONITOR_AS_OF)[detection.name]
    export_csv(findings, path)
    return read_csv_export(spark, path)


def monitor_export_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_detection_csv(spark, data_dir, 1, new_work_dir(spark, "monitor-export"))


def siem_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole log as OCSF JSON lines, read back with one column per mapped field."""
    path = new_work_dir(spark, "siem-export")
    export_ocsf(raw(spark, data_dir, "audit_log"), path)
    fields = [
        "metadata.uid",
        "class_uid",
        "category_uid",
        "activity_id",
        "type_uid",
        "severity_id",
        "activity_name",
        "time",
        "status_id",
        "status_detail",
        "api.operation",
        "api.service.name",
        "api.response.code",
        "actor.user.name",
        "src_endpoint.ip",
        "unmapped.account_id",
        "unmapped.workspace_id",
        "unmapped.request_params",
    ]
    return read_ocsf(spark, path).select(*(F.col(f).alias(f.replace(".", "_")) for f in fields))


def pseudonymised_copy_job(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """The log's pseudonymised copy; without a secret it gets one of its own, which is then forgotten."""
    log = raw(spark, data_dir, "audit_log")
    path = new_work_dir(spark, "pseudonymised")
    write_pseudonymised(log, path, secret or secrets.token_hex(32))
    return read_table(spark, path, log.schema)
