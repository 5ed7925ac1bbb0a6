"""Jobs that run the streaming pipelines over the tables read as streams of files.

Each job processes every file available now and returns the result as it stands
once the input is consumed. Its progress and output lie in the folder ``work``: a
job started again with the same folder resumes where the last run ended. Without
one, it starts afresh in a new folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlens.plans.reference_sql import last_entry_lookups
from auditlens.plans.tables import raw, table_path
from auditlens.session import new_work_dir
from auditlens.sinks.landing import append_new_events
from auditlens.streaming import summaries
from auditlens.streaming.alerts import stream_search_alerts
from auditlens.streaming.landing import read_landed_table, stream_land, stream_upsert
from auditlens.streaming.sources import file_stream


def _table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table as a stream, whether it is one file or a folder of files.

    Spark streams a single file only when a pattern names it, so the last letter is one.
    """
    path = table_path(data_dir, name)
    return file_stream(spark, f"{path[:-1]}[{path[-1]}]")


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table_stream(spark, data_dir, "audit_log")


def stream_land_audit_log_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "stream-land")
    stream_land(_log_stream(spark, data_dir), f"{work}/audit", f"{work}/checkpoint")
    return read_landed_table(spark, f"{work}/audit", raw(spark, data_dir, "audit_log").schema)


def stream_upsert_increment_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "stream-upsert")
    log = raw(spark, data_dir, "audit_log")
    append_new_events(spark, f"{work}/audit", log)
    stream_upsert(
        _table_stream(spark, data_dir, "audit_increment"),
        f"{work}/audit",
        f"{work}/quarantine",
        f"{work}/checkpoint",
        log.columns,
    )
    return read_landed_table(spark, f"{work}/audit", log.schema)


def _run_streamed_summary(spark: SparkSession, data_dir: str, work: str | None, summary) -> DataFrame:
    root = work or new_work_dir(spark, f"stream-{summary.name}")
    log = _log_stream(spark, data_dir)
    summaries.run_summary(log, summary, root)
    return summaries.read_summary(spark, summary, root, log.schema)


def stream_denied_access_bursts_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    return _run_streamed_summary(spark, data_dir, work, summaries.DENIED_BURSTS)


def stream_destructive_activity_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    return _run_streamed_summary(spark, data_dir, work, summaries.DESTRUCTIVE)


def stream_config_changes_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    return _run_streamed_summary(spark, data_dir, work, summaries.CONFIG_CHANGES)


def stream_hourly_service_counts_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    return _run_streamed_summary(spark, data_dir, work, summaries.HOURLY_SERVICE_COUNTS)


def stream_actor_first_last_seen_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    return _run_streamed_summary(spark, data_dir, work, summaries.ACTOR_PROFILES)


def stream_search_alerts_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "stream-alerts")
    stream_search_alerts(
        _log_stream(spark, data_dir),
        f"{work}/alerts",
        f"{work}/checkpoint",
        service="unityCatalog",
        action="updatePermissions",
    )
    return spark.read.schema(raw(spark, data_dir, "audit_log").schema).parquet(f"{work}/alerts")


# Reference SQL (DuckDB dialect, over a view named audit_log) stating what each
# stream's result is once all input is consumed; tests compare the jobs with it.

STREAM_DENIED_ACCESS_BURSTS_SQL = last_entry_lookups("""
WITH denied AS (
  SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AS window_start,
         user_identity.email AS email,
         request_params['metastore_id'] AS metastore_id,
         coalesce(request_params['workspace_id'], workspace_id) AS workspace_id,
         action_name,
         coalesce(request_params['table_full_name'], request_params['volume_full_name'],
                  request_params['name'], request_params['url'], request_params['table_url'],
                  request_params['table_id'], request_params['volume_id']) AS securable,
         response.error_message AS error_message
  FROM audit_log
  WHERE action_name IN ('generateTemporaryTableCredential', 'generateTemporaryPathCredential',
                        'generateTemporaryVolumeCredential', 'deltaSharingQueryTable',
                        'deltaSharingQueryTableChanges')
    AND response.status_code IN (401, 403)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, email, metastore_id,
       string_agg(workspace_id, ',' ORDER BY workspace_id) AS workspace_ids,
       string_agg(action_name, ',' ORDER BY action_name) AS action_names,
       string_agg(securable, ',' ORDER BY securable) AS securables,
       string_agg(error_message, ',' ORDER BY error_message) AS errors,
       count(*) AS total
FROM denied
GROUP BY window_start, email, metastore_id
HAVING count(*) > 15
""")

STREAM_DESTRUCTIVE_ACTIVITY_SQL = last_entry_lookups("""
SELECT event_date, user_identity.email AS email,
       coalesce(request_params['workspace_id'], workspace_id) AS workspace_id,
       service_name, action_name, count(*) AS num_destructive_activities
FROM audit_log
WHERE user_identity.email IS NOT NULL AND user_identity.email <> 'System-User'
  AND (contains(lower(action_name), 'delete') OR contains(lower(action_name), 'trash'))
GROUP BY ALL
""")

STREAM_CONFIG_CHANGES_SQL = last_entry_lookups("""
SELECT event_time AT TIME ZONE 'UTC' AS event_time, user_identity.email AS email, workspace_id,
       request_params['workspaceConfKeys'] AS "workspaceConfKeys",
       request_params['workspaceConfValues'] AS "workspaceConfValues",
       count(*) AS total
FROM audit_log
WHERE action_name = 'workspaceConfEdit'
GROUP BY ALL
""")

STREAM_HOURLY_SERVICE_COUNTS_SQL = """
SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AS window_start,
       date_trunc('hour', event_time AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end,
       service_name, count(*) AS events,
       count(*) FILTER (WHERE response.status_code IN (401, 403)) AS denied,
       count(DISTINCT user_identity.email) AS actors
FROM audit_log WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_SEARCH_ALERTS_SQL = """
SELECT * FROM audit_log WHERE service_name = 'unityCatalog' AND action_name = 'updatePermissions'
"""

STREAM_ACTOR_FIRST_LAST_SEEN_SQL = """
SELECT user_identity.email AS email, count(*) AS events,
       min(event_time AT TIME ZONE 'UTC') AS first_seen, max(event_time AT TIME ZONE 'UTC') AS last_seen,
       count(DISTINCT workspace_id) AS workspaces,
       count(DISTINCT source_ip_address) FILTER (WHERE source_ip_address <> '') AS addresses
FROM audit_log WHERE user_identity.email IS NOT NULL GROUP BY 1
"""
