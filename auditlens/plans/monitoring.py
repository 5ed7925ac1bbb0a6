"""Jobs for the detections and their related views, at the default monitoring time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlens.operators import detections as det
from auditlens.plans.reference_sql import last_entry_lookups
from auditlens.plans.tables import audit_log

# The monitoring time the jobs use unless told otherwise (UTC).
MONITOR_AS_OF = "2024-12-01 00:30:00"


def denied_access_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.denied_access_bursts(audit_log(spark, data_dir), as_of=MONITOR_AS_OF)


def destructive_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.destructive_activity(audit_log(spark, data_dir), as_of=MONITOR_AS_OF)


def config_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.config_changes(audit_log(spark, data_dir), as_of=MONITOR_AS_OF)


def run_detections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.run_detections(audit_log(spark, data_dir), 0, as_of=MONITOR_AS_OF)


def denied_access_hourly_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.denied_access_hourly_groups(audit_log(spark, data_dir), as_of=MONITOR_AS_OF)


def denied_access_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.denied_access_sessions(audit_log(spark, data_dir), as_of=MONITOR_AS_OF)


def denied_access_evidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.denied_access_evidence(audit_log(spark, data_dir), as_of=MONITOR_AS_OF)


def destructive_by_workspace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.destructive_by_workspace(audit_log(spark, data_dir), as_of=MONITOR_AS_OF)


def config_change_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.config_change_history(audit_log(spark, data_dir))


# Reference SQL (DuckDB dialect, over a view named audit_log) stating what each
# job returns at the default monitoring time; tests compare the jobs with it.

_SECURABLE_SQL = (
    "coalesce(request_params['table_full_name'], request_params['volume_full_name'], "
    "request_params['name'], request_params['url'], request_params['table_url'], "
    "request_params['table_id'], request_params['volume_id'])"
)

_DENIED_ROWS_SQL = f"""
  SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AS window_start,
         event_id, event_time AT TIME ZONE 'UTC' AS event_time,
         user_identity.email AS email,
         request_params['metastore_id'] AS metastore_id,
         coalesce(request_params['workspace_id'], CAST(workspace_id AS VARCHAR)) AS workspace_id,
         action_name,
         {_SECURABLE_SQL} AS securable,
         response.status_code AS status_code,
         response.error_message AS error_message
  FROM audit_log
  WHERE action_name IN ('generateTemporaryTableCredential', 'generateTemporaryPathCredential',
                        'generateTemporaryVolumeCredential', 'deltaSharingQueryTable',
                        'deltaSharingQueryTableChanges')
    AND response.status_code IN (401, 403)
    AND event_time AT TIME ZONE 'UTC' >= TIMESTAMP '2024-11-30 00:30:00'
"""

DENIED_ACCESS_BURSTS_SQL = last_entry_lookups(f"""
WITH denied AS ({_DENIED_ROWS_SQL})
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, email, metastore_id,
       string_agg(workspace_id, ',' ORDER BY workspace_id) AS workspace_ids,
       string_agg(action_name, ',' ORDER BY action_name) AS action_names,
       string_agg(securable, ',' ORDER BY securable) AS securables,
       string_agg(error_message, ',' ORDER BY error_message) AS errors,
       count(*) AS total
FROM denied
GROUP BY window_start, email, metastore_id
HAVING count(*) > 15
ORDER BY total DESC
""")

DENIED_ACCESS_HOURLY_GROUPS_SQL = last_entry_lookups(f"""
WITH denied AS ({_DENIED_ROWS_SQL})
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, email, metastore_id,
       count(*) AS total, count(DISTINCT action_name) AS actions
FROM denied
GROUP BY window_start, email, metastore_id
""")

DENIED_ACCESS_EVIDENCE_SQL = last_entry_lookups(f"""
WITH denied AS ({_DENIED_ROWS_SQL}),
findings AS (
  SELECT window_start, email, metastore_id FROM denied
  GROUP BY window_start, email, metastore_id HAVING count(*) > 15
)
SELECT d.window_start, d.event_id, d.event_time, d.email, d.metastore_id, d.workspace_id,
       d.action_name, d.status_code, d.error_message
FROM denied d JOIN findings f
  ON d.window_start = f.window_start
 AND d.email IS NOT DISTINCT FROM f.email
 AND d.metastore_id IS NOT DISTINCT FROM f.metastore_id
""")

DENIED_ACCESS_SESSIONS_SQL = last_entry_lookups(f"""
WITH denied AS ({_DENIED_ROWS_SQL}),
marked AS (
  SELECT email, metastore_id, event_time,
         CASE WHEN lag(event_time) OVER w IS NULL
                OR event_time - lag(event_time) OVER w > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS starts
  FROM denied
  WINDOW w AS (PARTITION BY email, metastore_id ORDER BY event_time)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY email, metastore_id ORDER BY event_time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM marked
)
SELECT min(event_time) AS burst_start, max(event_time) + INTERVAL 10 MINUTE AS burst_end,
       email, metastore_id, count(*) AS total
FROM numbered
GROUP BY email, metastore_id, burst
HAVING count(*) > 15
""")

_DESTRUCTIVE_ROWS_SQL = """
  SELECT event_date, user_identity.email AS email,
         coalesce(request_params['workspace_id'], CAST(workspace_id AS VARCHAR)) AS workspace_id,
         service_name, action_name
  FROM audit_log
  WHERE event_date >= DATE '2024-09-02'
    AND user_identity.email IS NOT NULL AND user_identity.email <> 'System-User'
    AND (contains(lower(action_name), 'delete') OR contains(lower(action_name), 'trash'))
"""

DESTRUCTIVE_ACTIVITY_SQL = last_entry_lookups(f"""
WITH destructive AS ({_DESTRUCTIVE_ROWS_SQL})
SELECT event_date, email, workspace_id, service_name, action_name,
       count(*) AS num_destructive_activities
FROM destructive
GROUP BY event_date, email, workspace_id, service_name, action_name
ORDER BY event_date DESC
""")

DESTRUCTIVE_BY_WORKSPACE_SQL = last_entry_lookups(f"""
WITH destructive AS ({_DESTRUCTIVE_ROWS_SQL})
SELECT workspace_id, service_name, count(*) AS events, count(DISTINCT email) AS actors,
       count(DISTINCT event_date) AS days, max(event_date) AS last_date
FROM destructive
GROUP BY workspace_id, service_name
""")

_CONFIG_EDITS_SQL = """
SELECT event_time AT TIME ZONE 'UTC' AS event_time, user_identity.email AS email,
       CAST(workspace_id AS VARCHAR) AS workspace_id,
       request_params['workspaceConfKeys'] AS "workspaceConfKeys",
       request_params['workspaceConfValues'] AS "workspaceConfValues",
       count(*) AS total
FROM audit_log
WHERE action_name = 'workspaceConfEdit' {bound}
GROUP BY ALL
ORDER BY event_time DESC
"""

CONFIG_CHANGES_SQL = last_entry_lookups(_CONFIG_EDITS_SQL.format(
    bound="AND event_time AT TIME ZONE 'UTC' >= TIMESTAMP '2024-11-30 00:30:00'"
))

CONFIG_CHANGE_HISTORY_SQL = last_entry_lookups(_CONFIG_EDITS_SQL.format(bound=""))

RUN_DETECTIONS_SQL = last_entry_lookups(f"""
SELECT 1 AS number, 'repeated_unauthorized_uc_data_requests' AS name, count(*) AS findings
FROM ({DENIED_ACCESS_BURSTS_SQL})
UNION ALL
SELECT 2, 'destructive_activities_last_90_days', count(*) FROM ({DESTRUCTIVE_ACTIVITY_SQL})
UNION ALL
SELECT 3, 'changes_to_workspace_configuration', count(*) FROM ({CONFIG_CHANGES_SQL})
""")
