"""Jobs for search and the summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlens.operators import search as srch
from auditlens.operators import summaries as summ
from auditlens.plans.reference_sql import last_entry_lookups
from auditlens.plans.tables import audit_log, audit_log_normalised, raw

# Default search: the robot account's catalog requests since November.
DEFAULT_SEARCH = {"user": "dataops.robot@lakecorp.example", "service": "unityCatalog", "after": "2024-11-01"}


def read_audit_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_log_normalised(spark, data_dir)


def search_audit_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return srch.search(raw(spark, data_dir, "audit_log"), **DEFAULT_SEARCH)


def actor_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return srch.actor_timeline(
        audit_log(spark, data_dir), user="dataops.robot@lakecorp.example", after="2024-11-24 00:00:00"
    )


def top_actors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.top_actors(audit_log(spark, data_dir), k=20)


def denied_ratio_by_action_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.denied_ratio_by_action(audit_log(spark, data_dir))


def workspace_activity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.workspace_activity_summary(audit_log(spark, data_dir))


def actor_first_last_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.actor_first_last_seen(audit_log(spark, data_dir))


def service_action_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.service_action_catalog(audit_log(spark, data_dir))


def source_ip_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.source_ip_activity(audit_log(spark, data_dir))


def hourly_service_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.hourly_service_counts(audit_log(spark, data_dir))


def actor_daily_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.actor_daily_activity(audit_log(spark, data_dir))


def securable_denials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.securable_denials(audit_log(spark, data_dir))


# Reference SQL (DuckDB dialect, over a view named audit_log) stating what each
# job returns with its default parameters; tests compare the jobs with it.

_SECURABLE_SQL = (
    "coalesce(request_params['table_full_name'], request_params['volume_full_name'], "
    "request_params['name'], request_params['url'], request_params['table_url'], "
    "request_params['table_id'], request_params['volume_id'])"
)
_DENIED_SQL = "response.status_code IN (401, 403)"
_DESTRUCTIVE_SQL = "(contains(lower(action_name), 'delete') OR contains(lower(action_name), 'trash'))"
_UTC = "event_time AT TIME ZONE 'UTC'"

SEARCH_AUDIT_LOG_SQL = """
SELECT * FROM audit_log
WHERE user_identity.email = 'dataops.robot@lakecorp.example'
  AND service_name = 'unityCatalog'
  AND event_time > TIMESTAMPTZ '2024-11-01 00:00:00+00:00'
"""

ACTOR_TIMELINE_SQL = last_entry_lookups(f"""
SELECT event_id, {_UTC} AS event_time, CAST(workspace_id AS VARCHAR) AS workspace_id,
       source_ip_address, service_name, action_name,
       response.status_code AS status_code, response.error_message AS error_message,
       {_SECURABLE_SQL} AS securable
FROM audit_log
WHERE user_identity.email = 'dataops.robot@lakecorp.example'
  AND {_UTC} > TIMESTAMP '2024-11-24 00:00:00'
ORDER BY event_time DESC
""")

TOP_ACTORS_SQL = """
WITH counts AS (
  SELECT user_identity.email AS email, count(*) AS events
  FROM audit_log WHERE user_identity.email IS NOT NULL GROUP BY 1
), ranked AS (
  SELECT email, events, CAST(rank() OVER (ORDER BY events DESC) AS INTEGER) AS rank FROM counts
)
SELECT * FROM ranked WHERE rank <= 20 ORDER BY rank
"""

DENIED_RATIO_BY_ACTION_SQL = f"""
SELECT service_name, action_name, count(response.status_code) AS events,
       count(*) FILTER (WHERE {_DENIED_SQL}) AS denied,
       CASE WHEN count(response.status_code) > 0
            THEN count(*) FILTER (WHERE {_DENIED_SQL}) / count(response.status_code) END AS ratio
FROM audit_log GROUP BY 1, 2
"""

WORKSPACE_ACTIVITY_SUMMARY_SQL = last_entry_lookups(f"""
SELECT coalesce(request_params['workspace_id'], CAST(workspace_id AS VARCHAR)) AS workspace_id,
       count(*) AS events, count(DISTINCT user_identity.email) AS actors,
       count(*) FILTER (WHERE {_DENIED_SQL}) AS denied,
       count(*) FILTER (WHERE {_DESTRUCTIVE_SQL}) AS destructive,
       count(*) FILTER (WHERE action_name = 'workspaceConfEdit') AS config_edits,
       min({_UTC}) AS first_seen, max({_UTC}) AS last_seen
FROM audit_log GROUP BY 1
""")

ACTOR_FIRST_LAST_SEEN_SQL = f"""
SELECT user_identity.email AS email, count(*) AS events,
       min({_UTC}) AS first_seen, max({_UTC}) AS last_seen,
       count(DISTINCT workspace_id) AS workspaces,
       count(DISTINCT source_ip_address) FILTER (WHERE source_ip_address <> '') AS addresses
FROM audit_log WHERE user_identity.email IS NOT NULL GROUP BY 1
"""

SERVICE_ACTION_CATALOG_SQL = f"""
SELECT service_name, action_name, count(*) AS events, count(DISTINCT user_identity.email) AS actors,
       min({_UTC}) AS first_seen, max({_UTC}) AS last_seen
FROM audit_log GROUP BY 1, 2
"""

SOURCE_IP_ACTIVITY_SQL = f"""
SELECT source_ip_address, count(*) AS events, count(DISTINCT user_identity.email) AS actors,
       count(*) FILTER (WHERE {_DENIED_SQL}) AS denied,
       min({_UTC}) AS first_seen, max({_UTC}) AS last_seen
FROM audit_log WHERE source_ip_address IS NOT NULL GROUP BY 1
"""

HOURLY_SERVICE_COUNTS_SQL = f"""
SELECT date_trunc('hour', {_UTC}) AS window_start,
       date_trunc('hour', {_UTC}) + INTERVAL 1 HOUR AS window_end,
       service_name, count(*) AS events,
       count(*) FILTER (WHERE {_DENIED_SQL}) AS denied,
       count(DISTINCT user_identity.email) AS actors
FROM audit_log WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""

ACTOR_DAILY_ACTIVITY_SQL = f"""
SELECT event_date, user_identity.email AS email, CAST(workspace_id AS VARCHAR) AS workspace_id,
       count(*) AS events, count(*) FILTER (WHERE {_DENIED_SQL}) AS denied,
       count(*) FILTER (WHERE {_DESTRUCTIVE_SQL}) AS destructive,
       count(DISTINCT service_name) AS services
FROM audit_log GROUP BY 1, 2, 3
"""

SECURABLE_DENIALS_SQL = last_entry_lookups(f"""
SELECT {_SECURABLE_SQL} AS securable, count(*) AS denials,
       count(DISTINCT user_identity.email) AS actors,
       min({_UTC}) AS first_denied, max({_UTC}) AS last_denied
FROM audit_log
WHERE {_DENIED_SQL} AND {_SECURABLE_SQL} IS NOT NULL
GROUP BY 1
""")
