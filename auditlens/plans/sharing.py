"""Jobs over stored sharing-server replies and saved sharing profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlens.plans.tables import raw
from auditlens.sources import sharing

MONITOR_AS_OF = "2024-12-01 00:30:00"
PRUNING_CUTOFF = "2024-11-30 00:30:00"


def shared_table_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharing.shared_table_files(raw(spark, data_dir, "share_manifest"))


def share_response_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharing.share_response_status(raw(spark, data_dir, "share_manifest"))


def manifest_pruning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    files = sharing.shared_table_files(raw(spark, data_dir, "share_manifest"))
    return sharing.prune_files(files, PRUNING_CUTOFF)


def validate_share_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharing.validate_share_profiles(raw(spark, data_dir, "share_profiles"), MONITOR_AS_OF)


# Reference SQL (DuckDB dialect, over views named after the tables) stating what
# the jobs return; tests compare the jobs with it.

_LINES_SQL = """
  SELECT response_id, profile_id, requested_at, line_no, line,
         trim(line) = '' AS empty,
         coalesce(json_valid(line), false) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT' AS is_object
  FROM share_manifest
"""

_FILES_SQL = f"""
WITH lines AS ({_LINES_SQL}),
file_lines AS (
  SELECT response_id, line_no,
         json_extract_string(line, '$.file.id') AS file_id,
         json_extract_string(line, '$.file.url') AS url,
         TRY_CAST(json_extract_string(line, '$.file.partitionValues.event_date') AS DATE) AS event_date,
         TRY_CAST(json_extract_string(line, '$.file.size') AS BIGINT) AS size,
         json_extract_string(line, '$.file.stats') AS stats,
         TRY_CAST(json_extract_string(line, '$.file.expirationTimestamp') AS BIGINT) AS expires_ms
  FROM lines
  WHERE is_object AND json_extract_string(line, '$.file.url') <> ''
),
files AS (
  SELECT response_id, file_id, url, event_date, size,
         TRY_CAST(CASE WHEN json_valid(stats) THEN json_extract_string(stats, '$.numRecords') END AS BIGINT) AS num_records,
         TRY_CAST(CASE WHEN json_valid(stats) THEN json_extract_string(stats, '$.minValues.event_time') END AS TIMESTAMPTZ)
           AT TIME ZONE 'UTC' AS min_time,
         TRY_CAST(CASE WHEN json_valid(stats) THEN json_extract_string(stats, '$.maxValues.event_time') END AS TIMESTAMPTZ)
           AT TIME ZONE 'UTC' AS max_time,
         epoch_ms(expires_ms) AS expires_at,
         line_no
  FROM file_lines
  QUALIFY row_number() OVER (PARTITION BY response_id, file_id ORDER BY line_no) = 1
)
"""

SHARED_TABLE_FILES_SQL = _FILES_SQL + "SELECT * FROM files"

MANIFEST_PRUNING_SQL = _FILES_SQL + """
SELECT response_id, file_id, url, event_date, num_records FROM files
WHERE NOT coalesce(max_time < TIMESTAMP '2024-11-30 00:30:00', false)
"""

SHARE_RESPONSE_STATUS_SQL = _FILES_SQL + """
, objects AS (
  SELECT response_id, profile_id, requested_at, empty, is_object,
         CASE WHEN is_object THEN line END AS obj
  FROM lines
),
flags AS (
  SELECT response_id, profile_id, requested_at,
         coalesce(json_exists(obj, '$.errorCode'), false) AS is_error,
         CASE WHEN json_exists(obj, '$.errorCode') THEN json_extract_string(obj, '$.errorCode') END AS code,
         coalesce(json_extract_string(obj, '$.file.url') <> '', false) AS is_file,
         (NOT empty AND NOT is_object)
           OR (coalesce(json_exists(obj, '$.file'), false)
               AND NOT coalesce(json_extract_string(obj, '$.file.url') <> '', false)) AS bad
  FROM objects
),
per_reply AS (
  SELECT response_id, any_value(profile_id) AS profile_id,
         any_value(requested_at) AS requested_at,
         bool_or(is_error) AS any_error, max(code) AS error_code, bool_or(is_file) AS any_file,
         count(*) FILTER (WHERE bad) AS bad_lines
  FROM flags GROUP BY response_id
),
totals AS (
  SELECT response_id, count(DISTINCT file_id) AS files, sum(num_records) AS records FROM files GROUP BY response_id
)
SELECT p.response_id, p.profile_id, p.requested_at AT TIME ZONE 'UTC' AS requested_at,
       CASE WHEN p.any_error THEN 'error' WHEN p.any_file THEN 'ok' ELSE 'empty' END AS status,
       p.error_code, coalesce(t.files, 0) AS files, t.records, p.bad_lines
FROM per_reply p LEFT JOIN totals t USING (response_id)
"""

VALIDATE_SHARE_PROFILES_SQL = """
WITH p AS (
  SELECT profile_id, file_name, content,
         coalesce(json_valid(content), false) AND json_type(CASE WHEN json_valid(content) THEN content END) = 'OBJECT' AS ok_json
  FROM share_profiles
), f AS (
  SELECT profile_id, file_name, ok_json,
         TRY_CAST(CASE WHEN ok_json THEN json_extract_string(content, '$.shareCredentialsVersion') END AS INTEGER) AS version,
         CASE WHEN ok_json THEN json_extract_string(content, '$.bearerToken') END AS token,
         CASE WHEN ok_json THEN json_extract_string(content, '$.endpoint') END AS endpoint,
         TRY_CAST(CASE WHEN ok_json THEN json_extract_string(content, '$.expirationTime') END AS TIMESTAMPTZ)
           AT TIME ZONE 'UTC' AS expires_at
  FROM p
)
SELECT profile_id, file_name,
       CASE WHEN NOT ok_json THEN 'malformed'
            WHEN version IS DISTINCT FROM 1 THEN 'unsupported'
            WHEN coalesce(token, '') = '' OR coalesce(endpoint, '') = '' THEN 'incomplete'
            WHEN expires_at <= TIMESTAMP '2024-12-01 00:30:00' THEN 'expired'
            ELSE 'ok' END AS status,
       CASE WHEN ends_with(endpoint, '/') THEN endpoint[1:-2] ELSE endpoint END AS endpoint,
       expires_at
FROM f
"""
