"""Ready-made jobs: each takes a Spark session and the folder holding the tables.

The folder holds one Parquet table per name (``audit_log.parquet``,
``audit_increment.parquet``, ``share_manifest.parquet``,
``share_profiles.parquet``, ``command_lines.parquet``).  Each job wires the
readers, operators and sinks with its default parameters and returns a
DataFrame; jobs that write files put them in a fresh folder under the
session's shared checkpoint folder and return what they read back.
"""
