"""Audit-log search and monitoring on Spark.

The package reads a data platform's audit log (Parquet files, a second feed in
another encoding, or a table shared over the Delta Sharing protocol), searches
it, runs security detections over it and writes the results out as CSV or text
reports.  Every operator is a DataFrame transformation built from Spark's own
expressions, so Catalyst pushes filters into the scan and the work runs on the
executors.

Layout:

* ``functions`` - column builders: UTC time handling, request parameters,
  predicates and cell rendering.
* ``sources`` - readers: the audit log, the second feed, sharing-server
  replies and profiles, typed console commands.
* ``operators`` - search, detections, summaries, sketches, graph clustering
  and data-quality checks.
* ``sinks`` - CSV export, text reports and landed snapshots.
* ``plans`` - ready-made jobs of ``(spark, data_dir) -> DataFrame`` that wire
  the pieces with their default parameters.
* ``streaming`` - the same work as Structured Streaming jobs that resume after
  a stop.
"""

from auditlens.sources.audit import load_audit_log, read_audit_log
from auditlens.operators.search import search
from auditlens.operators.detections import (
    config_changes,
    denied_access_bursts,
    destructive_activity,
    run_detections,
)

__all__ = [
    "load_audit_log",
    "read_audit_log",
    "search",
    "denied_access_bursts",
    "destructive_activity",
    "config_changes",
    "run_detections",
]
