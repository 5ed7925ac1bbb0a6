"""Running an analyst's own SQL over the audit log.

The log is read under the name ``logs``. Values are passed as named parameters (``:name``),
never pasted into the query text, so a quote in a value cannot change the query.

    query_log(log, "SELECT * FROM logs WHERE service_name = :service", {"service": "clusters"})
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

LOG_NAME = "logs"


def query_log(log: DataFrame, sql: str, values: Mapping[str, Any] | None = None) -> DataFrame:
    """Run any query text with ``logs`` standing for ``log`` and ``:name`` for each of ``values``.

    The name is bound only while the query is analysed; a temporary view of that name that the
    session already has is put back.
    """
    spark = log.sparkSession
    views = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    former = spark.table(LOG_NAME) if LOG_NAME in views else None
    log.createOrReplaceTempView(LOG_NAME)
    try:
        return spark.sql(sql, args=dict(values or {}))
    finally:
        if former is None:
            spark.catalog.dropTempView(LOG_NAME)
        else:
            former.createOrReplaceTempView(LOG_NAME)
