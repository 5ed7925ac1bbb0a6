"""Search filters, their edge cases, and the plans they produce."""

import pytest

from auditlens.operators.search import search
from auditlens.plans import reporting
from tests.rows import event, frame


def test_no_filter_is_refused(spark):
    df = frame(spark, [event("2024-01-15 00:00:00")])
    with pytest.raises(ValueError):
        search(df)
    with pytest.raises(ValueError):
        search(df, user="", service="", action="", after="", source_ip="")


def test_after_is_strict_and_a_bare_date_is_midnight(spark):
    rows = [
        event("2024-01-15 00:00:00", event_id="midnight"),
        event("2024-01-15 00:00:00.000001", event_id="just-after"),
        event("2024-01-16 00:00:00", event_id="next-day"),
    ]
    found = sorted(r.event_id for r in search(frame(spark, rows), after="2024-01-15").collect())
    assert found == ["just-after", "next-day"]


def test_values_are_literal(spark):
    rows = [event("2024-01-15 00:00:00", email="o'brien@example.com"), event("2024-01-15 00:00:00", email="x")]
    assert search(frame(spark, rows), user="o'brien@example.com").count() == 1
    assert search(frame(spark, rows), user="x' OR '1'='1").count() == 0


def test_equality_is_exact(spark):
    rows = [
        event("2024-01-15 00:00:00", ip="10.0.0.2"),
        event("2024-01-15 00:00:00", ip="10.0.0.2 "),
        event("2024-01-15 00:00:00", ip=None),
        event("2024-01-15 00:00:00", email="A@x"),
    ]
    assert search(frame(spark, rows), source_ip="10.0.0.2").count() == 1
    assert search(frame(spark, rows), user="a@x").count() == 3


def test_filters_reach_the_parquet_scan(spark, sf001):
    plan = reporting.search_audit_log_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan
    assert "user_identity.email" in plan.split("PushedFilters")[1]
    assert "service_name" in plan.split("PushedFilters")[1]
    assert "event_time" in plan.split("PushedFilters")[1]


def test_no_python_runs_per_row(spark, sf001):
    from auditlens.plans import monitoring

    for job in (monitoring.denied_access_bursts_job, monitoring.destructive_activity_job, reporting.hourly_service_counts_job):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan


def test_query_log_binds_values(spark):
    from auditlens.sources.sql import query_log

    rows = [event("2024-01-15 00:00:00", email="o'brien@example.com"), event("2024-01-15 00:00:00", email="x")]
    log = frame(spark, rows)
    sql = "SELECT user_identity.email AS email FROM logs WHERE user_identity.email = :user"
    assert [r.email for r in query_log(log, sql, {"user": "o'brien@example.com"}).collect()] == ["o'brien@example.com"]
    assert query_log(log, sql, {"user": "x' OR '1'='1"}).count() == 0
    spark.range(3).createOrReplaceTempView("logs")
    assert query_log(log, "WITH a AS (SELECT * FROM logs) SELECT '{}' AS braces FROM a").count() == 2
    assert spark.table("logs").count() == 3
    spark.catalog.dropTempView("logs")
