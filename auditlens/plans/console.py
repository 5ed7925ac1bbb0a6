"""Jobs over the log of typed console commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlens.operators import replay
from auditlens.plans.tables import audit_log, raw
from auditlens.sources.console import parse_console_commands


def parse_console_commands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_console_commands(raw(spark, data_dir, "command_lines"))


def share_predicate_hints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay.predicate_hints(parse_console_commands(raw(spark, data_dir, "command_lines")))


def run_saved_searches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    commands = parse_console_commands(raw(spark, data_dir, "command_lines"))
    return replay.run_saved_searches(commands, raw(spark, data_dir, "audit_log"))


def run_saved_monitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = raw(spark, data_dir, "command_lines")
    return replay.run_saved_monitors(parse_console_commands(lines), lines, audit_log(spark, data_dir))
