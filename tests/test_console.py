"""Parsing console lines, and replaying saved commands against brute force."""

import pytest
from pyspark.sql import functions as F

from auditlens.operators import replay
from auditlens.operators.detections import run_detections
from auditlens.operators.search import search
from auditlens.plans.tables import audit_log, raw
from auditlens.sources.console import parse_console_commands
from tests.rows import event, frame, utc


def parse(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "command_id long, line string")
    return {r.command_id: r for r in parse_console_commands(df).collect()}


CASES = [
    ("search --user a@x", None),
    ("search\t--user   a@x  --service\tjobs", None),
    ("search --user=a@x --user b@x", None),
    ("search --user", "missing_value"),
    ("search --export out", "no_filter"),
    ("search --user= --service=", "no_filter"),
    ("search --date 2024-02-30", "bad_date"),
    ("search --date 2024-9-1", "bad_date"),
    ("search --date 2024-09-01T25:00:00", "bad_date"),
    ("search --date 2024-09-01T12:00:00", None),
    ("search --servce x", "unknown_flag"),
    ("search --list --user a", "unknown_flag"),
    ("monitor", None),
    ("monitor --list", None),
    ("monitor --run 4", "bad_run"),
    ("monitor --run x", "bad_run"),
    ("monitor --run=-1", "bad_run"),
    ("monitor --run", "missing_value"),
    ("monitor --run 2 --export out", None),
    ("exit", None),
    ("version --run 1", "unknown_flag"),
    ("", "empty"),
    ("   \t ", "empty"),
    ("Search --user a", "unknown_command"),
    ("searches", "unknown_command"),
]


def test_errors_follow_the_rules(spark):
    parsed = parse(spark, [line for line, _ in CASES])
    for i, (line, error) in enumerate(CASES):
        assert parsed[i].error == error, line
        assert parsed[i].valid == (error is None), line


def test_flag_values(spark):
    parsed = parse(
        spark,
        [
            "search --user=a@x --user b@x --date 2024-01-01",
            "search --user \"o'hara\" --service --action",
            "monitor",
            "monitor --list",
            "monitor --run 2",
            "search --user",
        ],
    )
    assert parsed[0].user == "b@x" and parsed[0].date == "2024-01-01"
    # The value of a flag is the next word, whatever it is, and quotes are characters.
    assert parsed[1].user == "\"o'hara\"" and parsed[1].service == "--action" and parsed[1].action is None
    assert (parsed[2].run, parsed[2].list) == (0, False)
    assert (parsed[3].run, parsed[3].list) == (None, True)
    assert (parsed[4].run, parsed[4].list) == (2, False)
    assert parsed[5].user is None and parsed[5].command == "search"


def test_predicate_hints_double_quotes(spark):
    df = spark.createDataFrame(
        [(1, "search --user o'hara.lin@x --date 2024-01-01 --source_ip 10.0.0.1"), (2, "monitor")],
        "command_id long, line string",
    )
    hints = {r.command_id: r.predicate_hints for r in replay.predicate_hints(parse_console_commands(df)).collect()}
    assert hints == {
        1: ["user_identity.email = 'o''hara.lin@x'", "event_time > '2024-01-01'", "source_ip_address = '10.0.0.1'"]
    }


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_saved_searches_match_one_search_per_command(spark, sf001, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        commands = parse_console_commands(raw(spark, sf001, "command_lines"))
        log = raw(spark, sf001, "audit_log")
        got = {r.command_id: r.matched for r in replay.run_saved_searches(commands, log).collect()}
        expected = {}
        for c in commands.where("valid AND command = 'search'").collect():
            expected[c.command_id] = search(
                log, user=c.user, service=c.service, action=c.action, after=c.date, source_ip=c.source_ip
            ).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == expected


def test_saved_monitors_match_one_run_per_command(spark, sf001):
    lines = raw(spark, sf001, "command_lines")
    commands = parse_console_commands(lines)
    log = audit_log(spark, sf001)
    got = {(r.command_id, r.number): (r.name, r.findings) for r in replay.run_saved_monitors(commands, lines, log).collect()}
    expected = {}
    chosen = commands.where("valid AND command = 'monitor' AND NOT list").join(lines, "command_id").collect()
    for c in chosen:
        for r in run_detections(log, c.run, as_of=c.entered_at).collect():
            expected[(c.command_id, r.number)] = (r.name, r.findings)
    assert got == expected


def test_undated_searches_count_events_without_a_time(spark):
    rows = [event("2024-01-15 10:00:00.500000", service="jobs"), event("2024-01-15 10:00:00", service="jobs")]
    log = frame(spark, rows)
    log = log.unionByName(log.limit(1).withColumn("event_time", F.lit(None).cast("timestamp")))
    lines = ["search --service jobs", "search --service jobs --date 2024-01-15T10:00:00", "search --date 2024-01-16"]
    commands = parse_console_commands(spark.createDataFrame(list(enumerate(lines)), "command_id long, line string"))
    got = {r.command_id: r.matched for r in replay.run_saved_searches(commands, log).collect()}
    assert got == {0: 3, 1: 1, 2: 0}


def test_a_burst_counts_while_its_sixteenth_latest_event_is_in_reach(spark):
    log = frame(spark, [event(f"2024-01-15 10:00:{s:02}", status=403, action="generateTemporaryTableCredential") for s in range(20)])
    moments = [(1, 1, utc("2024-01-16 10:00:04")), (2, 1, utc("2024-01-16 10:00:05"))]
    probes = spark.createDataFrame(moments, "probe_id long, number int, as_of timestamp")
    got = {r.probe_id: r.findings for r in replay.detection_counts_at(log, probes).collect()}
    assert got == {1: 1, 2: 0}
