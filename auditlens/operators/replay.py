"""Replaying saved console commands against the audit log, all commands at once.

Running each saved command as its own query would read the log once per
command.  Here the log is read once and summarised, and the commands are
joined to the summary:

* **Searches.**  A search ANDs up to four equality filters (user, service,
  action, address) and a lower time bound.  The log is counted per
  (user, service, action, address, UTC day).  For each combination of set
  filters that the commands use (at most 16), the counts are re-keyed with the
  unset columns blanked.  Running totals from the latest day back, and from the
  latest second back on the days that dates fall on, hold every answer.
* **Monitors.**  Each group that a detection may report has one last moment at
  which it still counts: a burst's 16th-latest event, an edit's time, the start
  of a destructive action's date.  A cutoff's finding count is the number of
  those moments at or after it, again a running total.

Each distinct bound is looked up once, so the work grows with the log plus the
commands, and no join pairs commands with rows, seconds or days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType
from pyspark.sql.window import Window

from auditlens.functions.params import email
from auditlens.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    floor_div,
)
from auditlens.operators import detections as det
from auditlens.operators.search import SEARCH_FILTERS
from auditlens.session import shared_root

# Equality filters of a search, their bit in the filter mask, and the log column each compares.
EQUALITY_FILTERS = (("user", 1, "k_user"), ("service", 2, "k_service"), ("action", 4, "k_action"), ("source_ip", 8, "k_ip"))
_KEYS = [k for _, _, k in EQUALITY_FILTERS]


def _quote(value: Column) -> Column:
    return F.concat(F.lit("'"), F.replace(value, F.lit("'"), F.lit("''")), F.lit("'"))


# The column each search filter tests, in the order hints are listed.
HINT_COLUMNS = (
    ("user", "user_identity.email = "),
    ("service", "service_name = "),
    ("action", "action_name = "),
    ("date", "event_time > "),
    ("source_ip", "source_ip_address = "),
)


def predicate_hints(commands: DataFrame) -> DataFrame:
    """For each valid search, the predicate hints a sharing request carries.

    One string per set, non-empty filter, in the order user, service, action,
    date, address; values are quoted with inner single quotes doubled.
    """
    searches = commands.where(F.col("valid") & (F.col("command") == "search"))
    hints = [
        F.when(F.col(flag) != "", F.concat(F.lit(prefix), _quote(F.col(flag)))) for flag, prefix in HINT_COLUMNS
    ]
    return searches.select(
        "command_id", F.filter(F.array(*hints), lambda h: h.isNotNull()).alias("predicate_hints")
    )


def _search_specs(commands: DataFrame) -> DataFrame:
    """Valid searches with their filter mask, key values and date bound in epoch micros."""
    searches = commands.where(F.col("valid") & (F.col("command") == "search"))
    mask = sum(
        (F.when(F.coalesce(F.col(flag) != "", F.lit(False)), F.lit(bit)).otherwise(F.lit(0)) for flag, bit, _ in EQUALITY_FILTERS),
        F.lit(0),
    )
    # The date is a UTC wall time; parse it zone-less so the session zone plays no part.
    date_text = F.col("date")
    wall = F.when(
        date_text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.to_timestamp_ntz(date_text, F.lit("yyyy-MM-dd"))
    ).when(
        date_text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"),
        F.to_timestamp_ntz(date_text, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
    )
    bound = epoch_micros(wall, TimestampNTZType())
    return searches.select(
        "command_id",
        "export",
        mask.alias("mask"),
        *(F.when(F.col(flag) != "", F.col(flag)).alias(key) for flag, _, key in EQUALITY_FILTERS),
        bound.alias("after"),
    )


_SOURCES = ("email", "service_name", "action_name", "source_ip_address")
# Half seconds of a day: 2 * second, plus 1 for events past the whole second.
_HALVES_PER_DAY = 2 * MICROS_PER_DAY // MICROS_PER_SECOND
# Days standing for "no time" and, one before it, "no date asked for".
_NO_TIME = -(1 << 40)
_NO_DATE = _NO_TIME - 1


def _rekey(rows: DataFrame, masks: list[int], extra: list[str]) -> DataFrame:
    """Rows repeated once per filter mask, with the columns outside the mask blanked.

    A row whose value is NULL in a masked column is dropped for that mask,
    since NULL never matches a filter.
    """
    mask = F.col("mask")
    with_mask = rows.select(F.explode(F.array(*(F.lit(m) for m in masks))).alias("mask"), *_SOURCES, *extra)
    keys = [
        F.when(mask.bitwiseAND(F.lit(bit)) != 0, F.col(src)).otherwise(F.lit("")).alias(key)
        for (_, bit, key), src in zip(EQUALITY_FILTERS, _SOURCES)
    ]
    return with_mask.select("mask", *keys, *extra).dropna(subset=_KEYS)


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a small derived table in the shared checkpoint folder, cutting its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _later_counts(counts: DataFrame, bounds: DataFrame, keys: list[str], at: str, name: str) -> DataFrame:
    """For each distinct bound (``keys``, ``at``): the sum of ``counts.n`` with equal keys and a larger ``at``.

    Bounds join the counts as points without a count, and one running total
    from the end answers them all.
    """
    points = counts.select(*keys, at, "n", F.lit(False).alias("asked")).unionByName(
        bounds.select(*keys, at, F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("asked"))
    )
    points = points.groupBy(*keys, at).agg(F.sum("n").alias("n"), F.max("asked").alias("asked"))
    later = F.sum("n").over(Window.partitionBy(*keys).orderBy(F.desc(at)).rowsBetween(Window.unboundedPreceding, -1))
    return points.withColumn(name, later).where("asked").select(*keys, at, F.coalesce(name, F.lit(0)).alias(name))


def run_saved_searches(commands: DataFrame, log: DataFrame) -> DataFrame:
    """For each valid search command: how many log rows it matches, and its export name.

    ``commands`` is the output of ``parse_console_commands``.  Repeated log
    rows count each time; a command that matches nothing gets 0.
    """
    half = floor_div(F.col("after"), MICROS_PER_SECOND) * 2
    specs = _checkpointed(
        _search_specs(commands)
        .withColumns({"half": half, "day": F.coalesce(floor_div(half, _HALVES_PER_DAY), F.lit(_NO_DATE))})
        .fillna("", _KEYS)
    )
    masks = sorted(r[0] for r in specs.select("mask").distinct().collect())
    if not masks:
        return specs.select("command_id", F.lit(0).cast("bigint").alias("matched"), "export")
    t = epoch_micros(F.col("event_time"), log.schema["event_time"].dataType)
    # An event is later than a whole-second bound when its second is, or when it is past that very second.
    past = floor_div(t, MICROS_PER_SECOND) * 2 + F.when(t % MICROS_PER_SECOND != 0, 1).otherwise(0)
    rows = log.select(email().alias("email"), *_SOURCES[1:], past.alias("half")).withColumn(
        "day", F.coalesce(floor_div(F.col("half"), _HALVES_PER_DAY), F.lit(_NO_TIME))
    )

    keys = ["mask", *_KEYS]
    wanted = specs.select(*keys).distinct()

    def counted(part: DataFrame, time: list[str]) -> DataFrame:
        """Counts per filter values that some command asks for, summed up before they are shuffled."""
        per_row_values = part.groupBy(*_SOURCES, *time).agg(F.count(F.lit(1)).alias("n"))
        return _rekey(per_row_values, masks, [*time, "n"]).join(wanted, keys, "left_semi")

    dated = specs.where(F.col("half").isNotNull())
    on_days = rows.join(dated.select("day").distinct(), "day", "left_semi")
    later_days = _later_counts(counted(rows, ["day"]), specs, keys, "day", "on_later_days")
    later_that_day = _later_counts(counted(on_days, ["day", "half"]), dated, [*keys, "day"], "half", "that_day")
    matched = F.col("on_later_days") + F.coalesce("that_day", F.lit(0))
    return (
        specs.join(later_days, [*keys, "day"], "left")
        .join(later_that_day, [*keys, "day", "half"], "left")
        .select("command_id", matched.cast("bigint").alias("matched"), "export")
    )


# ---------------------------------------------------------------------------
# Monitors


def _last_moments(log: DataFrame) -> DataFrame:
    """(number, t, n): how many groups of each detection count up to the moment ``t``, in epoch micros."""
    t = epoch_micros(F.col("event_time"), log.schema["event_time"].dataType)
    latest_first = Window.partitionBy("hour", "email", "metastore_id").orderBy(F.desc("t"))
    bursts = (
        det.denied_access_rows(log, hours=None)
        .select("hour", "email", "metastore_id", t.alias("t"))
        .where(F.col("t").isNotNull())
        .withColumn("place", F.row_number().over(latest_first))
        .where(F.col("place") == det.BURST_THRESHOLD + 1)
    )
    destructive = det.destructive_rows(log, days=None).select(*det.DESTRUCTIVE_KEYS).distinct()
    edits = det.config_edit_rows(log, hours=None).select(*det.CONFIG_KEYS).distinct()
    midnight = F.unix_date("event_date").cast("bigint") * MICROS_PER_DAY
    groups = (
        bursts.select(F.lit(1).alias("number"), "t")
        .unionByName(destructive.select(F.lit(2).alias("number"), midnight.alias("t")))
        .unionByName(edits.select(F.lit(3).alias("number"), t.alias("t")))
    )
    return groups.where(F.col("t").isNotNull()).groupBy("number", "t").agg(F.count(F.lit(1)).alias("n"))


def detection_counts_at(log: DataFrame, probes: DataFrame) -> DataFrame:
    """Finding counts of detections at many moments at once.

    ``probes`` has ``probe_id``, ``number`` (1 to 3) and ``as_of`` (a zoned
    timestamp).  Returns ``probe_id, number, findings``: what
    ``detections.DETECTIONS[number - 1]`` would return at that ``as_of``.
    """
    as_of = F.unix_micros(F.col("as_of"))
    first_date = (floor_div(as_of, MICROS_PER_DAY) - det.DESTRUCTIVE_LOOKBACK_DAYS) * MICROS_PER_DAY
    cutoff = F.when(F.col("number") == 2, first_date).otherwise(as_of - det.LOOKBACK_HOURS * MICROS_PER_HOUR)
    hour = floor_div(F.col("t"), MICROS_PER_HOUR)
    # A moment at the cutoff itself counts, so the bound is the microsecond before it.
    bounds = (
        probes.where(F.col("as_of").isNotNull())
        .select("probe_id", F.col("number").cast("int").alias("number"), (cutoff - 1).alias("t"))
        .withColumn("hour", hour)
    )
    moments = _checkpointed(_last_moments(log).withColumn("hour", hour))
    later_hours = _later_counts(moments, bounds, ["number"], "hour", "in_later_hours")
    later_that_hour = _later_counts(moments, bounds, ["number", "hour"], "t", "that_hour")
    findings = F.col("in_later_hours") + F.col("that_hour")
    return (
        bounds.join(later_hours, ["number", "hour"])
        .join(later_that_hour, ["number", "hour", "t"])
        .select("probe_id", "number", findings.cast("bigint").alias("findings"))
    )


def run_saved_monitors(commands: DataFrame, entered: DataFrame, log: DataFrame) -> DataFrame:
    """Replay each valid monitor command (other than ``--list``) at the moment it was entered.

    ``commands`` is the output of ``parse_console_commands``; ``entered`` has
    ``command_id`` and ``entered_at``.  One row per (command, selected
    detection): command_id, number, name, findings.
    """
    monitors = commands.where(
        F.col("valid") & (F.col("command") == "monitor") & ~F.coalesce(F.col("list"), F.lit(False))
    ).join(entered.select("command_id", "entered_at"), "command_id")
    numbers = F.when(F.col("run") == 0, F.array(*(F.lit(d.number) for d in det.DETECTIONS))).otherwise(
        F.array(F.col("run"))
    )
    probes = _checkpointed(
        monitors.select(
            F.col("command_id").alias("probe_id"), F.explode(numbers).alias("number"), F.col("entered_at").alias("as_of")
        )
    )
    names = F.create_map(*(x for d in det.DETECTIONS for x in (F.lit(d.number), F.lit(d.name))))
    counts = detection_counts_at(log, probes)
    return counts.select(
        F.col("probe_id").alias("command_id"),
        F.col("number").cast("int").alias("number"),
        names[F.col("number")].alias("name"),
        "findings",
    )


__all__ = ["SEARCH_FILTERS", "predicate_hints", "run_saved_searches", "run_saved_monitors", "detection_counts_at"]
