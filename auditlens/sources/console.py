"""Parsing typed console lines into commands and flags.

A line is split into words on runs of spaces and tabs; quotes are ordinary
characters.  The first word is the command.  A flag is ``--name value`` (the
next word is the value, whatever it is) or ``--name=value``; a repeated flag
keeps its last value; other words are ignored.  ``monitor --list`` takes no
value.

Parsing is a regular-expression scan and a few array functions, all inside
the JVM, with no Python per row.

The first problem that applies, in this order, makes a line invalid:
``empty``, ``unknown_command``, ``unknown_flag``, ``missing_value`` (a flag
is the last word), ``bad_run`` (run is not an integer from 0 to 3),
``no_filter`` (a search with none of its five filters set) and ``bad_date``
(a date that is neither ``yyyy-MM-dd`` nor ``yyyy-MM-ddTHH:mm:ss``, or is not
a real date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Commands the console accepts and the flags each takes.
COMMAND_FLAGS = {
    "search": ("user", "service", "action", "date", "source_ip", "export"),
    "monitor": ("run", "list", "export"),
    "exit": (),
    "version": (),
    "help": (),
}
# Search flags that filter; at least one must be non-empty.
SEARCH_FILTER_FLAGS = ("user", "service", "action", "date", "source_ip")
# Highest detection number a monitor line may select.
MAX_RUN = 3

ERROR_ORDER = ("empty", "unknown_command", "unknown_flag", "missing_value", "bad_run", "no_filter", "bad_date")

# One flag, matched left to right over the words joined by single spaces: the
# valueless ``--list``, ``--name=value``, ``--name value`` (the next word is
# the value, whatever it is), or a flag with nothing after it.  A left-to-right
# scan that consumes each match gives the console's own reading, in which a
# word taken as a value is never read as a flag.
FLAG_PATTERN = r"(?<=^| )--(?:list(?= |$)|[^ =]*=[^ ]*|[^ ]* [^ ]+|[^ ]*$)"

_TOKEN = "struct<name:string,value:string,missing:boolean>"


def flag_tokens(words: Column) -> Column:
    """The flags of a line, after its command, as ``(name, value, missing)`` tokens in order."""
    text = F.array_join(words, " ")
    matches = F.regexp_extract_all(text, F.lit(FLAG_PATTERN), F.lit(0))

    def token(m: Column) -> Column:
        body = m.substr(F.lit(3), F.length(m))
        eq = F.instr(body, "=")
        sp = F.instr(body, " ")
        has_eq = (eq > 0) & ((sp == 0) | (eq < sp))
        name = F.when(has_eq, body.substr(F.lit(1), eq - 1)).when(sp > 0, body.substr(F.lit(1), sp - 1)).otherwise(body)
        value = F.when(has_eq, body.substr(eq + 1, F.length(body))).when(sp > 0, body.substr(sp + 1, F.length(body)))
        missing = ~has_eq & (sp == 0) & (body != "list")
        return F.struct(name.alias("name"), value.alias("value"), missing.alias("missing"))

    return F.transform(matches, token)


def _last(tokens: Column, name: str) -> Column:
    return F.try_element_at(F.filter(tokens, lambda t: t["name"] == name), F.lit(-1))


def _given(tokens: Column, name: str) -> Column:
    return F.exists(tokens, lambda t: t["name"] == name)


def _date_ok(value: Column) -> Column:
    day = value.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).isNotNull()
    moment = value.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$") & F.try_to_timestamp(
        value, F.lit("yyyy-MM-dd'T'HH:mm:ss")
    ).isNotNull()
    return day | moment


def parse_console_commands(df: DataFrame, line: str = "line", key: str = "command_id") -> DataFrame:
    """One row per command: command, valid, error and the value of each flag.

    Flag columns hold the given values on valid lines and are NULL otherwise.
    On valid monitor lines ``list`` is true or false and ``run`` is 0 when
    neither ``--run`` nor ``--list`` is given.
    """
    words = F.filter(F.split(F.col(line), r"[ \t]+"), lambda w: w != "")
    staged = df.select(F.col(key), words.alias("_words")).select(
        key,
        F.try_element_at(F.col("_words"), F.lit(1)).alias("command"),
        F.slice(F.col("_words"), 2, F.greatest(F.size("_words") - 1, F.lit(0))).alias("_rest"),
    )
    staged = staged.select(key, "command", flag_tokens(F.col("_rest")).alias("_tokens"))
    command, toks = F.col("command"), F.col("_tokens")

    allowed = F.lit(None).cast("array<string>")
    for cmd, names in COMMAND_FLAGS.items():
        allowed = F.when(command == cmd, F.array(*(F.lit(n) for n in names)).cast("array<string>")).otherwise(allowed)

    names = ("user", "service", "action", "date", "source_ip", "export", "run")
    flags = staged.select(
        key,
        "command",
        *(_last(toks, n)["value"].alias(f"_{n}") for n in names),
        _given(toks, "run").alias("_has_run"),
        _given(toks, "list").alias("_has_list"),
        F.exists(toks, lambda t: ~F.array_contains(allowed, t["name"])).alias("_unknown_flag"),
        F.exists(toks, lambda t: t["missing"]).alias("_missing"),
    )

    run_text = F.col("_run")
    run_ok = F.coalesce(run_text.rlike(r"^[+-]?0*[0-9]{1,9}$") & run_text.try_cast("int").between(0, MAX_RUN), F.lit(False))
    any_filter = None
    for name in SEARCH_FILTER_FLAGS:
        term = F.coalesce(F.col(f"_{name}") != "", F.lit(False))
        any_filter = term if any_filter is None else any_filter | term
    date_set = F.coalesce(F.col("_date") != "", F.lit(False))

    error = (
        F.when(command.isNull(), F.lit("empty"))
        .when(~command.isin(*COMMAND_FLAGS), F.lit("unknown_command"))
        .when(F.col("_unknown_flag"), F.lit("unknown_flag"))
        .when(F.col("_missing"), F.lit("missing_value"))
        .when((command == "monitor") & F.col("_has_run") & ~run_ok, F.lit("bad_run"))
        .when((command == "search") & ~any_filter, F.lit("no_filter"))
        .when((command == "search") & date_set & ~_date_ok(F.col("_date")), F.lit("bad_date"))
    )
    checked = flags.withColumn("error", error)
    valid = F.col("error").isNull()

    def on_valid(col: Column, *cmds: str) -> Column:
        return F.when(valid & command.isin(*cmds), col)

    monitor_run = F.when(F.col("_has_run"), run_text.cast("int")).when(~F.col("_has_list"), F.lit(0))
    return checked.select(
        F.col(key),
        command,
        valid.alias("valid"),
        "error",
        *(on_valid(F.col(f"_{n}"), "search").alias(n) for n in ("user", "service", "action", "date", "source_ip")),
        on_valid(F.col("_export"), "search", "monitor").alias("export"),
        on_valid(monitor_run, "monitor").cast("int").alias("run"),
        on_valid(F.col("_has_list"), "monitor").alias("list"),
    )
