"""Which tables SQL commands read, taken from their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.params import email, request_param
from auditlens.functions.time import wall_from_micros
from auditlens.operators.timelines import event_micros

# Text in which words mean nothing. One left open runs to the end of the command. The possessive
# quantifiers keep the matcher from recursing, so long commands can not exhaust its stack.
_STRINGS = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+(?:'|\z)|"[^"\\]*+(?:\\.[^"\\]*+)*+(?:"|\z)"""
_COMMENTS = r"--[^\r\n]*+|/\*.*?(?:\*/|\z)"
_PART = r"(?:[\p{L}\p{Nd}_]++|`[^`]++`)"
_READ = rf"(?<![\p{{L}}\p{{Nd}}_])(?:from|join)(?![\p{{L}}\p{{Nd}}_])(?:\s|{_COMMENTS})*+(?=({_PART}(?:\.{_PART})*+))"
_SCAN = rf"(?is){_STRINGS}|{_COMMENTS}|`[^`]*+`|{_READ}"


def tables_read(command: Column) -> Column:
    """The tables with three-part names that follow FROM or JOIN, in lower case, each once.

    Names in string literals and comments do not count. A backticked part may hold any text.
    """
    names = F.filter(F.regexp_extract_all(command, F.lit(_SCAN), F.lit(1)), lambda n: n.rlike(rf"^{_PART}\.{_PART}\.{_PART}$"))
    return F.array_distinct(F.transform(names, lambda n: F.lower(F.replace(n, F.lit("`"), F.lit("")))))


def sql_table_readers(df: DataFrame) -> DataFrame:
    """Who reads which tables through SQL, how often, and when first and last.

    A command counts once for each table it reads, whatever its outcome; copies of an event count once.
    """
    command = request_param("commandText")
    in_sql = F.lower(F.coalesce(request_param("commandLanguage"), F.lit("sql"))) == "sql"
    reads = (
        df.where(command.isNotNull() & in_sql)
        .select("event_id", email().alias("email"), event_micros(df).alias("at"), F.explode(tables_read(command)).alias("table_name"))
        .distinct()
    )
    found = reads.groupBy("table_name", "email").agg(
        F.count(F.lit(1)).alias("commands"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    return found.select(
        "table_name",
        "email",
        "commands",
        wall_from_micros(F.col("first")).alias("first_read"),
        wall_from_micros(F.col("last")).alias("last_read"),
    )
