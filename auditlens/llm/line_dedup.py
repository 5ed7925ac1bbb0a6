"""Remove boilerplate lines: lines that many different sites carry.

Every line is known by a hash of its trimmed text. One HyperLogLog sketch per line hash
collects the sites it occurs on; partial sketches merge before anything is shuffled, so
a line that a third of all documents share costs no more than a rare one. Sketches
decide clear cases. Lines whose estimate lies within the sketch's error of the
threshold get an exact distinct count.

Texts are split once; the hashes of their lines are written to the session's shared folder
and serve all steps.

Defined cases: a NULL text stays NULL and an empty one empty; a NULL site counts as a
site of its own; repeated rows are cleaned alike; a text left with no line is kept as an
empty text; an empty table gives an empty result. Lines of white space alone always stay.
Lines of fewer than ``min_words`` words also repeat by chance, so they go only if
``SHORT_LINE_FACTOR`` times as many sites carry them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.columns import WHITE_SPACE, white_space_words
from auditlens.llm.stored import sent_if_small, stored

MIN_SITES = 8
MIN_WORDS = 5
SHORT_LINE_FACTOR = 2
#: Boilerplate lines, 8 bytes each, that are sent to every task at most; a longer list is shuffled.
SENT_LINES = 1_000_000
SKETCH_LOG_SIZE = 10
#: Relative error that a sketch of this size exceeds about once in a million lines.
SKETCH_ERROR = 5 * 0.83 / (1 << SKETCH_LOG_SIZE) ** 0.5


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line, F.lit(WHITE_SPACE)))


def _candidates(text: Column, min_words: int) -> Column:
    """The hash of each distinct line of a text, and whether the line is short."""
    trimmed = F.transform(F.split(text, "\n"), lambda line: F.trim(line, F.lit(WHITE_SPACE)))
    return F.transform(
        F.array_distinct(F.array_remove(trimmed, "")),
        lambda line: F.struct(line_hash(line).alias("line"), (F.size(white_space_words(line)) < min_words).alias("short")),
    )


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines found on enough sites; ``lines`` has line, short and site."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LOG_SIZE))).alias("sites"),
        F.when(F.max("short"), min_sites * SHORT_LINE_FACTOR).otherwise(min_sites).alias("needed"),
    )
    spread = stored(spread.where(F.col("sites") >= F.col("needed") * (1 - SKETCH_ERROR)), "widespread-lines")
    clear = F.col("sites") > F.col("needed") * (1 + SKETCH_ERROR)
    near = sent_if_small(spread.where(~clear).select("line", "needed"), SENT_LINES)
    # Tasks pick out these lines and drop repeats of a line and site before anything is shuffled.
    exact = (
        lines.join(near, "line")
        .select("line", "needed", "site")
        .distinct()
        .groupBy("line", "needed")
        .agg(F.count(F.lit(1)).alias("sites"))
        .where(F.col("sites") >= F.col("needed"))
    )
    return spread.where(clear).select("line").unionByName(exact.select("line"))


def remove_boilerplate(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    site: str = "source",
    min_sites: int = MIN_SITES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """The rows as they are, their text without boilerplate lines, and ``removed_lines``."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    hashed = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        _candidates(F.col(text).cast("string"), min_words).alias("lines"),
    )
    lines = stored(hashed, "line-hashes").select("key", "site", F.inline("lines"))
    found = sent_if_small(stored(boilerplate_lines(lines.select("line", "short", "site"), min_sites), "boilerplate"), SENT_LINES)
    # A document's list is no longer than its text.
    per_document = (
        lines.join(found, "line", "left_semi").groupBy("key").agg(F.collect_set("line").alias("lines"))
    ).withColumnRenamed("key", "listed_key")
    joined = docs.select(F.struct(*columns).alias("row"), F.col(key).alias("key")).join(
        per_document, F.col("key").eqNullSafe(F.col("listed_key")), "left"
    )
    split = F.split(F.col(f"row.{text}"), "\n")
    kept = F.filter(split, lambda line: ~F.array_contains("lines", line_hash(line)))
    found_any = F.col("lines").isNotNull()
    return joined.select(
        *[
            F.when(found_any, F.array_join(kept, "\n")).otherwise(F.col(f"row.`{c}`")).alias(c)
            if c == text
            else F.col(f"row.`{c}`").alias(c)
            for c in docs.columns
            if c != "removed_lines"
        ],
        F.when(found_any, F.size(split) - F.size(kept)).otherwise(F.lit(0)).cast("long").alias("removed_lines"),
    )
