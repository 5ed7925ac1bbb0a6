"""Quality rules for documents and the hosts they come from.

Each document is measured by rules on its own text. The share of failing
documents is then taken per host and shrunk towards the corpus-wide share with a
beta prior fitted to the hosts themselves, so that a host with few documents is
not judged on chance. Documents of a host whose shrunk share exceeds
``max_host_rate`` are rejected together with those that fail on their own.

Only Spark's built-in functions run. Every text is measured once: rows and measures are
written to the session's shared folder, and hosts and verdicts read them there. Hosts are counted
with map-side partial sums, so one host holding most documents costs no more than
many small ones. The rejected hosts are stored and joined back; up to ``SENT_HOSTS`` of them
are sent to every task, and only a longer list makes the join shuffle.

Defined cases: a NULL or empty text has no words and fails; a NULL host is a host
of its own; repeated rows are judged and counted each; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.columns import let, text_of, total, white_space_words
from auditlens.llm.stored import sent_if_small, stored

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MAX_HOST_RATE = 0.5
SYMBOLS = "[#*$%&|<>]"
SENT_HOSTS = 100_000
#: Prior weight, in documents, where hosts differ by no more than chance.
STRONGEST_PRIOR = 1e6


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Count the words that lie in a window found at least twice in the same text."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            def again(x: Column, k: Column) -> Column:
                before, after = F.get(s, k - 1)["h"], F.get(s, k + 1)["h"]
                return F.coalesce(before == x["h"], F.lit(False)) | F.coalesce(after == x["h"], F.lit(False))

            return F.sort_array(F.transform(F.filter(s, again), lambda x: x["i"]))

        def lengths(at: Column) -> Column:
            step = F.transform(at, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - p, F.lit(window))))
            return total(step)

        return let(let(ordered, starts), lengths)

    def count(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(w) - (window - 1)), lambda i: F.xxhash64(F.slice(w, i, window)))
        unique = lambda h: F.size(F.array_distinct(h)) == F.size(h)
        return F.when(F.size(w) <= window, F.lit(0).cast("long")).otherwise(
            let(hashes, lambda h: F.when(unique(h), F.lit(0).cast("long")).otherwise(covered(h)))
        )

    return let(words, count)


def repeated_lines(text: Column) -> Column:
    """Count the lines holding a word that equal an earlier line."""
    with_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(with_word, lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))


def rule_measures(text: Column) -> Column:
    """A struct with a text's measures: words, their characters, symbols and repetition."""
    return let(
        white_space_words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            repeated_lines(text).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        ),
    )


def fails_rules(measures: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (measures["n_words"] < MIN_WORDS) | (
        100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * measures["n_words"]
    )


def host_rates(documents: DataFrame) -> DataFrame:
    """Failure rate per host, shrunk with a beta prior fitted to all hosts.

    ``documents`` has the columns host and failed. The prior's mean is the
    corpus-wide rate; its weight follows from how much more the hosts' rates vary
    than documents drawn at random would make them (method of moments).
    """
    hosts = documents.groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures")
    )
    rate = F.col("failures") / F.col("documents")
    mean = F.sum("failures") / F.sum("documents")
    prior = (
        hosts.agg(
            mean.alias("mean"),
            F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
            F.avg(1 / F.col("documents")).alias("per_document"),
        )
        .select("mean", (F.col("mean") * (1 - F.col("mean"))).alias("chance"), "spread", "per_document")
        .select(
            "mean",
            F.col("chance").alias("chance"),
            F.greatest(F.col("spread") - F.col("chance") * F.col("per_document"), F.lit(0.0)).alias("between"),
        )
        .select(
            "mean",
            F.when(F.col("between") * STRONGEST_PRIOR <= F.col("chance"), F.lit(STRONGEST_PRIOR))
            .otherwise(F.greatest(F.col("chance") / F.col("between") - 1, F.lit(0.0)))
            .alias("weight"),
        )
        .select(F.struct("mean", "weight").alias("prior"))
    )
    return hosts.withColumn("prior", prior.scalar()).select(
        "host",
        "documents",
        "failures",
        ((F.col("failures") + F.col("prior.mean") * F.col("prior.weight")) / (F.col("documents") + F.col("prior.weight"))).alias(
            "rate"
        ),
    )


def judge(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    max_host_rate: float = MAX_HOST_RATE,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Every input row as the struct ``row``, with its measures, ``base_failed`` and ``kept``.

    ``row`` holds the given ``columns``, or all of them.
    """
    measured = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns]).alias("row"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.col(host).isNull().alias("no_host"),
        rule_measures(text_of(text)).alias("measures"),
    ).select("row", F.struct("no_host", "host").alias("host"), "measures", fails_rules(F.col("measures")).alias("failed"))
    measured = stored(measured, "measured-documents")
    over = host_rates(measured.select("host", "failed")).where(F.col("rate") > max_host_rate)
    rejected = stored(over.select("host", F.lit(True).alias("host_rejected")), "rejected-hosts")
    return measured.join(sent_if_small(rejected, SENT_HOSTS), "host", "left").select(
        "row",
        "measures",
        F.col("failed").alias("base_failed"),
        (~F.col("failed") & F.col("host_rejected").isNull()).alias("kept"),
    )


def keep_good(docs: DataFrame, text: str = "text", host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The rows that pass both their own rules and their host's verdict, unchanged."""
    return judge(docs, text, host, max_host_rate).where("kept").select("row.*")
