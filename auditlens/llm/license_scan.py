"""Find licence notices in documents.

Two scans work together. Named phrases ("apache license") are found word by word.
Notices are found by an exact set-similarity join: a passage of up to twice the longest
template's words, line ends or not, matches a template when it holds at least ``MIN_CONTAINMENT`` of the template's
distinct words. Texts are compared in overlapping blocks, so every such passage lies
whole in one. Words are ordered by how many documents hold them, rarest first; a block and a
template can only reach the threshold if their prefixes in that order share a word (prefix
filter), if the block has enough words (length filter), and if enough words remain after
the first shared one (positional filter). Candidates are then counted exactly, so the
filters save work and lose no match.

Templates resemble each other, so one notice can match several. Of the matches that share
a word of the text, the best stays; all others are kept. This is settled within stretches of the
text and then across their borders, so that the work grows with a text's length, not its square.

Only Spark's built-in functions run, and the texts are read once. Words that no
template holds cannot add to an overlap, so each text is reduced to its template
words and their places, and written to the session's shared folder before the join.

Defined cases: a NULL text is empty and has no words; repeated rows each get a
result; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.columns import let, lower_ascii, text_of
from auditlens.session import new_work_dir

#: Phrases whose words stand one after another, and the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Licence notices, and the label each gives.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "this work is licensed under the gnu general public license version 2": "gpl-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under the bsd 3 clause license": "bsd-3-clause",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "you may not use this file except in compliance with the license": "apache-2.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "all rights reserved no part may be reproduced without written permission": "all-rights-reserved",
}
MIN_CONTAINMENT = 0.8
#: Matches are first settled within stretches of so many times the passage length.
STRETCH = 16

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    words: tuple[str, ...]
    label: str

    def needed(self, containment: float) -> int:
        return math.ceil(round(containment * len(self.words), 9))


def _words(lowered: Column) -> Column:
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def _phrase_starts(words: Column, phrase: str) -> Column:
    first, *rest = phrase.split()

    def start(word: Column, i: Column) -> Column:
        found = word == first
        for k, other in enumerate(rest, 1):
            found = found & F.coalesce(F.get(words, i + k) == other, F.lit(False))
        return F.when(found, i.cast("long"))

    return F.array_compact(F.transform(words, start))


def _measure(lowered: Column, vocabulary: Column) -> Column:
    """Word count, phrase places, and the template words with their places."""
    none = F.array().cast("array<long>")
    possible = F.greatest(*[
        F.forall(F.array(*map(F.lit, phrase.split())), lambda w: F.contains(lowered, w)) for phrase in PHRASES
    ])

    def mark(word: Column, at: Column) -> Column:
        return F.when(F.array_contains(vocabulary, word), F.struct(at.alias("at"), word.alias("word")))

    return let(
        _words(lowered),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            *[F.when(possible, _phrase_starts(words, p)).otherwise(none).alias(label) for p, label in PHRASES.items()],
            F.array_compact(F.transform(words, mark)).alias("marks"),
        ),
    )


def scan(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    templates: dict[str, str] = TEMPLATES,
    containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """One row per document: its word count, phrase places, labels and best containment.

    ``score`` is the largest share of a template's words found in one passage; a phrase
    alone counts as 0.5.
    """
    spark = docs.sparkSession
    known = [Template(tuple(dict.fromkeys(t.split())), label) for t, label in templates.items()]
    vocabulary = sorted({w for t in known for w in t.words})
    least = min(t.needed(containment) for t in known)
    span = 2 * max(len(t.split()) for t in templates)
    folder = new_work_dir(spark, "license-scan")
    (
        docs.select(
            F.col(key).alias("key"),
            let(lower_ascii(text_of(text)), lambda t: _measure(t, F.array(*map(F.lit, vocabulary)))).alias("m"),
        )
        .select("key", "m.*", F.monotonically_increasing_id().alias("row"))
        .write.parquet(folder)
    )
    measured = spark.read.parquet(folder)

    # At most one row per template word.
    counts = dict(
        measured.select(F.explode(F.array_distinct("marks.word")).alias("word")).groupBy("word").count().collect()
    )
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    best = _matches(_blocks(measured, least, span), known, order, containment, least, span)

    base = F.concat(*[F.col(f"`{label}`") for label in PHRASES.values()])
    base_labels = [F.when(F.size(F.col(f"`{label}`")) > 0, F.lit(label)) for label in PHRASES.values()]
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    found = F.array_compact(F.array(*base_labels))
    return measured.join(best, "row", "left").select(
        F.col("key").alias(key),
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base).alias("first_word"),
        F.array_max(base).alias("last_word"),
        joined(found).alias("base_labels"),
        joined(F.concat(found, F.coalesce(F.col("notice_labels"), F.array().cast("array<string>")))).alias("labels"),
        F.greatest(F.coalesce("share", F.lit(0.0)), F.when(F.size(base) > 0, F.lit(0.5)).otherwise(F.lit(0.0))).alias("score"),
    )


def _blocks(measured: DataFrame, least: int, span: int) -> DataFrame:
    """Runs of template words, each overlapping the next by ``span``, that have enough distinct ones."""
    last = F.floor(F.greatest(F.size("marks") - 1, F.lit(0)) / span).cast("int")
    runs = F.transform(F.sequence(F.lit(0), last), lambda b: F.slice("marks", b * span + 1, F.lit(2 * span)))
    blocks = measured.select("row", F.posexplode(runs).alias("block", "marks"))
    return blocks.where(F.size(F.array_distinct("marks.word")) >= least)


def _places(marks: Column, template_words: Column, span: int) -> Column:
    """For each template word in the text: that word, and the places of all the template's words from there on.

    Only the first place of each word counts, and none beyond ``span``.
    """

    def used(begin: Column) -> Column:
        near = lambda m: (m["at"] >= begin["at"]) & (m["at"] < begin["at"] + span)
        first = lambda word: F.array_min(F.transform(F.filter(marks, lambda m: near(m) & (m["word"] == word)), lambda m: m["at"]))
        return F.struct(begin["word"].alias("begin"), F.array_compact(F.transform(template_words, first)).alias("used"))

    return F.transform(F.filter(marks, lambda m: F.array_contains(template_words, m["word"])), used)


def _best_of_each_place(matches: Column) -> Column:
    """Go through matches from the best on, and keep those that share no word of the text with one kept."""
    kept = lambda chosen, m: ~F.exists(chosen, lambda c: F.arrays_overlap(c["used"], m["used"]))
    return F.aggregate(
        F.reverse(F.array_sort(matches)),
        F.filter(matches, lambda m: F.lit(False)),
        lambda chosen, m: F.when(kept(chosen, m), F.concat(chosen, F.array(m))).otherwise(chosen),
    )


def _settled(matches: DataFrame, by: Column) -> DataFrame:
    """The matches that stay once those with the same row and ``by`` are settled."""
    grouped = matches.groupBy("row", by.alias("by")).agg(F.collect_set("match").alias("matches"))
    return grouped.select("row", F.explode(_best_of_each_place(F.col("matches"))).alias("match"))


def _matches(
    blocks: DataFrame, known: list[Template], order: list[str], containment: float, least: int, span: int
) -> DataFrame:
    """Per document row, the labels of the notices it holds and the best containment."""
    place = {w: i for i, w in enumerate(order)}
    prefixes, leading = [], set()
    for number, t in enumerate(known):
        words, needed = sorted(t.words, key=place.get), t.needed(containment)
        leading.update(words[: len(words) - needed + 1])
        for i, word in enumerate(words[: len(words) - needed + 1]):
            prefixes.append(
                F.struct(
                    F.lit(word).alias("word"),
                    F.lit(number).alias("template"),
                    F.lit(len(words) - i).alias("template_left"),
                    F.lit(needed).alias("needed"),
                    F.array(*map(F.lit, words)).alias("template_words"),
                    F.lit(t.words[0]).alias("opening"),
                    F.lit(t.label).alias("label"),
                )
            )
    index = blocks.sparkSession.range(1).select(F.inline(F.array(*prefixes)))
    ordered = blocks.withColumn("words", F.array_intersect(F.array(*map(F.lit, order)), F.col("marks.word")))
    prefix = F.array_intersect(F.slice("words", 1, F.size("words") - (least - 1)), F.array(*map(F.lit, sorted(leading))))
    left = F.size("words") - F.array_position("words", F.col("word")) + 1
    overlap = F.size(F.array_intersect("words", "template_words"))
    candidates = (
        ordered.select("*", F.explode(prefix).alias("word"))
        .join(F.broadcast(index), "word")
        .where((F.least(F.col("template_left"), left) >= F.col("needed")) & (overlap >= F.col("needed")))
        .dropDuplicates(["row", "block", "template"])
    )
    size = F.size("template_words")
    match = F.struct(
        (F.size("used") / size).alias("share"),
        size.alias("size"),
        (F.array_min("used") - F.array_max("used")).alias("closeness"),
        (F.col("begin") == F.col("opening")).alias("in_order"),
        "label",
        "used",
    )
    places = _places(F.col("marks"), F.col("template_words"), span)
    found = (
        candidates.select("row", "label", "needed", "template_words", "opening", F.inline(places))
        .where(F.size("used") >= F.col("needed"))
        .select("row", match.alias("match"))
    )
    stretch = STRETCH * span
    begin = F.array_min("match.used")
    within = _settled(found, F.floor(begin / stretch))
    # A passage is shorter than ``span``, so only those this close to a border can meet across it.
    border = F.floor((begin + span) / stretch)
    near = F.pmod(begin + span, F.lit(stretch)) < 2 * span
    kept = within.where(~near).unionByName(_settled(within.where(near), border))
    return kept.groupBy("row").agg(F.collect_set("match.label").alias("notice_labels"), F.max("match.share").alias("share"))
