"""Quality rules, licence scans and sharding against plain Python versions."""

import collections
import re

import pytest
from pyspark.sql import functions as F

from auditlens.llm import license_scan, quality_rules, sharding
from tests.llm.documents import ODD, frame, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text):
    words = WORD.findall(text or "")
    places = collections.defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_match_a_plain_count(spark):
    texts = [*ODD, "a b c d e f g h " * 5, "one two\none two\n\nthree $#|", prose(300, 1) + " " + prose(300, 1), "z " * 30]
    judged = quality_rules.judge(frame(spark, texts)).select("row.doc_id", "measures.*").collect()
    assert len(judged) == len(texts)
    for r in judged:
        assert tuple(r)[1:] == _measures(texts[r.doc_id]), texts[r.doc_id]


def test_a_poor_host_takes_its_documents_along(spark):
    texts = ["short"] * 45 + [prose(50, i) for i in range(55)]
    sources = ["bad"] * 45 + ["bad"] * 5 + ["good"] * 50
    docs = frame(spark, texts, sources)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(50, 100))


def test_few_documents_do_not_condemn_a_host(spark):
    texts = ["short", prose(50, 0)] + [prose(50, i) for i in range(1, 99)]
    docs = frame(spark, texts, [None, None] + [f"site{i % 7}" for i in range(98)])
    assert quality_rules.keep_good(docs).count() == 99


def test_a_notice_is_found_despite_a_missing_word(spark):
    texts = [
        "Text.\nLicensed under the Apache License, Version 2.0.",
        "Released under an MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining one copy of this software",
        "cc by CC-BY by",
        *ODD,
    ]
    found = {r.doc_id: r for r in license_scan.scan(frame(spark, texts)).collect()}
    assert (found[0].n_base, found[0].first_word, found[0].labels, found[0].score) == (1, 4, "apache,apache-2.0", 1.0)
    assert (found[1].labels, found[1].score) == ("mit", 0.8)
    assert (found[2].base_labels, found[2].labels) == ("", "mit")
    assert (found[3].n_base, found[3].first_word, found[3].last_word) == (2, 0, 2)
    assert all(found[i].labels == "" and found[i].first_word is None for i in range(4, len(texts)))


def test_notices_are_found_across_line_ends_and_side_by_side(spark):
    filler = prose(200, 1)
    texts = [
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided",
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU",
        f"{filler} Licensed under the BSD 3-Clause License. Licensed under CC BY-NC 4.0. {filler}",
        f"{filler} Licensed under CC BY-NC 4.0 {filler} the of and " * 3,
        "This work is licensed under the GNU General Public License, version 3.",
    ]
    found = {r.doc_id: r.labels for r in license_scan.scan(frame(spark, texts)).collect()}
    assert found == {0: "bsd", 1: "gpl", 2: "bsd-3-clause,cc-by,cc-by-nc-4.0", 3: "cc-by,cc-by-nc-4.0", 4: "gpl,gpl-3.0"}


def test_every_containment_above_the_threshold_is_found(spark):
    words = "licensed under the apache license version 2 0 mit released".split()
    texts = [" ".join(w for k, w in enumerate(words) if mask >> k & 1) for mask in range(0, 1 << len(words), 3)]
    found = {r.doc_id: r.score for r in license_scan.scan(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        have = set(text.split())
        best = max(len(have & set(t.split())) / len(set(t.split())) for t in license_scan.TEMPLATES)
        assert (found[i] >= 0.8) == (best >= 0.8) and (best < 0.8 or found[i] == pytest.approx(best)), text


def test_templates_of_any_length_match_their_copies(spark):
    long = " ".join(f"word{i}" for i in range(60))
    found = license_scan.scan(frame(spark, [f"before {long} after"]), templates=license_scan.TEMPLATES | {long: "long"}).first()
    assert (found.labels, found.score) == ("long", 1.0)


def test_notices_are_settled_across_the_borders_of_stretches(spark):
    """Each text holds one notice, which lies elsewhere in each and also resembles other templates."""
    notice = "This work is licensed under the GNU General Public License, version 3."
    texts = [f"{'x ' * (600 + i)}{notice} y" for i in range(0, 60, 3)]
    found = license_scan.scan(frame(spark, texts)).collect()
    assert {(r.labels, r.score) for r in found} == {("gpl,gpl-3.0", 1.0)}
    repeated = license_scan.scan(frame(spark, ["Licensed under the Apache License, Version 2.0. " * 300])).first()
    assert (repeated.labels, repeated.n_base) == ("apache,apache-2.0", 300)


def test_added_shards_take_rows_only_into_themselves(spark):
    keys = spark.range(20_000)
    placed = keys.select(*(sharding.shard_of(F.col("id"), sharding.balanced_tree(n)).alias(f"of{n}") for n in range(8, 13))).toPandas()
    for n in range(9, 13):
        moved = placed[f"of{n}"] != placed[f"of{n - 1}"]
        assert set(placed[f"of{n}"][moved]) == {n - 1} and 20_000 / n * 0.8 < moved.sum() < 20_000 / n * 1.2
    clashing = keys.select("id", *(F.lit(-1).alias(c) for c in ("bin", "start", "rows", "place", "key", "row", "slot", "_start")))
    out = sharding.assign(clashing, "id", sharding.balanced_tree(8)).toPandas()
    assert (out[["bin", "start", "rows", "place", "key", "row", "_start"]] == -1).all(axis=None) and out.slot.min() == 0


def test_shards_are_even_and_a_new_one_only_takes(spark):
    tree = sharding.balanced_tree(8)
    rows = spark.range(20_000).withColumn("grown", sharding.shard_of(F.col("id"), sharding.with_new_shard(tree)))
    placed = sharding.assign(rows, "id", tree, bins=16).toPandas()
    sizes = placed.groupby("shard").size()
    assert len(sizes) == 8 and sizes.min() > 2200 and sizes.max() < 2800
    for _, slots in placed.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert set(placed.grown[placed.grown != placed["shard"]]) == {8}


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, [])
    assert quality_rules.keep_good(none).count() == license_scan.scan(none).count() == 0
    assert sharding.assign(none, "doc_id", sharding.balanced_tree(8)).count() == 0
