"""Removal of repeated lines, passages and near copies, and of benchmark passages."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from auditlens.llm import decontamination, line_dedup, near_dedup, substring_dedup
from tests.llm.documents import ODD, frame, prose


def test_a_line_on_many_sites_goes_and_a_local_one_stays(spark):
    shared, local = "read our terms of use here", "only this site says so often"
    texts = [f"{shared}\nown line number {i} of this text\n{local}" for i in range(10)] + [None, ""]
    sites = [f"site{i}" for i in range(8)] + ["site0", "site1", None, None]
    docs = frame(spark, [t if i < 8 or not t else f"{local} x\n" + t for i, t in enumerate(texts)], sites)
    out = {r.doc_id: r for r in line_dedup.remove_boilerplate(docs, min_sites=8).collect()}
    assert len(out) == 12 and out[10].text is None and out[11].text == ""
    assert all(shared not in out[i].text and f"own line number {i}" in out[i].text for i in range(10))
    assert all(f"{local} x" in out[i].text for i in (8, 9))
    few = line_dedup.remove_boilerplate(docs, min_sites=9)
    assert few.where("removed_lines > 0").count() == 0


def test_short_lines_go_when_twice_as_many_sites_carry_them(spark):
    texts = [f"All rights reserved.\n\n{'Home' if i else 'Start'}\ntext {i}" for i in range(16)]
    out = line_dedup.remove_boilerplate(frame(spark, texts, [f"site{i}" for i in range(16)]), min_sites=8).collect()
    assert {r.doc_id: r.text for r in out} == {i: f"\n{'Home' if i else 'Start'}\ntext {i}" for i in range(16)}


def _without_repeats(texts):
    first, out = {}, {}
    for d, text in enumerate(texts):
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), d) != d:
                gone.update(range(i, i + 13))
        out[d] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def test_repeated_passages_match_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(substring_dedup, "RANGE_BYTES", 10_000)
    passage = prose(60, 7)
    texts = ODD + [f"{prose(40, i)} {passage} {prose(20, 100 + i)}" for i in range(40)] + [passage, "a " * 40, "a " * 40]
    got = {r.doc_id: tuple(r)[1:] for r in substring_dedup.remove_repeats(frame(spark, texts)).collect()}
    assert got == _without_repeats(texts)
    assert substring_dedup.remove_repeats(frame(spark, [])).count() == 0


def test_sketch_cells_tell_windows_apart_at_any_size():
    hashes = np.sort(np.random.default_rng(1).integers(0, 1 << 64, 100_000, dtype=np.uint64))
    for text_bytes in (0, 10**9, 10**12, 10**14):
        layout = substring_dedup._Layout.of(text_bytes)
        # As close together as the windows of this much text, one in six bytes.
        close = hashes // np.uint64(max(1, text_bytes // 6 // len(hashes)))
        chunk = substring_dedup._Chunk(close, *[close[:0]] * 4)
        part, cell = chunk.cells(layout)
        assert part.max() < layout.ranges and cell.max() < layout.cells
        place = part * layout.cells + cell
        assert (np.diff(place) >= 0).all()
        assert len(np.unique(place)) > 0.9 * len(hashes)


def test_messages_grow_in_proportion_to_the_text():
    for text_bytes in (10**12, 10**13, 10**14, 10**15):
        layout = substring_dedup._Layout.of(text_bytes)
        assert text_bytes / 6 / (layout.chunks * layout.ranges) > 7


def _edited(text, changes, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_groups_match_all_pairs(spark):
    base = prose(200, 3)
    texts = ODD + [base, base.upper()] + [_edited(base, i % 12, i) for i in range(60)] + [prose(200, 50 + i) for i in range(20)]
    sets = []
    for t in texts:
        words = (t or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_duplicates_of_nothing(spark):
    assert near_dedup.near_duplicates(frame(spark, [])).count() == 0


def test_edited_benchmark_passages_are_found_and_clean_texts_are_not(spark):
    items = [prose(40, i) for i in range(5)] + [None, "", "too short"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{prose(100, 60)} {items[0]} {prose(50, 61)}", _edited(items[1], 5, 1), items[2].upper() + " " + items[3]]
    docs = frame(spark, texts + [prose(300, 70 + i) for i in range(20)] + ODD)
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2), (2, 3)}
    whole = next(r for r in found if r.item_id == 0)
    assert (whole.score, whole.first_word, whole.last_word) == (1.0, 100, 139)
    assert decontamination.without_leaks(docs, benchmark).count() == docs.count() - 3
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_edited_items_match_an_alignment_of_all_pairs(spark):
    # Made-up items and copies with random words replaced, left out and added; every item also has exact copies.
    rng = random.Random(11)
    items = [prose(size, 200 + i) for i, size in enumerate([9, 15, 15, 20, 20, 38])]
    texts = [item for item in items for _ in range(3)]
    for n in range(360):
        words = items[n % 6].split()
        for at in rng.sample(range(len(words)), round(0.2 * len(words))):
            words[at] = f"new{n}" if n % 4 else rng.choice(["", f"{words[at]} new{n}"])
        texts.append(f"{prose(10, 300 + n)} {' '.join(words)} {prose(10, 700 + n)}")
    hashes = decontamination._item_words(pa.array(texts + items))
    expected = {}
    for d, text in enumerate(hashes[: len(texts)]):
        for k, item in enumerate(hashes[len(texts) :]):
            if (score := decontamination.align(text, item)[0] / len(item)) >= decontamination.MIN_SCORE:
                expected[d, k] = score
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(frame(spark, texts), benchmark).collect()
    assert len(expected) > 370 and {(r.doc_id, r.item_id): r.score for r in found} == expected


def test_short_items_count_whole_and_long_ones_by_excerpts(spark):
    short, long = "seven words stand here in a row", prose(80, 5)
    benchmark = spark.createDataFrame([(0, short), (1, long), (None, prose(30, 6)), (3, "two words")], "item_id long, text string")
    half = " ".join(long.split()[20:60])
    texts = [f"x {short.upper()} y", "seven words stand here in some row", f"{prose(90, 7)} {half} z", prose(30, 6), "two words"]
    docs = frame(spark, texts, ids=[0, 1, 2, None, 4])
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.score) for r in found} == {(0, 0, 1.0), (2, 1, 0.5), (None, None, 1.0)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {1, 4}


def test_common_seeds_are_left_out_only_where_rare_ones_suffice(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "COMMON_DOCS", 10)
    common = "in the end of the day"
    some, only = f"{prose(34, 8)} {common}", " ".join([common] * 3)
    benchmark = spark.createDataFrame([(0, some), (1, only)], "item_id long, text string")
    items = decontamination._Items(decontamination._item_words(pa.array([some, only])), decontamination.MIN_SCORE)
    texts = [f"{prose(20, 900 + i)} {common}" for i in range(40)] + [_edited(some, 9, i) for i in range(9)] + [only]
    docs = frame(spark, texts)
    before = len(items.hashes)
    items.without_common(decontamination._common_seeds(docs.select(F.col("text").alias("_text")), items.hashes))
    assert before - len(items.hashes) == 4 and (items.seeds["item"] == 1).sum() == 16
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(i, 0) for i in range(40, 49)} | {(49, 1)}
