"""Exact copies, hash trees and aligned tokenizers against plain Python versions."""

import collections
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from auditlens.llm import exact_dedup, merkle, token_alignment
from auditlens.llm.columns import lower_ascii
from tests.llm.documents import ODD, frame, prose

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of tokenizers")


def _lowered(text):
    return (text or "").encode().lower().decode()  # bytes lower A-Z only


@pytest.mark.parametrize("weak_draws", [0, 2])
def test_copies_are_grouped_as_by_their_texts(spark, weak_draws):
    long = prose(4000, 1)
    texts = [*ODD, long, long.upper(), long + " ", "É", "é", "x" * 9000, "x" * 9001, None, "a. " * 3000, "A. " * 3000, long[:-1]]
    ids = [*range(len(texts) - 2), 3, None]

    def identify(chunk, draw):
        """Identifiers that clash in the first draws, as real ones may."""
        return F.encode(F.length(chunk).cast("string"), "utf-8") if draw < weak_draws else exact_dedup.draw_identifier(chunk, draw)

    groups = collections.defaultdict(list)
    for i, text in zip(ids, texts):
        groups[_lowered(text)].append(i)
    expected = collections.Counter()
    for text in groups.values():
        keep = max((i for i in text if i is not None), default=None)
        expected.update((i, keep, len(text), i == keep) for i in text)
    docs = frame(spark, texts, ids=ids).repartition(3)
    found = exact_dedup.group_copies(docs, identify=identify)
    assert collections.Counter(found.select("row.doc_id", "keep_id", "group_size", "kept").collect()) == expected
    assert found.select("row.*").columns == [c for c in docs.columns if c != "text"]


def test_one_of_repeated_rows_stays(spark):
    found = exact_dedup.group_copies(frame(spark, ["same"] * 300, ids=[7] * 300)).collect()
    assert sum(r.kept for r in found) == 1 and {(r.keep_id, r.group_size) for r in found} == {(7, 300)}
    assert exact_dedup.group_copies(frame(spark, [])).count() == 0


def test_chunks_join_to_the_text(spark):
    texts = [t for t in ODD if t] + [prose(5000, 3), "漢字。" * 5000]
    found = frame(spark, texts).select("text", exact_dedup.chunks(lower_ascii(F.col("text"))).alias("chunks")).collect()
    assert all("".join(r.chunks) == _lowered(r.text) and max(map(len, r.chunks)) <= exact_dedup.LONGEST for r in found)


def _sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _tree(nodes):
    """The root, and for each node what stands beside it and its ancestors."""
    beside, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            other = at ^ 1
            beside[i].append(nodes[other] if other < len(nodes) else "")
            place[i] = at // 2
        nodes = [_sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], beside


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_proofs_match_a_plain_tree(spark, levels):
    langs = ["en"] * 37 + [None] + [""] * 2 + ["zh"] * 9 + ["é"] * 5
    rows = [(i * 7 % 101, lang, None if i % 5 == 0 else f"text {i} é") for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = collections.defaultdict(list)
    for row in sorted(rows):
        groups[row[1]].append((row[0], _sha(*map(field, row))))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _tree([leaf for _, leaf in groups[lang]]) for lang in order}
    root, tops = _tree([trees[lang][0] for lang in order])
    expected = {}
    for lang, top in zip(order, tops):
        for (key, leaf), beside in zip(groups[lang], trees[lang][1]):
            expected[key] = (leaf, trees[lang][0], root, "".join(beside + top), root)

    manifest = merkle.build(docs, ["doc_id", "lang", "text"], keep=["doc_id"], levels=levels)
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step.left, step.right)), "")
    found = merkle.proofs(manifest).select(
        "row.doc_id", "leaf", "subroot", "root", siblings, merkle.fold(F.col("leaf"), F.col("path"))
    )
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected and manifest.root == root


def test_trees_of_one_row_and_of_none(spark):
    one = merkle.build(frame(spark, [None]), ["text"])
    assert one.root == _sha("-")
    assert [(r.leaf, r.path) for r in merkle.proofs(one).collect()] == [(_sha("-"), [])]
    none = merkle.build(frame(spark, []), ["text"])
    assert none.root is None and merkle.proofs(none).count() == 0
    repeated = merkle.proofs(merkle.build(frame(spark, ["x"] * 3, ids=[1] * 3), ["doc_id", "text"]))
    assert repeated.where(merkle.fold(F.col("leaf"), F.col("path")) == F.col("root")).count() == 3


STRANGE = [
    *ODD, " ", "end ", "  two  spaces ", "a \n\n b", "x　 y", "it's 2024!? a<|endoftext|>b </s>", "a▁b", "tab\t x \n\n  y",
    "naïve façade — «quoted» 🙂 🙂🙂", "a\x00b \x1c c", prose(400, 2), "internationalisation " * 30, "é   z",
]


def _align(text, tokenizers):
    """Token ids and links of a whole text, token by token."""
    if not text:
        return [], [], [], ""
    a = tokenizers.a.encode(" " + text, add_special_tokens=False).ids
    b = tokenizers.b.encode(text)
    ends = []
    for ids, names in ((a, tokenizers.a_bytes), (b, tokenizers.b_bytes)):
        if b"".join(names[i] for i in ids) != (" " + text).encode():
            return [], [], [], ""
        sizes = [len(names[i]) for i in ids]
        ends.append([sum(sizes[: k + 1]) for k in range(len(ids))])
    starts = [[0, *e[:-1]] for e in ends]
    links = [
        (i, j)
        for i, s, e in zip(a, starts[0], ends[0])
        for j, s2, e2 in zip(b, starts[1], ends[1])
        if s < e2 and s2 < e
    ]
    groups, done = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        inside = [
            ",".join(str(i) for i, e in zip(ids, es) if done < e <= end) for ids, es in zip((a, b), ends)
        ]
        groups.append("|".join(inside))
        done = end
    return a, b, links, ";".join(groups)


@needs_tokenizers
@pytest.mark.parametrize("sent_pairs", [10, 1_000_000])
def test_alignment_matches_whole_texts(spark, sent_pairs):
    paths = [os.path.join(TOKENIZERS, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    tokenizers = token_alignment.Tokenizers(*token_alignment._models(*paths))
    texts = STRANGE + [prose(50, 20 + i) for i in range(20)]
    plain = [_align(t, tokenizers) for t in texts]
    counts = collections.Counter(pair for _, _, links, _ in plain for pair in set(links))
    best = collections.Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    aligned = token_alignment.align(frame(spark, texts), *paths)
    found = token_alignment.with_pair_counts(aligned, *paths, sent_pairs=sent_pairs).collect()
    assert len(found) == len(texts)
    for r in found:
        a, b, links, groups = plain[r.doc_id]
        assert r.groups == groups, texts[r.doc_id]
        assert (r.n_a, r.n_b, r.n_links, r.n_groups) == (len(a), len(b), len(links), len(groups.split(";")) * (groups != ""))
        assert r.n_best == sum(counts[p] == best[p[0]] for p in links)
        assert r.count_sum == sum(counts[p] for p in links)


@needs_tokenizers
def test_nothing_to_align(spark):
    paths = [os.path.join(TOKENIZERS, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert token_alignment.with_pair_counts(token_alignment.align(frame(spark, []), *paths), *paths).count() == 0
