"""Token counts and packing against the tokenizer libraries, and the classifier's accuracy."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditlens.llm import convolution, packing, quality_classifier, token_counts
from tests.llm.documents import ODD, frame, prose

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of tokenizers")
TEXTS = [*ODD[:-1], " two  spaces ", "end ", "a<|endoftext|>b </s> it's 2024!?", "x   y\n\n z", "«quoted» — dash…", prose(3000, 1), "ab" * 3000]


@needs_tokenizers
def test_counts_equal_the_library_at_every_prefix(spark):
    import sentencepiece

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(2)
    mixed = ["".join(rng.choice("▁▁   ab,é漢\n🙂") for _ in range(rng.randrange(1, 12))) for _ in range(1500)]
    texts = [*TEXTS, "漢字かな交じり文" * 40, "▁", "a▁ ", "▁ ▁b", "a▁  b", *mixed]
    counts = token_counts.token_counts(frame(spark, texts), path, budget=5, keep_prefixes=True)
    for r in counts.withColumn("fit", token_counts.fitting(5)).collect():
        text = texts[r.doc_id] or ""
        data = text.encode()
        assert (r.n_bytes, r.n_tokens, r.fitting_bytes) == (len(data), len(library.encode(text)), r.fit), text
        assert len(r.prefix_bytes) == r.n_tokens and (not data or r.prefix_bytes[-1] == len(data))
        for n, end in list(enumerate(r.prefix_bytes, 1))[:50]:
            assert len(library.encode(data[:end].decode())) <= n, (text, n)
            after = data[end:].decode()[:1].encode()
            if after and n < r.n_tokens and r.prefix_bytes[n] > end:
                assert len(library.encode(data[: end + len(after)].decode())) > n - 1


@needs_tokenizers
def test_sequences_hold_every_token_once_and_in_order(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack(frame(spark, TEXTS).coalesce(1), path, size=256).toPandas()
    for i, text in enumerate(TEXTS):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2], text
        assert (own.doc_tokens == len(ids)).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 256
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]


def test_cuts_cost_no_more_than_any_other_plan():
    rng = random.Random(5)
    for _ in range(50):
        position = np.cumsum([0] + [rng.randrange(1, 9) for _ in range(12)])
        penalty = np.array([0] + [rng.choice([0, 3, 7]) for _ in range(12)])
        price = dict(zip(position.tolist(), penalty.tolist()))
        best = {0: 0}
        for p in position[1:].tolist():
            best[p] = min(c + 12 + price[p] for q, c in best.items() if p - q <= 12)
        cuts = packing.best_cuts(position, penalty, 12).tolist()
        assert max(np.diff(cuts)) <= 12
        assert sum(12 + price[c] for c in cuts[1:]) == best[position[-1]]


def test_a_text_scores_the_same_alone_and_among_others():
    weights = convolution.Weights.start(3)
    tables = convolution.pair_tables(weights)
    texts = [prose(60, i).encode()[: 7 * i] for i in range(60)]
    score = lambda chosen: convolution.score(
        np.frombuffer(b"".join(chosen), np.uint8), np.cumsum([0, *map(len, chosen)]), weights, tables
    ).tolist()
    assert score(texts) == [score([t])[0] for t in texts]


def test_the_classifier_learns_what_it_has_not_seen(spark):
    poor = lambda i: " ".join(w + random.Random(i).choice(["$$$", "###"]) for w in prose(60, i).split())
    texts = [prose(60, i) if i % 2 else poor(i) for i in range(600)] + ODD
    docs = frame(spark, texts)
    labels = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    weights = quality_classifier.train(docs, labels, "quality")
    scored = quality_classifier.score(docs, weights).withColumn("unseen", quality_classifier.held_out("doc_id")).toPandas()
    assert len(scored) == len(texts) and scored.score.between(0, 1).all()
    unseen = scored[scored.unseen & (scored.doc_id < 600)]
    assert ((unseen.score >= 0.7) == (unseen.doc_id % 2 == 1)).mean() > 0.95
    alone = [quality_classifier.score(docs.where(F.col("doc_id") == i), weights).first().score for i in (1, 2, 605)]
    assert alone == [scored.set_index("doc_id").score[i] for i in (1, 2, 605)]
    backwards = quality_classifier.score(docs.coalesce(1).orderBy(F.desc("doc_id")), weights).toPandas()
    assert backwards.set_index("doc_id").score.to_dict() == scored.set_index("doc_id").score.to_dict()
    untrained = quality_classifier.train(docs, labels.limit(0), "quality")
    assert set(quality_classifier.score(docs, untrained).toPandas().score) == {0.5}
