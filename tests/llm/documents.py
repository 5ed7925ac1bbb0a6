"""Small documents tables for the tests. All texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words long, key string, row string"


def frame(spark, texts, sources=None, ids=None):
    """Documents with the given texts, and extra columns whose names operators use themselves."""
    ids = ids or range(len(texts))
    sources = sources or ["site"] * len(texts)
    rows = [(i, t, "en", s, None if t is None else len(t), -1, "k", "r") for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(words, seed, vocabulary=5000):
    """Random words, a sentence end about every tenth."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" + rng.choice(["."] + [""] * 9) for _ in range(words))


#: Texts that often break text code.
ODD = [None, "", "   ", "\n\n", "word", "a\tb\x0bc\r\nd", "é ü 漢字  x", "same text here", "same text here", "x" * 50_000]
