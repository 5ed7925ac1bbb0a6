"""Find exact copies among documents by their chunks, so that each text moves once at most.

Every text is cut where its own content says so: at the first sentence or line end after
``SHORTEST`` characters, or after ``LONGEST`` at the latest. Distinct chunks are then
gathered once, and it is verified that no two of them drew the same identifier; if any did,
all identifiers are drawn anew. From there on a document is its recipe, the ordered list
of its chunks' identifiers. Two texts are equal exactly when their recipes are, and only
recipes are grouped and joined.

Capital letters A-Z equal a-z; nothing else is normalised. Of equal texts, the row with the
largest key stays.

Defined cases: a NULL text equals an empty one; of rows that share text and key, one
stays; a NULL key stays only where no copy has a key; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.columns import lower_ascii, text_of
from auditlens.llm.stored import stored

SHORTEST = 512
LONGEST = 4096
#: A group of copies is spread over so many parts before its rows meet the verdict.
PARTS = 64

_CHUNK = rf"(?s).{{{SHORTEST - 1},{LONGEST - 2}}}?[.!?\n]|.{{1,{LONGEST}}}"


def chunks(text: Column) -> Column:
    """The text's chunks in order; joined, they give the text."""
    return F.regexp_extract_all(text, F.lit(_CHUNK), F.lit(0))


def draw_identifier(chunk: Column, draw: int) -> Column:
    """A chunk's 128-bit identifier in a given draw."""
    return F.unhex(F.md5(F.concat(F.lit(f"{draw}:"), chunk).cast("binary")))


def _verified_draw(texts: DataFrame, identify: Callable[[Column, int], Column]) -> int:
    """The first draw in which all distinct chunks have distinct identifiers."""
    distinct = texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    for draw in count():
        named = distinct.select(identify(F.col("chunk"), draw).alias("id"), "chunk").distinct()
        if named.groupBy("id").count().where("count > 1").isEmpty():
            return draw


def group_copies(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    identify: Callable[[Column, int], Column] = draw_identifier,
) -> DataFrame:
    """One row per document: ``row`` with its columns but the text, ``keep_id``, ``group_size`` and ``kept``."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text))
    texts = docs.select(others.alias("row"), lower_ascii(text_of(text)).alias("text"))
    draw = _verified_draw(texts, identify)
    recipe = F.transform(chunks(F.col("text")), lambda chunk: identify(chunk, draw))
    recipes = stored(texts.select("row", recipe.alias("recipe"), F.monotonically_increasing_id().alias("at")), "recipes")
    recipes = recipes.withColumn("part", F.col("at") % PARTS)

    best = F.max(F.struct(F.col("row").getField(key).alias("id"), "at"))
    parts = recipes.groupBy("recipe", "part").agg(best.alias("best"), F.count(F.lit(1)).alias("size"))
    groups = parts.groupBy("recipe").agg(F.max("best").alias("best"), F.sum("size").alias("size"))
    verdicts = parts.select("recipe", "part").join(groups, "recipe")
    return recipes.join(verdicts, ["recipe", "part"]).select(
        "row",
        F.col("best.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("at") == F.col("best.at")).alias("kept"),
    )
