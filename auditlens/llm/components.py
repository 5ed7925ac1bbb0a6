"""Connected components of a graph whose links are a table.

Alternates two steps until nothing changes: every node hands its larger neighbours to the
least node it knows, then does the same with the smaller ones. Each step keeps the
components, and the links shrink to one star around each component's least node, within
a number of rounds that grows with the logarithm of the graph. Links stay in Spark and
are written to the session's checkpoint folder after each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.session import shared_root


def _to_least(near: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of ``a`` to the least node among them and ``a``."""
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    handed = near.where(F.col("b") > F.col("a")) if larger else near
    moved = handed.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is its least node."""
    shared_root(links.sparkSession)
    links = (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    )
    measure = [F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")), F.lit(0))]
    before = links.agg(*measure).first()
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_least(_to_least(both, larger=True), larger=False).checkpoint()
        now = links.agg(*measure).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
