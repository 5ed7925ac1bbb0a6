"""A hash tree over a dataset's rows: one digest for all of it, and a proof for every row.

Rows are leaves. Those of one group stand in the order of their key and form a binary tree;
the groups' roots, in the order of the groups, form another, whose root stands for the whole
dataset. Any change to any row changes that root, and a row with its proof shows that it
belongs to the dataset without the other rows.

Only every ``LEVELS``-th level of a tree is stored, as a table. A stored node and the stored
nodes below it span an aligned subtree of at most ``2 ** LEVELS`` nodes. Proofs are read off
level by level: the nodes between two stored levels are computed again within one
row per subtree, give the siblings of all nodes below, and are dropped. So neither storage nor
any task grows with a group's size.

Defined cases: NULL fields hash unlike any value; NULL groups form a group, which comes first,
as do NULL keys; rows with equal keys stand in the order of their digests; an empty table
has no root and no proofs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from auditlens.llm.columns import let
from auditlens.llm.stored import sent_if_small, stored

LEVELS = 8
#: Row numbers are completed from one small row per task and group, sent to all tasks up to this many.
SMALL_ROWS = 200_000

_NO_PATH = "array<struct<left:string,right:string>>"


def digest(*texts: Column) -> Column:
    """SHA-256 of joined texts, as lower-case hex."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def leaf(fields: Sequence[Column]) -> Column:
    """A row's digest. Each field is given with its length, so that no two rows read alike."""
    texts = [f.cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def fold(start: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, start, lambda node, step: digest(step.left, node, step.right))


@dataclass(frozen=True)
class Manifest:
    """Stored levels of the groups' trees and of the tree over their roots, leaves first."""

    groups: list[DataFrame]
    top: list[DataFrame]
    root: str | None
    levels: int


def _numbered(nodes: DataFrame) -> DataFrame:
    """Each node's ``place`` in its tree, in the order of ``key``, and its tree's ``total``."""
    order = ["tree", "key", "node", "at"]
    nodes = stored(nodes.withColumn("at", F.monotonically_increasing_id()), "leaves")
    nodes = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    # The number holds the task in its upper bits and counts up within it.
    nodes = stored(nodes.withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    nodes = nodes.withColumn("task", F.shiftright("at", 33))
    tasks = nodes.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    tasks = tasks.select("tree", "task", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    numbered = nodes.join(sent_if_small(stored(tasks, "leaf-counts"), SMALL_ROWS), ["tree", "task"])
    return numbered.withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _subtrees(nodes: DataFrame, levels: int) -> DataFrame:
    """One row per aligned subtree: its ``nodes`` in order, and how many ``steps`` lead to its top."""
    fields = [c for c in nodes.columns if c not in ("tree", "total", "place")]
    grouped = nodes.groupBy("tree", F.shiftright("place", levels).alias("place")).agg(
        F.sort_array(F.collect_list(F.struct("place", *fields))).alias("nodes"),
        F.max("total").alias("total"),
    )
    height = F.when(F.col("total") > 1, F.length(F.bin(F.col("total") - 1))).otherwise(0)
    return grouped.withColumn("steps", F.least(height, F.lit(levels)))


def _parents(level: Column) -> Column:
    firsts = F.filter(level, lambda node, i: i % 2 == 0)
    return F.transform(firsts, lambda node, i: digest(node, F.coalesce(F.get(level, 2 * i + 1), F.lit(""))))


def _levels() -> Column:
    """All levels of a subtree, from its stored nodes to its top."""
    stored_level = F.array(F.transform("nodes", lambda n: n.node))
    grow = lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1))))
    return F.aggregate(F.array_repeat(F.lit(0), F.col("steps")), stored_level, grow)


def _stored_levels(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The leaves and every ``levels``-th level above them, up to the roots."""
    tables = [_numbered(leaves)]
    size = tables[0].agg(F.max("total")).first()[0] or 0
    while size > 1:
        above = _subtrees(tables[-1], levels).select(
            "tree",
            "place",
            F.ceil(F.col("total") / (1 << levels)).cast("long").alias("total"),
            F.get(F.element_at(_levels(), -1), F.lit(0)).alias("node"),
        )
        tables.append(stored(above, "tree-level"))
        size = -(-size // (1 << levels))
    return tables


def build(
    docs: DataFrame,
    fields: Sequence[str],
    key: str = "doc_id",
    group: str = "lang",
    keep: Sequence[str] = (),
    levels: int = LEVELS,
) -> Manifest:
    """Hash the ``fields`` of every row into a tree per group and a tree over the groups.

    The columns named by ``keep`` are stored beside the leaves and come back with the proofs.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"),
        leaf([F.col(c) for c in fields]).alias("node"),
        F.struct(F.lit(0).alias("_"), *keep).alias("row"),
    )
    groups = _stored_levels(leaves, levels)
    roots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node", F.col("tree").alias("row"))
    top = _stored_levels(roots, levels)
    root = top[-1].select("node").first()
    return Manifest(groups, top, root and root.node, levels)


def _siblings(levels: Column, place: Column) -> Column:
    """What stands left and right of a node and of its ancestors within a subtree."""

    def step(level: Column, k: Column) -> Column:
        at = F.call_function("shiftright", place, k)
        odd = at % 2 == 1
        left = F.when(odd, F.get(level, at - 1)).otherwise("")
        right = F.when(odd, "").otherwise(F.coalesce(F.get(level, at + 1), F.lit("")))
        return F.struct(left.alias("left"), right.alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def _paths(tables: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Every leaf with its ``path``, given those of the roots (``tree``, ``place``, ``path``, ``subroot``)."""
    for nodes in reversed(tables[:-1]):
        subtrees = _subtrees(nodes, levels).join(above, ["tree", "place"])
        found = let(
            _levels(),
            lambda all_levels: F.transform(
                "nodes",
                lambda n: F.struct(
                    n.alias("own"),
                    F.concat(
                        _siblings(all_levels, (n.place % (1 << levels)).cast("int")),
                        F.col("path"),
                    ).alias("path"),
                ),
            ),
        )
        above = subtrees.select("tree", "subroot", F.explode(found).alias("found")).select(
            "tree", "subroot", "found.own.*", "found.path"
        )
    if len(tables) == 1:
        above = above.join(tables[0], ["tree", "place"])
    return above


def proofs(manifest: Manifest) -> DataFrame:
    """One row per leaf: ``row`` with the kept columns, ``leaf``, ``subroot``, ``root`` and ``path``.

    The path lists, from the leaf up, the digests left and right of the node on every level.
    """
    start = manifest.top[-1].select("tree", "place", F.array().cast(_NO_PATH).alias("path"), F.col("node").alias("subroot"))
    roots = _paths(manifest.top, start, manifest.levels)
    roots = roots.select(F.col("row").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("node").alias("subroot"))
    leaves = _paths(manifest.groups, roots, manifest.levels)
    return leaves.select("row", F.col("node").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"), "path")
