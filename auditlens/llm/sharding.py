"""Assign rows to shards by descending a weighted tree of regions, racks and shards.

At every level each child draws ``-ln(u) / weight`` with u hashed from the row's key
and the child's name, and the least draw wins, so a child gets its weight's share.
The draws of other children do not change when one child's weight does: rows then
move only into or out of that child's subtree. A further shard opens a region of
its own and therefore takes rows only into itself.

Only Spark's built-in functions run. ``slot`` numbers the rows of a shard from 0
without gaps: rows are numbered within hashed bins and each bin starts where the
one before it ended, so no task ever holds a whole shard.

Defined cases: a NULL key is a key like any other and its rows share one shard;
repeated keys share a shard and get slots of their own; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]

BINS = 4096


def balanced_tree(shards: int = 8, per_rack: int = 2, racks_per_region: int = 2, planned: int = 8) -> Tree:
    """Equal shards. The ``planned`` first ones fill racks and regions; more are added one at a time.

    Beyond ``planned``, a tree of one more shard therefore takes rows only into that shard.
    """
    tree: Tree = {}
    for s in range(min(shards, planned)):
        rack = s // per_rack
        tree.setdefault(f"region{rack // racks_per_region}", {}).setdefault(f"rack{rack}", {})[s] = 1.0
    for _ in range(planned, shards):
        tree = with_new_shard(tree)
    return tree


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    new = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return tree | {f"region-of-{new}": {f"rack-of-{new}": {new: weight}}}


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _draw(key: Column, name: str, weight: float) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(float(weight))


def _descend(key: Column, node: dict | float, path: str) -> Column:
    children = [(name, child) for name, child in node.items() if _weight(child) > 0]
    inner = lambda name, child: _descend(key, child, f"{path}/{name}") if isinstance(child, dict) else F.lit(int(name))
    if len(children) == 1:
        return inner(*children[0])
    draws = F.array(*[F.struct(_draw(key, f"{path}/{name}", _weight(child)), F.lit(i)) for i, (name, child) in enumerate(children)])
    won = F.array_min(draws)["col2"]
    out = inner(*children[-1])
    for i, (name, child) in reversed(list(enumerate(children[:-1]))):
        out = F.when(won == i, inner(name, child)).otherwise(out)
    return out


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that a key's rows belong to; it depends on the key and the tree alone."""
    return _descend(key, tree, "")


def assign(rows: DataFrame, key: str, tree: Tree, bins: int = BINS) -> DataFrame:
    """The rows with ``shard`` and a gapless ``slot`` in it, replacing columns of these names."""
    others = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    bin_of = F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(bins))
    placed = rows.select(F.struct(*others).alias("row"), F.col(key).alias("key"), shard_of(F.col(key), tree).alias("shard"), bin_of.alias("bin"))
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "bin")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("shard", "bin", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "bin").orderBy("key")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "bin"])
        .select("row.*", "shard", (F.col("start") + F.col("place")).alias("slot"))
    )
