"""Clusters of actors linked through shared source addresses.

Two actors are linked when both appear with an address that at most
``max_actors`` distinct actors use; busier addresses are gateways and link
nothing.  Each actor is labelled with the least email of its connected
component.

Labels are found by propagation on the actor-address graph rather than by
pairing actors: each round, an address takes the least label of its actors,
then each actor the least label of its addresses, then each label jumps to
its own label's label, which halves chains.  Only edges are shuffled, never
pairs of actors, and adaptive execution splits the edges of a robot that uses
very many addresses over several tasks.  Each round's labels are checkpointed to the shared folder,
cutting the lineage so that a lost executor recomputes one round, not all.
The loop ends when a round changes no label, which always happens since
labels only decrease.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.params import email
from auditlens.session import shared_root

DEFAULT_MAX_ACTORS = 50


def actor_address_edges(df: DataFrame) -> DataFrame:
    """Distinct (email, address) pairs with neither NULL nor empty."""
    return (
        df.select(email().alias("email"), F.col("source_ip_address").alias("ip"))
        .where(F.col("email").isNotNull() & (F.col("email") != "") & F.col("ip").isNotNull() & (F.col("ip") != ""))
        .distinct()
    )


def actor_ip_components(df: DataFrame, max_actors: int = DEFAULT_MAX_ACTORS) -> DataFrame:
    """One row per actor: email, component (least email in it) and size."""
    spark = df.sparkSession
    shared_root(spark)
    nodes = (
        df.select(email().alias("email")).where(F.col("email").isNotNull() & (F.col("email") != "")).distinct()
    )
    edges = actor_address_edges(df)
    shared = edges.groupBy("ip").agg(F.count(F.lit(1)).alias("actors")).where(F.col("actors") <= max_actors)
    links = edges.join(shared.select("ip"), "ip").checkpoint(eager=True)

    labels = nodes.select("email", F.col("email").alias("comp")).checkpoint(eager=True)
    while True:
        per_ip = links.join(labels, "email").groupBy("ip").agg(F.min("comp").alias("m"))
        offered = links.join(per_ip, "ip").groupBy("email").agg(F.min("m").alias("m"))
        moved = labels.join(offered, "email", "left").select(
            "email", F.least(F.col("comp"), F.coalesce(F.col("m"), F.col("comp"))).alias("comp"), F.col("comp").alias("before")
        )
        # Each label also jumps to its own label's label; the previous label is
        # kept alongside so that the round's change is read from the checkpoint.
        jumped = (
            moved.alias("a")
            .join(moved.alias("b"), F.col("a.comp") == F.col("b.email"), "left")
            .select(
                F.col("a.email").alias("email"),
                F.least(F.col("a.comp"), F.coalesce(F.col("b.comp"), F.col("a.comp"))).alias("comp"),
                F.col("a.before").alias("before"),
            )
            .checkpoint(eager=True)
        )
        changed = jumped.where(F.col("comp") != F.col("before")).limit(1).count()
        labels = jumped.select("email", "comp")
        if changed == 0:
            break
    sizes = labels.groupBy("comp").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "comp").select(
        "email", F.col("comp").alias("component"), F.col("size").cast("bigint").alias("size")
    )
