"""Where actors work from: addresses outside the allowed networks, and several at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from auditlens.functions.addresses import address_key, in_networks
from auditlens.functions.params import email
from auditlens.functions.predicates import is_denied
from auditlens.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, floor_div, wall_from_micros
from auditlens.operators.timelines import event_micros


def outside_allowed_networks(df: DataFrame, networks: Sequence[str]) -> DataFrame:
    """Actors and the addresses outside all ``networks`` (CIDR) that they worked from.

    An address is judged by its value and reported as it was logged. Text that is no address
    lies outside every network. Copies of an event count once.
    """
    key = address_key(F.col("source_ip_address"))
    events = (
        df.where((F.col("source_ip_address") != "") & ~in_networks(key, networks))
        .select(
            "event_id",
            email().alias("email"),
            "source_ip_address",
            F.coalesce(is_denied(), F.lit(False)).alias("refused"),
            event_micros(df).alias("at"),
        )
        .distinct()
    )
    found = events.groupBy("email", "source_ip_address").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("refused").alias("denied"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
    )
    return found.select(
        "email",
        "source_ip_address",
        key.isNotNull().alias("is_address"),
        "events",
        "denied",
        wall_from_micros(F.col("first")).alias("first_seen"),
        wall_from_micros(F.col("last")).alias("last_seen"),
    )


def concurrent_addresses(df: DataFrame, *, minutes: int = 30) -> DataFrame:
    """Actors in use from several addresses at the same time.

    An actor stays at an address as long as its events from there come at most ``minutes``
    apart. ``addresses`` is the greatest number of stays at one instant, ``peak_at`` the first
    such instant, and ``overlap_seconds`` the time with two stays or more.

    Events are first reduced to the ends of stretches as long as the allowed pause, which a
    stay can not leave out. Stays are then counted hour by hour, so no task sorts all events
    of a busy actor.
    """
    pause = minutes * 60 * MICROS_PER_SECOND
    events = df.select(email().alias("email"), "source_ip_address", event_micros(df).alias("at")).where(
        F.col("email").isNotNull() & (F.col("source_ip_address") != "") & F.col("at").isNotNull()
    )
    stretches = events.groupBy("email", "source_ip_address", floor_div(F.col("at"), max(pause, 1)).alias("stretch")).agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    one_address = Window.partitionBy("email", "source_ip_address").orderBy("stretch")
    arrives = F.coalesce(F.col("first") - F.lag("last").over(one_address) > pause, F.lit(True))
    leaves = F.coalesce(F.lead("first").over(one_address) - F.col("last") > pause, F.lit(True))
    end = lambda at, arrived, left: F.struct(
        F.col(at).alias("at"), arrived.cast("long").alias("arrived"), left.cast("long").alias("left")
    )
    ends = stretches.withColumns({"arrives": arrives, "leaves": leaves}).select(
        "email", F.inline(F.array(end("first", F.col("arrives"), F.lit(0)), end("last", F.lit(0), F.col("leaves"))))
    )
    moments = (
        ends.where((F.col("arrived") > 0) | (F.col("left") > 0))
        .groupBy("email", "at")
        .agg(F.sum("arrived").alias("arrived"), F.sum("left").alias("left"))
        .withColumn("hour", floor_div(F.col("at"), MICROS_PER_HOUR))
    )
    by_hour = Window.partitionBy("email").orderBy("hour")
    hours = (
        moments.groupBy("email", "hour")
        .agg(F.sum(F.col("arrived") - F.col("left")).alias("change"), F.min("at").alias("start"))
        .select(
            "email",
            "hour",
            F.coalesce(F.sum("change").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("present"),
            F.lead("start").over(by_hour).alias("next_start"),
        )
    )
    in_hour = Window.partitionBy("email", "hour").orderBy("at")
    change = F.sum(F.col("arrived") - F.col("left")).over(in_hour.rowsBetween(Window.unboundedPreceding, 0))
    counted = (
        moments.withColumns({"change": change, "next_at": F.lead("at").over(in_hour)})
        .join(hours, ["email", "hour"])
        .select(
            "email",
            "at",
            (F.col("present") + F.col("change")).alias("staying"),
            "left",
            (F.coalesce("next_at", "next_start") - F.col("at")).alias("lasting"),
        )
    )
    # A stay that ends at an instant still counts there.
    peak = F.max(F.struct((F.col("staying") + F.col("left")).alias("addresses"), (-F.col("at")).alias("before")))
    overlap = F.sum(F.when(F.col("staying") > 1, F.col("lasting")).otherwise(0))
    return (
        counted.groupBy("email")
        .agg(peak.alias("peak"), overlap.alias("overlap"))
        .where(F.col("peak.addresses") > 1)
        .select(
            "email",
            F.col("peak.addresses").alias("addresses"),
            wall_from_micros(-F.col("peak.before")).alias("peak_at"),
            (F.col("overlap") / F.lit(float(MICROS_PER_SECOND))).alias("overlap_seconds"),
        )
    )
