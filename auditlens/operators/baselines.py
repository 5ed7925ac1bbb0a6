"""Activity that stands out from an actor's own past.

Both operators reduce the log to one row per actor and day, or per actor and object, before
anything is compared, so even the busiest actor's rows are spread over all tasks.
Copies of an event count once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from auditlens.functions.params import email, securable, status_code
from auditlens.functions.predicates import is_data_access
from auditlens.functions.time import MICROS_PER_HOUR, utc_date, wall_from_micros
from auditlens.operators.detections import as_of_micros
from auditlens.operators.timelines import GRANTED_STATUS, event_micros


def unusual_actor_days(df: DataFrame, *, days: int = 28, factor: float = 5, threshold: int = 15) -> DataFrame:
    """Days on which an actor had far more events than in its own preceding weeks.

    ``baseline`` is the mean daily count over the ``days`` calendar days before; a day without
    events counts 0. A day stands out if its count is above ``threshold`` and above ``factor``
    times the baseline. Days that the log has no full baseline for are not judged.
    """
    day = utc_date(F.col("event_time"), df.schema["event_time"].dataType)
    first = df.select(F.min(day)).first()[0]  # a single date
    if first is None:
        first = _dt.date.max - _dt.timedelta(days=days)
    counts = (
        df.select(email().alias("email"), day.alias("day"), "event_id")
        .where(F.col("email").isNotNull() & F.col("day").isNotNull())
        .distinct()
        .groupBy("email", "day")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    before = Window.partitionBy("email").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    baseline = F.coalesce(F.sum("events").over(before), F.lit(0)) / F.lit(float(days))
    judged = counts.withColumn("baseline", baseline).where(F.col("day") >= F.lit(first + _dt.timedelta(days=days)))
    ratio = F.try_divide(F.col("events").cast("double"), F.col("baseline"))
    return judged.where((F.col("events") > threshold) & (F.col("events") > factor * F.col("baseline"))).select(
        "email", "day", "events", "baseline", ratio.alias("ratio")
    )


def first_time_access(df: DataFrame, *, as_of: str | _dt.datetime | None = None, hours: int = 24) -> DataFrame:
    """Objects that an actor got credentials for in the last ``hours`` and never before.

    ``earlier_actors`` tells how many others had used the object by then: an object that nobody
    else touches deserves a closer look. As in the detections, later events count too.
    """
    cutoff = as_of_micros(as_of) - hours * MICROS_PER_HOUR
    requests = (
        df.where(is_data_access() & (status_code() == GRANTED_STATUS))
        .select("event_id", email().alias("email"), securable().alias("securable"), event_micros(df).alias("at"))
        .where(F.col("email").isNotNull() & F.col("securable").isNotNull() & F.col("at").isNotNull())
        .distinct()
    )
    pairs = requests.groupBy("email", "securable").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("requests"))
    known = pairs.where(F.col("first") < cutoff).groupBy("securable").agg(F.count(F.lit(1)).alias("earlier_actors"))
    return (
        pairs.where(F.col("first") >= cutoff)
        .join(known, "securable", "left")
        .select(
            "email",
            "securable",
            wall_from_micros(F.col("first")).alias("first_access"),
            "requests",
            F.coalesce("earlier_actors", F.lit(0)).cast("long").alias("earlier_actors"),
        )
    )
