"""UTC time handling that does not depend on the session time zone.

Audit times are instants.  Stored files hold them either as zoned timestamps
(``TimestampType``) or as zone-less wall times that already mean UTC
(``TimestampNTZType``).  Results report UTC wall times as ``timestamp_ntz``.

Every conversion goes through microseconds since the epoch, which is the same
number in every time zone, so results do not move when the session time zone
changes or crosses a daylight-saving gap.  Literals are built from Python
values so that Catalyst folds them and pushes the comparison into the Parquet
scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def parse_utc(value: str | _dt.datetime | _dt.date) -> _dt.datetime:
    """Parse a date or date-time as a UTC instant.

    A bare date means its midnight.  A value with an offset is converted to
    UTC; a value without one is read as UTC.
    """
    if isinstance(value, _dt.datetime):
        moment = value
    elif isinstance(value, _dt.date):
        moment = _dt.datetime(value.year, value.month, value.day)
    else:
        text = value.strip()
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        moment = _dt.datetime.fromisoformat(text)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=_dt.timezone.utc)
    return moment.astimezone(_dt.timezone.utc)


def epoch_micros_of(value: str | _dt.datetime | _dt.date) -> int:
    """Microseconds since the epoch of a UTC instant given as text or datetime."""
    delta = parse_utc(value) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def instant_literal(micros: int) -> Column:
    """A zoned timestamp literal for an epoch-microsecond value."""
    return F.timestamp_micros(F.lit(micros))


def wall_literal(micros: int) -> Column:
    """A ``timestamp_ntz`` literal holding the UTC wall time of an instant."""
    moment = _EPOCH + _dt.timedelta(microseconds=micros)
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def literal_like(dtype: DataType, micros: int) -> Column:
    """A literal of the same timestamp type as a column, for pushable comparisons."""
    if isinstance(dtype, TimestampNTZType):
        return wall_literal(micros)
    return instant_literal(micros)


def epoch_micros(col: Column, dtype: DataType) -> Column:
    """Microseconds since the epoch of a timestamp column of either kind.

    A zone-less column holds UTC wall time, so its fields are read directly;
    casting it to a zoned timestamp would go through the session time zone.
    """
    if isinstance(dtype, TimestampNTZType):
        day = F.unix_date(col.cast("date")).cast("bigint")
        return (
            day * MICROS_PER_DAY
            + F.hour(col).cast("bigint") * MICROS_PER_HOUR
            + F.minute(col).cast("bigint") * (60 * MICROS_PER_SECOND)
            + (F.date_part(F.lit("SECOND"), col) * MICROS_PER_SECOND).cast("bigint")
        )
    if isinstance(dtype, TimestampType):
        return F.unix_micros(col)
    if isinstance(dtype, StringType):
        return F.unix_micros(F.to_timestamp(col))
    raise TypeError(f"not a timestamp type: {dtype.simpleString()}")


def floor_div(value: Column, unit: int) -> Column:
    """Whole ``unit``s in an integer column, rounding down, in exact integer arithmetic."""
    rest = F.pmod(value, F.lit(unit))
    return ((value - rest) / F.lit(unit)).cast("bigint")


def wall_from_micros(micros: Column) -> Column:
    """UTC wall time (``timestamp_ntz``) of an epoch-microsecond column."""
    days = floor_div(micros, MICROS_PER_DAY)
    rest = F.pmod(micros, F.lit(MICROS_PER_DAY))
    base = F.date_from_unix_date(days.cast("int")).cast("timestamp_ntz")
    seconds = (rest.cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    return base + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def utc_wall_time(col: Column, dtype: DataType) -> Column:
    """A timestamp column of either kind as its UTC wall time."""
    if isinstance(dtype, TimestampNTZType):
        return col
    return wall_from_micros(epoch_micros(col, dtype))


def utc_instant(col: Column, dtype: DataType) -> Column:
    """A timestamp column of either kind as a zoned instant."""
    if isinstance(dtype, TimestampType):
        return col
    return F.timestamp_micros(epoch_micros(col, dtype))


def utc_date(col: Column, dtype: DataType) -> Column:
    """The UTC calendar date of a timestamp column of either kind."""
    if isinstance(dtype, TimestampNTZType):
        return col.cast("date")
    return F.date_from_unix_date(floor_div(epoch_micros(col, dtype), MICROS_PER_DAY).cast("int"))


def hour_index(col: Column, dtype: DataType) -> Column:
    """Whole UTC hours since the epoch; the clock hour an event falls in."""
    return floor_div(epoch_micros(col, dtype), MICROS_PER_HOUR)


def hour_start(hour: Column) -> Column:
    """UTC wall time at which an hour index starts."""
    return wall_from_micros(hour * F.lit(MICROS_PER_HOUR))
