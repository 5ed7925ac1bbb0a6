"""UTC time helpers: parsing, exact bucketing before and after 1970, and conversions both ways."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from auditlens.functions.time import (
    MICROS_PER_HOUR,
    epoch_micros,
    epoch_micros_of,
    floor_div,
    parse_utc,
    utc_instant,
    utc_wall_time,
    wall_from_micros,
)


def test_parsing_reads_utc_and_converts_offsets():
    assert parse_utc("2024-11-01") == dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)
    assert parse_utc("2024-11-01T02:30:00+02:00") == dt.datetime(2024, 11, 1, 0, 30, tzinfo=dt.timezone.utc)
    assert parse_utc("2024-11-01T00:30:00Z") == dt.datetime(2024, 11, 1, 0, 30, tzinfo=dt.timezone.utc)
    assert epoch_micros_of("1970-01-01 00:00:00.000001") == 1


def test_bucketing_rounds_down_on_both_sides_of_1970(spark):
    values = [-MICROS_PER_HOUR - 1, -1, 0, MICROS_PER_HOUR - 1, MICROS_PER_HOUR]
    df = spark.createDataFrame([(v,) for v in values], "m long")
    got = [r.h for r in df.select(floor_div(F.col("m"), MICROS_PER_HOUR).alias("h")).collect()]
    assert got == [-2, -1, 0, 0, 1]
    walls = [str(r.w) for r in df.select(wall_from_micros(F.col("m")).alias("w")).collect()]
    assert walls == [
        "1969-12-31 22:59:59.999999",
        "1969-12-31 23:59:59.999999",
        "1970-01-01 00:00:00",
        "1970-01-01 00:59:59.999999",
        "1970-01-01 01:00:00",
    ]


def test_zoned_and_zone_less_round_trip(spark):
    moments = ["2024-03-10 02:30:00", "2024-11-03 01:30:00.5", "1969-07-20 20:17:40"]
    micros = [epoch_micros_of(m) for m in moments]
    df = spark.createDataFrame([(m,) for m in micros], "m long").select(F.timestamp_micros("m").alias("t"))
    wall = df.select(utc_wall_time(F.col("t"), TimestampType()).alias("w"))
    back = wall.select(epoch_micros(F.col("w"), TimestampNTZType()).alias("m"))
    again = wall.select(F.unix_micros(utc_instant(F.col("w"), TimestampNTZType())).alias("m"))
    assert [r.m for r in back.collect()] == micros
    assert [r.m for r in again.collect()] == micros
    assert [str(r.w) for r in wall.collect()] == ["2024-03-10 02:30:00", "2024-11-03 01:30:00.500000", "1969-07-20 20:17:40"]
