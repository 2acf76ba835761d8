"""Time helpers: UTC wall-clock fields, partition columns and week numbers.

Kafka create times arrive as Spark ``timestamp`` (an instant).  Calendar fields
are always taken in UTC, whatever the session time zone, by converting the
instant to a UTC wall-clock ``timestamp_ntz`` first.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def utc_wallclock(spark: SparkSession, ts: Column) -> Column:
    """Instant -> UTC wall-clock ``timestamp_ntz`` (session-zone independent)."""
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    local = ts.cast("timestamp_ntz")
    if tz in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        return local
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), local)


def utc_date(spark: SparkSession, ts: Column) -> Column:
    return F.to_date(utc_wallclock(spark, ts))


def floor_instant(ts: Column, seconds: int) -> Column:
    """Truncate an instant to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def time_partition_columns(spark: SparkSession, clock: Column, with_hour: bool = True) -> dict[str, Column]:
    """Zero-padded UTC ``year``, ``month``, ``day`` (and ``hour``) strings."""
    wall = utc_wallclock(spark, clock)
    cols = {
        "year": F.date_format(wall, "yyyy"),
        "month": F.date_format(wall, "MM"),
        "day": F.date_format(wall, "dd"),
    }
    if with_hour:
        cols["hour"] = F.date_format(wall, "HH")
    return cols


def sunday_week(d: Column) -> Column:
    """Sunday-based week of the year, 00-53 (week 01 starts on the first Sunday)."""
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def year_week(d: Column) -> Column:
    """Two-digit year followed by the two-digit Sunday-based week, e.g. ``2439``."""
    return F.concat(F.date_format(d, "yy"), F.lpad(sunday_week(d).cast("string"), 2, "0"))


def hour_range(ts_ntz: Column) -> tuple[Column, Column]:
    start = F.date_trunc("hour", ts_ntz).cast("timestamp_ntz")
    return start, start + F.expr("INTERVAL 1 HOUR")
