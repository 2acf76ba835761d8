"""Metric-series operators: dedup of repeated scrapes and down stretches.

A series is ``(metric, instance, metric_name)``; a null ``metric_name`` is one
value.  Ordered computations run per (series, day), so a long-lived or
busy series never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalflow.operators.running import join_on_keys, with_running_count

SERIES = ["metric", "instance", "metric_name"]


def one_per_ts(samples: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One sample per (series, ts); the largest value wins, NaN above numbers."""
    keys = keys or SERIES
    return samples.groupBy(*keys, "ts").agg(F.max("value").alias("value"))


def seconds_between(a: str, b: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, {a}, {b})") / 1e6


def down_stretches(samples: DataFrame, metric: str = "pg_up") -> DataFrame:
    """Down samples of each instance tagged with their stretch.

    A stretch is an island of consecutive value-0 samples: its rows share the
    running count of other samples before them.  The count runs per
    (instance, day) and is stitched across days, so a busy instance is not
    sorted in one task.
    """
    pg = one_per_ts(samples.where(F.col("metric") == metric).select("instance", "ts", "value"), ["instance"])
    up = F.when(F.col("value") == 0, F.lit(False)).otherwise(F.lit(True))
    marked = with_running_count(pg.withColumn("_day", F.to_date("ts")), up, ["instance"], "_day", ["ts"], "island")
    down = marked.where(F.col("value") == 0).drop("_day")
    starts = down.groupBy("instance", "island").agg(F.min("ts").alias("stretch_start"))
    return join_on_keys(down, starts, ["instance", "island"])


def stretch_summary(marked: DataFrame, fire_after_seconds: int = 60) -> DataFrame:
    fire_at = F.col("stretch_start") + F.expr(f"make_dt_interval(0, 0, 0, {fire_after_seconds})")
    return marked.groupBy("instance", "island").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("n_samples"),
        F.min(F.when(F.col("ts") >= fire_at, F.col("ts"))).alias("fired_at"))
