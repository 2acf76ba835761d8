"""Jobs over scraped monitoring samples: gauges, alerts, uptime, gaps, downsampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.operators.monitoring import SERIES, down_stretches as mark_down, one_per_ts, seconds_between, \
    stretch_summary
from petalflow.operators.running import with_next
from petalflow.sources.tables import read_table

SAMPLES_TABLE = "metric_samples"
GAP_SECONDS = 30
ALERT_SECONDS = 60


def samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scraped monitoring samples."""
    return read_table(spark, base_dir, SAMPLES_TABLE)


def latest_metric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest sample per series; at one ts the largest value wins (NaN largest)."""
    last = samples(spark, base_dir).groupBy(*SERIES).agg(F.max(F.struct("ts", "value")).alias("s"))
    return last.select(*SERIES, F.col("s.ts").alias("ts"), F.col("s.value").alias("value"))


def alerts_from_samples(df: DataFrame, fire_after_seconds: int = ALERT_SECONDS) -> DataFrame:
    """Down stretches lasting at least ``fire_after_seconds``, with the time the alert fires."""
    s = stretch_summary(mark_down(df), fire_after_seconds)
    return s.where(F.col("fired_at").isNotNull()).select(
        "instance", F.col("start").alias("stretch_start"), "fired_at", F.col("end").alias("stretch_end"))


def sustained_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Database-down alerts: stretches of down samples lasting at least a minute."""
    return alerts_from_samples(samples(spark, base_dir))


def down_stretches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stretch of consecutive down samples per instance."""
    s = stretch_summary(mark_down(samples(spark, base_dir)))
    return s.select("instance", "start", "end", "n_samples",
                    seconds_between("start", "end").alias("duration_seconds"))


def uptime_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of scrapes with the instance up, per instance and day."""
    pg = one_per_ts(samples(spark, base_dir).where(F.col("metric") == "pg_up").select("instance", "ts", "value"),
                    ["instance"])
    return (pg.groupBy("instance", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_samples"), F.count_if(F.col("value") == 1).alias("n_up"))
            .withColumn("uptime", F.col("n_up") / F.col("n_samples")))


def scrape_gaps(spark: SparkSession, base_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Consecutive scrape times of a series more than ``gap_seconds`` apart."""
    ts = samples(spark, base_dir).select(*SERIES, "ts").distinct().withColumn("_day", F.to_date("ts"))
    paired = with_next(ts, "ts", SERIES, "_day", "gap_end").withColumnRenamed("ts", "gap_start")
    gaps = paired.withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    return gaps.where(F.col("gap_seconds") > gap_seconds).select(*SERIES, "gap_start", "gap_end", "gap_seconds")


def metric_downsample_5min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute buckets per series: count, mean, min and max of non-NaN values."""
    one = one_per_ts(samples(spark, base_dir))
    bucket = F.date_trunc("hour", "ts") + F.make_dt_interval(
        mins=(F.floor(F.minute("ts") / 5) * 5).cast("int"))
    num = F.when(~F.isnan("value"), F.col("value"))
    return (one.groupBy(*SERIES, bucket.cast("timestamp_ntz").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(num).alias("avg_value"),
                 F.min(num).alias("min_value"), F.max(num).alias("max_value")))
