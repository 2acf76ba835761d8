"""Jobs over the signup topic: ingest with hashed PINs, quarantine and reports.

The plain PIN never leaves the parse step: every job either drops it or
replaces it with its SHA-256 digest before any shuffle or write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.functions.signup import hash_pin, with_parsed_signup
from petalflow.functions.timecols import time_partition_columns, utc_date
from petalflow.operators.running import with_previous, with_running_count
from petalflow.sources.tables import read_raw_table
from petalflow.sources.topic import MESSAGE_ID

TOPIC_TABLE = "signup_topic"
SESSION_GAP = "30 minutes"


def valid_signups(topic: DataFrame, salt: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Valid signups with the PIN replaced by its digest, one per distinct message.

    ``keep`` narrows each row to the columns a report needs (the message id
    is always kept), so invalid messages and unused fields never reach the
    dedup shuffle.
    """
    parsed = with_parsed_signup(topic.select(*MESSAGE_ID, "value", "timestamp")).where(F.col("valid"))
    cols = keep or ["name", "user_id", "password", "product", "timestamp"]
    if "password" in cols:
        parsed = parsed.withColumn("password", hash_pin(F.col("password"), salt))
    return parsed.select(*MESSAGE_ID, *cols).distinct()


def signup_ingest_rows(signups: DataFrame, clock=None) -> DataFrame:
    """Valid signups with zero-padded UTC year/month/day of ``clock``."""
    spark = signups.sparkSession
    clock = F.current_timestamp() if clock is None else clock
    parts = time_partition_columns(spark, clock, with_hour=False)
    return signups.select("name", "user_id", "password", "product",
                          *[c.alias(n) for n, c in parts.items()])


def signup_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid signups with the PIN digest and processing-day partition columns."""
    return signup_ingest_rows(valid_signups(read_raw_table(spark, base_dir, TOPIC_TABLE)))


def signup_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct invalid signup with its reason, without the PIN.

    The reason is decided map-side; only rejected messages, narrowed to id,
    reason and user id, reach the dedup shuffle.
    """
    topic = read_raw_table(spark, base_dir, TOPIC_TABLE).select(*MESSAGE_ID, "value", "timestamp")
    parsed = with_parsed_signup(topic).where(F.col("reason").isNotNull())
    return parsed.select(*MESSAGE_ID, "reason", "user_id").distinct().select("partition", "offset", "reason", "user_id")


def signup_repeat_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with at least two valid signups: count, products and period."""
    signups = valid_signups(read_raw_table(spark, base_dir, TOPIC_TABLE), keep=["user_id", "product", "timestamp"])
    return (signups.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_signups"),
                 F.countDistinct("product").alias("n_products"),
                 F.min("timestamp").alias("first_at"),
                 F.max("timestamp").alias("last_at"))
            .where(F.col("n_signups") >= 2))


def session_aggregate(signups: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Sessions of each user's signups; a gap of more than ``gap`` splits them.

    Spark merges session windows whose ``[ts, ts + gap]`` spans touch, so a
    signup exactly ``gap`` after the previous one stays in the session.
    """
    sw = F.session_window("timestamp", gap)
    return (signups.groupBy("user_id", sw.alias("s"))
            .agg(F.min("timestamp").alias("session_start"),
                 F.max("timestamp").alias("last_ts"),
                 F.count(F.lit(1)).alias("n_signups"))
            .select("user_id", "session_start",
                    (F.col("last_ts") + F.expr(f"INTERVAL {gap}")).alias("session_end"),
                    "n_signups"))


def sessions_by_blocks(signups: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Batch sessionization that spreads a busy user over many tasks.

    A signup starts a session when the previous one of the same user is more
    than ``gap_seconds`` earlier; the session id is the running count of
    starts.  Both steps run per (user, day) and are stitched across days.
    The result equals :func:`session_aggregate`.
    """
    order = ["timestamp", "partition", "offset"]
    s = signups.select("user_id", *order).withColumn("_day", F.to_date("timestamp"))
    s = with_previous(s, "timestamp", ["user_id"], "_day", "_prev", tie_cols=order[1:])
    starts = F.col("_prev").isNull() | (
        F.unix_micros("timestamp") - F.unix_micros("_prev") > F.lit(gap_seconds * 1_000_000))
    s = with_running_count(s, starts, ["user_id"], "_day", order, "_session")
    return (s.groupBy("user_id", "_session")
            .agg(F.min("timestamp").alias("session_start"), F.max("timestamp").alias("_last"),
                 F.count(F.lit(1)).alias("n_signups"))
            .select("user_id", "session_start",
                    (F.col("_last") + F.expr(f"make_dt_interval(0, 0, 0, {gap_seconds})")).alias("session_end"),
                    "n_signups"))


def signup_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions_by_blocks(valid_signups(read_raw_table(spark, base_dir, TOPIC_TABLE), keep=["user_id", "timestamp"]))


def signup_daily_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid signups and distinct users per UTC day and product."""
    signups = valid_signups(read_raw_table(spark, base_dir, TOPIC_TABLE), keep=["user_id", "product", "timestamp"])
    return (signups.groupBy(utc_date(spark, F.col("timestamp")).alias("day"), "product")
            .agg(F.count(F.lit(1)).alias("n_signups"), F.countDistinct("user_id").alias("n_users")))


def content_aggregate(signups: DataFrame) -> DataFrame:
    """One row per distinct signup content with its first time and number of copies."""
    return (signups.groupBy("name", "user_id", "password", "product")
            .agg(F.min("timestamp").alias("first_at"), F.count(F.lit(1)).alias("n_copies")))


def signup_content_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct signup contents, each with its first time and number of copies."""
    return content_aggregate(valid_signups(read_raw_table(spark, base_dir, TOPIC_TABLE)))


def distinct_signup_users_approx(spark: SparkSession, base_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC day (relative error about 0.4%; the 2% bound is four standard errors)."""
    signups = valid_signups(read_raw_table(spark, base_dir, TOPIC_TABLE), keep=["user_id", "timestamp"])
    return (signups.groupBy(utc_date(spark, F.col("timestamp")).alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("n_users")))
