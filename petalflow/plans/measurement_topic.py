"""Jobs over the measurement topic: ingest, quarantine, integrity and reports.

Message values can be large (free-text comments of up to 20,000 characters),
so every job parses map-side and only shuffles the few parsed columns: dedup of
replayed copies happens after the parse, on ``(topic, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalflow.functions.measurement import MEASURES, reject_reason, with_parsed_measurement
from petalflow.functions.timecols import time_partition_columns, utc_date
from petalflow.sources.tables import read_raw_table, read_table
from petalflow.sources.topic import MESSAGE_ID

TOPIC_TABLE = "measurement_topic"
OFFSET_BLOCK = 1 << 20
LATE_AFTER = "INTERVAL 1 HOUR"


def parsed_messages(topic: DataFrame, keep_text: bool = False, extra: list[str] | None = None,
                    keep: list[str] | None = None, only_valid: bool = False) -> DataFrame:
    """One row per distinct message with parsed measures, species and ``valid``.

    ``extra`` names further source columns to carry (e.g. ``key``, ``timestamp``).
    Replayed copies are equal in every column, so after the parse they are
    removed with ``distinct()`` over the small parsed row: a hash aggregate
    with no buffers that combines copies map-side before the shuffle.
    ``keep`` narrows that row to the columns a report needs (the message id
    is always kept) and ``only_valid`` drops invalid messages before it, so
    less crosses the network.
    """
    carry = list(dict.fromkeys(MESSAGE_ID + (extra or [])))
    cols = carry + (["value"] if "value" not in carry else [])
    parsed = with_parsed_measurement(topic.select(*cols), keep_text=keep_text)
    if "value" not in carry:
        parsed = parsed.drop("value")
    if only_valid:
        parsed = parsed.where(F.col("valid"))
    if keep is not None:
        parsed = parsed.select(*MESSAGE_ID, *[c for c in keep if c not in MESSAGE_ID])
    return parsed.distinct()


def _station(col: str = "key"):
    return F.col(col).cast("string")


def valid_measurements(topic: DataFrame, clock=None) -> DataFrame:
    """Valid readings with year/month/day/hour partition columns of ``clock``.

    ``clock`` defaults to processing time; pass ``F.col("timestamp")`` to
    partition by the message create time instead.
    """
    spark = topic.sparkSession
    clock = F.current_timestamp() if clock is None else clock
    out = parsed_messages(topic, extra=["timestamp"], keep=[*MEASURES, "species", "timestamp"], only_valid=True)
    parts = time_partition_columns(spark, clock)
    return out.select(*MEASURES, "species", *[c.alias(n) for n, c in parts.items()])


def measurement_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings of the whole topic, partitioned by processing hour."""
    return valid_measurements(read_raw_table(spark, base_dir, TOPIC_TABLE))


def measurement_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct invalid message with the first failing reason and its text.

    The reason is decided map-side, so only rejected messages (with their raw
    text) reach the dedup shuffle.
    """
    topic = read_raw_table(spark, base_dir, TOPIC_TABLE).select(*MESSAGE_ID, "value")
    parsed = with_parsed_measurement(topic, keep_text=True)
    rejected = parsed.withColumn("reason", reject_reason("value")).where(F.col("reason").isNotNull())
    return (rejected.select("partition", "offset", "reason", F.col("value").cast("string").alias("raw"), "topic")
            .distinct().drop("topic"))


def topic_replay_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One copy of every message, all source columns unchanged."""
    topic = read_table(spark, base_dir, TOPIC_TABLE)
    return topic.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType").distinct()


def offset_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: gaps, replays and create times that run behind.

    A message is late when its create time is more than an hour before the
    greatest create time among lower offsets.  The running maximum is computed
    in two levels so a single hot partition never lands in one task: offsets
    are cut into blocks of ``OFFSET_BLOCK``; a window gives the running max
    inside each block and a small per-block table gives the max of all earlier
    blocks.
    """
    return integrity_of(read_table(spark, base_dir, TOPIC_TABLE))


def late_flags(topic: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per distinct message with ``copies`` and ``late``.

    A message is late when its create time is more than an hour before the
    greatest create time among lower offsets of its partition.  Running max
    in two levels: a window inside blocks of ``OFFSET_BLOCK`` offsets and a
    small per-block table for all earlier blocks.  ``extra`` columns (equal
    in every copy, e.g. ``key``) are carried as grouping keys.
    """
    extra = list(extra or [])
    topic = topic.select(*MESSAGE_ID, "timestamp", *extra)
    blocked = topic.withColumn("block", F.floor(F.col("offset") / OFFSET_BLOCK))
    keys = ["topic", "partition", "block"]
    per_offset = (blocked.repartition(*keys)
                  .groupBy(*keys, "offset", *extra)
                  .agg(F.count(F.lit(1)).alias("copies"), F.max("timestamp").alias("timestamp")))
    block_max = per_offset.groupBy(*keys).agg(F.max("timestamp").alias("block_max"))
    earlier = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_prev = block_max.select(*keys, F.max("block_max").over(earlier).alias("prev_blocks_max"))
    inside = Window.partitionBy(*keys).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    return (per_offset.withColumn("prev_in_block", F.max("timestamp").over(inside))
            .join(block_prev, keys, "left")
            .withColumn("prev_max", F.greatest("prev_in_block", "prev_blocks_max"))
            .withColumn("late", F.coalesce(F.col("timestamp") < F.col("prev_max") - F.expr(LATE_AFTER), F.lit(False)))
            .drop("prev_in_block", "prev_blocks_max", "prev_max"))


def integrity_of(topic: DataFrame) -> DataFrame:
    marked = late_flags(topic)
    return (marked.groupBy("topic", "partition").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if("late").alias("late_messages"),
    ).select("topic", "partition", "n_rows", "n_messages", "min_offset", "max_offset",
             (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_messages")).alias("missing_offsets"),
             (F.col("n_rows") - F.col("n_messages")).alias("repeated_rows"),
             "late_messages"))


def station_late_share_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station (null keys one group) and UTC day: messages, late messages and
    their share, to find stations whose clocks run behind."""
    marked = late_flags(read_table(spark, base_dir, TOPIC_TABLE), extra=["key"])
    return (marked.groupBy(_station().alias("station"), utc_date(spark, F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_messages"), F.count_if("late").alias("n_late"))
            .withColumn("late_share", F.col("n_late") / F.col("n_messages")))


def topic_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text of every distinct message (a bag: equal texts are kept)."""
    topic = read_table(spark, base_dir, TOPIC_TABLE)
    return topic.select(*MESSAGE_ID, "value").distinct().select(F.col("value").cast("string").alias("message"))


def daily_index_name(spark: SparkSession, clock=None, prefix: str = "kafka-logstash-"):
    """``kafka-logstash-yyyy.MM.dd`` of the UTC processing date."""
    from petalflow.functions.timecols import utc_wallclock
    clock = F.current_timestamp() if clock is None else clock
    return F.concat(F.lit(prefix), F.date_format(utc_wallclock(spark, clock), "yyyy.MM.dd"))


def topic_to_daily_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct message's text with the daily index it is written to."""
    topic = read_table(spark, base_dir, TOPIC_TABLE)
    return (topic.select(*MESSAGE_ID, "value").distinct()
            .select(daily_index_name(spark).alias("index_name"),
                    F.col("value").cast("string").alias("message")))


def station_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings counted and averaged per station and five-minute event-time window."""
    topic = read_raw_table(spark, base_dir, TOPIC_TABLE)
    return station_window_aggregate(parsed_messages(topic, extra=["key", "timestamp"], only_valid=True,
                                                    keep=["key", "timestamp", *MEASURES]))


def station_window_aggregate(valid: DataFrame) -> DataFrame:
    """Count and mean measures per station and five-minute event-time window."""
    w = F.window("timestamp", "5 minutes")
    return (valid.groupBy(_station().alias("station"), w.alias("w"))
            .agg(F.count(F.lit(1)).alias("n"),
                 *[F.avg(m).alias(f"avg_{m}") for m in MEASURES])
            .select("station", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n", *[f"avg_{m}" for m in MEASURES]))


def top_stations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k keyed stations with most valid readings (top-k is the feature)."""
    topic = read_raw_table(spark, base_dir, TOPIC_TABLE).where(F.col("key").isNotNull())
    counts = (parsed_messages(topic, extra=["key"], keep=["key", "valid"])
              .groupBy(_station().alias("station"))
              .agg(F.count_if("valid").alias("n_valid")))
    top = counts.orderBy(F.col("n_valid").desc(), F.col("station").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_valid").desc(), F.col("station").asc()))
    return top.select(rank.cast("int").alias("rank"), "station", "n_valid")


def station_quality_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and UTC day: messages, valid messages and the valid share."""
    topic = read_raw_table(spark, base_dir, TOPIC_TABLE)
    return (parsed_messages(topic, extra=["key", "timestamp"], keep=["key", "timestamp", "valid"])
            .groupBy(_station().alias("station"), utc_date(spark, F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_messages"), F.count_if("valid").alias("n_valid"))
            .withColumn("valid_share", F.col("n_valid") / F.col("n_messages")))


def species_daily_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and species: count, means and population deviations of the measures."""
    topic = read_raw_table(spark, base_dir, TOPIC_TABLE)
    valid = parsed_messages(topic, extra=["timestamp"], keep=["timestamp", *MEASURES, "species"], only_valid=True)
    return (valid.groupBy(utc_date(spark, F.col("timestamp")).alias("day"), "species")
            .agg(F.count(F.lit(1)).alias("n"),
                 *[F.avg(m).alias(f"mean_{m}") for m in MEASURES],
                 *[F.stddev_pop(m).alias(f"sd_{m}") for m in MEASURES]))


def measure_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles of petal length per species from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries across tasks; its rank error is at most ``n / accuracy``.
    """
    topic = read_raw_table(spark, base_dir, TOPIC_TABLE)
    valid = parsed_messages(topic, keep=["species", "petal_length"], only_valid=True)
    q = F.percentile_approx("petal_length", [0.25, 0.5, 0.75], accuracy)
    return (valid.groupBy("species").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("species", "n", F.col("q")[0].alias("p25_petal_length"),
                    F.col("q")[1].alias("p50_petal_length"), F.col("q")[2].alias("p75_petal_length")))


def distinct_stations_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct station keys per UTC day."""
    topic = read_table(spark, base_dir, TOPIC_TABLE).where(F.col("key").isNotNull())
    return (topic.groupBy(utc_date(spark, F.col("timestamp")).alias("day"))
            .agg(F.approx_count_distinct("key", rsd).alias("n_stations")))
