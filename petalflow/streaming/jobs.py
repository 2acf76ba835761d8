"""Streaming queries: lake ingest, windowed counts, sessions and dedup.

State is always bounded by an event-time watermark.  The watermark delay is
at least the longest lateness the topics promise (48 hours), so no valid
message is dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petalflow.functions.measurement import MEASURES, with_parsed_measurement
from petalflow.functions.signup import hash_pin, with_parsed_signup
from petalflow.functions.timecols import time_partition_columns
from petalflow.plans.measurement_topic import station_window_aggregate
from petalflow.plans.signup_topic import session_aggregate
from petalflow.sinks.batches import batch_name, forget_batch, land_batch
from petalflow.sources.topic import MESSAGE_ID, read_topic_stream

LATENESS = "49 hours"
MEASUREMENT_TRIGGER = "5 minutes"
SIGNUP_TRIGGER = "1 minute"


def _trigger(writer, interval: str, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_landing(rows: DataFrame, outputs: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str], str]],
                  checkpoint: str, interval: str, available_now: bool) -> StreamingQuery:
    """Write every batch to each output (its root folder, and what goes there: a selection,
    partition columns and a format), exactly once also when the stream stops midway.

    What depends on the clock belongs in ``rows``: there a repeated batch keeps its time.
    """
    landed = []

    def land(batch: DataFrame, number: int) -> None:
        spark, several = batch.sparkSession, len(outputs) > 1
        name = batch_name(spark, number)
        batch = batch.persist() if several else batch
        for root, (chosen, parts, fmt) in outputs.items():
            land_batch(chosen(batch), root, name, parts, fmt)
            for earlier in landed:  # committed, or this batch would not have come
                forget_batch(spark, root, earlier)
        landed[:] = [name]
        if several:
            batch.unpersist()

    return _trigger(rows.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint), interval, available_now).start()


def _distinct_messages(stream: DataFrame, from_kafka: bool = False, windowed: bool = False) -> DataFrame:
    """Drop replayed copies of a message, which share (topic, partition, offset).

    Kafka never delivers two records with one identity, so only a topic dump read as
    files is deduplicated.  Ingest remembers every id of the dump: create times play no
    part, and a partition that runs days behind loses nothing.  ``windowed`` jobs close
    their windows by create time anyway and forget ids after the same lateness.
    """
    if windowed:
        marked = stream.withWatermark("timestamp", LATENESS)
        return marked if from_kafka else marked.dropDuplicatesWithinWatermark(MESSAGE_ID)
    return stream if from_kafka else stream.dropDuplicates(MESSAGE_ID)


def measurement_stream(spark: SparkSession, source: str | None = None, kafka_options: dict | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid readings of the topic stream with processing-hour partition columns."""
    raw = read_topic_stream(spark, source, kafka_options=kafka_options, max_files_per_trigger=max_files_per_trigger)
    parsed = with_parsed_measurement(
        _distinct_messages(raw, bool(kafka_options)).select(*MESSAGE_ID, "value", "key", "timestamp"))
    parts = time_partition_columns(spark, F.current_timestamp())
    return parsed.where("valid").select(*MEASURES, "species", *[c.alias(n) for n, c in parts.items()])


def start_measurement_ingest(spark: SparkSession, lake_root: str, checkpoint: str, source: str | None = None,
                             kafka_options: dict | None = None, available_now: bool = False,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Topic -> validated Parquet lake partitioned by processing hour, every 5 minutes."""
    rows = measurement_stream(spark, source, kafka_options, max_files_per_trigger)
    return start_landing(rows, {lake_root: (lambda batch: batch, ["year", "month", "day", "hour"], "parquet")},
                         checkpoint, MEASUREMENT_TRIGGER, available_now)


def signup_stream(spark: SparkSession, source: str | None = None, kafka_options: dict | None = None,
                  salt: str | None = None, windowed: bool = False) -> DataFrame:
    """Valid signups with the PIN replaced by its digest (before anything is written)."""
    raw = read_topic_stream(spark, source, kafka_options=kafka_options)
    parsed = with_parsed_signup(_distinct_messages(raw, bool(kafka_options), windowed).select(*MESSAGE_ID, "value", "timestamp"))
    return (parsed.where("valid").withColumn("password", hash_pin(F.col("password"), salt))
            .select("name", "user_id", "password", "product", "timestamp"))


def start_signup_ingest(spark: SparkSession, lake_root: str, checkpoint: str, source: str | None = None,
                        kafka_options: dict | None = None, available_now: bool = False,
                        salt: str | None = None) -> StreamingQuery:
    """Signups -> Parquet lake partitioned by the processing day of each micro-batch."""
    rows = signup_stream(spark, source, kafka_options, salt)
    parts = time_partition_columns(spark, F.current_timestamp(), with_hour=False)
    out = rows.select("name", "user_id", "password", "product", *[c.alias(n) for n, c in parts.items()])
    return start_landing(out, {lake_root: (lambda batch: batch, ["year", "month", "day"], "parquet")},
                         checkpoint, SIGNUP_TRIGGER, available_now)


def station_window_stream(spark: SparkSession, source: str | None = None,
                          kafka_options: dict | None = None) -> DataFrame:
    raw = read_topic_stream(spark, source, kafka_options=kafka_options)
    valid = with_parsed_measurement(
        _distinct_messages(raw, bool(kafka_options), windowed=True).select(*MESSAGE_ID, "value", "key", "timestamp"))
    return station_window_aggregate(valid.where("valid"))


def session_stream(spark: SparkSession, source: str | None = None, kafka_options: dict | None = None) -> DataFrame:
    return session_aggregate(signup_stream(spark, source, kafka_options, windowed=True))


def content_dedup_stream(spark: SparkSession, source: str | None = None, kafka_options: dict | None = None) -> DataFrame:
    """First copy of each distinct signup content (state bounded by the
    watermark set on the message stream)."""
    signups = signup_stream(spark, source, kafka_options, windowed=True)
    return signups.dropDuplicatesWithinWatermark(["name", "user_id", "password", "product"])


def start_to_sink(df: DataFrame, checkpoint: str, fmt: str = "parquet", path: str | None = None,
                  output_mode: str = "append", query_name: str | None = None,
                  available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    writer = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if path:
        writer = writer.option("path", path)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, interval, available_now).start()


def start_console_preview(df: DataFrame, rows: int = 5, checkpoint: str | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Print each micro-batch's first rows (append mode), for watching a stream."""
    writer = df.writeStream.format("console").option("numRows", str(rows)).outputMode("append")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, "1 minute", available_now).start()


def _raw_messages(spark: SparkSession, source: str | None, kafka_options: dict | None) -> DataFrame:
    raw = read_topic_stream(spark, source, kafka_options=kafka_options)
    return _distinct_messages(raw, bool(kafka_options)).select(F.col("value").cast("string").alias("message"))


def start_topic_to_table(spark: SparkSession, checkpoint: str, path: str | None = None, url: str | None = None,
                         table: str | None = None, source: str | None = None, kafka_options: dict | None = None,
                         properties: dict | None = None, available_now: bool = False) -> StreamingQuery:
    """Every message's raw text appended to a one-column table.

    A table kept as files under ``path`` gets each message once.  A database table (``url``
    and ``table``) gets the last batch again after a crash, as its one column cannot tell
    which rows are there.
    """
    messages = _raw_messages(spark, source, kafka_options)
    if path:
        return start_landing(messages, {path: (lambda batch: batch, [], "parquet")}, checkpoint, "1 minute", available_now)
    from petalflow.sinks.stores import jdbc_append

    writer = (messages.writeStream.foreachBatch(lambda batch, _number: jdbc_append(batch, url, table, properties))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, "1 minute", available_now).start()


def start_daily_index(spark: SparkSession, log_path: str, index_root: str, checkpoint: str,
                      source: str | None = None, kafka_options: dict | None = None,
                      available_now: bool = False) -> StreamingQuery:
    """Every message to a log file and to the index named by the processing day."""
    from petalflow.plans.measurement_topic import daily_index_name

    messages = _raw_messages(spark, source, kafka_options).withColumn("index_name", daily_index_name(spark))
    lines = F.coalesce("message", F.lit("")).alias("value")
    return start_landing(messages, {log_path: (lambda batch: batch.select(lines), [], "text"),
                                    index_root: (lambda batch: batch, ["index_name"], "parquet")},
                         checkpoint, "1 minute", available_now)
