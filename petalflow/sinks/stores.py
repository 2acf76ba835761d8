"""Relational, key-value, document, topic and log-index writers.

Every writer takes a format and options, so the same job writes to a JDBC
database, a Kafka topic or a document store when the connector is on the
classpath, and to Parquet files in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.session import list_child_names

KV_WRITE = "write_no="  # folder prefix of one write to a file-backed store


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None, batchsize: int = 10000) -> None:
    df.write.option("batchsize", str(batchsize)).jdbc(url, table, mode="append", properties=properties or {})


def table_replace(df: DataFrame, fmt: str = "jdbc", options: dict | None = None) -> None:
    """Drop and recreate a table from the frame's types (for ``jdbc``: options ``url`` and ``dbtable``)."""
    df.write.format(fmt).options(**(options or {})).mode("overwrite").save()


def topic_write(messages: DataFrame, topic: str, options: dict, fmt: str = "kafka", compression: str = "gzip",
                acks: str = "all") -> None:
    """Publish ``key``/``value`` rows; any failed send fails the job."""
    opts = {"topic": topic, "kafka.compression.type": compression, "kafka.acks": acks, **options}
    cols = [c for c in ("key", "value") if c in messages.columns]
    messages.select(*cols).write.format(fmt).options(**opts).mode("append").save()


def kv_write(pairs: DataFrame, fmt: str, options: dict | None = None) -> None:
    """Write ``key, value`` rows through a key-value store's connector, which
    overwrites equal keys and leaves the others alone."""
    pairs.select("key", "value").write.format(fmt).options(**(options or {})).mode("append").save()


def kv_put_files(pairs: DataFrame, path: str) -> None:
    """Write ``key, value`` rows to a store kept as Parquet files.

    Each write is a new numbered folder and nothing is rewritten; readers take
    the latest value of a key.
    """
    writes = [int(n.removeprefix(KV_WRITE)) for n in list_child_names(pairs.sparkSession, path) if n.startswith(KV_WRITE)]
    pairs.select("key", "value").write.parquet(f"{path.rstrip('/')}/{KV_WRITE}{max(writes, default=-1) + 1}")


def kv_read_files(spark: SparkSession, path: str) -> DataFrame:
    """The latest value of every key in a store written by ``kv_put_files``."""
    stored = spark.read.schema(f"key string, value string, {KV_WRITE.rstrip('=')} bigint").parquet(path)
    return stored.groupBy("key").agg(F.max_by("value", KV_WRITE.rstrip("=")).alias("value"))


def document_write(docs: DataFrame, fmt: str, options: dict | None = None, path: str | None = None) -> None:
    """Insert one document per row."""
    w = docs.write.format(fmt).options(**(options or {})).mode("append")
    w.save(path) if path else w.save()


def daily_index_fanout(batch: DataFrame, log_path: str, index_root: str) -> None:
    """Send every message to a log file and to the index named in ``index_name``."""
    batch = batch.persist()
    batch.select(F.coalesce("message", F.lit("")).alias("value")).write.mode("append").text(log_path)
    batch.write.mode("append").partitionBy("index_name").parquet(index_root)
    batch.unpersist()
