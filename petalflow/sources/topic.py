"""Topic readers.

A topic is read either from Kafka (``format="kafka"``, needs the Kafka
connector on the classpath) or from a Parquet dump that carries the Kafka
source's columns: ``key, value, topic, partition, offset, timestamp,
timestampType``.  Both give the same DataFrame shape, so every job downstream
is indifferent to where the messages come from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

KAFKA_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

MESSAGE_ID = ["topic", "partition", "offset"]


def read_topic(spark: SparkSession, path: str | None = None, *, kafka_options: dict | None = None) -> DataFrame:
    """Bounded read of every message present, earliest to latest offset."""
    if kafka_options:
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest", **kafka_options}
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.schema(KAFKA_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, path: str | None = None, *, kafka_options: dict | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic as a stream from the earliest offset.

    With Kafka, offsets are checkpointed by the query and ``failOnDataLoss``
    stays on, so the query fails when offsets move backwards.  Offline, a
    directory of Parquet files with the Kafka columns stands in for the topic;
    new files are picked up as new messages.
    """
    if kafka_options:
        opts = {"startingOffsets": "earliest", "failOnDataLoss": "true", **kafka_options}
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.schema(KAFKA_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
