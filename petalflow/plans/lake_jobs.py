"""Jobs over the measurement lake: catalog registration with SQL, and JSON
objects landed in a bucket inserted as documents."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.functions.measurement import decode_utf8, is_json_object, strip_outer_quotes
from petalflow.plans.measurement_topic import TOPIC_TABLE, valid_measurements
from petalflow.session import ensure_checkpoint_dir
from petalflow.sinks.lake import LAKE_SCHEMA, write_lake
from petalflow.sources.tables import read_raw_table, read_table
from petalflow.sources.topic import MESSAGE_ID

LAKE_TABLE = "measurement_lake"

# Hourly counts and means per species, the kind of question asked of the lake.
LAKE_REPORT_SQL = """
SELECT year, month, day, hour, species, count(*) AS n,
       avg(sepal_length) AS avg_sepal_length, avg(sepal_width) AS avg_sepal_width,
       avg(petal_length) AS avg_petal_length, avg(petal_width) AS avg_petal_width
FROM {table}
GROUP BY year, month, day, hour, species
"""


def _scratch(spark: SparkSession, name: str) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/petalflow-{name}-{uuid.uuid4().hex}"


def register_lake(spark: SparkSession, lake_root: str, table: str = LAKE_TABLE) -> str:
    """Register an hour-partitioned Parquet lake as a catalog table and
    discover its partitions; partition values stay zero-padded strings."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in LAKE_SCHEMA.fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY (year, month, day, hour) "
              f"LOCATION '{lake_root}'")
    spark.catalog.recoverPartitions(table)
    return table


def lake_sql_catalog(spark: SparkSession, base_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land the topic's valid readings by create hour, register the lake, query it with SQL."""
    if lake_root is None:
        lake_root = _scratch(spark, "lake")
        write_lake(valid_measurements(read_raw_table(spark, base_dir, TOPIC_TABLE), clock=F.col("timestamp")),
                   lake_root, mode="overwrite")
    table = register_lake(spark, lake_root)
    return spark.sql(LAKE_REPORT_SQL.format(table=table))


def json_objects(topic: DataFrame) -> DataFrame:
    """Distinct messages whose text (outer quotes stripped) is one JSON object."""
    text = strip_outer_quotes(decode_utf8("value"))
    msgs = topic.select(*MESSAGE_ID, "value").distinct()
    return msgs.select("partition", "offset", text.alias("document")).where(is_json_object(F.col("document")))


def land_json_objects(spark: SparkSession, base_dir: str, bucket: str) -> None:
    """Write each JSON object message as a line of a file in the bucket."""
    json_objects(read_table(spark, base_dir, TOPIC_TABLE)).select("document").write.mode("append").text(bucket)


def bucket_documents(frame: DataFrame) -> DataFrame:
    """JSON objects of bucket files, kept unchanged as documents: a file is one object over
    any number of lines, or has an object on each line."""
    value = F.col("value")
    objects = F.when(is_json_object(value), F.array(value)).otherwise(F.split(value, "\r?\n"))
    return frame.select(F.explode(objects).alias("document")).where(is_json_object(F.col("document")))


def start_bucket_to_documents(spark: SparkSession, bucket: str, checkpoint: str, sink_fmt: str,
                              sink_path: str | None = None, sink_options: dict | None = None,
                              available_now: bool = True):
    """Watch the bucket; every new object is inserted as a document.

    Documents kept as files under ``sink_path`` are inserted once each.  A store behind a
    connector gets the last batch again after a crash.
    """
    from petalflow.sinks.batches import batch_name, land_batch
    from petalflow.sinks.stores import document_write
    stream = spark.readStream.text(bucket, wholetext=True)

    def insert(batch: DataFrame, number: int) -> None:
        documents = bucket_documents(batch)
        if sink_path:
            land_batch(documents, sink_path, batch_name(spark, number), fmt=sink_fmt)
        else:
            document_write(documents, sink_fmt, sink_options)

    writer = stream.writeStream.foreachBatch(insert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def json_files_to_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents a bucket of the topic's JSON objects yields, one per object."""
    return json_objects(read_raw_table(spark, base_dir, TOPIC_TABLE))
