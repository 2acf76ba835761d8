"""Jobs that send a query's rows to where they are used: topics, tables,
document stores and quarantine tables.

Destinations are Spark data source names with options, so the same job serves a
broker, a database or files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petalflow.plans.csv_files import csv_to_named_documents, csv_to_table_replace, csv_to_topic_chunks
from petalflow.plans.measurement_topic import measurement_rejects
from petalflow.plans.signup_topic import signup_rejects
from petalflow.plans.training_table import json_file_to_topic
from petalflow.sinks.stores import document_write, table_replace, topic_write


def publish_csv_chunks(spark: SparkSession, base_dir: str, topic: str, options: dict, fmt: str = "kafka") -> None:
    """Send every CSV file as messages of 5,000 rows, keyed by chunk number.

    A chunk above the message size limit fails the job.
    """
    chunks = csv_to_topic_chunks(spark, base_dir)
    topic_write(chunks.select("key", chunks.payload.alias("value")), topic, options, fmt)


def publish_training_rows(spark: SparkSession, base_dir: str, topic: str, options: dict, fmt: str = "kafka") -> None:
    """Send every training row as one JSON message."""
    topic_write(json_file_to_topic(spark, base_dir).select("value"), topic, options, fmt)


def replace_table_from_csv(spark: SparkSession, base_dir: str, options: dict, fmt: str = "jdbc",
                           file_path: str | None = None) -> None:
    """Drop and recreate a table from the rows of one CSV file."""
    table_replace(csv_to_table_replace(spark, base_dir, file_path), fmt, options)


def insert_csv_documents(spark: SparkSession, base_dir: str, fmt: str, options: dict | None = None,
                         path: str | None = None) -> None:
    """Insert one document per CSV data line, its fields named by the file's header."""
    document_write(csv_to_named_documents(spark, base_dir), fmt, options, path)


def _quarantine(rejects: DataFrame, path: str) -> None:
    rejects.write.mode("overwrite").parquet(path)


def quarantine_measurements(spark: SparkSession, base_dir: str, path: str) -> None:
    """Replace the quarantine table of measurement messages that failed validation."""
    _quarantine(measurement_rejects(spark, base_dir), path)


def quarantine_signups(spark: SparkSession, base_dir: str, path: str) -> None:
    """Replace the quarantine table of signup messages that failed validation."""
    _quarantine(signup_rejects(spark, base_dir), path)
