"""Read a named table stored as ``<base>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over the cluster when the scan is too narrow.

    Per-row parsing (JSON, CSV) is the costly part of the raw-input jobs.  A
    large input is already split into many more tasks than there are cores,
    so nothing changes there; a small input stored as one or two row groups
    would otherwise be parsed by one task.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def read_raw_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A raw-input table, spread over the cluster for per-row parsing."""
    return spread(read_table(spark, base_dir, name))
