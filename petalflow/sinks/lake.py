"""The time-partitioned Parquet lake and the hour-replacing training-table load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalflow.session import list_child_names
from petalflow.functions.measurement import MEASUREMENT_SCHEMA

HOUR_PARTS = ["year", "month", "day", "hour"]
LAKE_SCHEMA = T.StructType(MEASUREMENT_SCHEMA.fields + [T.StructField(p, T.StringType()) for p in HOUR_PARTS])
LOADED_SCHEMA = T.StructType([T.StructField("idx", T.LongType()), T.StructField("created_at", T.TimestampNTZType()),
                              *MEASUREMENT_SCHEMA.fields, T.StructField("source_hour", T.StringType())])


def write_lake(rows: DataFrame, root: str, parts: list[str] = HOUR_PARTS, mode: str = "append") -> None:
    rows.write.mode(mode).partitionBy(*parts).parquet(root)


def read_lake_hour(spark: SparkSession, root: str, hour: dt.datetime) -> DataFrame:
    """Every file of one hour partition; a missing hour gives no rows.

    The schema is declared so partition values stay zero-padded strings, and
    the filter on partition columns prunes the scan to that one folder.
    """
    if not list_child_names(spark, root):  # nothing has landed yet
        return spark.createDataFrame([], MEASUREMENT_SCHEMA)
    lake = spark.read.schema(LAKE_SCHEMA).parquet(root)
    cond = ((F.col("year") == f"{hour:%Y}") & (F.col("month") == f"{hour:%m}")
            & (F.col("day") == f"{hour:%d}") & (F.col("hour") == f"{hour:%H}"))
    return lake.where(cond).drop(*HOUR_PARTS)


def replace_source_hour(table_root: str, loaded: DataFrame, hour: dt.datetime) -> None:
    """Store rows loaded from ``hour`` under ``source_hour=<hour>``, replacing any
    earlier load of that hour and leaving every other hour untouched.

    The hour's folder is written by name, so an hour without rows replaces its
    earlier load too.
    """
    loaded.write.mode("overwrite").parquet(f"{table_root.rstrip('/')}/source_hour={hour:%Y%m%d%H}")


def read_source_hours(spark: SparkSession, table_root: str) -> DataFrame:
    """Rows of every stored load, with their ``source_hour``; none before the first load."""
    if not list_child_names(spark, table_root):
        return spark.createDataFrame([], LOADED_SCHEMA)
    return spark.read.schema(LOADED_SCHEMA).parquet(table_root)
