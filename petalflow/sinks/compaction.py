"""Few large files instead of the many small ones that a stream leaves in each lake hour.

The hours to rewrite are copied first, and only a complete copy replaces them.  A run that
stops while it replaces hours leaves that copy, and the next run replaces them from it
again: an hour is always rewritten from all its rows, however often.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.session import list_child_names, remove_own_folder
from petalflow.sinks.lake import HOUR_PARTS, LAKE_SCHEMA

COPIES = "_compaction"  # readers skip names with a leading underscore
FILE_BYTES = 128 << 20


def data_files(spark: SparkSession, root: str) -> DataFrame:
    """(year, month, day, hour, length) of every data file of an hour-partitioned lake.

    Only names and sizes are listed, no file is opened.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load(root).select("path", "length"))
    return files.select(*(F.regexp_extract("path", f"/{p}=([^/]+)/", 1).alias(p) for p in HOUR_PARTS), "length")


def _before(settled: dt.datetime) -> Column:
    return F.concat(*HOUR_PARTS) < f"{settled:%Y%m%d%H}"


def _replace_hours(spark: SparkSession, root: str, copy: str) -> None:
    """Write all hours of ``copy`` into the lake in place of their present files."""
    sizes = data_files(spark, copy).groupBy(*HOUR_PARTS).agg(F.ceil(F.sum("length") / FILE_BYTES).alias("files"))
    rows = spark.read.schema(LAKE_SCHEMA).parquet(copy).withColumn("row", F.monotonically_increasing_id())
    dealt = rows.join(F.broadcast(sizes), HOUR_PARTS).withColumn("file", F.col("row") % F.col("files"))  # a row per hour
    (dealt.repartition(*HOUR_PARTS, "file").select(*LAKE_SCHEMA.names).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*HOUR_PARTS).parquet(root))
    spark.createDataFrame([], "done int").write.mode("overwrite").parquet(f"{copy}/_replaced")


def compact_lake(spark: SparkSession, root: str, settled: dt.datetime | None = None) -> None:
    """Rewrite every lake hour with more files than its size needs, at 128 MB a file.

    Rows, columns and partition folders stay as they are, and hours that are compact already
    are not touched.  Only hours that began before ``settled`` (UTC) are rewritten, by default
    all but the current and the last one: a stream may still add files to those.
    """
    settled = settled or dt.datetime.now(dt.timezone.utc) - dt.timedelta(hours=1)
    copies = f"{root.rstrip('/')}/{COPIES}"
    for name in list_child_names(spark, copies):
        found = list_child_names(spark, f"{copies}/{name}")
        if "_SUCCESS" in found and "_replaced" not in found:  # an earlier run stopped here
            _replace_hours(spark, root, f"{copies}/{name}")
    crowded = (data_files(spark, root).where(_before(settled)).groupBy(*HOUR_PARTS)
               .agg(F.count("*").alias("files"), F.ceil(F.sum("length") / FILE_BYTES).alias("needed"))
               .where("files > needed").select(*HOUR_PARTS))
    if crowded.isEmpty():
        return
    copy = f"{copies}/{uuid.uuid4().hex}"
    (spark.read.schema(LAKE_SCHEMA).parquet(root).join(F.broadcast(crowded), HOUR_PARTS, "left_semi")
     .write.partitionBy(*HOUR_PARTS).parquet(copy))
    _replace_hours(spark, root, copy)
    remove_own_folder(spark, copy)


def lake_hours(spark: SparkSession, root: str) -> DataFrame:
    """Rows and data files of every hour of the lake that holds rows."""
    rows = spark.read.schema(LAKE_SCHEMA).parquet(root).groupBy(*HOUR_PARTS).agg(F.count("*").alias("n_rows"))
    files = data_files(spark, root).groupBy(*HOUR_PARTS).agg(F.count("*").alias("n_files"))
    return rows.join(files, HOUR_PARTS)
