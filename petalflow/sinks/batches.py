"""Stream batches that land in files exactly once, also when a batch is repeated.

A stopped stream repeats its last batch.  Each batch is therefore written whole to a
hidden folder under its own name first, and its files move into place afterwards.  A
repeated batch finds what is left of its first run there and only moves the rest, so
no row is lost or doubled.  Unlike with a file sink's log, the result is a plain
folder of files that any reader and :mod:`petalflow.sinks.compaction` can use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petalflow.session import remove_own_folder

LANDING = "_landing"  # readers skip names with a leading underscore


def batch_name(spark: SparkSession, number: int) -> str:
    """A name for a batch that only a repetition of it shares: the id of the stream,
    kept in its checkpoint, and the batch's number."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{number}"


def land_batch(rows: DataFrame, root: str, name: str, parts: list[str] | None = None, fmt: str = "parquet") -> None:
    """Add ``rows`` to the files under ``root``, in folders by ``parts``, once per ``name``."""
    spark = rows.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    staged = path(f"{root.rstrip('/')}/{LANDING}/{name}")
    fs = staged.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path(staged, "_SUCCESS")):
        rows.write.format("noop").mode("overwrite").save()  # a stream's state must still see the whole batch
    else:
        rows.write.format(fmt).mode("overwrite").partitionBy(*parts or []).save(staged.toString())
    prefix = len(fs.makeQualified(staged).toString()) + 1
    files = fs.listFiles(staged, True)
    while files.hasNext():
        file = files.next().getPath()
        if file.getName().startswith(("_", ".")):
            continue
        target = path(root, file.toString()[prefix:])
        fs.mkdirs(target.getParent())
        if not fs.rename(file, target):
            raise OSError(f"{file} could not be moved to {target}")


def forget_batch(spark: SparkSession, root: str, name: str) -> None:
    """Remove the empty folder of a batch that this run has landed and that its stream has since committed."""
    remove_own_folder(spark, f"{root.rstrip('/')}/{LANDING}/{name}")
