"""Jobs over the row-change history of audited tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalflow.operators.audit import broken_entries, snapshot_diff, state_at, with_images
from petalflow.sources.tables import read_table

FEED_TABLE = "audit_feed"
DEFAULT_TABLE = "test_table"
DEFAULT_AS_OF = dt.datetime(2024, 10, 8)
DEFAULT_T1 = dt.datetime(2024, 10, 5)
DEFAULT_T2 = dt.datetime(2024, 10, 10)


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change-history table."""
    return read_table(spark, base_dir, FEED_TABLE)


def _ntz(t: dt.datetime):
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")  # as text: the session zone plays no part


def audit_snapshot_as_of(spark: SparkSession, base_dir: str, table_name: str = DEFAULT_TABLE,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows of ``table_name`` present at ``as_of``: the last change (by history id) at or before it decides."""
    return state_at(with_images(feed(spark, base_dir)), _ntz(as_of), [table_name])


def audit_merge_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows of every audited table after applying the whole history in id order."""
    return state_at(with_images(feed(spark, base_dir)))


def merge_changes(target: DataFrame | None, changes: DataFrame, applied_through: int | None) -> DataFrame:
    """Apply history rows with id above ``applied_through`` to ``target``.

    ``target`` has ``table_name, row_id, name, tier, change_id`` (the history id
    of the change that wrote the row).  INSERT and UPDATE write the image,
    DELETE removes the row; re-running with the same history changes nothing
    because only ids above the last applied one are read.
    """
    images = with_images(changes)
    if applied_through is not None:
        images = images.where(F.col("id") > applied_through)
    last = (images.groupBy("table_name", "row_id")
            .agg(F.max_by(F.struct("operation_type", "image", "id"), "id").alias("c")))
    if target is None:
        target = last.sparkSession.createDataFrame(
            [], "table_name string, row_id bigint, name string, tier string, change_id bigint")
    merged = target.join(last, ["table_name", "row_id"], "full_outer")
    keep_old = F.col("c").isNull()
    deleted = F.col("c.operation_type") == "DELETE"
    return (merged.where(keep_old | ~deleted)
            .select("table_name", "row_id",
                    F.when(keep_old, F.col("name")).otherwise(F.col("c.image.name")).alias("name"),
                    F.when(keep_old, F.col("tier")).otherwise(F.col("c.image.tier")).alias("tier"),
                    F.when(keep_old, F.col("change_id")).otherwise(F.col("c.id")).alias("change_id")))


def run_audit_merge(spark: SparkSession, history: DataFrame, target_root: str) -> str:
    """Merge new history rows into the target stored under ``target_root``.

    Each run writes a new numbered version folder (``<root>/<n>/rows``, then
    ``<root>/<n>/state`` holding the last applied history id) and never
    rewrites the one it read.  A version counts once its state is complete, so
    a run that stops halfway leaves the last good version in place and the next
    run starts from that.  A rerun with no new history ids writes nothing.
    Returns the path of the current version.
    """
    from petalflow.session import list_child_names
    started = sorted(int(n) for n in list_child_names(spark, target_root) if n.isdigit())
    versions = [n for n in started if any(
        name.startswith("part-") for name in list_child_names(spark, f"{target_root}/{n}/state"))]
    target, applied = None, None
    if versions:
        current = f"{target_root}/{versions[-1]}"
        target = spark.read.parquet(f"{current}/rows")
        applied = spark.read.parquet(f"{current}/state").first()["applied_through"]
    latest = history.agg(F.max("id")).first()[0]
    if versions and (latest is None or (applied is not None and latest <= applied)):
        return f"{target_root}/{versions[-1]}"
    out = f"{target_root}/{max(started, default=-1) + 1}"
    merge_changes(target, history, applied).write.mode("errorifexists").parquet(f"{out}/rows")
    spark.createDataFrame([(latest,)], "applied_through bigint").coalesce(1).write.mode("errorifexists").parquet(f"{out}/state")
    return out


def audit_row_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of each row version (noop updates start none)."""
    images = with_images(feed(spark, base_dir))
    events = images.where(~F.col("noop"))
    starts = F.col("operation_type").isin("INSERT", "UPDATE")
    w = Window.partitionBy("table_name", "row_id").orderBy("id")
    events = events.withColumns({
        "valid_to": F.lead("changed_at").over(w),
        "version_no": F.sum(starts.cast("int")).over(w),
    })
    return events.where(starts).select(
        "table_name", "row_id", F.col("version_no").cast("int"), F.col("image.name").alias("name"),
        F.col("image.tier").alias("tier"), F.col("changed_at").alias("valid_from"), "valid_to",
        F.col("id").alias("change_id"))


def audit_noop_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded updates whose before and after images are equal as JSON."""
    return with_images(feed(spark, base_dir)).where("noop").select("id", "table_name", "row_id", "changed_at")


def audit_history_gaps(spark: SparkSession, base_dir: str, broken_path: str | None = None) -> DataFrame:
    """Per audited table, its history entries and how many do not continue their row's history.

    A trigger lets a change through even when recording it fails; such holes show here.
    With ``broken_path`` every broken entry is written there, with its old row and the
    row expected instead.
    """
    history = feed(spark, base_dir)
    broken = broken_entries(history)
    if broken_path:
        broken.write.mode("overwrite").parquet(broken_path)
        broken = spark.read.parquet(broken_path)
    entries = history.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_entries"))
    faults = broken.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_broken"), F.min("id").alias("first_broken_id"))
    return entries.join(faults, "table_name", "left").select(
        "table_name", "n_entries", F.coalesce("n_broken", F.lit(0)).alias("n_broken"), "first_broken_id")


def audit_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserts, updates, deletes, no-op updates and distinct row ids touched per table and day."""
    images = with_images(feed(spark, base_dir))
    op = F.col("operation_type")
    return images.groupBy("table_name", F.to_date("changed_at").alias("day")).agg(
        F.count_if(op == "INSERT").alias("n_insert"), F.count_if(op == "UPDATE").alias("n_update"),
        F.count_if(op == "DELETE").alias("n_delete"), F.count_if("noop").alias("n_noop_update"),
        F.countDistinct("row_id").alias("n_rows_touched"))


def change_audit(spark: SparkSession, base_dir: str, table_name: str = DEFAULT_TABLE,
                 t1: dt.datetime = DEFAULT_T1, t2: dt.datetime = DEFAULT_T2) -> DataFrame:
    """History rows for the net changes of a table between two times."""
    history = feed(spark, base_dir)
    diff = snapshot_diff(with_images(history), table_name, _ntz(t1), _ntz(t2))
    base_id = history.agg(F.max("id")).first()[0] or 0
    return diff.select((F.lit(base_id + 1) + F.monotonically_increasing_id()).alias("id"), "row_id",
                       F.lit(table_name).alias("table_name"), "operation_type", "changed_data",
                       _ntz(t2).alias("changed_at"))


def run_change_audit(spark: SparkSession, base_dir: str, history_path: str, **params) -> None:
    """Append the net-change rows to a history table."""
    change_audit(spark, base_dir, **params).write.mode("append").parquet(history_path)


def audit_change_rate_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per audited table and hour of ``changed_at``: changes, distinct row ids
    touched, and the busiest row id (most changes; ties to the smallest id),
    to spot runaway writers.  Two grouped aggregations, both combined
    map-side, so a hot row id never sorts in one task."""
    images = with_images(feed(spark, base_dir)).withColumn(
        "hour", F.date_trunc("hour", "changed_at").cast("timestamp_ntz"))
    per_row = images.groupBy("table_name", "hour", "row_id").agg(F.count(F.lit(1)).alias("n"))
    busiest = F.struct(F.col("n"), (-F.coalesce(F.col("row_id"), F.lit(0))).alias("neg_id"), F.col("row_id"))
    return (per_row.groupBy("table_name", "hour")
            .agg(F.sum("n").alias("n_changes"), F.count(F.lit(1)).alias("n_rows_touched"),
                 F.max(busiest).alias("b"))
            .select("table_name", "hour", "n_changes", "n_rows_touched",
                    F.col("b.row_id").alias("busiest_row_id"), F.col("b.n").alias("busiest_changes")))
