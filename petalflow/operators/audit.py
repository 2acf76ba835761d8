"""Row-change history: parsing row images and replaying changes.

A history row holds ``operation_type`` and ``changed_data``, the JSON image of
the changed row: the new row for INSERT, the old row for DELETE and
``{"after": new, "before": old}`` for UPDATE.  The row id is the ``id`` of
the image (of ``after`` for updates).

Replays never sort a whole table's history in one task: the state of a row at
time T is its last change at or before T, a grouped ``max_by`` that Spark
combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalflow.operators.running import with_previous

IMAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("tier", T.StringType()),
])
CHANGE = T.StructType(IMAGE.fields + [T.StructField("after", IMAGE), T.StructField("before", IMAGE)])
LOOSE = T.StructType([
    T.StructField("after", T.MapType(T.StringType(), T.VariantType())),
    T.StructField("before", T.MapType(T.StringType(), T.VariantType())),
])
ROW = T.MapType(T.StringType(), T.VariantType())
#: A row's entries are compared in blocks of so many history ids.
ENTRIES_PER_BLOCK = 1_000_000


def _fields(image: Column) -> Column:
    """Sorted fields of a row image, their values as JSON: the text "1" is not the number 1."""
    return F.array_sort(F.map_entries(F.transform_values(image, lambda _, value: F.to_json(value))))


def with_images(feed: DataFrame) -> DataFrame:
    """Add ``row_id``, ``image`` (the row after the change; for DELETE the old
    row) and ``noop`` (an UPDATE whose before and after are equal as JSON)."""
    parsed = feed.withColumn("_c", F.from_json("changed_data", CHANGE))
    is_update = F.col("operation_type") == "UPDATE"
    flat = F.struct(F.col("_c.id").alias("id"), F.col("_c.name").alias("name"), F.col("_c.tier").alias("tier"))
    image = F.when(is_update, F.col("_c.after")).otherwise(flat)
    loose = F.from_json("changed_data", LOOSE)
    same = _fields(loose["before"]).eqNullSafe(_fields(loose["after"]))
    noop = is_update & F.coalesce(same & loose["before"].isNotNull(), F.lit(False))
    return (parsed.withColumns({"image": image, "noop": noop})
            .withColumn("row_id", F.col("image.id")).drop("_c"))


def broken_entries(feed: DataFrame) -> DataFrame:
    """Entries that do not continue their row's history: an UPDATE or DELETE whose old row is not
    what the entry before it left, and an INSERT of a row that is still there.

    Entries count in order of history id.  Returns the history columns with row_id, and as JSON
    old_row and expected_row (null for none).  The entries of a much edited row are compared in
    blocks of history ids, not in one task.
    """
    op = F.col("operation_type")
    whole, halves = F.from_json("changed_data", ROW), F.from_json("changed_data", LOOSE)
    leaves = F.when(op == "UPDATE", halves["after"]).when(op == "INSERT", whole)
    changes = with_images(feed).withColumns({
        "_old": F.when(op == "UPDATE", halves["before"]).when(op == "DELETE", whole),
        "_entry": F.struct("id", _fields(leaves).alias("fields"), F.to_json(leaves).alias("row")),
        "_block": F.floor(F.col("id") / ENTRIES_PER_BLOCK)})
    paired = with_previous(changes, "_entry", ["table_name", "row_id"], "_block", "_last")
    there = F.col("_last.row").isNotNull()
    continues = F.when(op == "INSERT", ~there).otherwise(there & F.col("_last.fields").eqNullSafe(_fields(F.col("_old"))))
    return paired.where(~continues).select(*feed.columns, "row_id", F.to_json("_old").alias("old_row"),
                                           F.col("_last.row").alias("expected_row"))


def state_at(images: DataFrame, as_of: Column | None = None, tables: list[str] | None = None) -> DataFrame:
    """Rows present after applying, in history id order, all changes with
    ``changed_at <= as_of`` (all changes when ``as_of`` is None)."""
    df = images if tables is None else images.where(F.col("table_name").isin(*tables))
    if as_of is not None:
        df = df.where(F.col("changed_at") <= as_of)
    last = (df.groupBy("table_name", "row_id")
            .agg(F.max_by(F.struct("operation_type", "image"), "id").alias("last")))
    return (last.where(F.col("last.operation_type") != "DELETE")
            .select("table_name", "row_id", F.col("last.image.name").alias("name"),
                    F.col("last.image.tier").alias("tier")))


def image_json(prefix: str) -> Column:
    return F.to_json(F.struct(F.col(f"{prefix}_id").alias("id"), F.col(f"{prefix}_name").alias("name")),
                     {"ignoreNullFields": "false"})


def snapshot_diff(images: DataFrame, table: str, t1: Column, t2: Column) -> DataFrame:
    """Net changes of one table between two times, from one grouped pass.

    Both snapshots come from the same aggregation (last change at or before
    T1 and at or before T2), so no join of two snapshots is needed.
    """
    df = images.where((F.col("table_name") == table) & (F.col("changed_at") <= t2))
    state = F.struct("operation_type", "image")
    last = df.groupBy("row_id").agg(
        F.max_by(state, F.when(F.col("changed_at") <= t1, F.col("id"))).alias("b"),
        F.max_by(state, "id").alias("a"))
    present_b = F.col("b").isNotNull() & (F.col("b.operation_type") != "DELETE")
    present_a = F.col("a").isNotNull() & (F.col("a.operation_type") != "DELETE")
    d = last.select("row_id", present_b.alias("pb"), present_a.alias("pa"),
                    F.col("b.image.id").alias("b_id"), F.col("b.image.name").alias("b_name"),
                    F.col("a.image.id").alias("a_id"), F.col("a.image.name").alias("a_name"))
    op = (F.when(F.col("pa") & ~F.col("pb"), "INSERT")
          .when(F.col("pb") & ~F.col("pa"), "DELETE")
          .when(F.col("pa") & F.col("pb") & ~F.col("a_name").eqNullSafe(F.col("b_name")), "UPDATE"))
    data = (F.when(op == "INSERT", image_json("a")).when(op == "DELETE", image_json("b"))
            .otherwise(F.to_json(F.struct(
                F.struct(F.col("a_id").alias("id"), F.col("a_name").alias("name")).alias("after"),
                F.struct(F.col("b_id").alias("id"), F.col("b_name").alias("name")).alias("before")),
                {"ignoreNullFields": "false"})))
    return d.withColumn("operation_type", op).where(F.col("operation_type").isNotNull()).select(
        "row_id", "operation_type", data.alias("changed_data"))
