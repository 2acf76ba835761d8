"""Jobs over the relational training table ``measurement_rows``.

Columns: ``idx`` (serial load key), ``created_at`` (load time), the four
measures and ``species``.  Repeated rows (hours loaded twice) are separate rows
everywhere unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalflow.functions.measurement import MEASURES, all_of
from petalflow.functions.timecols import hour_range
from petalflow.operators.ordinal import with_ordinal
from petalflow.sources.tables import read_table

ROWS_TABLE = "measurement_rows"
ROW_COLUMNS = ["idx", "created_at", *MEASURES, "species"]

# The three injected drift readings: four measures and the label.
DRIFT_READINGS = [
    (5.1, 3.5, 1.4, 0.2, "setosa"),
    (15.0, 5.0, 20.0, 7.5, "versicolor"),
    (29.7, 9.9, 39.9, 14.9, "virginica"),
]

PARTITION_PREFIX = "iris_data_json_"
CHUNK_ROWS = 5000


def rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training table."""
    return read_table(spark, base_dir, ROWS_TABLE)


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null in any column and no NaN in any double column."""
    return df.na.drop(how="any")


def is_drift_reading() -> F.Column:
    """True for rows equal to one of the injected drift readings."""
    conds = []
    for *vals, label in DRIFT_READINGS:
        conds.append(all_of([F.col(m) == v for m, v in zip(MEASURES, vals)] + [F.col("species") == label]))
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def hourly_partition_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly range and range name each training row belongs to."""
    start, end = hour_range(F.col("created_at"))
    return rows(spark, base_dir).select(
        "idx",
        F.concat(F.lit(PARTITION_PREFIX), F.date_format(start, "yyyyMMdd_HH")).alias("partition_name"),
        start.alias("range_start"), end.alias("range_end"))


def drift_share_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and injected drift readings per load hour."""
    return (rows(spark, base_dir)
            .groupBy(F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(is_drift_reading()).alias("n_drift"))
            .withColumn("drift_share", F.col("n_drift") / F.col("n_rows")))


def psi_bin(x: F.Column) -> F.Column:
    """Half-centimetre bins below 20 cm, one open bin at 20 cm and above."""
    return F.when(x >= 20, F.lit(40)).otherwise(F.floor(x / 0.5)).cast("int")


def drift_psi(spark: SparkSession, base_dir: str, baseline_days: int = 7, floor_share: float = 0.0001) -> DataFrame:
    """Population stability index of each later day against the first week.

    psi(day) sums ``(p - b) ln(p / b)`` over bins present in the day or the
    baseline, a missing share counting as ``floor_share``.  It is split into
    a sum over the day's bins (joined to the baseline share, or the floor) plus
    a per-measure constant for every baseline bin, minus that constant's terms
    for baseline bins the day does have.  Everything is grouped counts and
    left joins on (measure, bin); no day x bin grid is built.
    """
    clean = complete_rows(rows(spark, base_dir)).withColumn("day", F.to_date("created_at"))
    first_day = clean.agg(F.min("day")).first()[0]
    long = clean.select("day", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), psi_bin(F.col(m)).alias("bin")) for m in MEASURES])).alias("mb"))
    counts = long.groupBy("day", "mb.measure", "mb.bin").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("is_base", F.col("day") < F.date_add(F.lit(first_day), baseline_days))
    base = counts.where("is_base").groupBy("measure", "bin").agg(F.sum("n").alias("bn"))
    base = base.withColumn("b", F.col("bn") / F.sum("bn").over(Window.partitionBy("measure"))).drop("bn")
    f = F.lit(floor_share)
    absent_term = (f - F.col("b")) * F.log(f / F.col("b"))
    constant = base.groupBy("measure").agg(F.sum(absent_term).alias("c"))
    later = counts.where(~F.col("is_base"))
    later = later.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy("day", "measure")))
    joined = later.join(base, ["measure", "bin"], "left")
    b_eff = F.coalesce(F.col("b"), f)
    term = (F.col("p") - b_eff) * F.log(F.col("p") / b_eff)
    seen_base = F.when(F.col("b").isNotNull(), absent_term).otherwise(F.lit(0.0))
    per_day = joined.groupBy("day", "measure").agg((F.sum(term) - F.sum(seen_base)).alias("s"))
    return (per_day.join(constant, "measure", "left")
            .select("day", "measure", (F.col("s") + F.coalesce(F.col("c"), F.lit(0.0))).alias("psi")))


def label_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identical measurements labelled with more than one species."""
    df = rows(spark, base_dir)
    ok = all_of([F.col(m).isNotNull() & ~F.isnan(m) for m in MEASURES] + [F.col("species").isNotNull()])
    return (df.where(ok).groupBy(*MEASURES)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_set("species")).alias("species"))
            .where(F.size("species") >= 2))


def class_balance_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Species mix of the training table per load day."""
    df = rows(spark, base_dir).withColumn("day", F.to_date("created_at"))
    counts = df.groupBy("day", "species").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("day")))


def row_ordinal(spark: SparkSession, base_dir: str) -> DataFrame:
    """0-based position of every row in idx order."""
    return with_ordinal(rows(spark, base_dir).select("idx"), "idx").select("idx", "ordinal")


def chunk_assign(spark: SparkSession, base_dir: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Chunk and position of every row when cut into 5,000-row chunks in idx order."""
    return with_ordinal(rows(spark, base_dir).select("idx"), "idx").select(
        "idx", F.floor(F.col("ordinal") / chunk_rows).cast("long").alias("chunk"),
        F.pmod(F.col("ordinal"), F.lit(chunk_rows)).cast("int").alias("position"))


def table_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``idx`` (a top-k: each task keeps only n rows)."""
    return rows(spark, base_dir).orderBy("idx").limit(n)


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with no null and no NaN in any column."""
    return complete_rows(rows(spark, base_dir)).select(*ROW_COLUMNS)


def _nan_to_null(c: str) -> F.Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)


def row_json(cols: list[str]) -> F.Column:
    """JSON object of the columns with nulls kept and NaN written as null."""
    fields = [_nan_to_null(c) if c in MEASURES else F.col(c) for c in cols]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def table_to_kv_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key ``row:N`` and JSON value of every row, N its position in idx order."""
    numbered = with_ordinal(rows(spark, base_dir), "idx")
    return numbered.select(F.concat(F.lit("row:"), F.col("ordinal").cast("string")).alias("key"),
                           row_json(["idx", *MEASURES, "species"]).alias("value"))


def json_file_to_topic(spark: SparkSession, base_dir: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One message per record of the table written as a JSON array in idx order."""
    numbered = with_ordinal(rows(spark, base_dir), "idx", name="position")
    iso = F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    fields = [F.col("idx"), iso.alias("created_at"), *[_nan_to_null(m) for m in MEASURES], F.col("species")]
    return numbered.select(
        F.floor(F.col("position") / chunk_rows).cast("long").alias("chunk"), "position",
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))


KV_VALUE_FIELDS = ["idx", *MEASURES, "species"]


def kv_store_to_table(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Round trip: the table as key-value rows, read back up to the first missing index.

    With ``store_path`` the rows go to that store, which may hold other keys,
    and come back from it.
    """
    from pyspark.sql import types as T
    from petalflow.sinks.stores import kv_put_files, kv_read_files
    from petalflow.sources.kv import kv_scan
    schema = T.StructType([T.StructField("idx", T.LongType())]
                          + [T.StructField(m, T.DoubleType()) for m in MEASURES]
                          + [T.StructField("species", T.StringType())])
    pairs = table_to_kv_store(spark, base_dir)
    if store_path:
        kv_put_files(pairs, store_path)
        pairs = kv_read_files(spark, store_path)
    return kv_scan(pairs, schema)
