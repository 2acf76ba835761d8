"""Model registry rules as window and aggregate expressions over run logs.

The sequential registration gates are restated as running aggregates: a run
that is rejected never raises the stored best, so the best seen before a run
is a running maximum over earlier runs of the same model.  Running values are
computed per (model, day) and stitched with a small per-day prefix table, so
a model holding most of the runs is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalflow.functions.timecols import year_week
from petalflow.operators.running import with_previous_max, with_running_count

HEAD = "1"
RUN_PREFIX = "model_v"
RUN_ORDER = ["started_at", "run_id"]
FLOOR_UNITS = 50000  # the 0.5 accuracy floor, in units of 0.00001


def accuracy_5_units(n_correct: str = "n_correct", n_total: str = "n_total") -> Column:
    """Accuracy rounded half-up to five decimals, in units of 0.00001.

    Exact integer arithmetic: floor((200000 c + t) / (2 t)).
    """
    return F.expr(f"(200000 * CAST({n_correct} AS BIGINT) + {n_total}) div (2 * CAST({n_total} AS BIGINT))")


def accuracy(n_correct: str = "n_correct", n_total: str = "n_total") -> Column:
    return F.col(n_correct).cast("double") / F.col(n_total).cast("double")


def scored_runs(runs: DataFrame) -> DataFrame:
    """Finished runs with a test size, with unrounded and rounded accuracy."""
    done = runs.where((F.col("status") == "FINISHED") & F.col("n_correct").isNotNull() & (F.col("n_total") > 0))
    return done.withColumns({"accuracy": accuracy(), "acc5": accuracy_5_units()})


def _day(col: str = "started_at") -> Column:
    return F.to_date(col)


def _last_per_model(df: DataFrame, flag: str, name: str) -> DataFrame:
    last = (df.where(F.col(flag)).groupBy("model_name").agg(F.max("version").alias(name)))
    return df.join(last, "model_name", "left")


def version_labels(runs: DataFrame) -> DataFrame:
    """Build number per model (1-based, all statuses) and the ``head.yyww.bN`` label."""
    out = with_running_count(runs.withColumn("_day", _day()), F.lit(True), ["model_name"], "_day",
                             RUN_ORDER, "build").drop("_day")
    label = F.concat(F.lit(HEAD + "."), year_week(F.to_date("started_at")), F.lit(".b"), F.col("build").cast("string"))
    return out.withColumns({"version_label": label, "run_name": F.concat(F.lit(RUN_PREFIX), label)})


def _stage(registered: Column, is_last: Column) -> Column:
    return F.when(~registered, F.lit(None).cast("string")).when(is_last, "Production").otherwise("Archived")


def promote_if_best(runs: DataFrame) -> DataFrame:
    """Best-only gate: register when the unrounded accuracy reaches the stored best."""
    scored = scored_runs(runs).withColumn("_day", _day())
    keys = dict(group_cols=["model_name"], block="_day", order_cols=RUN_ORDER)
    scored = with_previous_max(scored, F.col("acc5"), name="_best", **keys)
    best = F.coalesce(F.col("_best"), F.lit(0))
    # n_correct / n_total >= best / 100000, compared in integers.
    gated = scored.withColumn("registered",
                              F.col("n_correct").cast("long") * 100000 >= best * F.col("n_total").cast("long"))
    gated = with_running_count(gated, F.col("registered"), name="version", **keys)
    gated = _last_per_model(gated, "registered", "_last")
    return gated.select("run_id", "model_name", "registered",
                        F.when(F.col("registered"), F.col("version")).cast("int").alias("version"),
                        _stage(F.col("registered"), F.col("version") == F.col("_last")).alias("stage"))


def promote_with_floor(runs: DataFrame, floor_units: int = FLOOR_UNITS) -> DataFrame:
    """Floor gate: round first, register at or above the floor, promote on a tie or better."""
    scored = scored_runs(runs).withColumn("_day", _day())
    keys = dict(group_cols=["model_name"], block="_day", order_cols=RUN_ORDER)
    gated = scored.withColumn("registered", F.col("acc5") >= floor_units)
    gated = with_previous_max(gated, F.when(F.col("registered"), F.col("acc5")), name="_best", **keys)
    gated = gated.withColumn("promoted", F.col("registered") & (F.col("acc5") >= F.coalesce(F.col("_best"), F.lit(0))))
    gated = with_running_count(gated, F.col("registered"), name="version", **keys)
    gated = _last_per_model(gated, "promoted", "_last")
    return gated.select("run_id", "model_name", "registered",
                        F.when(F.col("registered"), F.col("version")).cast("int").alias("version"),
                        _stage(F.col("registered"), F.col("promoted") & (F.col("version") == F.col("_last"))).alias("stage"))


def register_always(runs: DataFrame) -> DataFrame:
    done = runs.where(F.col("status") == "FINISHED").withColumn("_day", _day())
    out = with_running_count(done, F.lit(True), ["model_name"], "_day", RUN_ORDER, "version")
    return out.select("run_id", "model_name", F.col("version").cast("int").alias("version"))


def _epoch_micros(ts: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {ts})")


def registry_stages(transitions: DataFrame) -> DataFrame:
    """Current stage of every model version: its latest change; Production wins a tie,
    else the alphabetically first stage of that instant."""
    key = F.struct((-_epoch_micros("changed_at")).alias("neg_t"),
                   F.when(F.col("stage") == "Production", 0).otherwise(1).alias("prod_last"),
                   F.col("stage").alias("stage"), F.col("changed_at").alias("changed_at"))
    latest = transitions.groupBy("model_name", "version").agg(F.min(key).alias("k"))
    return latest.select("model_name", "version", F.col("k.stage").alias("stage"),
                         F.col("k.changed_at").alias("since"))


def resolve_model(transitions: DataFrame) -> DataFrame:
    """Highest version currently in Production per model (null when none)."""
    stages = registry_stages(transitions)
    is_prod = F.col("stage") == "Production"
    return stages.groupBy("model_name").agg(
        F.max(F.when(is_prod, F.col("version"))).cast("int").alias("production_version"),
        F.count_if(is_prod).alias("n_production"))
