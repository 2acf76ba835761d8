"""Scoring jobs: prediction requests, table scoring and model quality on the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalflow.functions.measurement import MEASURES, all_of
from petalflow.operators import registry as reg
from petalflow.operators.joins import join_small
from petalflow.operators.scoring import feature_status, features_ok, packed_models, predict
from petalflow.sources.tables import read_raw_table, read_table

REQUESTS_TABLE = "score_requests"
WEIGHTS_TABLE = "model_weights"
STAGES_TABLE = "stage_transitions"
DEFAULT_MODEL = "iris_logreg"
# Most model versions attached to table rows at once.


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct requests: exact copies of one (request_id, received_at) count once.

    Rows sharing those two values are copies in every column, so ``distinct()``
    removes them with a hash aggregate that needs no buffers.
    """
    return read_table(spark, base_dir, REQUESTS_TABLE).distinct()


def production_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """(model_name, version, classes) of every model's Production version."""
    prod = reg.resolve_model(read_table(spark, base_dir, STAGES_TABLE)).where(
        F.col("production_version").isNotNull())
    models = packed_models(read_table(spark, base_dir, WEIGHTS_TABLE))
    return prod.join(models, (prod.model_name == models.model_name) & (prod.production_version == models.version)) \
        .select(prod.model_name, models.version, models.classes)


def answer_requests(spark: SparkSession, base_dir: str, reqs: DataFrame) -> DataFrame:
    """Status, version used and prediction for each request row."""
    stages = read_table(spark, base_dir, STAGES_TABLE)
    models = packed_models(read_table(spark, base_dir, WEIGHTS_TABLE))
    known = stages.select("model_name", "version").distinct().join(models, ["model_name", "version"])
    prod = reg.resolve_model(stages).where(F.col("production_version").isNotNull()).select(
        F.col("model_name").alias("_pm"), F.col("production_version").alias("_pv"))
    r = join_small(reqs, prod, reqs.model_name == prod._pm, "left")
    r = r.withColumn("_want", F.coalesce(F.col("version"), F.col("_pv")))
    known = known.select(F.col("model_name").alias("_km"), F.col("version").alias("_kv"), "classes")
    r = join_small(r, known, (F.col("model_name") == F.col("_km")) & (F.col("_want") == F.col("_kv")), "left")
    good_input = F.col("model_name").isNotNull() & features_ok(F.col("features"))
    status = (F.when(~good_input, "bad_input")
              .when(F.col("classes").isNull(), "model_not_found").otherwise("ok"))
    r = r.withColumn("status", status)
    ok = F.col("status") == "ok"
    return r.withColumns({
        "version_used": F.when(ok, F.col("_kv")).cast("int"),
        "prediction": F.when(ok, predict(F.col("classes"), F.col("features"))),
    }).drop("_pm", "_pv", "_want", "_km", "_kv", "classes")


def score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct request answered with a label, or the reason it cannot be."""
    answered = answer_requests(spark, base_dir, requests(spark, base_dir))
    return answered.select("request_id", "received_at", "status", "version_used", "prediction")


def validate_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of each distinct request's feature vector."""
    return requests(spark, base_dir).select("request_id", "received_at",
                                            feature_status(F.col("features")).alias("status"))


def request_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per request id: receipts and the earliest receipt's body."""
    body = F.struct("model_name", "version", "features")
    return (read_table(spark, base_dir, REQUESTS_TABLE).groupBy("request_id")
            .agg(F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"),
                 F.countDistinct("received_at").alias("n_receipts"),
                 F.min_by(body, "received_at").alias("b"))
            .select("request_id", "first_received_at", "last_received_at", "n_receipts",
                    "b.model_name", "b.version", "b.features"))


def prediction_mix_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each predicted class per model and hour, requests counted once at first receipt."""
    first = request_dedup(spark, base_dir).select(
        "request_id", F.col("first_received_at").alias("received_at"), "model_name", "version", "features")
    answered = answer_requests(spark, base_dir, first).where(F.col("status") == "ok")
    counts = (answered.groupBy("model_name", F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("hour"),
                               "prediction").agg(F.count(F.lit(1)).alias("n")))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("model_name", "hour")))


def _features_of_row():
    return F.array(*[F.col(m) for m in MEASURES])


def _measures_ok():
    return all_of([F.col(m).isNotNull() & ~F.isnan(m) for m in MEASURES])


def score_rows(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Every row scored with every given model version; the registry's few versions are
    sent to the rows, not the rows to the versions."""
    pairs = rows.crossJoin(models.select("model_name", "version", "classes"))
    prediction = F.when(_measures_ok(), predict(F.col("classes"), _features_of_row()))
    return pairs.select(*rows.columns, "model_name", "version", prediction.alias("prediction"))


def score_table(spark: SparkSession, base_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """A species prediction for every training row from the named model's Production version."""
    models = production_models(spark, base_dir).where(F.col("model_name") == model_name)
    if models.limit(1).count() == 0:
        raise ValueError(f"model {model_name!r} has no Production version")
    rows = read_raw_table(spark, base_dir, "measurement_rows")
    return score_rows(rows, models).select("idx", F.col("version").cast("int"), "prediction")


def _labelled_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = read_raw_table(spark, base_dir, "measurement_rows")
    return rows.where(_measures_ok() & F.col("species").isNotNull())


def model_accuracy_on_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of each Production version on the labelled training rows."""
    models = production_models(spark, base_dir)
    counts = score_rows(_labelled_rows(spark, base_dir), models).groupBy("model_name", "version").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("prediction") == F.col("species")).alias("n_correct"))
    out = models.select("model_name", "version").join(counts, ["model_name", "version"], "left").fillna(0, ["n_rows", "n_correct"])
    return out.select("model_name", F.col("version").cast("int"), "n_rows", "n_correct",
                      F.when(F.col("n_rows") > 0, F.col("n_correct") / F.col("n_rows")).alias("accuracy"))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual against predicted species per Production version."""
    scored = score_rows(_labelled_rows(spark, base_dir), production_models(spark, base_dir))
    return scored.groupBy("model_name", F.col("species").alias("actual"), F.col("prediction").alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("n"))
