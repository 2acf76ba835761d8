"""Checks around training: what the loads lost, what lies far out, what requests look like,
and which regularisation serves best."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.functions.measurement import MEASURES
from petalflow.ml import training as tr
from petalflow.ml.side_by_side import fit_and_count_correct
from petalflow.operators.joins import join_small
from petalflow.operators.running import with_running_sum
from petalflow.operators.scoring import features_ok
from petalflow.plans.measurement_topic import measurement_ingest
from petalflow.plans.model_runs import exact_quantiles
from petalflow.plans.serving import request_dedup
from petalflow.plans.training_table import complete_rows, rows
from petalflow.sources.tables import spread

READING = [*MEASURES, "species"]
FENCE, TOLERANCE = 3.0, 0.000001
FOLDS, STRENGTHS = 5, [0.01, 0.1, 0.5, 1.0, 10.0]


def reconcile(lake: DataFrame, table: DataFrame) -> DataFrame:
    """Readings that two tables hold a different number of times, with both numbers.

    Grouping takes null as equal to null and NaN as equal to NaN, which a join on the
    values would not.
    """
    both = (lake.select(*READING, F.lit(1).alias("in_lake"), F.lit(0).alias("in_table"))
            .unionByName(table.select(*READING, F.lit(0).alias("in_lake"), F.lit(1).alias("in_table"))))
    counts = both.groupBy(*READING).agg(F.sum("in_lake").alias("n_lake"), F.sum("in_table").alias("n_table"))
    return counts.withColumn("surplus", F.col("n_table") - F.col("n_lake")).where("surplus <> 0")


def load_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings that the hourly loads lost (negative surplus) or loaded too often."""
    return reconcile(measurement_ingest(spark, base_dir), rows(spark, base_dir))


def outlying_measures(table: DataFrame) -> DataFrame:
    """``table`` with ``measures``: which of a row's measures lie beyond three times the
    quartile range of its species, below the lower or above the upper quartile."""
    values = table.where("species is not null").select("species", F.inline(F.array(
        *(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES))))
    known = values.where(F.col("value").isNotNull() & ~F.isnan("value")).select(F.struct("species", "measure").alias("kind"), "value")
    margin = FENCE * (F.col("p75") - F.col("p25")) + TOLERANCE
    fences = (exact_quantiles(known, "kind", "value", [25, 75])
              .select("kind.*", (F.col("p25") - margin).alias("low"), (F.col("p75") + margin).alias("high"))
              .groupBy("species").agg(F.map_from_entries(F.collect_list(F.struct("measure", F.struct("low", "high")))).alias("fences")))
    joined = join_small(table, fences, "species", "left")

    def outside(m: str) -> F.Column:
        fence = F.col("fences")[m]
        return F.when(~F.isnan(m) & ((F.col(m) < fence["low"]) | (F.col(m) > fence["high"])), F.lit(m))

    return joined.withColumn("measures", F.array_compact(F.array(*(outside(m) for m in MEASURES)))).drop("fences")


def training_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows with measures far outside their species' usual spread."""
    return outlying_measures(rows(spark, base_dir)).where(F.size("measures") > 0).select("idx", "species", "measures")


def split_outliers(table: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the next training input and the quarantined rows side by side under ``root``,
    in one pass over the table, and return both."""
    spark = table.sparkSession
    marked = outlying_measures(table).withColumn("held_back", F.size("measures") > 0)
    marked.write.mode("overwrite").partitionBy("held_back").parquet(root)
    stored = spark.read.schema(marked.schema).parquet(root)
    return stored.where("not held_back").select(*table.columns), stored.where("held_back").drop("held_back")


def serving_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and measure, the greatest distance between the cumulative distributions of
    requested and of training values.

    Only counts per distinct value are summed up in value order.  The greatest distance
    lies at a requested value or just below one, so the training distribution is
    looked up there and not repeated for each model.
    """
    def values(df: DataFrame, by: list[str], columns: list) -> DataFrame:
        long = df.select(*by, F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), c.alias("value")) for m, c in zip(MEASURES, columns)))))
        return long.groupBy(*by, "measure", "value").agg(F.count("*").alias("n"))

    def summed(counts: DataFrame, by: list[str], name: str) -> DataFrame:
        return with_running_sum(counts.withColumn("_unit", F.floor("value")), F.col("n"), by, "_unit", ["value"], name).drop("_unit")

    asked = request_dedup(spark, base_dir).where(F.col("model_name").isNotNull() & features_ok(F.col("features")))
    asked = values(asked, ["model_name"], [F.get("features", F.lit(k)) for k in range(len(MEASURES))])
    table = values(complete_rows(rows(spark, base_dir)), [], [F.col(m) for m in MEASURES])
    places = asked.select("measure", "value", F.lit(0).cast("long").alias("n")).distinct()
    known = table.unionByName(places).groupBy("measure", "value").agg(F.sum("n").alias("n"))
    known = summed(known, ["measure"], "upto").select("measure", "value", F.col("n").alias("at"), "upto")
    totals = table.groupBy("measure").agg(F.sum("n").alias("total"))
    sizes = asked.groupBy("model_name", "measure").agg(F.sum("n").alias("n_requests"))
    joined = (summed(asked, ["model_name", "measure"], "below").join(known, ["measure", "value"])
              .join(totals, "measure").join(sizes, ["model_name", "measure"]))
    here = F.abs(F.col("below") / F.col("n_requests") - F.col("upto") / F.col("total"))
    before = F.abs((F.col("below") - F.col("n")) / F.col("n_requests") - (F.col("upto") - F.col("at")) / F.col("total"))
    return joined.groupBy("model_name", "measure").agg(F.first("n_requests").alias("n_requests"), F.max(F.greatest(here, before)).alias("distance"))


def logistic_cross_validate(spark: SparkSession, base_dir: str, model_path: str | None = None, seed: int = tr.LOGISTIC_SEED) -> DataFrame:
    """Correct held-out predictions for each regularisation strength C, every row held out once.

    The best C, ties to the smallest, is ``chosen``; with ``model_path`` the model fitted on
    all rows with it is saved there, scaling included.  Folds follow from the seed and a
    row's idx, and the models of all folds and strengths are fitted in the same passes.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed), "idx"), F.lit(FOLDS)).cast("int")
    table = spread(complete_rows(rows(spark, base_dir))).select(*READING, fold.alias("cell")).persist()
    folds = {r.cell: r["count"] for r in table.groupBy("cell").count().collect()}
    tasks = [(c, fold) for c in STRENGTHS for fold in sorted(folds)] if len(folds) > 1 else []
    held_out = np.arange(FOLDS)[:, None] == [fold for _, fold in tasks]
    correct = fit_and_count_correct(table, ~held_out, held_out, [c for c, _ in tasks]) if tasks else []
    total = sum(folds.values())
    counts = {c: sum(n for (own, _), n in zip(tasks, correct) if own == c) for c in STRENGTHS if tasks}
    best = max(counts, key=lambda c: (counts[c], -c), default=None)
    if model_path and best is not None:
        tr.fit_logistic(table, c=best).model.write().overwrite().save(model_path)
    table.unpersist()
    return spark.createDataFrame([(c, total, n, n / total, c == best) for c, n in counts.items()],
                                 "c double, n_rows bigint, n_correct bigint, accuracy double, chosen boolean")
