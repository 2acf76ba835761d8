"""Linear class scoring with stored weights.

A model version is a set of rows ``(class_label, intercept, coef[4])``.  Each
version in use is packed once into an array of classes and attached to the
rows that need it (a checked broadcast: the registry is small), so the
arg-max over classes is a per-row, JVM-side expression with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_FEATURES = 4


def packed_models(weights: DataFrame) -> DataFrame:
    """One row per (model_name, version) with ``classes`` sorted by label."""
    w = weights.dropDuplicates(["model_name", "version", "class_label"])
    return (w.groupBy("model_name", "version")
            .agg(F.array_sort(F.collect_list(F.struct("class_label", "intercept", "coef"))).alias("classes")))


def linear_score(cls: Column, features: Column) -> Column:
    terms = [cls["coef"][i] * features[i] for i in range(N_FEATURES)]
    out = cls["intercept"]
    for t in terms:
        out = out + t
    return out


def predict(classes: Column, features: Column) -> Column:
    """Label with the highest linear score; ties go to the alphabetically first
    label (classes are sorted by label and a later class must score higher)."""
    scored = F.transform(classes, lambda c: F.struct(linear_score(c, features).alias("s"),
                                                      c["class_label"].alias("label")))
    best = F.aggregate(
        scored, F.struct(F.lit(None).cast("double").alias("s"), F.lit(None).cast("string").alias("label")),
        lambda acc, x: F.when(acc["s"].isNull() | (x["s"] > acc["s"]), x).otherwise(acc))
    return best["label"]


def features_ok(features: Column) -> Column:
    """Exactly four non-null, finite numbers."""
    finite = F.forall(features, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(features.isNotNull() & (F.size(features) == N_FEATURES) & finite, F.lit(False))


def feature_status(features: Column) -> Column:
    return (F.when(features.isNull(), "null_features")
            .when(F.size(features) != N_FEATURES, "wrong_length")
            .when(F.exists(features, lambda x: x.isNull()), "null_element")
            .when(F.exists(features, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf")))), "not_finite")
            .otherwise("ok"))
