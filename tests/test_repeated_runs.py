"""Jobs that run again: after new data, after an empty hour, after a stop halfway."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from petalflow.functions.measurement import MEASURES
from petalflow.plans import audit
from petalflow.streaming import alerts
from tests.conftest import data_root

HOUR = dt.datetime(2024, 10, 5, 12)


def base_dir():
    return os.path.join(data_root(), "sf0.001")


def readings(spark, n):
    return spark.range(n).select(*[(F.col("id") + i).cast("double").alias(m) for i, m in enumerate(MEASURES)],
                                 F.lit("setosa").alias("species"))


def test_merge_goes_on_after_a_run_that_stopped_halfway(spark, scratch):
    history = audit.feed(spark, base_dir())
    half = history.agg(F.expr("percentile_approx(id, 0.5)")).first()[0]
    audit.run_audit_merge(spark, history.where(F.col("id") <= half), scratch)
    spark.range(1).write.parquet(f"{scratch}/1/rows")  # rows without a state
    path = audit.run_audit_merge(spark, history, scratch)
    assert path == f"{scratch}/2"
    current = audit.audit_merge_current(spark, base_dir())
    merged = spark.read.parquet(f"{path}/rows").select(*current.columns)
    assert merged.exceptAll(current).count() == 0 and merged.count() == current.count()


def test_late_sample_withdraws_an_alert(spark, scratch):
    schema = "ts timestamp_ntz, metric string, instance string, value double"
    start = dt.datetime(2024, 10, 1)
    down = [(start + dt.timedelta(seconds=s), "pg_up", "db", 0.0) for s in (0, 40, 80)]
    up = [(start + dt.timedelta(seconds=50), "pg_up", "db", 1.0)]
    inbox, root, ckpt = (os.path.join(scratch, n) for n in ("in", "alerts", "ckpt"))
    counts = []
    for samples in (down, up):
        frame = spark.createDataFrame(samples, schema)
        frame.write.mode("append").parquet(inbox)
        alerts.start_alerts(spark, inbox, root, ckpt, frame.schema).awaitTermination()
        counts.append(alerts.read_alerts(spark, root).count())
    assert counts == [1, 0]
