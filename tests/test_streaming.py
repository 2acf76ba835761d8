"""Streaming jobs: restart on one checkpoint, every message exactly once, same
results as the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from petalflow.plans import measurement_topic as mt
from petalflow.plans import monitoring
from petalflow.plans import signup_topic as st
from petalflow.streaming import alerts, jobs
from tests.conftest import data_root


def _waves(spark, table: str, root: str) -> list[str]:
    """Split a topic dump in arrival order: the first half of each partition's
    offsets, then the rest, written as two separate waves."""
    src = spark.read.parquet(os.path.join(data_root(), "sf0.001", f"{table}.parquet"))
    mid = src.groupBy("partition").agg((F.max("offset") / 2).alias("mid"))
    tagged = src.join(mid, "partition").withColumn("wave", (F.col("offset") > F.col("mid")).cast("int"))
    paths = []
    for i in range(2):
        p = os.path.join(root, f"wave{i}")
        tagged.where(F.col("wave") == i).drop("wave", "mid").write.parquet(p)
        paths.append(p)
    return paths


def test_measurement_ingest_resumes_without_loss_or_duplicates(spark, scratch):
    waves = _waves(spark, "measurement_topic", os.path.join(scratch, "staging"))
    inbox, lake, ckpt = (os.path.join(scratch, n) for n in ("inbox", "lake", "ckpt"))
    os.makedirs(inbox)
    for i, w in enumerate(waves):
        for f in os.listdir(w):
            if f.endswith(".parquet"):
                os.link(os.path.join(w, f), os.path.join(inbox, f"w{i}-{f}"))
        q = jobs.start_measurement_ingest(spark, lake, ckpt, source=inbox, available_now=True)
        q.awaitTermination()
    landed = spark.read.parquet(lake)
    batch = mt.measurement_ingest(spark, os.path.join(data_root(), "sf0.001"))
    cols = ["sepal_length", "sepal_width", "petal_length", "petal_width", "species"]
    assert landed.count() == batch.count()
    assert landed.select(cols).exceptAll(batch.select(cols)).count() == 0
    assert set(landed.columns) >= {"year", "month", "day", "hour"}


def test_signup_ingest_stream_hashes_pins(spark, scratch):
    src = os.path.join(data_root(), "sf0.001", "signup_topic.parquet")
    inbox = os.path.join(scratch, "inbox")
    spark.read.parquet(src).write.parquet(inbox)
    lake = os.path.join(scratch, "lake")
    jobs.start_signup_ingest(spark, lake, os.path.join(scratch, "ckpt"), source=inbox, available_now=True).awaitTermination()
    landed = spark.read.parquet(lake)
    batch = st.signup_ingest(spark, os.path.join(data_root(), "sf0.001"))
    assert landed.count() == batch.count()
    assert landed.where(F.length("password") != 64).count() == 0


def test_stream_reports_equal_batch(spark, scratch):
    base = os.path.join(data_root(), "sf0.001")
    inbox = os.path.join(scratch, "inbox")
    spark.read.parquet(os.path.join(base, "measurement_topic.parquet")).write.parquet(inbox)
    q = jobs.start_to_sink(jobs.station_window_stream(spark, inbox), os.path.join(scratch, "c1"), fmt="memory",
                           output_mode="complete", query_name="station_windows")
    q.awaitTermination()
    got = spark.table("station_windows")
    assert got.exceptAll(mt.station_window_counts(spark, base)).count() == 0
    assert got.count() == mt.station_window_counts(spark, base).count()
    sinbox = os.path.join(scratch, "sinbox")
    spark.read.parquet(os.path.join(base, "signup_topic.parquet")).write.parquet(sinbox)
    q = jobs.start_to_sink(jobs.session_stream(spark, sinbox), os.path.join(scratch, "c2"), fmt="memory",
                           output_mode="complete", query_name="signup_sessions_stream")
    q.awaitTermination()
    assert spark.table("signup_sessions_stream").exceptAll(st.signup_sessions(spark, base)).count() == 0


def test_alerts_stream_matches_batch(spark, scratch):
    """Three waves on one checkpoint, with samples up to half an hour late between the first two."""
    base = os.path.join(data_root(), "sf0.01")
    samples = spark.read.parquet(os.path.join(base, "metric_samples.parquet"))
    inbox, root, ckpt = (os.path.join(scratch, n) for n in ("samples_in", "alerts", "ckpt"))
    noon, late = F.col("ts") < "2024-10-01 12:00:00", (F.col("ts") > "2024-10-01 11:30:00") & (F.minute("ts") % 2 == 0)
    for wave in (noon & ~late, ~noon & (F.col("ts") < "2024-10-01 12:10:00") | noon & late, F.col("ts") >= "2024-10-01 12:10:00"):
        samples.where(wave).write.mode("append").parquet(inbox)
        alerts.start_alerts(spark, inbox, root, ckpt, samples.schema).awaitTermination()
    got = alerts.read_alerts(spark, root)
    assert got.exceptAll(monitoring.sustained_alert(spark, base)).count() == 0
    assert got.count() == monitoring.sustained_alert(spark, base).count() > 0


def test_alerts_in_any_order_within_the_lateness(spark, scratch):
    """Random up and down samples in six waves, shuffled within four minutes, against the batch rule."""
    draw, start = random.Random(5), dt.datetime(2024, 10, 1)
    rows = [(start + dt.timedelta(seconds=20 * i), "pg_up", name, draw.choice([0.0, 0.0, 0.0, 0.0, 1.0, float("nan")]))
            for i in range(180) for name in ("a", "b")]
    rows += draw.sample(rows, 20)
    frame = spark.createDataFrame(rows, "ts timestamp_ntz, metric string, instance string, value double")
    rows.sort(key=lambda r: r[0].timestamp() + draw.uniform(0, 240))
    inbox, root, ckpt = (os.path.join(scratch, n) for n in ("in", "alerts", "ckpt"))
    for i in range(6):
        spark.createDataFrame(rows[i * len(rows) // 6: (i + 1) * len(rows) // 6], frame.schema).write.mode("append").parquet(inbox)
        alerts.start_alerts(spark, inbox, root, ckpt, frame.schema, late_seconds=300).awaitTermination()
    got, want = alerts.read_alerts(spark, root).collect(), monitoring.alerts_from_samples(frame).collect()
    assert sorted(got) == sorted(want) and len(want) > 10


def test_score_table_runs_unchanged_on_a_stream(spark, scratch):
    from petalflow.plans import serving
    base = os.path.join(data_root(), "sf0.01")
    rows_dir = os.path.join(scratch, "rows")
    spark.read.parquet(os.path.join(base, "measurement_rows.parquet")).write.parquet(rows_dir)
    models = serving.production_models(spark, base).where(F.col("model_name") == "iris_logreg")
    stream = spark.readStream.schema(spark.read.parquet(rows_dir).schema).parquet(rows_dir)
    scored = serving.score_rows(stream, models).select("idx", F.col("version").cast("int"), "prediction")
    q = jobs.start_to_sink(scored, os.path.join(scratch, "ck"), fmt="memory", query_name="scored_stream")
    q.awaitTermination()
    assert spark.table("scored_stream").exceptAll(serving.score_table(spark, base)).count() == 0
    assert spark.table("scored_stream").count() == spark.read.parquet(rows_dir).count()


def test_content_dedup_stream_writes_first_copies(spark, scratch):
    base = os.path.join(data_root(), "sf0.001")
    inbox = os.path.join(scratch, "inbox")
    spark.read.parquet(os.path.join(base, "signup_topic.parquet")).write.parquet(inbox)
    out = os.path.join(scratch, "lake")
    q = jobs.start_to_sink(jobs.content_dedup_stream(spark, inbox), os.path.join(scratch, "ck"), path=out)
    q.awaitTermination()
    landed = spark.read.parquet(out)
    batch = st.signup_content_dedup(spark, base)
    assert landed.count() == batch.count()
    keys = ["name", "user_id", "password", "product"]
    assert landed.select(keys).exceptAll(batch.select(keys)).count() == 0


def test_daily_index_stream_reaches_both_outputs(spark, scratch):
    base = os.path.join(data_root(), "sf0.001")
    inbox = os.path.join(scratch, "inbox")
    spark.read.parquet(os.path.join(base, "measurement_topic.parquet")).write.parquet(inbox)
    log, index = os.path.join(scratch, "log"), os.path.join(scratch, "index")
    jobs.start_daily_index(spark, log, index, os.path.join(scratch, "ck"), source=inbox,
                           available_now=True).awaitTermination()
    n = mt.topic_to_table(spark, base).count()
    assert spark.read.text(log).count() == n
    idx = spark.read.parquet(index)
    assert idx.count() == n
    assert idx.select("index_name").distinct().first()[0].startswith("kafka-logstash-")
