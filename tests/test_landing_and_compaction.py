"""Repeated stream batches and compacted lake hours lose and double no rows.

All rows are made up here.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from petalflow.plans import lake_jobs
from petalflow.sinks import batches, compaction
from petalflow.sinks.lake import LAKE_SCHEMA, write_lake
from petalflow.streaming import jobs

FLOWER = {"sepal_length": 5.0, "sepal_width": 3.0, "petal_length": 1.4, "petal_width": 0.2, "species": "setosa"}


def repeat_last_batch(checkpoint: str) -> None:
    """Put a checkpoint into the state of a stream that stopped before committing its last batch."""
    last = max((int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()))
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def topic_files(spark, path: str, n: int = 50) -> str:
    rows = [(None, bytearray(json.dumps(FLOWER | {"n": i}).encode()), "t", i % 3, i, dt.datetime(2024, 10, 5), 0) for i in range(n)]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int") \
        .write.parquet(path)
    return path


def test_a_repeated_batch_changes_nothing(spark, scratch):
    inbox, bucket = topic_files(spark, f"{scratch}/inbox"), f"{scratch}/bucket"
    spark.createDataFrame([(json.dumps({"a": i}),) for i in range(20)], "value string").write.text(bucket)
    out = {n: f"{scratch}/{n}" for n in ("lake", "log", "index", "table", "documents")}
    streams = {
        "a": lambda c: jobs.start_measurement_ingest(spark, out["lake"], c, source=inbox, available_now=True),
        "b": lambda c: jobs.start_daily_index(spark, out["log"], out["index"], c, source=inbox, available_now=True),
        "c": lambda c: jobs.start_topic_to_table(spark, c, path=out["table"], source=inbox, available_now=True),
        "d": lambda c: lake_jobs.start_bucket_to_documents(spark, bucket, c, "parquet", out["documents"]),
    }
    for _ in range(2):
        for name, start in streams.items():
            start(f"{scratch}/checkpoint-{name}").awaitTermination()
            repeat_last_batch(f"{scratch}/checkpoint-{name}")
        counts = {n: (spark.read.text if n == "log" else spark.read.parquet)(p).count() for n, p in out.items()}
        assert counts == {"lake": 50, "log": 50, "index": 50, "table": 50, "documents": 20}


def test_landing_goes_on_where_it_stopped(spark, scratch):
    rows = spark.range(40).withColumn("part", F.col("id") % 4)
    batches.land_batch(rows, f"{scratch}/out", "stream-0", ["part"])
    back = f"{scratch}/out/_landing/stream-0/part=1"  # as if this folder had not been moved yet
    os.makedirs(back, exist_ok=True)
    for name in os.listdir(f"{scratch}/out/part=1"):
        shutil.move(f"{scratch}/out/part=1/{name}", back)
    assert spark.read.parquet(f"{scratch}/out").count() == 30
    batches.land_batch(rows, f"{scratch}/out", "stream-0", ["part"])
    batches.land_batch(rows.limit(0), f"{scratch}/out", "stream-1", ["part"])
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/out").collect()) == list(range(40))


def small_file_lake(spark, root: str) -> list[tuple]:
    hours = [("2024", "10", "05", "07"), ("2024", "10", "05", "08"), ("2024", "10", "06", "00")]
    rows = [(5.0, 3.0, None if i % 9 == 0 else i // 4 / 10, float("nan") if i % 11 == 0 else 0.2, "setosa", *hours[i % 7 % 3]) for i in range(400)]
    for k in range(4):
        write_lake(spark.createDataFrame(rows[k::4], LAKE_SCHEMA).repartition(3), root)
    return sorted(map(str, rows))


def stored_rows(spark, root: str) -> list[str]:
    return sorted(str(tuple(r)) for r in spark.read.schema(LAKE_SCHEMA).parquet(root).collect())


def test_compaction_keeps_every_row(spark, scratch, monkeypatch):
    rows = small_file_lake(spark, scratch)
    compaction.compact_lake(spark, scratch, settled=dt.datetime(2024, 10, 6))
    files = {(r.day, r.hour): (r.n_rows, r.n_files) for r in compaction.lake_hours(spark, scratch).collect()}
    assert files["05", "07"][1] == files["05", "08"][1] == 1 and files["06", "00"][1] > 4  # not settled yet
    assert stored_rows(spark, scratch) == rows and sum(n for n, _ in files.values()) == 400
    before = sorted(os.listdir(f"{scratch}/year=2024/month=10/day=05/hour=07"))
    compaction.compact_lake(spark, scratch)
    assert sorted(os.listdir(f"{scratch}/year=2024/month=10/day=05/hour=07")) == before
    assert {r.n_files for r in compaction.lake_hours(spark, scratch).collect()} == {1}
    assert stored_rows(spark, scratch) == rows
    monkeypatch.setattr(compaction, "FILE_BYTES", 1500)
    assert compaction.data_files(spark, scratch).where("length > 1500").count() == 3


def test_a_stopped_compaction_is_finished_by_the_next(spark, scratch, monkeypatch):
    rows = small_file_lake(spark, scratch)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(compaction, "_replace_hours", stop)
        compaction.compact_lake(spark, scratch)
    assert stored_rows(spark, scratch) == rows
    shutil.rmtree(f"{scratch}/year=2024/month=10/day=05/hour=08")  # as if it had stopped while replacing this hour
    for _ in range(2):
        compaction.compact_lake(spark, scratch)
        assert stored_rows(spark, scratch) == rows
    assert {r.n_files for r in compaction.lake_hours(spark, scratch).collect()} == {1}
