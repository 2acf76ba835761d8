"""Lake catalog, bucket-to-documents stream and the file-backed sinks."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from petalflow.plans import lake_jobs, measurement_topic
from petalflow.sinks.stores import daily_index_fanout, document_write, kv_put_files, kv_read_files
from tests.conftest import data_root

def base_dir():
    return os.path.join(data_root(), "sf0.001")


def test_lake_catalog_counts_every_valid_reading(spark, scratch):
    report = lake_jobs.lake_sql_catalog(spark, base_dir(), lake_root=None)
    total = report.agg(F.sum("n")).first()[0]
    assert total == measurement_topic.measurement_ingest(spark, base_dir()).count()
    parts = spark.sql(f"SHOW PARTITIONS {lake_jobs.LAKE_TABLE}").count()
    assert parts == report.select("year", "month", "day", "hour").distinct().count()
    row = report.first()
    assert len(row.month) == 2 and len(row.hour) == 2


def test_bucket_stream_inserts_each_object_once(spark, scratch):
    bucket, docs = os.path.join(scratch, "bucket"), os.path.join(scratch, "docs")
    lake_jobs.land_json_objects(spark, base_dir(), bucket)
    q = lake_jobs.start_bucket_to_documents(spark, bucket, os.path.join(scratch, "ckpt"), "parquet", docs)
    q.awaitTermination()
    got = spark.read.parquet(docs)
    expected = lake_jobs.json_files_to_documents(spark, base_dir())
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select("document")).count() == 0
    sample = json.loads(got.first().document.replace("NaN", "null"))
    assert isinstance(sample, dict)


def test_file_backed_sinks(spark, scratch):
    pairs = spark.createDataFrame([("row:0", '{"a": 1}'), ("row:1", '{"a": 2}')], "key string, value string")
    store = os.path.join(scratch, "kv")
    kv_put_files(pairs, store)
    kv_put_files(spark.createDataFrame([("row:1", "new"), ("other", "x")], "key string, value string"), store)
    assert dict(kv_read_files(spark, store).collect()) == {"row:0": '{"a": 1}', "row:1": "new", "other": "x"}
    document_write(pairs, "json", path=os.path.join(scratch, "docs"))
    assert spark.read.json(os.path.join(scratch, "docs")).count() == 2
    idx = measurement_topic.topic_to_daily_index(spark, base_dir())
    daily_index_fanout(idx, os.path.join(scratch, "log"), os.path.join(scratch, "index"))
    assert spark.read.text(os.path.join(scratch, "log")).count() == idx.count()
    assert spark.read.parquet(os.path.join(scratch, "index")).count() == idx.count()
