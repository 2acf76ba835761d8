"""Input that lenient parsers accept, and lines of unusual shape.  All values are made up here."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from petalflow.functions.measurement import with_parsed_measurement
from petalflow.functions.signup import with_parsed_signup
from petalflow.operators.audit import broken_entries, with_images
from petalflow.streaming import jobs

READING = '{"sepal_length":5.9,"sepal_width":2.8,"petal_length":4.4,"petal_width":1.3,"species":"versicolor"}'


def test_only_one_json_object_is_a_measurement(spark):
    texts = {READING: True, f" {READING} ": True, f"{READING} x": False, READING + READING: False, f"{READING},{READING}": False,
             READING.replace('"', "'"): False, f"[{READING}]": False, "": False, READING[:-1] + ',"more":{"a":"}"}}': True,
             f"[{READING}": False, READING[:-1]: False, f"1 {READING}": False}
    found = with_parsed_measurement(spark.createDataFrame([(t,) for t in texts], "value string")).select("value", "valid").collect()
    assert {r.value: r.valid for r in found} == texts


def test_outer_quotes_go_once(spark):
    texts = [None, "", '"', '""', '"""', '"a', 'a"', 'a', f'"{READING}"', f'"{READING}"', 'é"', '" a "']
    parsed = with_parsed_measurement(spark.createDataFrame([(t,) for t in texts], "value string"), keep_text=True)
    generators = [line for line in parsed._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Generate" in line]
    assert generators and not any("substring(" in line for line in generators)  # the parser reads the text, it does not derive it again
    found = [(r.value, r._text) for r in parsed.collect()]
    assert found == [(t, t and t.removeprefix('"').removesuffix('"')) for t in texts]


def test_signup_fields_must_be_text(spark):
    good = '{"name":"Mina","user_id":"m1","password":"0123","product":"iu_ticket"}'
    texts = {good: True, good + " x": False, good.replace('"0123"', "1234"): False, good.replace('"m1"', '{"a":"b"}'): False,
             good.replace('"0123"', '1234,"more":{"password":"0123"}'): False, good.replace('"password"', '"pass\\u0077ord"'): True,
             good.replace("{", '{"more":{"a":{}},'): True}
    found = with_parsed_signup(spark.createDataFrame([(t,) for t in texts], "value string")).select("value", "valid").collect()
    assert {r.value: r.valid for r in found} == texts


def test_a_change_of_type_is_a_change(spark):
    changes = [('{"id":1,"name":"1"}', '{"name":"1","id":1}', True), ('{"id":1,"name":"1"}', '{"id":1,"name":1}', False),
               ('{"id":1,"name":"true"}', '{"id":1,"name":true}', False), ('{"id":1,"name":null}', '{"id":1}', False)]
    rows = [(i, "UPDATE", f'{{"after": {a}, "before": {b}}}') for i, (a, b, _) in enumerate(changes)]
    found = with_images(spark.createDataFrame(rows, "n int, operation_type string, changed_data string")).collect()
    assert [r.noop for r in sorted(found)] == [same for *_, same in changes]


@pytest.fixture()
def landed(spark, scratch):
    wide = ",".join(f"c{i}" for i in range(70))
    rows = [("w", 1, wide), ("w", 2, ",".join(map(str, range(70)))), ("w", 3, "a,b"), ("w", 4, '"' + "x" * 20_000 + '""y",2'),
            ("d", 1, "same,same"), ("d", 2, "1,2")]
    spark.createDataFrame(rows, "file_path string, line_no long, line string").write.parquet(os.path.join(scratch, "csv_lines.parquet"))
    return scratch


def test_ingest_keeps_a_partition_that_runs_days_behind(spark, scratch):
    inbox, lake, checkpoint = (os.path.join(scratch, n) for n in ("inbox", "lake", "checkpoint"))
    for day, partition in ((10, 0), (5, 1)):  # the second partition arrives later, with older create times
        rows = [(None, READING.encode(), "t", partition, i, dt.datetime(2024, 10, day), 0) for i in range(10)]
        frame = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
        frame.union(frame.where(F.col("offset") == 3)).coalesce(1).write.mode("append").parquet(inbox)
        jobs.start_measurement_ingest(spark, lake, checkpoint, source=inbox, available_now=True).awaitTermination()
    assert spark.read.parquet(lake).count() == 20


def test_a_lost_history_entry_breaks_the_next_one(spark):
    """A made-up history of one row: keys in any order are the same row, other types are not."""
    a, b = '{"id": 1, "name": "a"}', '{"name": "b", "id": 1}'
    change = '{{"after": {}, "before": {}}}'.format
    entries = [("INSERT", a), ("UPDATE", change(b, a)), ("UPDATE", change(a, '{"id": 1, "name": "b"}')), ("DELETE", a), ("INSERT", b)]

    def broken(lost):
        rows = [(i + 999_998, "t", op, data) for i, (op, data) in enumerate(entries) if i != lost]
        feed = spark.createDataFrame(rows, "id long, table_name string, operation_type string, changed_data string")
        return [(r.id - 999_998, r.expected_row) for r in broken_entries(feed).orderBy("id").collect()]

    assert broken(None) == [] and broken(0) == [(1, None)] and broken(3)[0][0] == 4
    assert [i for i, _ in broken(1)] == [2]
