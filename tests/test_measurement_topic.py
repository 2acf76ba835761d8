"""Measurement topic jobs against a plain-Python statement of the rules."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import pandas as pd
import pytest

from petalflow.plans import measurement_topic as mt
from petalflow.sources.topic import KAFKA_SCHEMA
from tests.brute_force import measurement_reason
from tests.conftest import data_root


def _distinct_topic(path):
    df = pd.read_parquet(path)
    return df.drop_duplicates(["topic", "partition", "offset"])


@pytest.fixture(scope="module")
def topic_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_and_valid_count_match_python(spark, folder):
    topic_dir = os.path.join(data_root(), folder)
    msgs = _distinct_topic(f"{topic_dir}/measurement_topic.parquet")
    expected = {(p, o): measurement_reason(v)[0] for p, o, v in zip(msgs.partition, msgs.offset, msgs.value)}
    got = {(r.partition, r.offset): r.reason for r in mt.measurement_rejects(spark, topic_dir).collect()}
    assert got == {k: v for k, v in expected.items() if v is not None}
    n_valid = mt.measurement_ingest(spark, topic_dir).count()
    assert n_valid == sum(1 for v in expected.values() if v is None)


def test_ingest_partition_columns_are_padded_processing_time(spark, topic_dir):
    row = mt.measurement_ingest(spark, topic_dir).first()
    now = dt.datetime.now(dt.timezone.utc)
    assert len(row.year) == 4 and len(row.month) == 2 and len(row.day) == 2 and len(row.hour) == 2
    assert row.year == f"{now:%Y}"


def _topic_frame(spark, rows):
    return spark.createDataFrame(rows, KAFKA_SCHEMA)


def test_edge_messages(spark):
    # Made-up messages covering each parsing rule.
    t = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    vals = [
        b'{"sepal_length": 5, "sepal_width": 3.5, "petal_length": 1.4, "petal_width": 0.2, "species": "setosa"}',
        b'"{"sepal_length": 0.5, "sepal_width": 10, "petal_length": 40, "petal_width": 0.1, "species": "virginica"}"',
        b'{"sepal_length": 0.49, "sepal_width": 3, "petal_length": 1, "petal_width": 1, "species": "setosa"}',
        b'{"sepal_length": "NaN", "sepal_width": 3, "petal_length": 1, "petal_width": 1, "species": "setosa"}',
        b'{"sepal_length": NaN, "sepal_width": 3, "petal_length": 1, "petal_width": 1, "species": "setosa"}',
        b'{"Sepal_Length": 5, "sepal_width": 3, "petal_length": 1, "petal_width": 1, "species": "setosa"}',
        b'{"sepal_length": 5, "sepal_width": 3, "petal_length": 1, "petal_width": 1, "species": "Setosa"}',
        b'"{\\"sepal_length\\": 5}"', b'[{"sepal_length": 5}]', b'{"sepal_length": 5, "sepal_wi', b'', None,
        b'{}', b'"', b'{"sepal_length": 5, "sepal_width": 3, "petal_length": 1, "petal_width": 1, "species": "setosa "}',
    ]
    rows = [(None, v, "t", 0, i, t, 0) for i, v in enumerate(vals)] + [(None, vals[0], "t", 0, 0, t, 0)]
    topic = _topic_frame(spark, rows)
    parsed = {r.offset: r for r in mt.parsed_messages(topic, keep_text=True, extra=["value"])
              .withColumn("reason", mt.reject_reason("value")).collect()}
    assert len(parsed) == len(vals)
    for i, v in enumerate(vals):
        assert parsed[i].reason == measurement_reason(v)[0], (i, v)
    assert parsed[0].sepal_length == 5.0 and parsed[0].valid


def test_offset_integrity_counts(spark):
    # Made-up partition: offsets 0..4 with 3 missing, 1 replayed, 4 late by two hours.
    t0 = dt.datetime(2024, 10, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(None, b"x", "t", 0, o, t0 + dt.timedelta(minutes=o), 0) for o in (0, 1, 2)]
    rows += [(None, b"x", "t", 0, 1, t0 + dt.timedelta(minutes=1), 0)]
    rows += [(None, b"x", "t", 0, 4, t0 - dt.timedelta(hours=2), 0)]
    res = mt.integrity_of(_topic_frame(spark, rows)).collect()[0]
    assert (res.n_rows, res.n_messages, res.min_offset, res.max_offset) == (5, 4, 0, 4)
    assert (res.missing_offsets, res.repeated_rows, res.late_messages) == (1, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_station_reports(spark, folder):
    topic_dir = os.path.join(data_root(), folder)
    msgs = _distinct_topic(f"{topic_dir}/measurement_topic.parquet")
    valid = [measurement_reason(v)[0] is None for v in msgs.value]
    msgs = msgs.assign(valid=valid, station=[None if k is None else k.decode() for k in msgs.key])
    per_station = collections.Counter(s for s, ok in zip(msgs.station, msgs.valid) if ok and s is not None)
    top = mt.top_stations(spark, topic_dir).orderBy("rank").collect()
    expected = sorted(per_station.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r.station, r.n_valid) for r in top] == expected
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    q = {(r.station, r.day): (r.n_messages, r.n_valid) for r in mt.station_quality_daily(spark, topic_dir).collect()}
    days = msgs.timestamp.dt.tz_convert("UTC").dt.date
    exp = msgs.assign(day=days).groupby(["station", "day"], dropna=False).agg(n=("valid", "size"), v=("valid", "sum"))
    assert len(q) == len(exp)
    for (s, d), r in exp.iterrows():
        key = (None if isinstance(s, float) and math.isnan(s) else s, d)
        assert q[key] == (r.n, r.v)


def test_approximate_reports_within_bounds(spark, topic_dir):
    msgs = _distinct_topic(f"{topic_dir}/measurement_topic.parquet")
    keyed = msgs[msgs.key.notna()].assign(day=msgs.timestamp.dt.tz_convert("UTC").dt.date)
    exact = keyed.groupby("day").key.nunique()
    for r in mt.distinct_stations_approx(spark, topic_dir).collect():
        assert abs(r.n_stations - exact[r.day]) <= 0.05 * exact[r.day]
    vals = collections.defaultdict(list)
    for v in msgs.value:
        reason, parsed = measurement_reason(v)
        if reason is None:
            vals[parsed["species"]].append(parsed["petal_length"])
    for r in mt.measure_quantiles_approx(spark, topic_dir).collect():
        xs = sorted(vals[r.species])
        n = len(xs)
        assert r.n == n
        tol = math.ceil(0.01 * n)
        for q, got in ((0.25, r.p25_petal_length), (0.5, r.p50_petal_length), (0.75, r.p75_petal_length)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert any(abs(k - target) <= tol for k in ranks)
