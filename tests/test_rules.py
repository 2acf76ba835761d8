"""Registry gates, version labels, ordinals, key-value round trips, scoring and audit."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from petalflow.operators import registry as reg
from petalflow.operators.audit import snapshot_diff, state_at, with_images
from petalflow.plans import serving, training_table
from tests.conftest import data_root

RUNS = "run_id bigint, model_name string, started_at timestamp_ntz, status string, n_correct int, n_total int"


def _runs(spark, fractions, model="m"):
    t0 = dt.datetime(2024, 10, 1)
    rows = [(i + 1, model, t0 + dt.timedelta(hours=i), "FINISHED", c, n) for i, (c, n) in enumerate(fractions)]
    return spark.createDataFrame(rows, RUNS)


EXAMPLE = [(12, 30), (28, 30), (28, 30), (29, 30), (29, 30), (20, 30)]


def test_promote_if_best_example(spark):
    out = {r.run_id: (r.registered, r.version, r.stage) for r in reg.promote_if_best(_runs(spark, EXAMPLE)).collect()}
    assert out == {1: (True, 1, "Archived"), 2: (True, 2, "Archived"), 3: (True, 3, "Archived"),
                   4: (True, 4, "Production"), 5: (False, None, None), 6: (False, None, None)}


def test_promote_with_floor_example(spark):
    out = {r.run_id: (r.registered, r.version, r.stage) for r in reg.promote_with_floor(_runs(spark, EXAMPLE)).collect()}
    assert out == {1: (False, None, None), 2: (True, 1, "Archived"), 3: (True, 2, "Archived"),
                   4: (True, 3, "Archived"), 5: (True, 4, "Production"), 6: (True, 5, "Archived")}


def _sequential_if_best(fracs):
    best, versions, out = 0.0, 0, []
    for c, n in fracs:
        if c / n >= best:
            versions += 1
            best = ((200000 * c + n) // (2 * n)) / 100000
            out.append(versions)
        else:
            out.append(None)
    return out


def test_promote_if_best_matches_sequential_rule(spark):
    rng = np.random.default_rng(7)
    fracs = [(int(rng.integers(0, 31)), 30) for _ in range(300)]
    got = sorted((r.run_id, r.version) for r in reg.promote_if_best(_runs(spark, fracs)).collect())
    assert [v for _, v in got] == _sequential_if_best(fracs)


def test_version_labels_use_sunday_weeks(spark):
    rows = [(1, "m", dt.datetime(2024, 10, 5, 15), "FINISHED", 1, 2), (2, "m", dt.datetime(2024, 10, 6, 16), "FAILED", None, None)]
    out = {r.run_id: r.version_label for r in reg.version_labels(spark.createDataFrame(rows, RUNS)).collect()}
    assert out == {1: "1.2439.b1", 2: "1.2440.b2"}


def test_rounding_of_exact_halves(spark):
    df = spark.createDataFrame([(1, 64), (29, 30)], "n_correct int, n_total int")
    got = [r.a for r in df.select(reg.accuracy_5_units().alias("a")).collect()]
    assert got == [1563, 96667]


def test_kv_round_trip_keeps_every_row(spark):
    base = os.path.join(data_root(), "sf0.01")
    back = training_table.kv_store_to_table(spark, base)
    rows = spark.read.parquet(f"{base}/measurement_rows.parquet")
    assert back.count() == rows.count()
    assert back.select("idx").exceptAll(rows.select("idx")).count() == 0
    first = training_table.table_to_kv_store(spark, base).where(F.col("key") == "row:0").first()
    assert json.loads(first.value)["idx"] == rows.agg(F.min("idx")).first()[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_score_requests_match_python(spark, folder):
    base = os.path.join(data_root(), folder)
    got = {(r.request_id, r.received_at): (r.status, r.version_used, r.prediction)
           for r in serving.score_requests(spark, base).collect()}
    reqs = pd.read_parquet(f"{base}/score_requests.parquet").drop_duplicates(["request_id", "received_at"])
    st = pd.read_parquet(f"{base}/stage_transitions.parquet")
    w = pd.read_parquet(f"{base}/model_weights.parquet").drop_duplicates(["model_name", "version", "class_label"])
    st = st.sort_values("changed_at")
    cur = {}
    for (m, v), g in st.groupby(["model_name", "version"]):
        last = g[g.changed_at == g.changed_at.max()].stage
        cur[(m, v)] = "Production" if (last == "Production").any() else sorted(last)[0]
    prod = {}
    for (m, v), s in cur.items():
        if s == "Production":
            prod[m] = max(prod.get(m, v), v)
    weights = {k: g for k, g in w.groupby(["model_name", "version"])}
    for r in reqs.itertuples():
        f = r.features
        ok = r.model_name is not None and f is not None and len(f) == 4 and all(
            x is not None and np.isfinite(x) for x in f)
        if not ok:
            exp = ("bad_input", None, None)
        else:
            v = prod.get(r.model_name) if pd.isna(r.version) else int(r.version)
            if v is None or (r.model_name, v) not in cur or (r.model_name, v) not in weights:
                exp = ("model_not_found", None, None)
            else:
                g = weights[(r.model_name, v)].sort_values("class_label")
                scores = [b + float(np.dot(c, f)) for b, c in zip(g.intercept, g.coef)]
                exp = ("ok", v, list(g.class_label)[int(np.argmax(scores))])
        assert got[(r.request_id, r.received_at.to_pydatetime())] == exp


FEED = "id bigint, table_name string, operation_type string, changed_data string, changed_at timestamp_ntz"


def test_change_audit_on_made_up_history(spark):
    # Made-up change history of one audited table.
    def t(h):
        return dt.datetime(2024, 10, 1, h)
    rows = [
        (1, "test_table", "INSERT", '{"id": 1, "name": "Test Data"}', t(1)),
        (2, "test_table", "INSERT", '{"id": 2, "name": "b"}', t(2)),
        (3, "test_table", "UPDATE", '{"after": {"id": 2, "name": "b"}, "before": {"id": 2, "name": "b"}}', t(3)),
        (4, "test_table", "INSERT", '{"id": 3, "name": null}', t(4)),
        (5, "test_table", "UPDATE", '{"after": {"id": 1, "name": "TEST DATA"}, "before": {"id": 1, "name": "Test Data"}}', t(6)),
        (6, "test_table", "DELETE", '{"id": 2, "name": "b"}', t(6)),
        (7, "test_table", "INSERT", '{"id": 4, "name": "x"}', t(5)),
        (8, "test_table", "DELETE", '{"id": 4, "name": "x"}', t(6)),
        (9, "test_table", "INSERT", '{"id": 4, "name": "y"}', t(7)),
    ]
    images = with_images(spark.createDataFrame(rows, FEED))
    assert [r.id for r in images.where("noop").collect()] == [3]
    at5 = {r.row_id: r.name for r in state_at(images, F.lit(t(5)).cast("timestamp_ntz")).collect()}
    assert at5 == {1: "Test Data", 2: "b", 3: None, 4: "x"}
    diff = {r.row_id: (r.operation_type, json.loads(r.changed_data))
            for r in snapshot_diff(images, "test_table", F.lit(t(5)).cast("timestamp_ntz"),
                                   F.lit(t(7)).cast("timestamp_ntz")).collect()}
    assert diff == {1: ("UPDATE", {"before": {"id": 1, "name": "Test Data"}, "after": {"id": 1, "name": "TEST DATA"}}),
                    2: ("DELETE", {"id": 2, "name": "b"}),
                    4: ("UPDATE", {"before": {"id": 4, "name": "x"}, "after": {"id": 4, "name": "y"}})}


def test_incremental_merge_matches_full_replay(spark, scratch):
    from petalflow.plans import audit
    base = os.path.join(data_root(), "sf0.01")
    history = spark.read.parquet(f"{base}/audit_feed.parquet")
    root = os.path.join(scratch, "target")
    first = audit.run_audit_merge(spark, history.where(F.col("id") <= 1000), root)
    again = audit.run_audit_merge(spark, history.where(F.col("id") <= 1000), root)
    assert first == again
    final = audit.run_audit_merge(spark, history, root)
    assert final != first
    got = spark.read.parquet(f"{final}/rows").drop("change_id")
    full = audit.audit_merge_current(spark, base)
    assert got.count() == full.count()
    assert got.exceptAll(full).count() == 0
