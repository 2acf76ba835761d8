"""Signup and CSV jobs against plain-Python statements of the rules."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from petalflow.functions.signup import hash_pin, pin_ok
from petalflow.plans import signup_topic as st
from tests.brute_force import parse_csv_file, pin_ok as py_pin_ok, signup_reason
from tests.conftest import data_root

def small_dir():
    return os.path.join(data_root(), "sf0.01")


def test_pin_rule_and_digest(spark):
    pins = ["1234", "0123", "１２３４", "123", "12a4", "1234\n", "12345", "", "²³¹⁴"]
    df = spark.createDataFrame([(p,) for p in pins] + [(None,)], "p string")
    got = {r.p: (r.ok, r.h) for r in df.select("p", pin_ok(F.col("p")).alias("ok"), hash_pin(F.col("p")).alias("h")).collect()}
    for p in pins:
        assert got[p][0] == py_pin_ok(p), p
        assert got[p][1] == hashlib.sha256(p.encode()).hexdigest()
    assert got[None] == (False, None)
    assert got["1234"][1] == "03ac674216f3e15c761ee1a5e255f067953623c8b388b4459e13f978d7c846f4"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_signup_rejects_and_ingest(spark, folder):
    base = os.path.join(data_root(), folder)
    src = pd.read_parquet(f"{base}/signup_topic.parquet").drop_duplicates(["topic", "partition", "offset"])
    reasons = {(p, o): signup_reason(v) for p, o, v in zip(src.partition, src.offset, src.value)}
    got = {(r.partition, r.offset): (r.reason, r.user_id) for r in st.signup_rejects(spark, base).collect()}
    exp = {k: (r, None if f is None else f.get("user_id")) for k, (r, f) in reasons.items() if r is not None}
    assert got == exp
    ingest = st.signup_ingest(spark, base)
    rows = ingest.collect()
    assert len(rows) == sum(1 for r, _ in reasons.values() if r is None)
    assert all(len(r.password) == 64 for r in rows)
    valid_pins = {f["password"] for r, f in reasons.values() if r is None}
    assert not valid_pins & {r.password for r in rows}


def test_signup_reports(spark):
    src = pd.read_parquet(f"{small_dir()}/signup_topic.parquet").drop_duplicates(["topic", "partition", "offset"])
    good = [(f, ts) for v, ts in zip(src.value, src.timestamp) for r, f in [signup_reason(v)] if r is None]
    users = pd.DataFrame([{"user_id": f["user_id"], "product": f["product"], "ts": ts} for f, ts in good])
    rep = users.groupby("user_id").agg(n=("ts", "size"), p=("product", "nunique"))
    rep = rep[rep.n >= 2]
    got = {r.user_id: (r.n_signups, r.n_products) for r in st.signup_repeat_users(spark, small_dir()).collect()}
    assert got == {u: (r.n, r.p) for u, r in rep.iterrows()}
    days = users.assign(day=users.ts.dt.tz_convert("UTC").dt.date).groupby("day").user_id.nunique()
    for r in st.distinct_signup_users_approx(spark, small_dir()).collect():
        assert abs(r.n_users - days[r.day]) <= 0.02 * days[r.day]
    sessions = 0
    for _, g in users.sort_values("ts").groupby("user_id"):
        gaps = g.ts.diff().dt.total_seconds()
        sessions += 1 + int((gaps > 1800).sum())
    assert st.signup_sessions(spark, small_dir()).count() == sessions


def _bf_files(base=None):
    lines = pd.read_parquet(f"{base or small_dir()}/csv_lines.parquet")
    out = {}
    for f, g in lines.groupby("file_path"):
        out[f] = parse_csv_file(list(zip(g.line_no, g.line)))
    return out
