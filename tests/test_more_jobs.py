"""Jobs without reference SQL, against plain-Python statements of their rules."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pandas as pd
import pytest

from petalflow.plans import measurement_topic as mt, training_table
from tests.brute_force import MEASURES, measurement_reason
from tests.conftest import data_root


def _valid_rows(base):
    msgs = pd.read_parquet(f"{base}/measurement_topic.parquet").drop_duplicates(["topic", "partition", "offset"])
    out = []
    for k, v, ts in zip(msgs.key, msgs.value, msgs.timestamp):
        reason, parsed = measurement_reason(v)
        if reason is None:
            out.append({**parsed, "station": None if k is None else k.decode(), "ts": ts.tz_convert("UTC")})
    return pd.DataFrame(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_species_daily_profile(spark, folder):
    base = os.path.join(data_root(), folder)
    v = _valid_rows(base)
    v["day"] = v.ts.dt.date
    got = {(r.day, r.species): r for r in mt.species_daily_profile(spark, base).collect()}
    groups = v.groupby(["day", "species"])
    assert len(got) == groups.ngroups
    for (day, sp), g in groups:
        r = got[(day, sp)]
        assert r.n == len(g)
        for m in MEASURES:
            assert math.isclose(getattr(r, f"mean_{m}"), g[m].mean(), rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(getattr(r, f"sd_{m}"), float(np.std(g[m].to_numpy())), rel_tol=1e-6, abs_tol=1e-9)


def test_station_window_counts(spark):
    base = os.path.join(data_root(), "sf0.01")
    v = _valid_rows(base)
    v["w"] = v.ts.dt.floor("5min")
    exp = v.groupby(["station", "w"], dropna=False).agg(n=("species", "size"), a=("petal_length", "mean"))
    got = {(r.station, pd.Timestamp(r.window_start)): (r.n, r.avg_petal_length)
           for r in mt.station_window_counts(spark, base).collect()}
    assert len(got) == len(exp)
    for (s, w), r in exp.iterrows():
        key = (None if isinstance(s, float) else s, w.tz_localize(None))
        n, a = got[key]
        assert n == r.n and math.isclose(a, r.a, rel_tol=1e-9)


def _lines(base):
    return pd.read_parquet(f"{base}/csv_lines.parquet")


def test_json_and_kv_values_round_trip(spark):
    base = os.path.join(data_root(), "odd")
    rows = pd.read_parquet(f"{base}/measurement_rows.parquet").sort_values("idx").reset_index(drop=True)
    msgs = {r.position: (r.chunk, json.loads(r.value)) for r in training_table.json_file_to_topic(spark, base).collect()}
    kv = {r.key: json.loads(r.value) for r in training_table.table_to_kv_store(spark, base).collect()}
    assert len(msgs) == len(rows) == len(kv)
    for pos, row in rows.iterrows():
        chunk, value = msgs[pos]
        assert chunk == pos // 5000 and value["idx"] == row.idx
        stored = kv[f"row:{pos}"]
        for m in MEASURES:
            x = row[m]
            expect = None if x is None or (isinstance(x, float) and math.isnan(x)) else x
            assert value[m] == expect and stored[m] == expect
        assert stored["species"] == (None if row.species is None else row.species)
