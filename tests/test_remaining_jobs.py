"""Remaining jobs: table replace from CSV, bulk landing, approximate quantiles,
the floor gate against its sequential rule, and the drift replay."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from petalflow.operators import registry as reg
from tests.conftest import data_root


def small_dir():
    return os.path.join(data_root(), "sf0.01")


RUNS = "run_id bigint, model_name string, started_at timestamp_ntz, status string, n_correct int, n_total int"


def _sequential_floor(fracs):
    best, versions, out = 0, 0, []
    for c, n in fracs:
        a = (200000 * c + n) // (2 * n)
        if a >= 50000:
            versions += 1
            promoted = a >= best
            if promoted:
                best = a
            out.append((versions, promoted))
        else:
            out.append((None, False))
    return out


def test_promote_with_floor_matches_sequential_rule(spark):
    rng = np.random.default_rng(11)
    fracs = [(int(rng.integers(0, 31)), 30) for _ in range(300)]
    t0 = dt.datetime(2024, 10, 1)
    rows = [(i + 1, "m", t0 + dt.timedelta(minutes=37 * i), "FINISHED", c, n) for i, (c, n) in enumerate(fracs)]
    got = sorted((r.run_id, r.version, r.stage) for r in reg.promote_with_floor(spark.createDataFrame(rows, RUNS)).collect())
    seq = _sequential_floor(fracs)
    last_promoted = max(v for v, p in seq if p)
    for (_, version, stage), (v, promoted) in zip(got, seq):
        assert version == v
        if v is None:
            assert stage is None
        else:
            assert stage == ("Production" if promoted and v == last_promoted else "Archived")
