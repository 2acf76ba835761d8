"""Database-down alerts kept up to date by a stream of scraped samples.

An instance's state is small however long its history: the samples that a late one
may still fall between, and the stretch that was open before them.  A stretch that
has ended for good is written once; one that may still change is written anew with
every batch that touches its instance, and only its last version counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from petalflow.plans.monitoring import ALERT_SECONDS
from petalflow.streaming.jobs import start_landing

#: A sample may arrive this long after a newer one of its instance; later ones are left out.
LATE_SECONDS = 3600
SECOND = 1_000_000
ALERT_COLUMNS = ["instance", "stretch_start", "fired_at", "stretch_end"]
VERSION_SCHEMA = ("instance string, stretch_start timestamp_ntz, fired_at timestamp_ntz, stretch_end timestamp_ntz, "
                  "final boolean, version long")
STATE_SCHEMA = "ts array<long>, value array<double>, horizon long, open array<long>, version long, pending boolean"


def down_runs(ts: np.ndarray, down: np.ndarray, before: list[int] | None) -> list[tuple[list[int], int | None]]:
    """Runs of down samples as ([start, first time at which it fires or -1, end], time of the up sample
    that ends it or None).  ``ts`` is sorted; ``before`` is a run still open ahead of it."""
    island = np.cumsum(~down)
    ups = ts[~down]
    runs = []
    for k in np.unique(np.r_[island[down], [0] if before else []]).astype(int):
        own = ts[down & (island == k)] if len(ts) else ts
        start, fired, end = before if before and k == 0 else (int(own[0]), -1, 0)
        late = own[own >= start + ALERT_SECONDS * SECOND]
        if fired < 0 and len(late):
            fired = int(late[0])
        runs.append(([start, fired, int(own[-1]) if len(own) else end], int(ups[k]) if k < len(ups) else None))
    return runs


def _changed_alerts(late: int):
    def update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ts, value, horizon, before, version, pending = state.get if state.exists else ([], [], None, None, 0, False)
        new = pd.concat([c[["ts", "value"]] for c in chunks])
        times = np.r_[np.array(ts, np.int64), new["ts"].to_numpy("datetime64[us]").astype(np.int64)]
        values = np.r_[np.array(value, float), new["value"].fillna(np.inf).to_numpy(float)]  # NaN is the largest
        if horizon is not None:
            times, values = times[times > horizon], values[times > horizon]
        if not len(times):
            return
        kept = pd.Series(values).groupby(times).max()
        times, values = kept.index.to_numpy(np.int64), kept.to_numpy()
        settled = int(times[-1]) - late * SECOND
        horizon = settled if horizon is None else max(settled, horizon)
        runs = down_runs(times, values == 0, before)
        rows = [(*run, ended is not None and ended <= horizon) for run, ended in runs if run[1] >= 0]
        old = times <= horizon
        still_open = [run for run, ended in down_runs(times[old], values[old] == 0, before) if ended is None]
        withdrawn = pending and all(final for *_, final in rows)
        pending = any(not final for *_, final in rows)
        state.update((times[~old].tolist(), values[~old].tolist(), horizon, still_open[0] if still_open else None,
                      version + 1, pending))
        if withdrawn:
            rows.append((None, None, None, False))
        out = pd.DataFrame(rows, columns=[*ALERT_COLUMNS[1:], "final"])
        for name in ALERT_COLUMNS[1:]:
            out[name] = pd.to_datetime(out[name], unit="us")
        yield out.assign(instance=key[0], version=version + 1)[["instance", *ALERT_COLUMNS[1:], "final", "version"]]

    return update


def start_alerts(spark: SparkSession, samples_source: str, alerts_root: str, checkpoint: str, schema,
                 late_seconds: int = LATE_SECONDS, available_now: bool = True) -> StreamingQuery:
    """Sustained-down alerts over a stream of samples, every minute; see ``read_alerts``.

    The alerts equal those of the batch job as long as no sample comes more than
    ``late_seconds`` behind a newer one of its instance.
    """
    samples = spark.readStream.schema(schema).parquet(samples_source).where("metric = 'pg_up'").select("instance", "ts", "value")
    alerts = samples.groupBy("instance").applyInPandasWithState(
        _changed_alerts(late_seconds), VERSION_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return start_landing(alerts, {alerts_root: (lambda batch: batch, [], "parquet")}, checkpoint, "1 minute", available_now)


def read_alerts(spark: SparkSession, alerts_root: str) -> DataFrame:
    """The current alerts of a table kept by ``start_alerts``: final ones, and the last version of the others."""
    stored = spark.read.schema(VERSION_SCHEMA).parquet(alerts_root)
    last = stored.where("not final").groupBy("instance").agg(F.max("version").alias("last"))
    current = stored.join(last, "instance", "left").where("final or version = last")
    return current.where("stretch_start is not null").select(*ALERT_COLUMNS)
