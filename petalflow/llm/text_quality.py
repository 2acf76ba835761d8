"""Quality scores of texts from their statistics, learned from labelled documents.

Random Fourier features turn a Gaussian kernel over a dozen statistics of a text
into a linear model.  Its normal equations are sums over documents, so every
partition adds up its own and only those sums are combined and solved (ridge
regression).  Isotonic regression on further labelled documents then turns the raw
score into the probability of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from petalflow.llm.scratch_tables import stored
from petalflow.llm.word_arrays import SPACED_WORDS, chunks, text_bytes, word_hashes
from petalflow.sources.tables import read_table

#: Labelled rows to learn from at most; more are thinned by a hash of the id.
MAX_TRAINING_ROWS = 200_000
#: Partitions that add up normal equations.
TRAINING_PARTS = 16
WAVES, RIDGE = 256, 1e-3
ACCEPTED = 0.3
FOLDS = 5

#: Byte classes whose shares describe a text.
BYTE_CLASSES = [range(65, 91), range(97, 123), range(48, 58), [9, 11, 12, 13, 32], [10], b".,;:'\"-?()", b"!", b"#$%&*+/<=>@[\\]^_`{|}~", range(128, 256)]
STATISTICS = len(BYTE_CLASSES) + 6


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS numbers per text, from all of it; zeros for null and empty texts."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    out = np.zeros((len(sizes), STATISTICS))
    some = np.flatnonzero(sizes)
    if not len(some):
        return out
    for k, members in enumerate(BYTE_CLASSES):
        table = np.zeros(256, np.int32)
        table[[*members]] = 1
        out[some, k] = np.add.reduceat(table[data], offsets[:-1][some]) / sizes[some]
    words, bounds = word_hashes(data, offsets, SPACED_WORDS)
    counts = np.diff(bounds)
    again = np.r_[False, words[1:] == words[:-1]] if len(words) else np.zeros(0, bool)
    again[bounds[:-1][counts > 0]] = False
    repeats = np.r_[0, np.cumsum(again)]
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])
    k, n = len(BYTE_CLASSES), np.maximum(counts, 1)
    letters = out[:, 0] + out[:, 1]
    out[:, k] = np.log1p(sizes)
    out[:, k + 1] = np.log1p(sizes / n)
    out[:, k + 2] = distinct / n ** 0.9
    out[:, k + 3] = (repeats[bounds[1:]] - repeats[bounds[:-1]]) / n
    out[:, k + 4] = out[:, 0] / np.maximum(letters, 1e-9)
    out[:, k + 5] = np.log1p(n / (1 + out[:, 4] * sizes))
    return out


def with_statistics(documents: DataFrame, name: str) -> DataFrame:
    """``documents`` with the statistics of ``text`` in a new column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                rows = pa.array(list(text_statistics(part.column("text"))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*part.columns, rows], [*part.schema.names, name])

    return documents.mapInArrow(run, StructType([*documents.schema.fields, StructField(name, ArrayType(DoubleType()))]))


def fold(doc_id: Column) -> Column:
    """A document's fold from 0 to 4; fold 0 is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def isotonic(scores: np.ndarray, good: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Non-decreasing means of ``good`` / ``count`` along ascending ``scores`` (pool adjacent violators)."""
    pools: list[list[float]] = []
    for g, c in zip(good, count):
        pools.append([g, c, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            g, c, n = pools.pop()
            pools[-1] = [pools[-1][0] + g, pools[-1][1] + c, pools[-1][2] + n]
    return np.concatenate([np.full(int(n), g / c) for g, c, n in pools]) if pools else scores


class QualityModel:
    """A fitted model; small, and sent to every task."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray):
        random = np.random.default_rng(11)
        self.mean, self.scale = mean, scale
        self.directions = random.normal(size=(len(mean), WAVES)) / np.sqrt(len(mean))
        self.phases = random.uniform(0, 2 * np.pi, WAVES)
        self.weights = np.zeros(WAVES + 1)
        self.steps, self.levels = np.zeros(1), np.full(1, 0.5)

    def waves(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.mean) / self.scale, -6, 6)
        return np.hstack([np.cos(x @ self.directions + self.phases) * np.sqrt(2 / WAVES), np.ones((len(x), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.waves(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.steps, self.levels)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, STATISTICS)


def fit_quality(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``statistics`` (doc_id, statistics) of labelled documents (``labels``: doc_id, quality 0 or 1).

    Folds 2 to 4 train the regression and fold 1 the calibration.  Without any label
    the model scores every text 0.5.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").where(fold(F.col("doc_id")) != 0)
    share = min(1.0, MAX_TRAINING_ROWS / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = stored(statistics.join(known, "doc_id").select("statistics", F.col("quality").cast("double").alias("good"), fold(F.col("doc_id")).alias("fold")))
    moments = rows.agg(F.count("*"), *(f(F.col("statistics")[k]) for f in (F.mean, F.stddev_pop) for k in range(STATISTICS))).first()
    if not moments[0]:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS))
    scale = np.array(moments[1 + STATISTICS:])
    model = QualityModel(np.array(moments[1: 1 + STATISTICS]), np.where(scale > 1e-9, scale, 1))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WAVES + 1, WAVES + 2))
        for batch in batches:
            z = model.waves(_rows(batch.column("statistics")))
            total += z.T @ np.column_stack([z, batch.column("good").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    train = rows.where("fold > 1").coalesce(TRAINING_PARTS)
    total = sum((np.frombuffer(r.sums).reshape(WAVES + 1, WAVES + 2) for r in train.mapInArrow(equations, "sums binary").toLocalIterator()),
                np.zeros((WAVES + 1, WAVES + 2)))
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * max(1.0, total[-1, -2]) / WAVES * np.eye(WAVES + 1), total[:, -1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.clip(np.round(model.raw(_rows(batch.column("statistics"))) * 200), -200, 400).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column("good")], ["bin", "good"])

    bins = (rows.where("fold = 1").mapInArrow(binned, "bin long, good double")
            .groupBy("bin").agg(F.sum("good"), F.count("*")).orderBy("bin").collect())  # 601 rows at most
    if bins:
        steps, good, count = (np.array(x, float) for x in zip(*bins))
        model.steps, model.levels = steps / 200, isotonic(steps, good, count)
    return model


def with_score(rows: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``rows`` with the model's score in place of the column ``statistics``."""
    kept = [f for f in rows.schema.fields if f.name != "statistics"]
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = pa.array(shared.value.score(_rows(batch.column("statistics"))), pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), score], [*(f.name for f in kept), name])

    return rows.mapInArrow(run, StructType([*kept, StructField(name, DoubleType())]))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): held_out, score and predicted.

    score is the likelihood that the text is of good quality, from the text alone; null
    and empty texts share one score.  predicted is 1 from a score of 0.3 on.  held_out
    marks the fold that was never learned from.  Repeated rows and labels count each,
    and other columns are ignored.
    """
    statistics = stored(with_statistics(documents.select("doc_id", "text"), "statistics").drop("text"))
    scored = with_score(statistics, fit_quality(statistics, labels))
    return scored.select("doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def keep_good_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the classifier accepts, with all their columns.

    The texts are read twice instead of being shuffled to join the decisions."""
    statistics = stored(with_statistics(documents.select("doc_id", "text"), "statistics").drop("text"))
    model = fit_quality(statistics, labels)
    clear = documents.toDF(*(f"c{i}" if c != "text" else c for i, c in enumerate(documents.columns)))
    kept = with_score(with_statistics(clear, "statistics"), model).where(F.col("score") >= ACCEPTED).drop("score")
    return kept.toDF(*documents.columns)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents, to drop junk before anything costlier runs."""
    return score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
