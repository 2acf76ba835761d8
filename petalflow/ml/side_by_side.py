"""Logistic models over overlapping parts of one table, fitted side by side.

A replay of hourly retraining or a cross-validation fits dozens of models to nearly the
same rows.  Here every pass over the table serves all of them: tasks add up each model's
loss, slope and curvature over their rows, Spark adds up the tasks' sums, and only these
reach the driver, which takes one Newton step per model.  Scaling, penalty and intercepts
are those of ``training.fit_logistic``.  The sums grow with the square of the number of labels.

Rows carry a ``cell``, a small number that stands for all models a row belongs to: model
``m`` is trained on the rows with ``trains[cell, m]`` and scored on those with ``tests[cell, m]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalflow.functions.measurement import MEASURES
from petalflow.ml.training import MAX_ITER, with_label_index

# Rows times models taken at once in a task, so that the values stay in the processor's cache.
BLOCK_SIZE = 10_000
# The step that would lower a model's summed loss by less than this is its last.  Steps near
# the minimum square the remaining error, so nothing is left to gain after it.
LEAST_GAIN = 0.01
WIDTH = len(MEASURES) + 1
LEFT, RIGHT = np.triu_indices(WIDTH)


@dataclass
class Models:
    """``weights``: per model and label the intercept, then a weight per measure on the common
    scale.  ``free``: those to be fitted; labels a model never saw and measures that do not
    vary in its rows are left out.  ``penalty``: per model and weight."""
    weights: np.ndarray
    free: np.ndarray
    penalty: np.ndarray

    def only(self, chosen: np.ndarray) -> Models:
        return Models(self.weights[chosen], self.free[chosen], self.penalty[chosen])

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Linear scores by model, label and row."""
        n_models, n_labels, _ = self.weights.shape
        out = (self.weights.reshape(-1, WIDTH) @ features).reshape(n_models, n_labels, -1)
        out[~self.free[:, :, 0]] = -np.inf
        return out


def _described(rows: DataFrame, trains: np.ndarray, strengths: list[float]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, Models]:
    """Labels, the common centre and scale, training rows per model, and the models before fitting."""
    kinds = {"mean": F.avg, "variance": F.var_pop, "low": F.min, "high": F.max}
    groups = rows.groupBy("cell", "species").agg(
        F.count(F.lit(1)).alias("n"), *[F.array(*[f(m) for m in MEASURES]).alias(k) for k, f in kinds.items()]).collect()
    labels = sorted({g["species"] for g in groups})
    n, label = np.array([g["n"] for g in groups]), np.array([labels.index(g["species"]) for g in groups])
    mean, variance, low, high = (np.array([g[k] for g in groups]) for k in kinds)

    def spread_of(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centre = np.average(mean[own], axis=0, weights=n[own])
        deviation = np.sqrt(np.average(variance[own] + (mean[own] - centre) ** 2, axis=0, weights=n[own]))
        return centre, np.where(low[own].min(0) < high[own].max(0), deviation, 0.0)

    centre, scale = spread_of(np.full(len(groups), True))
    scale[scale == 0] = 1.0
    used = trains[[g["cell"] for g in groups]]
    models = Models(*(np.zeros((len(strengths), len(labels), WIDTH), kind) for kind in (float, bool, float)))
    for m, c in enumerate(strengths):
        own = used[:, m]
        if own.any():
            deviation = spread_of(own)[1]
            models.free[m, np.unique(label[own])] = [True, *(deviation > 0)]
            models.penalty[m, :, 1:] = (deviation / scale) ** 2 / c
    return labels, centre, scale, n @ used, models


def _blocks(rows: DataFrame, labels: list[str], centre: np.ndarray, scale: np.ndarray) -> RDD:
    """The rows as blocks of arrays: features (1 and the scaled measures), labels and cells."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, label, *measures = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            features = np.vstack([np.ones(len(cell)), *((x - a) / b for x, a, b in zip(measures, centre, scale))])
            yield pa.RecordBatch.from_pydict({"features": [features.tobytes()], "label": [label.tobytes()], "cell": [cell.tobytes()]})

    packed = with_label_index(rows, labels).select("cell", "label_index", *MEASURES).mapInArrow(pack, "features binary, label binary, cell binary")
    return packed.rdd.map(lambda r: (np.frombuffer(r.features).reshape(WIDTH, -1), np.frombuffer(r.label, np.int32),
                                     np.frombuffer(r.cell, np.int32)))


def _added_up(blocks: RDD, n_models: int, of_rows: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of what ``of_rows`` gives per model for features, labels and cells."""
    n = max(BLOCK_SIZE // n_models, 1)
    return blocks.map(lambda block: sum(of_rows(*(x[..., start:start + n] for x in block))
                                        for start in range(0, len(block[1]), n))).treeReduce(np.add)


def _loss_and_slopes(models: Models, trains: np.ndarray) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """Per model, over its training rows: log-loss, its slope by weight, and for each pair of
    labels the products of features weighted by both probabilities, which make up the curvature."""
    one, other = np.triu_indices(models.weights.shape[1], 1)

    def of_rows(features: np.ndarray, label: np.ndarray, cell: np.ndarray) -> np.ndarray:
        own, at = trains[cell].T, np.arange(len(label))
        margins = models.margins(features)
        top = margins.max(1)
        loss = top - margins[:, label, at]
        margins -= top[:, None]
        share = np.exp(margins, out=margins)
        total = share.sum(1)
        loss = np.where(own, loss + np.log(total), 0.0).sum(1)
        share *= (own / total)[:, None]
        both = (share[:, one] * share[:, other]).reshape(-1, len(label)) @ (features[LEFT] * features[RIGHT]).T
        share[:, label, at] -= own
        slope = share.reshape(-1, len(label)) @ features.T
        return np.hstack([loss[:, None], slope.reshape(len(loss), -1), both.reshape(len(loss), -1)])

    return of_rows


def _newton_step(free: np.ndarray, penalty: np.ndarray, slope: np.ndarray, both: np.ndarray) -> np.ndarray:
    n_labels = len(free)
    curvature = np.zeros((n_labels, WIDTH, n_labels, WIDTH))
    for a, b, products in zip(*np.triu_indices(n_labels, 1), both.reshape(-1, len(LEFT))):
        square = np.zeros((WIDTH, WIDTH))
        square[LEFT, RIGHT] = square[RIGHT, LEFT] = products
        curvature[a, :, a] += square
        curvature[b, :, b] += square
        curvature[a, :, b] -= square
        curvature[b, :, a] -= square
    # Equal changes of all intercepts change no prediction; this keeps their sum where it is.
    curvature[:, 0, :, 0] += 1.0
    flat = curvature.reshape(free.size, free.size) + np.diag(penalty.ravel())
    chosen = np.flatnonzero(free)
    step = np.zeros(free.size)
    step[chosen] = np.linalg.lstsq(flat[np.ix_(chosen, chosen)], -slope.ravel()[chosen], rcond=None)[0]
    return step.reshape(free.shape)


def _fit(blocks: RDD, trains: np.ndarray, models: Models, max_iter: int) -> None:
    """Move the weights of all models to the least penalised loss."""
    n_models, n_labels, _ = models.weights.shape
    least, step = np.full(n_models, np.inf), np.zeros_like(models.weights)
    open_ones = np.flatnonzero(models.free.any((1, 2)))
    for _ in range(max_iter):
        if not len(open_ones):
            break
        tried = models.only(open_ones)
        tried.weights = tried.weights + step[open_ones]
        sums = _added_up(blocks, len(open_ones), _loss_and_slopes(tried, trains[:, open_ones]))
        settled = []
        for m, weights, found in zip(open_ones, tried.weights, sums):
            penalty = models.penalty[m]
            loss = found[0] + (penalty * weights**2).sum() / 2
            if loss > least[m] * (1 + 1e-12):
                step[m] /= 2  # too far
                continue
            slope, both = np.split(found[1:], [n_labels * WIDTH])
            slope = slope.reshape(n_labels, WIDTH) + penalty * weights
            models.weights[m], least[m] = weights, loss
            step[m] = _newton_step(models.free[m], penalty, slope, both)
            if not -(slope * step[m]).sum() / 2 > LEAST_GAIN:
                models.weights[m] += step[m]
                settled.append(m)
        open_ones = np.setdiff1d(open_ones, settled)


def fit_and_count_correct(rows: DataFrame, trains: np.ndarray, tests: np.ndarray, strengths: list[float],
                          max_iter: int = MAX_ITER) -> list[int]:
    """Fit a model per strength C and count its correct predictions among the rows it is scored on.

    ``rows`` have ``cell`` (int), the measures and ``species``, all of them known.
    """
    if rows.isEmpty():
        return [0] * len(strengths)
    labels, centre, scale, n_train, models = _described(rows, trains, strengths)
    blocks = _blocks(rows, labels, centre, scale).persist(StorageLevel.MEMORY_AND_DISK)
    # The models differ little: the one with the most rows is fitted first, and all others start from it.
    first = np.array([np.argmax(n_train)])
    start = models.only(first)
    _fit(blocks, trains[:, first], start, max_iter)
    models.weights[:] = np.where(models.free, start.weights, 0.0)
    _fit(blocks, trains, models, max_iter)

    def correct(features: np.ndarray, label: np.ndarray, cell: np.ndarray) -> np.ndarray:
        right = (models.margins(features).argmax(1) == label) & models.free[:, label, 0]
        return (right & tests[cell].T).sum(1, keepdims=True).astype(float)

    counts = _added_up(blocks, len(strengths), correct)[:, 0]
    blocks.unpersist()
    return [int(n) for n in counts]
