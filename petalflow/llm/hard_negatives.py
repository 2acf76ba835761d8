"""Hard negatives for contrastive training, with scores bounded by segment summaries.

Of a segment of a vector, the mean and the deviation (the length of what the mean leaves
over) are kept.  The inner product of two segments is the product of their means, times
the segment's length, give or take the product of their deviations.  Summed over the
segments, that bounds the score of two vectors from a few numbers.  Vectors whose bounds
rule them out are dropped, the others get shorter segments, and only those that no
summary rules out are scored.  The bounds are exact, so are the results.

Vectors lie in shards by label, so an anchor looks for its positives in a few of them only;
a large label has many shards.  Anchors come in blocks, and each block meets each shard in
a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petalflow.llm.scratch_tables import stored

#: Groups that labels are dealt into, components in a shard, and anchors in a block.
LABEL_GROUPS, SHARD, ANCHORS = 8, 1 << 21, 8_192
#: Segments of each level of summaries.
LEVELS = (1, 4, 16)
#: Rounding allowance of the bounds, as a share of the vectors' lengths.
SLACK = 1e-9


def summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per level, means (times the root of the segment's length) and deviations of all segments."""
    found, width = [], vectors.shape[1]
    for segments in LEVELS:
        starts = np.unique(np.linspace(0, width, min(segments, width), endpoint=False).astype(int))
        sizes = np.diff(np.r_[starts, width])
        means = np.add.reduceat(vectors, starts, 1) / sizes
        rest = vectors - np.repeat(means, sizes, 1)
        found.append((means * np.sqrt(sizes), np.sqrt(np.add.reduceat(rest * rest, starts, 1))))
    return found


class Shard:
    """Vectors with their ids and labels, and their summaries."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.levels, self.lengths = summaries(vectors), np.sqrt((vectors * vectors).sum(1))

    def best(self, place: np.ndarray, query: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]],
             bands: list[tuple[float, float]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the best ``k`` vectors at ``place`` with a score within each band,
        ties to smaller ids."""
        slack = SLACK * (1 + np.sqrt(query @ query) * self.lengths[place])
        for (means, spreads), (mean, spread) in zip(self.levels, levels):
            middle, give = means[place] @ mean, spreads[place] @ spread + slack
            low, high = middle - give, middle + give
            kept = np.zeros(len(place), bool)
            for least, most in bands:
                sure = low[(high <= most) & (low >= least)]  # their scores lie within the band
                floor = np.partition(sure, -k)[-k] if len(sure) >= k else least
                kept |= (high >= floor) & (low <= most)
            place, slack = place[kept], slack[kept]
        scores, ids = self.vectors[place] @ query, self.ids[place]
        for least, most in bands:
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            if len(inside) > k:
                inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
            first = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
            yield ids[first], scores[first]


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A row of numbers for each array of the column; all have one length."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(float)


def search(anchors: pa.Table, vectors: pa.Table, k: int, least_share: int) -> pa.Table:
    """The best ``k`` vectors of one shard for every pair of an anchor and an entry of its ``bands``.

    Without bands, an anchor gets vectors of its own label, else those of other labels
    whose score lies between ``least_share`` hundredths of the band's score and that score.
    """
    found = {name: [] for name in ("anchor_id", "band_id", "band_score", "vec_id", "score")}
    if anchors.num_rows and vectors.num_rows:
        shard = Shard(vectors["vec_id"].to_numpy(), vectors["label"].to_numpy(), matrix(vectors["vector"]))
        queries = matrix(anchors["vector"])
        levels = summaries(queries)
        for q, (own, label, bands) in enumerate(zip(*(anchors[c].to_pylist() for c in ("vec_id", "label", "bands")))):
            if bands is None:
                place = np.flatnonzero((shard.labels == label) & (shard.ids != own))
                bands, limits = [{"vec_id": own, "score": 0}], [(-np.inf, np.inf)]
            else:
                place = np.flatnonzero(shard.labels != label)
                limits = [(-(-least_share * b["score"] // 100), b["score"]) for b in bands]
            best = shard.best(place, queries[q], [(mean[q], spread[q]) for mean, spread in levels], limits, k)
            for band, (ids, scores) in zip(bands, best):
                for name, values in zip(found, (own, band["vec_id"], band["score"], ids, scores)):
                    found[name].append(np.broadcast_to(values, len(ids)).astype(np.int64))
    return pa.table({name: np.concatenate([np.zeros(0, np.int64), *parts]) for name, parts in found.items()})


def mine_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_share: int = 80) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` has vec_id long, vector array<long> and label long; ``anchors`` has the vec_id
    of some of them.  Scores are inner products, exact while below 2^53; higher ones come
    first, ties by the smaller vec_id.  The positives of an anchor are its first
    ``positives`` other vectors of its label.  The negatives are the first ``negatives``
    vectors of other labels that score as high as the positive at most and
    ``least_share`` hundredths of that at least: closer ones may be relatives without the
    label.  Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score, fewer rows where there are fewer vectors.

    Rows with a null id, label or vector, or an empty vector, take no part.  Vectors are only
    compared with those of their own length.  Of rows that share an id one counts, the
    least by vector and label.
    """
    whole = vectors.where("vec_id is not null and label is not null and size(vector) > 0")
    one = whole.groupBy("vec_id").agg(F.min(F.struct("vector", F.col("label").cast("long").alias("label"))).alias("row")).select("vec_id", "row.*")
    group = F.pmod(F.xxhash64("label"), F.lit(LABEL_GROUPS)).cast("int")
    one = stored(one.withColumns({"width": F.size("vector"), "label_group": group}))
    asked = stored(one.join(anchors.select("vec_id").distinct(), "vec_id"))
    salts = 1 + (one.agg(F.sum("width")).first()[0] or 0) // SHARD
    blocks = 1 + asked.count() // ANCHORS

    cell = ["width", "label_group", "salt", "block"]
    shards = one.withColumns({"salt": F.pmod(F.xxhash64("vec_id"), F.lit(salts)), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})

    def best_of_shards(queries: DataFrame, k: int) -> DataFrame:
        placed = queries.withColumns({"salt": F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<long>")),
                                      "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")})
        found = placed.groupBy(cell).cogroup(shards.groupBy(cell)).applyInArrow(
            lambda left, right: search(left, right, k, least_share), "anchor_id long, band_id long, band_score long, vec_id long, score long")
        order = Window.partitionBy("anchor_id", "band_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    bands = "array<struct<vec_id: long, score: long>>"
    nearest = best_of_shards(asked.withColumn("bands", F.lit(None).cast(bands)), positives)
    known = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("bands"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(LABEL_GROUPS - 1)))
    paired = stored(asked.join(known, "vec_id")).withColumn("label_group", everywhere)
    return best_of_shards(paired, negatives).select(
        "anchor_id", F.col("band_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("band_score").alias("positive_score"), F.col("score").alias("negative_score"))
