"""Exact top-k search by inner product over an M-tree.

Vectors are dealt into trees by the nearest of a few sampled pivots; each tree is
paged into metric nodes.  A node keeps its routing object, the covering radius, and
for every vector the distance to that object (its parent distance).  A query first
visits the node whose ball allows the largest inner product, then only nodes that can
still beat its k-th best score.  Inside a node the parent distances bound each vector's
own distance through the triangle inequality, so vectors too far from all visitors are
passed over.  All bounds are exact, so are the results.

Queries come in blocks, and each block meets each tree once.  A node is visited by all
queries at hand that need it together: one matrix product gives their scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from petalflow.llm.scratch_tables import stored
from petalflow.sources.tables import read_table

#: Vectors in a node, in a tree at most on average, and in a block of queries.
NODE, TREE, QUERIES = 512, 16_384, 1_024
#: Queries that visit a tree's nodes together: their scores take less memory than building the tree.
VISITORS = 256
#: Pivots that deal the vectors into regions; more only prune better.
PIVOTS = 16
#: Rounding allowance of the bounds, far below one unit of the integer scores.
SLACK = 1e-3


def build_nodes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the vectors by node, and the nodes' offsets in it: the set is split at the
    median of the difference in distance to two far-apart vectors until nodes are small."""
    parts, done = [np.arange(len(vectors))], []
    while parts:
        own = parts.pop()
        if len(own) <= NODE:
            done.append(own)
            continue
        x = vectors[own]
        one = x[np.argmax(((x - x[0]) ** 2).sum(1))]
        other = x[np.argmax(((x - one) ** 2).sum(1))]
        order = np.argsort(x @ (one - other), kind="stable")
        parts += [own[order[: len(own) // 2]], own[order[len(own) // 2:]]]
    return np.concatenate(done), np.r_[0, np.cumsum([len(d) for d in done])]


class Tree:
    """Nodes over the vectors of one region, rebuilt from its stored arrays."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, self.offsets = build_nodes(vectors)
        self.ids, self.vectors = ids[order], vectors[order]
        sizes = np.diff(self.offsets)
        self.routing = np.add.reduceat(self.vectors, self.offsets[:-1]) / sizes[:, None]
        self.parent = np.sqrt(((self.vectors - np.repeat(self.routing, sizes, 0)) ** 2).sum(1))
        self.radius = np.maximum.reduceat(self.parent, self.offsets[:-1])
        self.squares = (self.vectors ** 2).sum(1)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query (its place in the block), vec_id and score of each query's best k vectors, ties to smaller ids."""
        squares, products = (queries ** 2).sum(1), queries @ self.routing.T
        to_routing = np.sqrt(np.maximum(0, squares[:, None] + (self.routing ** 2).sum(1) - 2 * products))
        reach = products + np.sqrt(squares)[:, None] * self.radius + SLACK
        floor = np.full(len(queries), -np.inf)  # a query's k-th best score so far
        places, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        likeliest, nodes = reach.argmax(1), np.argsort(-reach.max(0))
        for node, is_first in [(n, first) for first in (True, False) for n in nodes]:
            asking = np.flatnonzero(((likeliest == node) == is_first) & (reach[:, node] >= floor))
            if not len(asking):
                continue
            own, distance = slice(self.offsets[node], self.offsets[node + 1]), to_routing[asking, node]
            gap = np.maximum(0, np.maximum(distance.min() - self.parent[own], self.parent[own] - distance.max()))  # no vector is closer
            near = (squares[asking].max() + self.squares[own] - gap ** 2) / 2 + SLACK >= floor[asking].min()
            node_ids, found = self.ids[own][near], queries[asking] @ self.vectors[own][near].T
            asked = np.flatnonzero(np.isin(node_ids, query_ids[asking]))
            found[:, asked] = np.where(node_ids[asked] == query_ids[asking][:, None], -np.inf, found[:, asked])
            least = floor[asking]
            if len(node_ids) > k and np.isinf(least).any():
                least = np.maximum(least, np.partition(found, -k)[:, -k])
            row, column = np.nonzero((found >= least[:, None]) & np.isfinite(found))
            places, ids, scores = np.r_[places, asking[row]], np.r_[ids, node_ids[column]], np.r_[scores, found[row, column]]
            order = np.lexsort((ids, -scores, places))
            places, ids, scores = places[order], ids[order], scores[order]
            rank = np.arange(len(places)) - np.searchsorted(places, places)
            floor[places[rank == k - 1]] = scores[rank == k - 1]
            places, ids, scores = places[rank < k], ids[rank < k], scores[rank < k]
        return places, ids, scores


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row of ``queries``.

    Both have vec_id long and vector array<long>; scores are exact while below 2^53.  Returns query_id, rank (from 1), vec_id and score,
    ties to the smaller vec_id, fewer rows where there are fewer vectors.  A query does
    not find its own id.  Null and empty vectors take no part, vectors of another length
    than a query's are not compared with it, and repeated rows count once each.
    Either table may be empty.
    """
    vectors = vectors.where("size(vector) > 0 and vec_id is not null").select("vec_id", "vector")
    n = vectors.count()
    sample = vectors.select("vector").sample(min(1.0, 8 * PIVOTS / max(n, 1)), seed=7).limit(PIVOTS).collect()
    pivots = np.array([r.vector for r in sample if len(r.vector) == len(sample[0].vector)], float) if sample else np.zeros((1, 1))
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)
    salts = 1 + n // (TREE * 4)  # a region of many equal vectors is spread over this many trees

    def region(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = shared.value
        for batch in batches:
            nearest = np.zeros(batch.num_rows, np.int32)
            same = np.flatnonzero(np.array([len(v) for v in batch.column("vector")]) == p.shape[1])
            if len(same):
                x = batch.column("vector").take(pa.array(same)).flatten().to_numpy(zero_copy_only=False).reshape(len(same), -1).astype(float)
                nearest[same] = np.argmin((p ** 2).sum(1) - 2 * x @ p.T, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest)], ["vec_id", "vector", "region"])

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(pdf["vector"]).astype(np.int64)
        return pd.DataFrame({"ids": [pdf["vec_id"].to_numpy(np.int64).tobytes()], "data": [x.tobytes()], "width": [x.shape[1]]})

    packed = "ids binary, data binary, width int"
    trees = stored(vectors.mapInArrow(region, "vec_id long, vector array<long>, region int")
                   .groupBy(F.size("vector"), "region", F.pmod(F.xxhash64("vec_id"), F.lit(salts)).alias("salt")).applyInPandas(pack, packed))
    asked = queries.where("size(vector) > 0 and vec_id is not null").select("vec_id", "vector")
    blocks = stored(asked.groupBy(F.size("vector"), F.pmod(F.xxhash64("vec_id"), F.lit(1 + asked.count() // QUERIES)).alias("block")).applyInPandas(pack, packed))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                tree = Tree(np.frombuffer(row.ids, np.int64), np.frombuffer(row.data, np.int64).reshape(-1, row.width).astype(float))
                asked = np.frombuffer(row.query_ids, np.int64)
                queries = np.frombuffer(row.query_data, np.int64).reshape(-1, row.width).astype(float)
                for some in (slice(start, start + VISITORS) for start in range(0, len(asked), VISITORS)):
                    places, ids, scores = tree.search(asked[some], queries[some], k)
                    yield pd.DataFrame({"query_id": asked[some][places], "vec_id": ids, "score": scores.astype(np.int64)})

    each = trees.repartition(max(1, PIVOTS * salts)).crossJoin(blocks.toDF("query_ids", "query_data", "query_width")).where("width = query_width")
    found = each.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings for every fiftieth one, to inspect an embedding space.

    Components are quantised to 256ths; vectors with missing or non-finite components
    take no part.
    """
    parts = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (read_table(spark, base_dir, "embeddings").where(F.coalesce(finite, F.lit(False)))
               .select("vec_id", parts.alias("vector")))
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
