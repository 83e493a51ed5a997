"""Exact search for the vectors with the highest inner products, by ball trees.

Vectors are dealt to shards of bounded size, and each shard gets a ball tree: every node has the
centre and radius of its vectors.  The inner product of a query with any of them is at most
``q.centre + |q| * radius``, so a node is skipped by all queries whose k-th best score is above that.

Queries go to the shards, in blocks, and each block starts from the k-th best scores that it had in a
first small shard.  Within a shard the leaves are visited in the order of their highest bound, each
for all queries of the block that may still gain from it, in one matrix product.

Vectors that are null or hold a null or non-finite component take no part; shorter vectors count
as filled up with zeros.  A query never finds the row with its own id.  Of equal scores the smaller
id comes first.  With fewer than ``k`` other vectors all are returned; an empty table gives an
empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrank.llm.columns import is_finite_vector
from newsrank.session import materialize

#: Vectors in a shard, in a leaf of its tree, and queries in a block.
SHARD, LEAF, BLOCK = 1 << 13, 256, 1 << 11


def _halves(n: int) -> list[tuple[int, int]]:
    """The span of each node of a balanced tree over ``n`` vectors; node i has children 2i+1, 2i+2."""
    spans, level = [], [(0, n)]
    while level:
        spans += level
        if level[0][1] - level[0][0] <= LEAF:
            break
        level = [x for a, b in level for x in ((a, (a + b) // 2), ((a + b) // 2, b))]
    return spans


def _tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the vectors, and the centre and radius of each node over that order."""
    order, spans = np.arange(len(vectors)), _halves(len(vectors))
    centres, radii = np.empty((len(spans), vectors.shape[1])), np.empty(len(spans))
    for i, (a, b) in enumerate(spans):
        own = vectors[order[a:b]]
        centres[i] = own.mean(0)
        away = np.linalg.norm(own - centres[i], axis=1)
        radii[i] = away.max()
        if 2 * i + 1 < len(spans):
            # Split across the line from the farthest vector through the centre.
            side = own @ (own[away.argmax()] - centres[i])
            order[a:b] = order[a:b][np.argpartition(side, (a + b) // 2 - a)]
    return order, centres, radii


def _packed(batches: Iterator[pa.RecordBatch], width: int, size: int, tree: bool) -> Iterator[pa.RecordBatch]:
    """Rows of up to ``size`` vectors: ids, numbers one after the other, and the tree if wanted."""
    ids, vectors = [], []
    numbers = count(TaskContext.get().partitionId() << 32)

    def row() -> pa.RecordBatch:
        table, names = np.concatenate(vectors), np.concatenate(ids)
        order, centres, radii = _tree(table) if tree else (np.arange(len(table)), np.empty(0), np.empty(0))
        lists = [names[order], table[order].ravel(), centres.ravel(), radii]
        return pa.RecordBatch.from_arrays(
            [pa.array([next(numbers)]), *(pa.array([x]) for x in lists)],
            names=["pack", "ids", "numbers", "centres", "radii"],
        )

    for batch in batches:
        lists = batch.column("v")
        table = np.zeros((len(lists), width))
        for i, x in enumerate(lists):
            table[i, : len(x)] = x.values.to_numpy()
        names = batch.column("id").to_numpy()
        for i in range(0, len(names), size):
            ids.append(names[i : i + size])
            vectors.append(table[i : i + size])
            if sum(map(len, ids)) >= size:
                yield row()
                ids, vectors = [], []
    if ids and sum(map(len, ids)):
        yield row()


class _Best:
    """The ``k`` best (score, id) of each query so far; of equal scores the smaller id is better."""

    def __init__(self, least: np.ndarray, k: int):
        self._k, self.least = k, least.copy()
        self.query, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)
        self.scores = np.empty(0)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = (np.concatenate(x) for x in ((self.query, query), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self._k]
        last = query[rank == self._k - 1]
        self.least[last] = np.maximum(self.least[last], scores[order[rank == self._k - 1]])
        self.query, self.ids, self.scores = query[rank < self._k], ids[kept], scores[kept]


def _visit(best: _Best, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray) -> None:
    """Update ``best`` with a shard's vectors; ``bounds`` has the highest product of each query and node."""
    spans = _halves(len(ids))
    waiting = [(-np.inf, 0)]
    while waiting:
        _, node = heapq.heappop(waiting)
        active = np.flatnonzero(bounds[:, node] >= best.least)
        if not len(active):
            continue
        if 2 * node + 1 < len(spans):
            for child in (2 * node + 1, 2 * node + 2):
                heapq.heappush(waiting, (-bounds[active, child].max(), child))
            continue
        a, b = spans[node]
        scores = queries[active] @ vectors[a:b].T
        query, item = np.nonzero((scores >= best.least[active, None]) & (own[active, None] != ids[a:b]))
        best.add(active[query], ids[a + item], scores[query, item])


def _searched(k: int, width: int):
    """A function from rows of (block of queries, shard) to the blocks with what they found there."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(len(batch)):
                at = {n: batch.column(n)[r].values.to_numpy() for n in batch.schema.names if n != "block"}
                queries, vectors, centres = (at[n].reshape(-1, width) for n in ("query_numbers", "numbers", "centres"))
                reach = np.linalg.norm(queries, axis=1)[:, None] * at["radii"]
                # A little more than the bound, so that rounding never hides a vector.
                bounds = queries @ centres.T + reach
                bounds += 1e-9 * (np.abs(bounds) + reach) + 1e-6
                best = _Best(at["least"], k)
                _visit(best, queries, at["query_ids"], at["ids"], vectors, bounds)
                found = pa.StructArray.from_arrays(
                    [pa.array(at["query_ids"][best.query]), pa.array(best.ids), pa.array(best.scores.astype(np.int64))],
                    names=["query_id", "vec_id", "score"],
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("block").slice(r, 1), pa.array([best.least]), pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), found)],
                    names=["block", "least", "found"],
                )

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` best rows of ``vectors`` (``id``, and ``v`` of whole numbers as doubles) for each
    row where ``is_query`` holds: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``."""
    stored = materialize(vectors, "vectors")
    n, width = stored.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    width = max(width, 1)
    schema = "pack long, ids array<long>, numbers array<double>, centres array<double>, radii array<double>"

    def packed(rows: DataFrame, size: int, tree: bool) -> DataFrame:
        dealt = rows.repartition(max(1, -(-n // SHARD)))
        return dealt.mapInArrow(lambda b: _packed(b, width, size, tree), schema)

    shards = materialize(packed(stored, SHARD, True), "shards")
    blocks = materialize(packed(stored.where(is_query), BLOCK, False), "query-blocks").select(
        F.col("pack").alias("block"), F.col("ids").alias("query_ids"), F.col("numbers").alias("query_numbers")
    )
    numbered = materialize(
        shards.select(F.col("pack").alias("p"), F.row_number().over(Window.orderBy("pack")).alias("shard")), "shard-numbers"
    )
    last = numbered.count()
    found = "block long, least array<double>, found array<struct<query_id: long, vec_id: long, score: long>>"

    def visited(blocks: DataFrame, low: int, high: int) -> DataFrame:
        """Every block in the shards from ``low`` to ``high``.  Shards stay where they are read, and
        the smaller blocks of queries travel to them."""
        numbers = F.filter(F.sequence(F.lit(low), F.lit(max(low, high))), lambda i: i <= high)
        visits = blocks.withColumn("visited", F.explode(numbers))
        pairs = shards.join(numbered, F.col("pack") == F.col("p")).join(visits, F.col("shard") == F.col("visited"))
        return pairs.drop("pack", "p", "shard", "visited").mapInArrow(_searched(k, width), found)

    unbounded = F.transform("query_ids", lambda _: F.lit(float("-inf")))
    first = materialize(visited(blocks.withColumn("least", unbounded), 1, 1), "first-shard")
    rest = visited(blocks.join(first.select("block", "least"), "block"), 2, last)
    every = first.select(F.inline("found")).unionByName(rest.select(F.inline("found")))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return every.select("query_id", best.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def vector_search_report(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``k`` best others, after scaling
    components by 64 and rounding them down."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    vectors = embeddings.where(is_finite_vector(F.col("embedding"))).select(F.col("vec_id").alias("id"), scaled.alias("v"))
    return top_k(vectors, F.col("id") % every == 0, k)
