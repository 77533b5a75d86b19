"""Exact top-k search by inner product over all vectors.

Method: ball-tree branch and bound. Vectors are dealt into shards of bounded size, each with a ball tree. An inner product
with any vector of a ball is at most ``query . centre + |query| * radius``; the search enters the ball with the higher
bound first and leaves out balls that can't beat a query's current k-th score. Shards share that score: a first pass over
one shard gives every query a floor, with which all shards start.

Vectors are shuffled once and each shard's tree is built once. The queries follow it as a stream in blocks, so a task holds
one shard and one block, whatever the number of queries. A block passes a tree together; only the queries that a ball can
still improve go on into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import settle

SHARD_ROWS, BLOCK_QUERIES, LEAF_ROWS = 16_384, 4_096, 128
NONE = np.iinfo(np.int64).min
#: Float products of whole numbers are exact below this.
EXACT = 2.0**53


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False))


class Ball:
    """Rows ``low`` to ``high`` of the ordered vectors, with the ball around them and its two halves."""

    def __init__(self, order: np.ndarray, vectors: np.ndarray, ids: np.ndarray, low: int, high: int):
        rows = order[low:high]
        inside = vectors[rows]
        self.low, self.high, self.first_id = low, high, int(ids[rows].min())
        self.centre = inside.mean(axis=0)
        away = ((inside - self.centre) ** 2).sum(axis=1)
        self.radius = float(np.sqrt(away.max()))
        self.halves: list[Ball] = []
        if high - low > LEAF_ROWS and self.radius > 0:
            # Split between the vector farthest from the centre and the one farthest from that.
            one = inside[away.argmax()]
            other = inside[((inside - one) ** 2).sum(axis=1).argmax()]
            order[low:high] = rows[np.argsort(inside @ (other - one), kind="stable")]
            middle = (low + high) // 2
            self.halves = [Ball(order, vectors, ids, low, middle), Ball(order, vectors, ids, middle, high)]


class Search:
    """The best k candidates so far of every query of a block."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int):
        self.queries, self.query_ids, self.floors, self.k = queries, query_ids, floors, k
        self.length = np.sqrt((queries**2).sum(axis=1))
        self.scores = np.full((len(queries), k), NONE)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(self, ball: Ball, active: np.ndarray) -> np.ndarray:
        bound = self.queries[active] @ ball.centre + self.length[active] * ball.radius
        return bound * (1 + 1e-12 * np.sign(bound)) + 1e-6  # rounding never hides a candidate

    def open(self, ball: Ball, active: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The queries whose k-th candidate a vector of the ball may replace; on equal scores the smaller id wins."""
        score, last = self.scores[active, -1], self.ids[active, -1]
        beats = (bound >= score + 1.0) | ((bound >= score) & (ball.first_id < last))
        return active[beats & (bound >= self.floors[active])]

    def visit(self, ball: Ball, active: np.ndarray, shard: "Shard") -> None:
        if not ball.halves:
            self.compare(ball, active, shard)
            return
        bounds = [self.bound(half, active) for half in ball.halves]
        for i in (0, 1) if bounds[0].sum() >= bounds[1].sum() else (1, 0):
            # The other half may have raised the k-th scores meanwhile.
            if len(still := self.open(ball.halves[i], active, bounds[i])):
                self.visit(ball.halves[i], still, shard)

    def compare(self, ball: Ball, active: np.ndarray, shard: "Shard") -> None:
        for start in range(ball.low, ball.high, LEAF_ROWS):  # equal vectors can fill a leaf of any size
            rows = shard.order[start : min(start + LEAF_ROWS, ball.high)]
            ids = np.broadcast_to(shard.ids[rows], (len(active), len(rows)))
            scores = shard.products(self.queries[active], rows)
            scores = np.where(ids == self.query_ids[active, None], NONE, scores)
            scores = np.hstack([self.scores[active], scores])
            ids = np.hstack([self.ids[active], ids])
            by_id = np.argsort(ids, axis=1, kind="stable")
            scores, ids = np.take_along_axis(scores, by_id, 1), np.take_along_axis(ids, by_id, 1)
            best = np.argsort(-scores.astype(float) if shard.small else ~scores, axis=1, kind="stable")[:, : self.k]
            self.scores[active] = np.take_along_axis(scores, best, 1)
            self.ids[active] = np.take_along_axis(ids, best, 1)


class Shard:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.largest = np.abs(vectors).max(initial=0) * vectors.shape[1]
        self.small = True
        self.order = np.arange(len(ids))
        self.root = Ball(self.order, vectors, ids, 0, len(ids))

    def expect(self, queries: np.ndarray) -> None:
        """Choose the arithmetic that keeps all products with these queries exact."""
        self.small = self.largest * np.abs(queries).max(initial=0) < EXACT

    def products(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if self.small:
            return (queries @ self.vectors[rows].T).astype(np.int64)
        return queries.astype(np.int64) @ self.vectors[rows].T.astype(np.int64)


def trees(vectors: pd.DataFrame) -> dict[int, Shard]:
    """A shard's tree for each length of vector, since vectors of different lengths have no inner product."""
    lengths = vectors.groupby(vectors["vector"].map(len))
    return {size: Shard(held["id"].to_numpy(), np.stack(held["vector"])) for size, held in lengths if size}


def search_block(shards: dict[int, Shard], queries: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """Each query's best candidates in one shard, among those that reach its floor."""
    for size, asked in queries.groupby(queries["vector"].map(len)):
        if size not in shards:
            continue
        block, shard = np.stack(asked["vector"]), shards[size]
        shard.expect(block)
        search = Search(block, asked["id"].to_numpy(), asked["floor"].to_numpy(), k)
        every = np.arange(len(block))
        search.visit(shard.root, every, shard)
        row, rank = np.nonzero((search.scores != NONE) & (search.scores >= search.floors[:, None]))
        yield pd.DataFrame(
            {"query_id": search.query_ids[row], "vec_id": search.ids[row, rank], "score": search.scores[row, rank]}
        )


def search_stream(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Search rows that come shard by shard, the vectors of each (without a floor) before its queries."""
    current, held, shards = None, [], {}
    for batch in batches:
        for shard, rows in batch.groupby("shard"):
            if shard != current:
                current, held, shards = shard, [], {}
            asks = rows["floor"].notna()
            if not asks.all():
                held.append(rows[~asks])
            queries = rows[asks]
            if len(queries) and held:
                shards, held = trees(pd.concat(held)), []
            for start in range(0, len(queries), BLOCK_QUERIES):
                yield from search_block(shards, queries[start : start + BLOCK_QUERIES], k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products over all vectors but its own id.

    Both inputs hold ``id`` and ``vector`` (array<double> of whole numbers). Equal scores go to the smaller id. A query
    with fewer than k candidates returns them all. Vectors that are null, empty or hold null or non-finite components take
    no part, and vectors of different lengths don't meet. Ids must be unique. Empty tables give an empty result.
    """
    rows = settle(vectors.where(usable(F.col("vector"))).select(F.col("id").cast("long"), "vector"), "vectors")
    asked = settle(queries.where(usable(F.col("vector"))).select(F.col("id").cast("long"), "vector"), "queries")
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))

    def search(held: DataFrame, asked: DataFrame, shards: int) -> DataFrame:
        """Every query meets every shard once."""
        each = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        both = held.withColumn("floor", F.lit(None).cast("double")).unionByName(each)
        dealt = both.repartition(shards, "shard").sortWithinPartitions("shard", F.col("floor").isNotNull())
        return dealt.mapInPandas(lambda batches: search_stream(batches, k), "query_id long, vec_id long, score long")

    asked = asked.withColumn("floor", F.lit(float("-inf")))
    if shards > 1:
        first = search(rows.where("shard = 0"), asked, 1)
        floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("reached"))
        shared = asked.join(floors, asked["id"] == floors["query_id"], "left")
        asked = settle(shared.select("id", "vector", F.coalesce("reached", "floor").alias("floor")), "floors")
    best = search(rows, asked, shards)
    rank = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
