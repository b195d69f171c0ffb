"""Nearest vectors by cosine, with a vantage-point tree in every shard.

Vectors fall into shards of bounded size by a hash of their id. A task builds one shard's tree
on unit vectors and then answers all queries against it, a batch at a time; the best of all
shards are merged. A branch is left out when the triangle inequality says that it holds
nothing nearer than what is known, with the bound multiplied by ``relax``: at 1 the search is
exact, above it more branches are left out and a near vector may be missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.texts import read_table

SHARD_ROWS = 16_384
LEAF_ROWS = 128
RELAX = 1.15


class VantageTree:
    """Tree over distinct unit vectors; equal vectors share a place and keep their smallest ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, most_equal: int, leaf_rows: int = LEAF_ROWS):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
        keys = vectors.view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel()
        _, first, place = np.unique(keys, return_index=True, return_inverse=True)
        self.vectors = vectors[first]
        self.unit = self.vectors / np.linalg.norm(self.vectors, axis=1, keepdims=True)
        by_place = np.argsort(place, kind="stable")
        ends = np.cumsum(np.bincount(place, minlength=len(first)))
        starts = np.concatenate([[0], ends[:-1]])
        # no more than the wanted neighbours and the query itself can come from one place
        self.ids = [ids[by_place[a : min(b, a + most_equal)]] for a, b in zip(starts, ends)]
        self.leaf_rows = leaf_rows
        self.root = self._build(np.arange(len(first)), np.random.default_rng(0))

    def _build(self, rows: np.ndarray, random) -> tuple:
        if len(rows) <= self.leaf_rows:
            return (rows,)
        point = self.unit[rows[random.integers(len(rows))]]
        d = distances(point[None], self.unit[rows])[0]
        order = np.argsort(d, kind="stable")
        half = len(rows) // 2
        within, beyond = d[order[half - 1]], d[order[half]]
        return point, within, beyond, self._build(rows[order[:half]], random), self._build(rows[order[half:]], random)

    def search(self, queries: np.ndarray, k: int, relax: float) -> np.ndarray:
        """The places of the ``k`` nearest distinct vectors of each unit query (-1: none)."""
        self.near = np.full((len(queries), k), np.inf)
        self.found = np.full((len(queries), k), -1)
        everyone = np.arange(len(queries))
        # first each query's own leaf, so that a bound is known; then all branches within it
        self._visit(self.root, queries, everyone, relax, first=True)
        near, found, self.bound = self.near.copy(), self.found.copy(), self.near[:, -1].copy()
        self.near[:], self.found[:] = np.inf, -1
        self._visit(self.root, queries, everyone, relax, first=False)
        # with a relaxed bound the second search may leave out what the first one found
        near[(found[:, :, None] == self.found[:, None, :]).any(axis=2)] = np.inf
        near, found = np.hstack([self.near, near]), np.hstack([self.found, found])
        best = np.argsort(near, axis=1, kind="stable")[:, :k]
        return np.where(np.isfinite(np.take_along_axis(near, best, axis=1)), np.take_along_axis(found, best, axis=1), -1)

    def _visit(self, node: tuple, queries: np.ndarray, who: np.ndarray, relax: float, first: bool) -> None:
        if not len(who):
            return
        if len(node) == 1:
            rows = node[0]
            d = np.hstack([self.near[who], distances(queries[who], self.unit[rows])])
            places = np.hstack([self.found[who], np.broadcast_to(rows, (len(who), len(rows)))])
            k = self.near.shape[1]
            best = np.argsort(d, axis=1, kind="stable")[:, :k]
            self.near[who] = np.take_along_axis(d, best, axis=1)
            self.found[who] = np.take_along_axis(places, best, axis=1)
            return
        point, within, beyond, inner, outer = node
        d = distances(queries[who], point[None])[:, 0]
        if first:
            inside = d <= (within + beyond) / 2
            self._visit(inner, queries, who[inside], relax, first)
            self._visit(outer, queries, who[~inside], relax, first)
            return
        slack = 1e-9  # for rounding of distances
        self._visit(inner, queries, who[relax * (d - within) <= self._limit(who) + slack], relax, first)
        self._visit(outer, queries, who[relax * (beyond - d) <= self._limit(who) + slack], relax, first)

    def _limit(self, who: np.ndarray) -> np.ndarray:
        return np.minimum(self.bound[who], self.near[who, -1])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Straight-line distances between unit vectors."""
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


def cosine(query: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Cosines of one vector with several, each summed in the same order."""
    norms = np.sqrt((others * others).sum(axis=1)) * np.sqrt((query * query).sum())
    return (others * query).sum(axis=1) / norms


def usable(vector: str = "embedding"):
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = RELAX, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Each query's ``k`` nearest other vectors: query_id, rank, vec_id, score (the cosine).

    Both tables have vec_id and embedding. Null and zero vectors and those with null or
    non-finite parts take no part; vectors of another length than the query's are not
    compared with it. Equal scores go to the smaller vec_id; if there are fewer than ``k``
    candidates, all are returned. Repeated ids are one candidate for each row, and an empty
    table gives an empty result.
    """
    valid = vectors.where(usable()).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    asked = queries.where(usable()).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    shards = max(1, math.ceil(valid.count() / shard_rows))
    shard = lambda n: (F.size("embedding") * F.lit(shards) + n).cast("long").alias("shard")
    dealt = valid.select(shard(F.pmod(F.xxhash64("vec_id"), F.lit(shards))), F.lit(False).alias("asks"), "vec_id", "embedding")
    everywhere = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("n"), "vec_id", "embedding")
    met = dealt.union(everywhere.select(shard(F.col("n")), F.lit(True), "vec_id", "embedding"))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, tree = None, [], None
        for batch in batches:
            shard_of, asks, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            cuts = np.flatnonzero((np.diff(shard_of) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(ids)]):
                if shard_of[a] != at:
                    at, parts, tree = shard_of[a], [], None
                part = batch.column(3).slice(a, b - a)
                rows = part.flatten().to_numpy().reshape(b - a, -1)
                if not asks[a]:
                    parts.append((ids[a:b], rows))
                    continue
                if tree is None and parts:
                    tree, parts = VantageTree(*map(np.concatenate, zip(*parts)), most_equal=k + 1), []
                if tree is not None:
                    yield _answers(tree, ids[a:b], rows, k, relax)

    found = (
        met.repartition(shards, "shard")
        .sortWithinPartitions("shard", "asks")
        .mapInArrow(answer, "query_id long, vec_id long, score double")
    )
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _answers(tree: VantageTree, ids: np.ndarray, rows: np.ndarray, k: int, relax: float) -> pa.RecordBatch:
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    places = tree.search(unit, k + 1, relax)
    out = [[], [], []]
    for query, row, found in zip(ids, rows, places):
        found = found[found >= 0]
        scores = np.repeat(cosine(row, tree.vectors[found]), [len(tree.ids[p]) for p in found])
        others = np.concatenate([tree.ids[p] for p in found])
        other = others != query
        others, scores = others[other], scores[other]
        best = np.lexsort((others, -scores))[:k]
        for column, values in zip(out, (np.full(len(best), query), others[best], scores[best])):
            column.append(values)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], names=["query_id", "vec_id", "score"])


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth vector id, searched among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
