"""Approximate nearest neighbours by searching pruned graphs.

The vectors are dealt at random over shards that fit one task.  In each shard
every vector gets edges to others: a greedy search from the shard's middle
proposes them, and of the proposals an edge stays only if no kept one leads
clearly closer to its end.  That leaves few, varied edges.  A beam search along
them then answers a query, and the shards' answers are merged.

Many searches run in step with each other, as operations on whole matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brindle.llm.storage import saved
from brindle.llm.vectors import all_finite, in_blocks, matrix

SHARD_ROWS = 8192
QUERY_BLOCK = 4096
DEGREE = 24
# Candidates that a search keeps: for the edges of a new vector, and for a query.
BEAM = 48
QUERY_BEAM = 256
# An edge goes if a kept one leads to a place this many times closer to its end.
RELAXED = 1.2
# Searches in step, and vectors that get their edges before any edge back is made.
TOGETHER = 512
LINKED = 2048
_AT_ONCE = 4


class Graph:
    """Vectors and the edges between them.

    The number after the last vector stands for "none" in every list of vectors."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None):
        self.n = len(vectors)
        self.scale = max(float(np.abs(vectors).max(initial=0)), 1e-300)
        self.points = np.zeros((self.n + 1, vectors.shape[1]), np.float32)
        self.points[:-1] = vectors / self.scale
        self.norms = np.einsum("ij,ij->i", self.points, self.points)
        middle = self.points[:-1].mean(0)
        self.entry = int((self.norms[:-1] - 2 * self.points[:-1] @ middle).argmin())
        self.edges = edges if edges is not None else self._linked()

    def distances(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Squared distances from each point to its row of ``ids``."""
        inner = np.matmul(self.points[ids], points[:, :, None])[:, :, 0]
        far = np.einsum("ij,ij->i", points, points)[:, None] + self.norms[ids] - 2 * inner
        return np.where(ids == self.n, np.float32(np.inf), far)

    def search(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found for each point, nearest first, and all
        vectors whose edges were followed on the way."""
        none, rows = self.n, len(points)
        seen = np.zeros((rows, none + 1), bool)
        seen[:, [self.entry, none]] = True
        ids = np.full((rows, beam), none)
        ids[:, 0] = self.entry
        far = self.distances(points, ids)
        followed, visited = ids == none, [np.full((rows, 1), none)]
        while True:
            chosen = ~followed & (np.cumsum(~followed, 1) <= _AT_ONCE)
            active = np.flatnonzero(chosen.any(1))
            if not len(active):
                return ids, np.concatenate(visited, 1)
            followed |= chosen
            first = np.argsort(~chosen[active], 1, kind="stable")[:, :_AT_ONCE]
            at = np.where(np.take_along_axis(chosen[active], first, 1), np.take_along_axis(ids[active], first, 1), none)
            visited.append(np.full((rows, at.shape[1]), none))
            visited[-1][active] = at
            near = np.sort(self.edges[at].reshape(len(active), -1), 1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = none
            near[seen[active[:, None], near]] = none
            seen[active[:, None], near] = True
            all_ids = np.concatenate([ids[active], near], 1)
            all_far = np.concatenate([far[active], self.distances(points[active], near)], 1)
            all_followed = np.concatenate([followed[active], near == none], 1)
            best = np.argsort(all_far, 1, kind="stable")[:, :beam]
            ids[active], far[active], followed[active] = (
                np.take_along_axis(x, best, 1) for x in (all_ids, all_far, all_followed))

    def pruned(self, nodes: np.ndarray, proposed: np.ndarray, relaxed: float) -> np.ndarray:
        """Up to ``DEGREE`` of the proposed edges of each node."""
        proposed = np.sort(np.where(proposed == nodes[:, None], self.n, proposed), 1)
        proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = self.n
        far = self.distances(self.points[nodes], proposed)
        order = np.argsort(far, 1)
        proposed, far = np.take_along_axis(proposed, order, 1), np.take_along_axis(far, order, 1)
        ends, norms = self.points[proposed], self.norms[proposed]
        between = norms[:, :, None] + norms[:, None, :] - 2 * np.matmul(ends, ends.transpose(0, 2, 1))
        left, row = proposed != self.n, np.arange(len(nodes))
        kept = np.full((len(nodes), DEGREE), self.n)
        for k in range(DEGREE):
            nearest = left.argmax(1)
            kept[:, k] = np.where(left[row, nearest], proposed[row, nearest], self.n)
            left &= relaxed**2 * between[row, nearest] > far
            left[row, nearest] = False
            if not left.any():
                break
        return kept

    def _linked(self) -> np.ndarray:
        random = np.random.default_rng(self.n)
        self.edges = random.integers(0, max(1, self.n), (self.n + 1, DEGREE))
        self.edges[self.n] = self.n
        for relaxed in (1.0, RELAXED):
            for batch in np.array_split(random.permutation(self.n), -(-self.n // LINKED)):
                for nodes in np.array_split(batch, -(-len(batch) // TOGETHER)):
                    _, visited = self.search(self.points[nodes], BEAM)
                    self.edges[nodes] = self.pruned(nodes, np.concatenate([visited, self.edges[nodes]], 1), relaxed)
                self._link_back(batch, relaxed)
        return self.edges

    def _link_back(self, nodes: np.ndarray, relaxed: float) -> None:
        """Offer every edge's end an edge back."""
        ends, starts = self.edges[nodes].ravel(), np.repeat(nodes, DEGREE)
        starts, ends = starts[ends != self.n], ends[ends != self.n]
        order = np.argsort(ends, kind="stable")
        starts, ends = starts[order], ends[order]
        first = np.flatnonzero(np.diff(ends, prepend=-1))
        place = np.arange(len(ends)) - np.repeat(first, np.diff(np.append(first, len(ends))))
        offered = np.full((len(first), min(DEGREE, place.max(initial=0) + 1)), self.n)
        fits = place < offered.shape[1]
        offered[(np.cumsum(place == 0) - 1)[fits], place[fits]] = starts[fits]
        for start in range(0, len(first), TOGETHER):
            block = slice(start, start + TOGETHER)
            to = ends[first[block]]
            self.edges[to] = self.pruned(to, np.concatenate([self.edges[to], offered[block]], 1), relaxed)


def _indexed(table: pa.Table) -> pa.Table:
    """One shard's graph.  Equal vectors share a place in it."""
    dims = table["dims"][0].as_py()
    vectors = matrix(table["vector"], dims).astype(np.float64) + 0.0  # no negative zeros
    order = np.lexsort((table["row"].to_numpy(), table["key"].to_numpy()))
    distinct, place = np.unique(vectors[order], axis=0, return_inverse=True)
    by_place = np.argsort(place.ravel(), kind="stable")
    members, ends = order[by_place], np.cumsum(np.bincount(place.ravel(), minlength=len(distinct)))
    edges = Graph(distinct).edges.astype(np.int32)
    parts = [distinct, edges, ends, table["row"].to_numpy()[members], table["key"].to_numpy()[members]]
    return pa.table({"dims": pa.array([dims], pa.int32())} | {
        name: pa.array([np.ascontiguousarray(part).tobytes()], pa.binary())
        for name, part in zip(("vectors", "edges", "ends", "rows", "keys"), parts)})


def vector_index(vectors: DataFrame, shard_rows: int) -> DataFrame:
    """One row per shard: its distinct vectors, edges, and the rows they stand for."""
    shards = max(1, -(-vectors.count() // shard_rows))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64(F.lit(3), "row"), F.lit(shards)))
    return saved(dealt.groupBy("dims", "shard").applyInArrow(
        _indexed, "dims int, vectors binary, edges binary, ends binary, rows binary, keys binary"), "vector-index")


def _answers(shard: dict, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """Number of the query, key and distance of its ``k`` nearest rows in a shard."""
    vectors = np.frombuffer(shard["vectors"]).reshape(-1, queries.shape[1])
    edges = np.frombuffer(shard["edges"], np.int32).reshape(len(vectors) + 1, DEGREE)
    ends, rows, keys = (np.frombuffer(shard[x], np.int64) for x in ("ends", "rows", "keys"))
    graph = Graph(vectors, edges)
    for start in range(0, len(queries), TOGETHER):
        block = queries[start:start + TOGETHER]
        found, _ = graph.search((block / graph.scale).astype(np.float32), max(QUERY_BEAM, 2 * k))
        for j, ids in enumerate(found):
            ids = ids[ids < len(vectors)]
            far = np.sqrt(((vectors[ids] - block[j])**2).sum(1))
            near = []
            for place in np.argsort(far, kind="stable"):
                if len(near) >= k and far[place] > near[k - 1][0]:
                    break
                node = ids[place]
                members = range(ends[node - 1] if node else 0, ends[node])[:k + 1]
                near = sorted(near + [(far[place], keys[m]) for m in members if rows[m] != own[start + j]])
            yield from ((start + j, key, distance) for distance, key in near[:k])


def nearest(df: DataFrame, key: str, vector: str, queries: Column, k: int = 10, *, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest other rows of every row that ``queries`` picks.

    Returns ``query_key``, ``rank`` (from 1), ``key`` and ``distance`` (Euclidean, in
    double precision); of equally distant rows those of smaller key come first.
    Every row is indexed, but the search may miss some neighbours.

    ``key`` holds integers.  Rows whose key or vector is NULL, whose vector is zero or
    has a component that is NULL or not finite take no part.  Only vectors of
    equal length are compared.  Rows with equal keys are rows of their own.  With
    fewer than ``k`` other rows all are returned, and none for an empty table."""
    v = F.col(f"`{vector}`")
    usable = all_finite(v) & F.exists(v, lambda x: x != 0) & F.col(f"`{key}`").isNotNull()
    vectors = saved(df.where(usable).select(
        F.monotonically_increasing_id().alias("row"), F.size(v).alias("dims"), F.col(f"`{key}`").cast("long").alias("key"),
        v.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")), "vectors")
    index = vector_index(vectors.drop("asks"), shard_rows)
    found = []
    for dims, block in in_blocks(vectors.where("asks").select("row", "dims", "key", "vector"), QUERY_BLOCK):
        points, own, names = matrix(block["vector"], dims).astype(np.float64), block["row"].to_numpy(), block["key"].to_numpy()

        def answered(batches: Iterator[pa.RecordBatch], points=points, own=own, names=names) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_pylist():
                    at, keys, far = list(zip(*_answers(shard, points, own, k))) or [()] * 3
                    at = np.array(at, np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[at]), pa.array(names[at]), pa.array(keys, pa.int64()), pa.array(far, pa.float64())],
                        ["row", "query_key", "key", "distance"])

        shards = index.where(F.col("dims") == dims).repartition(F.xxhash64("rows"))
        found.append(saved(shards.mapInArrow(answered, "row long, query_key long, key long, distance double"), "neighbors"))
    if not found:
        found = [vectors.limit(0).select("row", F.col("key").alias("query_key"), "key", F.lit(0.0).alias("distance"))]
    order = Window.partitionBy("row").orderBy("distance", "key")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_key", "rank", "key", "distance")
