"""Nearest neighbours by counting collisions on random lines.

Vectors are projected onto random lines, and each line keeps its projections in sorted order. A search opens a
window around the query's own projection on every line. Vectors inside the windows of enough lines are verified by
their true distance; the windows widen until the neighbours found are nearer than the radius they stand for.

The vectors are dealt out to shards of bounded size, and every query visits every shard. A task takes one shard
after another: first its vectors, then the queries as a stream, so that it holds one index and one batch of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from fleetpulse.storage import materialize

#: Numbers that the vectors of one shard hold together (64 MB as doubles).
SHARD_NUMBERS = 8_000_000
#: Random lines. A vector at distance r is within 1.5 r of the query on a line with a chance of 0.866, and
#: therefore on 22 of 32 lines or more in 99.6% of all cases.
LINES, HALF_WIDTH, COLLISIONS = 32, 1.5, 22
#: How much wider the windows get from step to step.
GROWTH = 1.25
SEED = 20_240_229


def _distances(vectors: np.ndarray, chosen: np.ndarray, query: np.ndarray) -> np.ndarray:
    """From the query to the chosen rows, in blocks that fit into the processor's cache."""
    found = np.empty(len(chosen))
    for at in range(0, len(chosen), 500):
        apart = vectors[chosen[at:at + 500]] - query
        found[at:at + 500] = np.sqrt(np.einsum("ij,ij->i", apart, apart))
    return found


class LineIndex:
    """Sorted projections of some vectors (rows of a matrix of doubles)."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lines = np.random.default_rng(SEED).standard_normal((vectors.shape[1], LINES))
        places = (vectors @ self.lines).T
        self.order = np.argsort(places, axis=1)
        self.low, self.high = places.min(), places.max()
        # All lines in one sorted array, each shifted past the one before it, so that one search serves them all.
        self.shift = np.arange(LINES) * (2 * (self.high - self.low) + 1)
        self.sorted = (np.take_along_axis(places, self.order, axis=1) + self.shift[:, None]).ravel()
        self.first = np.arange(LINES) * len(vectors)

    def _edge(self, places: np.ndarray, side: str) -> np.ndarray:
        """Where on each line ``places`` belong."""
        inside = np.clip(places, self.low - 0.25, self.high + 0.25) + self.shift
        return np.searchsorted(self.sorted, inside, side) - self.first

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest vectors found (all, if fewer) and their distances, nearest first."""
        n, centre = len(self.vectors), query @ self.lines
        hits, verified = np.zeros(n, np.int64), np.zeros(n, bool)
        near, distances = np.zeros(0, np.int64), np.zeros(0)
        start = end = self._edge(centre, "left")
        # A few vectors show how near others are. Windows that start too wide only verify more than they have to.
        apart = _distances(self.vectors, np.arange(0, n, int(n ** 0.5)), query)
        radius = apart[apart > 0].min(initial=np.inf) / 2
        while True:
            left, right = (self._edge(centre - HALF_WIDTH * radius, "left"), self._edge(centre + HALF_WIDTH * radius, "right"))
            left, right = np.minimum(left, start), np.maximum(right, end)
            met = [self.order[i, a:b] for i, (a, b) in enumerate(zip(left, start)) if a < b]
            met += [self.order[i, a:b] for i, (a, b) in enumerate(zip(end, right)) if a < b]
            if met:
                hits += np.bincount(np.concatenate(met), minlength=n)
            start, end = left, right
            new = np.flatnonzero((hits >= COLLISIONS) & ~verified)
            verified[new] = True
            near = np.concatenate((near, new))
            distances = np.concatenate((distances, _distances(self.vectors, new, query)))
            best = np.argsort(distances, kind="stable")[:k]
            near, distances = near[best], distances[best]
            if (len(near) == k and distances[-1] <= radius) or (start.max() == 0 and end.min() == n):
                return near, distances
            radius *= GROWTH


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _search_shards(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, index, ids = None, [], None, None
        for batch in batches:
            shards, asks = batch.column("shard").to_numpy(), batch.column("query_id").is_valid().to_numpy(zero_copy_only=False)
            # Runs of rows of one shard that are all vectors or all queries.
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(shards)]):
                rows = batch.slice(a, b - a)
                if shards[a] != shard:
                    shard, parts, index = shards[a], [], None
                if not asks[a]:
                    parts.append(rows)
                    continue
                if index is None and parts:
                    index = LineIndex(np.concatenate([_matrix(p.column("embedding")) for p in parts]))
                    ids = pa.concat_arrays([p.column("ids") for p in parts])
                    parts = []
                if index is None:
                    continue
                found = [index.search(q, k + 1) for q in _matrix(rows.column("embedding"))]
                counts = [len(near) for near, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("query_id").take(pa.array(np.repeat(np.arange(len(rows)), counts))),
                     ids.take(pa.array(np.concatenate([near for near, _ in found]))),
                     pa.array(np.concatenate([d for _, d in found]))], ["query_id", "ids", "score"])

    return search


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding, size) of rows with an id whose vector is not null, not zero and finite throughout."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", "embedding", F.size("embedding").alias("size"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of every query by Euclidean distance: (query_id, rank, vec_id, score).

    Both tables have ``vec_id`` (bigint) and ``embedding``; further columns play no part. A query's own row is the one
    with its vec_id. Ranks start at 1 with the nearest; of equally near vectors the one with the smaller vec_id comes
    first. Queries get fewer rows where there are fewer vectors. Vectors that are null, zero or hold null or
    non-finite components, and rows without a vec_id, take no part. Vectors of different length are never compared.
    Repeated rows count once.

    Equal vectors are searched as one. Each brings its k + 1 smallest ids, which is all that can be among the nearest.
    """
    seen = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (usable(vectors).withColumn("place", F.dense_rank().over(seen)).where(F.col("place") <= k + 1)
                .groupBy("embedding", "size").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    distinct = materialize(distinct, "distinct-vectors")
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    shards = distinct.groupBy("size").agg(F.greatest(
        F.lit(tasks), F.ceil(F.count("*") * F.col("size") / SHARD_NUMBERS)).cast("int").alias("shards"))
    held = distinct.join(shards, "size").select(
        "size", F.pmod(F.xxhash64(F.col("ids")[0]), "shards").cast("int").alias("shard"),
        F.lit(None).cast("bigint").alias("query_id"), "ids", "embedding")
    asked = usable(queries).join(shards, "size").select(
        "size", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
        F.col("vec_id").alias("query_id"), F.lit(None).cast("array<bigint>").alias("ids"), "embedding")
    partitions = shards.agg(F.max("shards")).first()[0] or 1
    dealt = (held.unionByName(asked).repartitionById(partitions, F.col("shard"))
             .select(F.struct("size", "shard").alias("place"), "query_id", "ids", "embedding")
             .sortWithinPartitions("place", F.col("query_id").asc_nulls_first())
             .select((F.col("place.size").cast("bigint") * 2 ** 31 + F.col("place.shard")).alias("shard"),
                     "query_id", "ids", "embedding"))
    found = dealt.mapInArrow(_search_shards(k), "query_id bigint, ids array<bigint>, score double")
    others = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (others.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score").distinct())
