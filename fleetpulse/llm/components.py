"""Connected components of a large graph, by union-find inside partitions and star joins between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetpulse.storage import materialize


def group_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Union-find over nodes 0..n-1 with links a-b: the smallest node of each node's group."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (open_ := low != high).sum() == 0:
            return root
        np.minimum.at(root, high[open_], low[open_])
        while (up := root[root] != root).any():
            root[up] = root[root[up]]


def spanning_star(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same groups with one link for each node but the smallest of its group: (node, smallest)."""
    nodes, flat = np.unique(np.concatenate((a, b)), return_inverse=True)
    root = group_roots(flat[: len(a)], flat[len(a):], len(nodes))
    inner = root != np.arange(len(nodes))
    return nodes[inner], nodes[root[inner]]


def _union(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, low = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        node, low = spanning_star(np.concatenate((node, batch.column("node").to_numpy())),
                                  np.concatenate((low, batch.column("low").to_numpy())))
    yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(low)], ["node", "low"])


def components(links: DataFrame) -> DataFrame:
    """Group what links connect: (node, component), the component being its smallest node.

    ``links`` has two bigint columns in any order and direction; nulls and loops are left out, and
    nodes without a link are not returned. Each round joins every node's links with its smallest
    neighbour, so that a chain halves its length, and hot nodes are aggregated before the shuffle.
    """
    one, other = links.columns
    pairs = links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("low")).where(
        F.col(one).isNotNull() & F.col(other).isNotNull() & (F.col(one) != F.col(other)))
    schema = "node bigint, low bigint"
    pairs = materialize(pairs.mapInArrow(_union, schema), "links")
    while True:
        # Every node's links, in both directions, move to the smallest node next to it.
        both = pairs.union(pairs.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        moved = both.join(least, "node").select(
            F.greatest("low", "least").alias("node"), F.least("low", "least").alias("low"))
        moved = moved.union(least.select("node", F.col("least").alias("low"))).where("node != low").distinct()
        pairs = materialize(moved.mapInArrow(_union, schema), "links")
        # Done when each node has one link and no smallest node has a smaller one.
        lows = pairs.select(F.col("low").alias("node")).distinct()
        again = pairs.groupBy("node").count().where("count > 1").select("node").union(
            pairs.join(lows, "node", "left_semi").select("node"))
        if again.isEmpty():
            return pairs.select("node", F.col("low").alias("component"))
