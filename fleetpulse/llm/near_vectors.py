"""Link embedding vectors whose cosine is high, and group what the links connect.

Equal vectors are one node with a weight. Nodes are dealt to shards, each with its own small-world graph, and
every node is looked up in every shard. A lookup may have missed something if half of its beam is near enough, so it is
repeated with a wider one; so are all lookups of a task until a sample of them, large enough to have some hundred links,
finds what comparing with every vector of the shard finds. Cosines are confirmed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetpulse.llm.components import components, spanning_star
from fleetpulse.llm.hnsw import BATCH, Graph
from fleetpulse.storage import materialize

COSINE = 0.95
#: At least so many shards, of about so many vectors at most; lookups of one task.
SHARDS, SHARD_VECTORS, LOOKUPS = 8, 50_000, 20_000
FIRST_BEAM, RECALL = 32, 0.99
#: A sample of lookups is doubled from the first number on until it has the second number of links, or is an eighth of all.
AUDITED, AUDITED_LINKS = 64, 300
#: Single precision finds candidates from this much below the threshold on.
SLACK = 1e-4
NODE = "id bigint, weight bigint, vector array<double>"


def _unit(column: pa.ChunkedArray) -> np.ndarray:
    vectors = column.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)  # neither very large nor very small components overflow
    return flat / np.sqrt((flat * flat).sum(1, keepdims=True))


def _hits(nodes: np.ndarray, near: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    row, column = np.nonzero(near >= cosine - SLACK)
    return row, nodes[row, column]


def lookup(graph: Graph, queries: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, node) that may be near enough, some queries at a time."""
    size, beam = len(graph.vectors), FIRST_BEAM

    def scan(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.nonzero(queries[some] @ graph.vectors.T >= cosine - SLACK)

    audited = AUDITED
    while beam < size // 4:  # audit: a beam is wide enough if it finds what a scan finds, or is known to be too narrow
        sample = np.unique(np.linspace(0, len(queries) - 1, audited).astype(int))
        true = np.bincount(scan(sample)[0], minlength=len(sample))
        if true.sum() - len(sample) < AUDITED_LINKS and 16 * audited <= len(queries):  # most find themselves, too
            audited *= 2
            continue
        found = [graph.search(queries[sample[at: at + BATCH]], beam) for at in range(0, len(sample), BATCH)]
        near = np.concatenate([near for _, near in found]) >= cosine - SLACK
        closed = near.sum(1) < beam // 2
        if near[closed].sum() >= RECALL * true[closed].sum():
            break
        beam *= 2
    open_ = np.arange(len(queries))
    while len(open_):
        wider = []
        for at in range(0, len(open_), BATCH):
            some = open_[at: at + BATCH]
            if beam >= size // 4:
                row, node = scan(some)
            else:
                nodes, near = graph.search(queries[some], beam)
                full = (near >= cosine - SLACK).sum(1) >= beam // 2
                wider.append(some[full])
                row, node = _hits(nodes, near, cosine)
                row, node = row[~full[row]], node[~full[row]]
            yield some[row], node
        open_, beam = np.concatenate(wider) if wider else open_[:0], beam * 4


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest vec_id reachable.
    Vectors that are null, zero, or hold a null or non-finite component link with nothing, nor do vectors of
    different length. Rows with equal vec_id are one node of the groups; rows without one are in no group and kept.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    stored = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)
    nodes = materialize(stored.where(usable).groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("weight")).select("id", "weight", "vector"), "vectors")
    count = nodes.count()
    shards, parts = max(SHARDS, -(-count // SHARD_VECTORS)), max(1, -(-count // LOOKUPS))
    deal = F.xxhash64("vector")
    kinds = nodes.withColumn("size", F.size("vector")).withColumn("shard", F.pmod(deal, F.lit(shards)).cast("int"))

    def build(table: pa.Table) -> pa.Table:
        order = np.random.default_rng(0).permutation(len(table))
        table = table.sort_by("id").take(pa.array(order))
        graph = Graph.build(_unit(table["vector"]).astype(np.float32))
        links = [[level[i].tolist() for level in graph.levels if i < len(level)] for i in range(len(table))]
        return pa.table({**{c: table[c] for c in ("size", "shard", "id", "weight", "vector")},
                         "place": pa.array(np.arange(len(table), dtype=np.int32)),
                         "door": pa.array(np.isin(np.arange(len(table)), graph.doors)),
                         "links": pa.array(links, pa.list_(pa.list_(pa.int32())))})

    index = materialize(kinds.groupBy("size", "shard").applyInArrow(
        build, f"size int, shard int, {NODE}, place int, door boolean, links array<array<int>>"), "graphs")

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"id": pa.array([], pa.int64()), "other": pa.array([], pa.int64()), "n": pa.array([], pa.int64())}
        if not len(index) or not len(queries):
            return pa.table(found)
        index = index.sort_by("place")
        exact, links = _unit(index["vector"]), index["links"].to_pylist()
        graph = Graph(exact.astype(np.float32), [
            np.array([x[level] for x in links if level < len(x)], np.int32) for level in range(max(map(len, links)))],
            np.flatnonzero(index["door"].to_numpy()))
        ids, weights, own = (c.to_numpy() for c in (index["id"], index["weight"], queries["id"]))
        asked = _unit(queries["vector"])
        counts, star = np.zeros(len(own), np.int64), (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for query, node in lookup(graph, asked.astype(np.float32), cosine):
            for at in range(0, len(query), 1 << 18):
                q, n = query[at: at + (1 << 18)], node[at: at + (1 << 18)]
                near = (np.einsum("nd,nd->n", asked[q], exact[n]) >= cosine) & (own[q] != ids[n])
                counts += np.bincount(q[near], weights[n[near]], minlength=len(own)).astype(np.int64)
                star = spanning_star(np.concatenate((star[0], own[q[near]])), np.concatenate((star[1], ids[n[near]])))
        some = counts > 0
        return pa.table({"id": np.concatenate((own[some], star[0])),
                         "other": pa.concat_arrays([pa.nulls(int(some.sum()), pa.int64()), pa.array(star[1])]),
                         "n": np.concatenate((counts[some], np.zeros(len(star[0]), np.int64)))})

    # Every part of the lookups meets every shard; neither grows with the table.
    spread = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = kinds.drop("shard").withColumn("part", F.pmod(F.shiftright(deal, 20), F.lit(parts)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    keys = ["size", "shard", "part"]
    found = materialize(spread.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(
        search, "id bigint, other bigint, n bigint"), "links")
    counts = found.where("other is null").groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(found.where("other is not null").select("id", "other"))
    classes = nodes.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    rows = stored.withColumn("vector", F.when(usable, F.col("vector")))
    return rows.join(classes, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
