"""Near-duplicate texts and vectors against comparing everything with everything."""

from __future__ import annotations

import math
import random

import numpy as np

from fleetpulse.llm.components import components
from fleetpulse.llm.hnsw import Graph
from fleetpulse.llm.near_duplicates import drop_near_duplicates, group_near_duplicates, superminhash
from fleetpulse.llm.near_vectors import COSINE, SLACK, link_vectors, lookup
from tests.llm.conftest import prose


def groups(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    low = {n: n for n in nodes}
    while any(low[a] != low[b] for a, b in links):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = dict(components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_groups_equal_all_pairs(spark):
    rng, rows = random.Random(6), []
    for base in range(12):
        words = prose("en", 90, base).split()
        for _ in range(rng.choice((1, 2, 25))):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    rows += [(500, None), (501, ""), (502, "one two"), (503, "ONE  two"), (503, "ONE  two"), (None, "one two")]
    found = group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    sets = {i: shingles(t) for i, t in rows if i is not None}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * max(1, len(sets[a] | sets[b]))]
    low = groups(links, list(sets))
    assert len(found) == len(rows)
    for r in found:
        if r["doc_id"] is None:
            assert r["component_id"] is None or r["component_id"] == 502
        else:
            assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[r["doc_id"]]), low[r["doc_id"]], low[r["doc_id"]] == r["doc_id"])


def test_one_row_of_each_group_stays(odd_docs, no_docs):
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 1  # the repeated row
    assert drop_near_duplicates(no_docs).isEmpty()


def test_signature_places_agree_as_often_as_sets_overlap():
    rng, found = np.random.default_rng(7), []
    for _ in range(100):
        items = rng.integers(0, 2**63, 200, dtype=np.uint64)
        both = superminhash(np.concatenate((items[:170], items[30:])), np.array([0, 170, 340]))
        found.append((both[0] == both[1]).mean())
    assert abs(np.mean(found) - 0.7) < 0.015 and np.std(found) < math.sqrt(0.7 * 0.3 / 128)


def test_vector_links_equal_all_pairs(spark):
    rng, rows = np.random.default_rng(8), []
    for _ in range(60):
        centre = rng.normal(size=16)
        rows += [(len(rows) + k, (centre + rng.normal(size=16) * 0.12).tolist()) for k in range(rng.integers(1, 12))]
    rows = [(i, v) for i, (_, v) in enumerate(rows)] + [(1000, rows[0][1]), (1001, [2 * x for x in rows[0][1]])]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0, 2.0]), (2005, []), (2006, [float("inf")] * 16)]
    found = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    ids = [i for i, _ in rows]
    low = groups([(ids[a], ids[b]) for a, b in zip(*np.nonzero(near), strict=True) if a < b], ids)
    assert all((found[i]["n_links"], found[i]["component_id"]) == (near[k].sum() - 1, low[i]) for k, i in enumerate(ids))
    assert all((found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True) for i, _ in odd)
    assert link_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).isEmpty()


def grouped_vectors(groups: int, size: int, seed: int) -> np.ndarray:
    """Made-up unit vectors in tight groups that are far from each other."""
    rng = np.random.default_rng(seed)
    vectors = np.repeat(rng.normal(size=(groups, 16)), size, 0) + rng.normal(size=(groups * size, 16)) * 0.05
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))[rng.permutation(groups * size)]


def test_graph_search_reaches_every_group():
    vectors = grouped_vectors(100, 60, 2).astype(np.float32)
    found = np.zeros(len(vectors), int)
    for query, _ in lookup(Graph.build(vectors), vectors, COSINE):
        found += np.bincount(query, minlength=len(vectors))
    assert (found == (vectors @ vectors.T >= COSINE - SLACK).sum(1)).all()


def test_links_of_large_shards_equal_all_pairs(spark):
    """More than a thousand vectors in each shard, so that lookups go through the graphs."""
    vectors = grouped_vectors(300, 30, 3)
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<double>")
    near = vectors @ vectors.T >= COSINE
    found = {r["vec_id"]: r for r in link_vectors(rows).collect()}
    assert all(found[i]["n_links"] == near[i].sum() - 1 for i in range(len(vectors)))
    assert all(found[i]["component_id"] <= near[i].argmax() for i in range(len(vectors)))


def test_copies_beside_a_far_relative_are_not_compared_with_each_other(spark):
    """A large group, and texts similar to only a few of its members: the groups equal those of all pairs."""
    rng, rows, base = random.Random(9), [], prose("en", 120, 77).split()
    for i in range(80):
        copy, spot = list(base), rng.randrange(110)
        copy[spot: spot + rng.randint(0, 4)] = ["changed"]
        rows.append((i, " ".join(copy)))
    for i in range(80, 95):
        copy = rows[rng.randrange(80)][1].split()
        for _ in range(rng.randint(2, 6)):
            copy[rng.randrange(len(copy))] = f"new{i}"
        rows.append((i, " ".join(copy)))
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    low = groups(links, list(sets))
    found = group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == low and len(set(low.values())) > 1
