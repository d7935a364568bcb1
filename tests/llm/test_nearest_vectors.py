from __future__ import annotations

import numpy as np
import pytest

from fleetpulse.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def rows_of(found) -> dict[int, list[tuple[int, float]]]:
    nearest: dict[int, list[tuple[int, float]]] = {}
    for row in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        nearest.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
        assert row["rank"] == len(nearest[row["query_id"]])
    return nearest


def all_distances(vectors: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    distances = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
    order = np.lexsort((np.arange(len(vectors)), distances))
    return [(int(i), float(distances[i])) for i in order if i != query][:k]


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_finds_what_all_distances_give(spark, spread):
    """In tight clusters and in a shapeless cloud, with a fifth of all vectors being copies of one."""
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((60, 32))[rng.integers(0, 60, 5_000)] + spread * rng.standard_normal((5_000, 32))
    vectors[rng.integers(0, 5_000, 1_000)] = vectors[100]
    vectors = vectors.astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], SCHEMA).repartition(5)
    found = rows_of(nearest_vectors(table, table.where("vec_id % 100 = 0")))
    hits = 0
    for query in range(0, 5_000, 100):
        true = all_distances(vectors, query, 10)
        assert len(found[query]) == 10
        hits += len({i for i, _ in true} & {i for i, _ in found[query]})
        distances = dict(all_distances(vectors, query, 5_000))
        assert np.allclose([score for _, score in found[query]], [distances[i] for i, _ in found[query]])
    assert found[100] == [(i, 0.0) for i in np.flatnonzero((vectors == vectors[100]).all(axis=1))[:11].tolist() if i != 100][:10]
    assert hits >= 0.98 * 500


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.0, 1.0], 1), (2, [0.0, 1.0], 1), (3, None, 1), (4, [0.0, 0.0], 1),
            (5, [1.0, None], 1), (6, [nan, 1.0], 1), (7, [inf, 1.0], 1), (8, [1.0, 2.0, 3.0], 1), (None, [1.0, 1.0], 1), (9, [], 1)]
    table = spark.createDataFrame(rows, SCHEMA).withColumnsRenamed({"label": "rank"})
    found = rows_of(nearest_vectors(table, table))
    assert found == {0: [(1, 0.0), (2, 2 ** 0.5)], 1: [(0, 0.0), (2, 2 ** 0.5)], 2: [(0, 2 ** 0.5), (1, 2 ** 0.5)]}
    assert rows_of(nearest_vectors(table.limit(0), table)) == {}
    assert rows_of(nearest_vectors(table, table.limit(0))) == {}
