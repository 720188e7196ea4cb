"""Similar vectors against cosines of all pairs. All vectors are made up here."""

import numpy as np
import pytest

from shelfledger.llm import similar_vectors
from shelfledger.llm.similar_vectors import find_similar_vectors


def plain_search(rows, threshold=0.9):
    """{vec_id: (n_links, component_id)} over all pairs."""
    usable = {i: np.array(v, dtype=float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    near = {i: {i} for i, _ in rows}
    for i, x in usable.items():
        for j, y in usable.items():
            if i < j and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold:
                near[i].add(j)
                near[j].add(i)
    component = {}
    for i in sorted(near):
        waiting = [] if i in component else [i]
        while waiting:
            j = waiting.pop()
            if j not in component:
                component[j] = i
                waiting += near[j]
    return {i: (len(near[i]) - 1, component[i]) for i in near}


def found(spark, rows, partitions=3):
    vectors = spark.createDataFrame([(i, v, 1, "clash") for i, v in rows], "vec_id long, embedding array<float>, digest int, size string")
    return {r.vec_id: (r.n_links, r.component_id) for r in find_similar_vectors(vectors.repartition(partitions)).collect()}


@pytest.mark.parametrize("tile", [4096, 100])
def test_same_as_all_pairs(spark, tile, monkeypatch):
    monkeypatch.setattr(similar_vectors, "TILE", tile)
    rng = np.random.default_rng(3)
    rows = []
    for copies, noise in [(1, 0)] * 200 + [(5, 0.3), (30, 0.28), (250, 0.02), (100, 0)]:
        centre = rng.normal(size=16)
        rows += [(centre + noise * rng.normal(size=16)) * rng.choice([1, 1e-3, 50]) if noise else centre for _ in range(copies)]
    rows = [[float(np.float32(x)) for x in v] for v in rows]
    nan, inf = float("nan"), float("inf")
    rows += [None, [], [0.0] * 16, [nan] * 16, [inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [1.0, 2.1], [1.0] + [0.0] * 15, [1.0]]
    order = rng.permutation(len(rows))
    rows = [(int(i), rows[at]) for i, at in enumerate(order)]
    assert found(spark, rows) == plain_search(rows)


def test_rows_without_id_shared_ids_and_empty_table(spark):
    assert found(spark, []) == {}
    assert found(spark, [(None, [1.0, 0.0]), (4, [1.0, 0.0]), (5, [1.0, 0.1])]) == {None: (0, None), 4: (1, 4), 5: (1, 4)}
    vectors = spark.createDataFrame([(7, [1.0, 0.0]), (7, [0.0, 1.0]), (8, [0.0, 2.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, find_similar_vectors(vectors).collect())) == [(7, 0, 7, True), (7, 1, 7, True), (8, 1, 7, False)]
