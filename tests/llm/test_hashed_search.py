"""Approximate nearest vectors: exact scores and order, and recall against all pairs."""

import numpy as np
import pytest

from questlake.llm import hashed_search

SCHEMA = "vec_id long, embedding array<float>, label int"


def _all_pairs(rows, k):
    """The exact answer to every vector of ``rows`` (id, vector)."""
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for i, q in zip(ids, x):
        score = np.where(ids == i, -np.inf, (x * q).sum(1))
        order = np.lexsort((ids, -score))[:k]
        out[int(i)] = [(int(ids[j]), score[j]) for j in order if ids[j] != i]
    return out


def _found(spark, rows, k, odd=()):
    table = spark.createDataFrame([(i, [float(a) for a in v], 0) for i, v in rows] + list(odd), SCHEMA).repartition(5)
    out = {}
    for r in hashed_search.search(table, table, k).orderBy("query_id", "rank").collect():
        own = out.setdefault(r.query_id, [])
        own.append((r.vec_id, r.score))
        assert r.rank == len(own)
    return out


@pytest.mark.parametrize("scaled", [False, True])
def test_recall_against_all_pairs(spark, monkeypatch, scaled):
    monkeypatch.setattr(hashed_search, "VECTOR_ROWS", 5)
    monkeypatch.setattr(hashed_search, "HELD", 3)
    rng = np.random.default_rng(3)
    x = rng.standard_normal((1500, 24))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[100:400] = x[100] + rng.standard_normal((300, 24)) * 0.01  # a group of near copies
    x[400:700] = x[400]  # and one of exact copies
    if scaled:
        x *= rng.uniform(0.5, 3, (1500, 1))
    rows = list(enumerate(x, 1))
    odd = [(9001, None, 0), (9002, [0.0] * 24, 0), (9003, [float("nan")] * 24, 0), (9004, [None] * 24, 0), (None, [1.0] * 24, 0), (9005, [1.0, 2.0], 0),
           (9006, [], 0), (1, [float(a) for a in x[0]], 0)]
    got, want = _found(spark, rows, 10, odd), _all_pairs(rows, 10)
    assert got.keys() == want.keys()
    exact = {i: {j: s for j, s in _all_pairs(rows, 1500)[i]} for i in (1, 150, 500)}
    for i, scores in exact.items():
        assert all(abs(scores[j] - s) < 1e-12 for j, s in got[i])
    assert all(own == sorted(own, key=lambda r: (-r[1], r[0])) and len(own) == 10 for own in got.values())
    hits = [len({j for j, _ in own} & {j for j, _ in want[i]}) for i, own in got.items()]
    assert sum(hits) >= 0.9 * 10 * len(want)
    if not scaled:
        assert [j for j, _ in got[700]] == list(range(401, 411)) and [j for j, _ in got[401]] == list(range(402, 412))


def test_few_and_no_vectors(spark):
    assert _found(spark, [(5, [1, 0]), (6, [0, 1]), (7, [-1, -1])], 20) == {
        5: [(6, 0.0), (7, -1.0)], 6: [(5, 0.0), (7, -1.0)], 7: [(5, -1.0), (6, -1.0)]}
    assert _found(spark, [], 3) == {}
    assert _found(spark, [(1, [2, 0])], 3) == {}
