"""Vector search against all pairs."""

import math
import random

from questlake.llm import vector_search
from questlake.llm.vector_search import search


def plain(rows, k):
    known = {(i, tuple(math.floor(256 * x) for x in v)) for i, v in rows
             if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, a in known:
        if q % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in known if v != q and len(a) == len(b))
            out += [(q, r, v, min(2**63 - 1, max(-2**63, -s))) for r, (s, v) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 20)
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 70)
    rng = random.Random(14)
    rows = [(i, [rng.choice([rng.gauss(0, 1), 0.5]) for _ in range(7)]) for i in range(300)]
    rows += [(i, rows[i - 300][1]) for i in range(300, 340)]  # ties
    rows += [(5, rows[5][1]), (400, None), (405, []), (410, [1.0, None]), (415, [float("nan")] * 7), (420, [float("inf")] * 7), (None, [1.0] * 7)]
    rows += [(500, [1.0, 2.0]), (501, [3.0, 4.0]), (505, [9.0])]
    table = lambda r: spark.createDataFrame(r, "vec_id long, embedding array<double>").repartition(3)
    for own in (rows, rows + [(600, [3e9] * 7), (601, [-1e30] * 7)]):
        for k, lists in ((5, 2), (3, 3)):
            got = search(table(own).where("vec_id % 5 = 0"), table(own), k, lists=lists)
            assert sorted(map(tuple, got.collect())) == plain(own, k)


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert search(none, none).count() == 0
