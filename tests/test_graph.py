"""Connected games: chains of any length."""

import random

from questlake.operators.graph import connected_components


def test_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame(list(zip(order[:250], order[1:251])), "src long, dst long")
    vertices = spark.range(300)
    found = {r.id: r.label for r in connected_components(edges, vertices).collect()}
    assert found == {v: min(order[:251]) for v in order[:251]} | {v: v for v in order[251:]}
