"""Connected components against union-find, on chains, stars and odd links."""

from __future__ import annotations

import random

from civicstat.operators.components import connected_components


def union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def found(spark, links, kind="long"):
    frame = spark.createDataFrame(links, f"a {kind}, b {kind}")
    return {r.node: r.component for r in connected_components(frame).collect()}


def test_long_chain_star_and_random_links(spark):
    rng = random.Random(3)
    order = list(range(1000, 1400))
    rng.shuffle(order)
    chain = list(zip(order, order[1:], strict=False))
    star = [(5000, x) for x in range(4900, 5100)]
    loose = [(rng.randrange(6000, 6300), rng.randrange(6000, 6300)) for _ in range(150)]
    links = chain + star + loose + [(9, 9), (3, 4), (4, 3), (3, 4)]
    assert found(spark, links) == union_find(links)


def test_text_nodes_nulls_and_no_links(spark):
    assert found(spark, [("b", "a"), (None, "a"), ("c", None), ("c", "b")], "string") == {"a": "a", "b": "a", "c": "a"}
    assert found(spark, []) == {}
