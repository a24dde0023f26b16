"""The prefix trie against one that is built turn by turn."""

from __future__ import annotations

import hashlib
import random

import pytest

from civicstat.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth int"


def plain(conversations):
    members, ending = {}, {}
    for conv, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
        ending.setdefault(path, []).append(conv)
    children = {node: 0 for node in members}
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(ending.get(node, [])))).encode()).hexdigest())
        for node, convs in members.items()
    )


def found(spark, conversations):
    frame = spark.createDataFrame([(c, t, 0) for c, t in conversations], SCHEMA)
    return sorted(tuple(-1 if x is None else x for x in r) for r in prefix_trie(frame).collect())


# All chat turns are made up for the tests.
HELLO, BYE = ("user", "Héllo"), ("assistant", "Bye")


def random_conversations(seed, many, most, choices):
    rng = random.Random(seed)
    turns = [(role, "é" * k) for role in ("user", "assistant", None) for k in range(choices)]
    return [(rng.randrange(-10, 10**6), [rng.choice(turns) for _ in range(rng.randint(0, most))]) for _ in range(many)]


CHAINS = [(k, [HELLO] * (k % 40)) for k in range(120)] + [(k, [HELLO] * 30 + [BYE] * (k % 3)) for k in range(200, 250)]
ODD = [
    (7, None), (3, []), (3, [HELLO]), (15, [("", "a")]), (6, [("a", "")]), (17, [(None, "a")]), (8, [("a", None)]),
    (9, [("a:", "a")]), (4, [("a", ":a")]), (1, [HELLO, BYE] * 700), (2, [HELLO, BYE] * 699 + [BYE]),
]


@pytest.mark.parametrize(("conversations", "parts"), [
    (random_conversations(1, 300, 6, 1), 8), (random_conversations(2, 400, 9, 2), 8), (random_conversations(3, 300, 6, 1), 1),
    (CHAINS, 8), (ODD, 5), ([(7, [HELLO, BYE])], 1),
])
def test_trie_equals_one_built_turn_by_turn(spark, conversations, parts):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert found(spark, conversations) == plain(conversations)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_no_rows_and_rows_without_an_id(spark):
    assert found(spark, []) == [] == found(spark, [(None, [HELLO])])
