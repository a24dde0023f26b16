"""Connected components of a link table of any size and shape.

Links are turned into stars around the smallest node of each component by two
alternating steps, each a ``groupBy(min)`` and a join on the same key:

* every larger neighbour of a node is linked to the node's smallest neighbour;
* the smaller neighbours of a node, and the node itself, are linked to the
  smallest of them.

The number of steps grows with the logarithm of the number of nodes, also for
long chains, so there is no limit on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from civicstat.scratch import stored


def _stored_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    """The edges as a table, and their number and sum of hashes, which change when they do."""
    seen = Observation()
    rows = F.count(F.lit(1)).alias("rows")
    table = stored(edges.observe(seen, rows, F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31))).alias("hashes")), "links")
    return table, seen.get


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``, a table with columns ``a`` and ``b``.

    ``component`` is the smallest node that can be reached.  Links with a null
    end are ignored; a node linked only with itself is its own component.
    """
    known = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    edges, before = _stored_edges(known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    alone = edges.where(F.col("a") == F.col("b")).select(F.col("a").alias("node"), F.col("a").alias("component"))
    edges = edges.where(F.col("a") != F.col("b"))
    while before["rows"]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = (
            both.where(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        )
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        edges, now = _stored_edges(
            larger.join(least, "a")
            .select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                    F.col("least").alias("b")).distinct()
        )
        if now == before:
            break
        before = now
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
