"""The trie of all turn sequences that conversations begin with.

Conversations are reduced to hashes of their turns, and equal ones to a single
row.  Sorted, two neighbours share as many turns as their longest common prefix
is long (LCP), and these neighbour edges hold the whole trie: taken from the
deepest to the shallowest, each joins two groups of conversations (union-find)
and thereby makes or extends the node at which they branch.

The sorted conversations are cut into parts of similar size, however many share
a beginning.  Each part builds its own forest.  Nodes that reach into the next
part lie on its first or last conversation only, so few are left to be merged
across the boundaries; all others are finished within their part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicstat.scratch import stored

#: Bytes that name a turn; a sequence of turns is named by all of its turns' names in a row.
NAME = 16
NOTHING = hashlib.sha256(b"").hexdigest()
NODES = (
    "open_node binary, open_parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string"
)


def named_paths(conversations: DataFrame) -> DataFrame:
    """``(conv_id, path, sizes)``: the names of a conversation's turns, joined, and the bytes of their texts."""
    part = lambda value: F.coalesce(value, F.lit(""))
    name = lambda turn: F.substring(F.sha2(F.concat_ws(":", F.octet_length(part(turn["role"])).cast("string"), part(turn["role"]), part(turn["text"])), 256), 1, 2 * NAME)
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    return conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, name), "")).alias("path"),
        F.transform(turns, lambda turn: F.octet_length(part(turn["text"]))).alias("sizes"),
    )


def ends(paths: DataFrame) -> DataFrame:
    """Per path, the SHA-256 of its conversations' ids, ascending and joined by commas.

    Such a digest cannot be put together from parts.  The ids of one path are
    therefore read in order by one task, which keeps none of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            found = []
            for path, conv in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
                if path == last:
                    digest.update(b",%d" % conv)
                else:
                    if digest:
                        found.append((last, digest.hexdigest()))
                    last, digest = path, hashlib.sha256(b"%d" % conv)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], t) for k, t in enumerate((pa.binary(), pa.string()))], ["path_name", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_pydict({"path_name": pa.array([last], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    ids = paths.select(F.unhex(F.md5("path")).alias("path"), "conv_id")
    return ids.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(run, "path_name binary, ends_sha256 string")


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two paths begin with in common; -1 if one of them is missing."""
    if a is None or b is None:
        return -1
    most = min(len(a), len(b)) // NAME
    if not most:
        return 0
    x, y = (np.frombuffer(p, np.uint8, most * NAME).reshape(most, NAME) for p in (a, b))
    differ = np.flatnonzero((x != y).any(axis=1))
    return int(differ[0]) if len(differ) else most


def node_names(path: bytes, most: int) -> list[bytes]:
    """A name for each of the first nodes along a path, from the root to depth ``most``."""
    running = hashlib.md5()
    names = [running.digest()]
    for at in range(0, most * NAME, NAME):
        running.update(path[at : at + NAME])
        names.append(running.digest())
    return names


def forest(paths: list[bytes], sizes: list[list[int]], convs: list[int], least: list[int], ends_: list[str], before: bytes | None, after: bytes | None) -> list[tuple]:
    """The nodes of one part, as rows of ``NODES``.

    ``paths`` are distinct and sorted; ``convs`` conversations take each of them,
    ``least`` being the smallest.  ``before`` and ``after`` are the neighbouring
    parts' paths next to this one.  A node they share is open: its row holds
    what this part adds to it.
    """
    rows, many = [], len(paths)
    left, right = shared_turns(before, paths[0]), shared_turns(paths[-1], after)
    first_names, last_names = node_names(paths[0], max(left, 0)), node_names(paths[-1], max(right, 0))

    def open_name(first: int, last: int, depth: int) -> bytes | None:
        if first == 0 and depth <= left:
            return first_names[depth]
        return last_names[depth] if last == many - 1 and depth <= right else None

    # Of each group of neighbouring paths: its last one and its topmost node so far.
    root = list(range(many))
    last = list(range(many))
    depth = [len(p) // NAME for p in paths]
    n_convs, smallest, digest = list(convs), list(least), list(ends_)
    n_children, saved = [0] * many, [0] * many
    shared = [shared_turns(a, b) for a, b in zip(paths, paths[1:], strict=False)]
    n_leaves = [int(ahead < own) for ahead, own in zip([*shared, right], depth, strict=True)]  # the next path may go on from here
    below = [[] for _ in range(many)]  # finished nodes that still lack their parent's smallest conversation

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    def finish(group: int, upto: int) -> None:
        """Put out the topmost node of a group and those above it down to depth ``upto``; what is left stands one above."""
        size = sizes[group]
        while depth[group] >= upto:
            at, name = depth[group], open_name(group, last[group], depth[group])
            begins = 0 if group == 0 and at <= left else 1  # an open node begins in one part only
            if at:
                saved[group] += (n_convs[group] - begins) * size[at - 1]
            for row in below[group]:
                rows[row][1 if name else 4] = name or smallest[group]
            below[group] = [len(rows)]
            rows.append([name, None, smallest[group], at, None, n_convs[group], n_children[group], n_leaves[group], saved[group], digest[group]])
            depth[group], n_children[group], digest[group] = at - 1, begins, NOTHING

    for edge in sorted(range(many - 1), key=lambda k: -shared[k]):
        a, b, at = find(edge), find(edge + 1), shared[edge]
        finish(a, at + 1)
        finish(b, at + 1)
        # Both groups now stand at the branching node; the one further left names it.
        root[b], last[a] = a, last[b]
        n_convs[a] += n_convs[b]
        smallest[a] = min(smallest[a], smallest[b])
        n_children[a] += n_children[b]
        n_leaves[a] += n_leaves[b]
        saved[a] += saved[b]
        below[a] += below[b]
        below[b] = []
    finish(0, 0)
    return rows


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of turns that a conversation begins with, from the empty one on.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs with
    ``role`` and ``text``.  Null roles and texts are empty, null turns are none.
    Rows without an id are left out; rows that repeat one each count.

    A node is named by its depth and its smallest conversation (``conv_id``);
    ``parent_conv_id`` is that of its parent.  ``n_convs`` conversations begin with
    it, and ``ends_sha256`` is a digest of the ids of those that end there.
    ``n_leaves`` counts the nodes without children under it, itself included.
    ``saved_tokens`` is what storing each turn under it once saves, in bytes of text.
    """
    paths = stored(named_paths(conversations), "turn-paths")
    once = paths.groupBy("path", "sizes").agg(F.count(F.lit(1)).alias("convs"), F.min("conv_id").alias("least"))
    once = once.withColumn("path_name", F.unhex(F.md5("path"))).join(ends(paths), "path_name").drop("path_name")
    # The part is stored with each row, as another run might cut elsewhere.
    parts = stored(once.repartitionByRange("path").withColumn("part", F.spark_partition_id()), "sorted-turn-paths")

    edges = parts.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    along = Window.orderBy("part")  # one small row for each part
    edges = edges.select("part", F.lag("last").over(along).alias("before"), F.lead("first").over(along).alias("after"))

    def build(members: pa.Table, edge: pa.Table) -> pa.Table:
        members = members.sort_by("path")
        columns = (members[c].to_pylist() for c in ("path", "sizes", "convs", "least", "ends_sha256"))
        rows = forest(*columns, edge["before"][0].as_py(), edge["after"][0].as_py())
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = [field.split()[0] for field in NODES.split(", ")]
    types = [{"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[field.split()[1]] for field in NODES.split(", ")]
    nodes = stored(parts.groupBy("part").cogroup(edges.groupBy("part")).applyInArrow(build, NODES), "trie-nodes")

    total = lambda name: F.sum(name).alias(name)
    ending = F.coalesce(F.max(F.when(F.col("ends_sha256") != NOTHING, F.col("ends_sha256"))), F.lit(NOTHING))
    merged = nodes.where(F.col("open_node").isNotNull()).groupBy("open_node").agg(
        F.max("open_parent").alias("open_parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), total("n_convs"), total("n_children"), total("n_leaves"),
        total("saved_tokens"), ending.alias("ends_sha256"),
    )
    merged = stored(merged, "trie-open-nodes")
    parents = merged.select(F.col("open_node").alias("open_parent"), F.col("conv_id").alias("parent_of_open"))
    every = nodes.where(F.col("open_node").isNull()).unionByName(merged)
    return every.join(parents, "open_parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "parent_of_open").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )
