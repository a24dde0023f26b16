"""Documents whose word shingles overlap, linked into components.

A grouped prefix join.  Shingles are put in one order for the whole corpus,
common ones last.  Two sets that overlap enough share a shingle among the
first few of each, its prefix, so only sets that do so are compared:

1. Sets of the same size and prefix form one group, which is indexed once.
2. In each index entry the groups are compared with one pivot, the set with
   the fewest rare shingles of its own; group members with their leader.
   That is a number of pairs in proportion to the index.
3. Only pairs that are not yet in one component are left.  Where an entry
   still has several components, the sets outside its largest one are compared
   with all others.

Thousands of near copies of one text are thus joined through their pivot and
never paired with each other, but no link between two components is missed.
Candidates must fit in size, share enough of their prefixes and have parity
signatures that differ little before their whole texts are compared exactly.
Sets are named by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstat.llm.batches import slices
from civicstat.llm.columns import unused
from civicstat.llm.shingles import shingle_sets
from civicstat.operators.components import connected_components
from civicstat.scratch import stored

#: Shingles share a rarity class by the leading bits of their hash.
RARITY_BITS = 22
#: Size of the filter that picks the texts to compare.
FILTER_BITS = 22
#: From so many documents on, a shingle counts as common.
COMMON = 2
#: 64-bit words of a set's signature, whose bits say whether an odd number of shingles falls on them.
SIGNATURE_WORDS = 8
#: A partition's shingles are searched for repeats in runs of about this many.
RUN = 4_000_000


def rarity_classes(documents: DataFrame, size: int) -> np.ndarray:
    """For each hash range, the class of its most common shingle: 0 is rare, then powers of two.

    Only shingles that several documents of one run share are counted; the
    others cannot be common.  The order that results decides how many pairs are
    compared, not which are found.  The table has a fixed size.
    """

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total, seen = [], 0, set()

        def counted() -> pa.RecordBatch:
            shingle, docs = np.unique(np.concatenate(held or [np.zeros(0, np.uint64)]), return_counts=True)
            often = docs > 1
            return pa.RecordBatch.from_pydict({"shingle": shingle[often].view(np.int64), "docs": docs[often]})

        for batch in batches:
            for part in slices(batch, "text"):
                for shingles in shingle_sets(part["text"].to_pylist(), size):
                    if len(shingles) and (key := hash(shingles.tobytes())) not in seen:  # copies count once
                        seen.add(key)
                        held.append(shingles)
                        total += len(shingles)
                if total >= RUN:
                    yield counted()
                    held, total, seen = [], 0, set()
        yield counted()

    common = (
        documents.select("text").mapInArrow(repeats, "shingle long, docs long")
        .groupBy("shingle").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= COMMON)
        .groupBy(F.shiftrightunsigned("shingle", 64 - RARITY_BITS).cast("int").alias("range"))
        .agg(F.floor(F.log2(F.max("docs"))).cast("int").alias("class"))
    )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(
                {"range": [batch["range"].to_numpy().tobytes()], "class": [batch["class"].to_numpy().astype(np.uint8).tobytes()]}
            )

    classes = np.zeros(1 << RARITY_BITS, dtype=np.uint8)
    for row in common.mapInArrow(packed, "range binary, class binary").collect():
        classes[np.frombuffer(row["range"], dtype=np.int32)] = np.frombuffer(row["class"], dtype=np.uint8)
    return classes


def prefixes(documents: DataFrame, classes: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per document: size, hash and signature of its shingle set, and the set's prefix."""
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = []
                for shingles in shingle_sets(part["text"].to_pylist(), size):
                    n = len(shingles)
                    rank = classes[shingles >> np.uint64(64 - RARITY_BITS)]
                    first = np.argsort(rank, kind="stable")[: n - -(-percent * n // 100) + 1]
                    prefix = shingles[first].view(np.int64)
                    found.append((n, _name(shingles), _name(prefix), int((rank[first] == 0).sum()), _signature(shingles), prefix))
                n, node, group, rare, signature, prefix = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["row_key"], pa.array(n, pa.int64()), pa.array(node, pa.int64()),
                     pa.array(group, pa.int64()), pa.array(rare, pa.int64()), pa.array(signature, pa.list_(pa.int64())),
                     pa.array(prefix, pa.list_(pa.int64()))],
                    names=["doc_id", "row_key", "n_shingles", "node", "prefix_key", "rare", "signature", "prefix"],
                )

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run,
        f"doc_id {doc_id}, row_key long, n_shingles long, node long, prefix_key long, rare long, "
        "signature array<long>, prefix array<long>",
    )


def _name(shingles: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """For each of a fixed number of bits, whether an odd number of shingles falls on it.

    Each shingle that only one of two sets has changes one bit, so signatures
    never differ in more bits than the sets do in shingles.
    """
    bits = 64 * SIGNATURE_WORDS
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _likely_in(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose ``row_key`` may be among ``keys``, so that few texts are shuffled for a join.

    Keys are told apart by ``FILTER_BITS`` bits of their hash.  With very many keys
    the filter lets more rows pass, never fewer than needed.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << FILTER_BITS, dtype=bool)
        for batch in batches:
            wanted[batch["row_key"].to_numpy() & ((1 << FILTER_BITS) - 1)] = True
        yield pa.RecordBatch.from_pydict({"bits": [np.packbits(wanted).tobytes()]})

    bits = np.zeros(1 << FILTER_BITS - 3, dtype=np.uint8)
    for row in keys.select("row_key").coalesce(16).mapInArrow(packed, "bits binary").collect():
        bits |= np.frombuffer(row.bits, dtype=np.uint8)

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(bits).astype(bool)
        for batch in batches:
            yield batch.filter(pa.array(wanted[batch["row_key"].to_numpy() & ((1 << FILTER_BITS) - 1)]))

    return rows.mapInArrow(filtered, rows.schema)


def verified(pairs: DataFrame, members: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of sets whose whole texts overlap enough, as a stored table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                left = shingle_sets(part["text_a"].to_pylist(), size)
                right = shingle_sets(part["text_b"].to_pylist(), size)
                linked = []
                for x, y in zip(left, right, strict=True):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    pairs = stored(pairs, "shingle-pairs")
    asked = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    keys = stored(members.join(asked, "node").select("node", "row_key"), "compared-sets")
    rows = documents.select("text", F.xxhash64("doc_id", "text").alias("row_key"))
    texts = stored(
        _likely_in(rows, keys).join(keys, "row_key")
        .dropDuplicates(["node"]).select("node", "text"),
        "compared-texts",
    )
    side = lambda end: texts.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return stored(both.mapInArrow(run, "a long, b long"), "shingle-links")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Component of each document under links between similar shingle sets.

    Two documents are linked if 100 * shared shingles >= percent * all shingles
    of both.  Returns per document: doc_id, row_key (a hash of id and text),
    n_shingles, node (equal for equal sets), component (the smallest node that
    links lead to) and component_id, the smallest doc_id of the component.
    Documents without words are linked with nothing and have a null component.
    Rows that repeat an id are separate documents, so components can have the
    same component_id; where all ids are null, it is null.
    """
    sets = stored(prefixes(documents, rarity_classes(documents, size), size, percent), "shingle-sets")
    filled = sets.where(F.col("n_shingles") > 0)

    # 1. Groups of equal size and prefix, indexed by the prefix of their leader.
    leaders = filled.groupBy("n_shingles", "prefix_key").agg(F.min("node").alias("leader"), F.min("row_key").alias("row_key"))
    members = stored(
        filled.select("n_shingles", "prefix_key", "node", "row_key", "rare", "signature")
        .join(leaders.select("n_shingles", "prefix_key", "leader"), ["n_shingles", "prefix_key"])
        .groupBy("leader", "node", "n_shingles", "rare", "signature").agg(F.min("row_key").alias("row_key")),
        "shingle-groups",
    )
    entries = filled.join(leaders.select("row_key", "leader"), "row_key").select("leader", F.explode("prefix").alias("token"))
    shared = entries.groupBy("token").agg(F.count(F.lit(1)).alias("groups")).where(F.col("groups") > 1).select("token")
    index = stored(entries.join(shared, "token"), "shingle-index")

    def fits(x: Column, y: Column, tokens: Column) -> Column:
        """Whether sets of these sizes that share so many tokens of their prefixes can overlap enough.

        Of the larger set, what follows the prefix can be shared as well, but no more.
        """
        after = F.floor((percent * F.greatest(x, y) - 1) / 100)
        return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & (
            (100 + percent) * (tokens + after) >= percent * (x + y)
        )

    def alike(x: Column, y: Column, sizes: Column) -> Column:
        """Whether sets with these signatures can overlap enough; true where one is null."""
        differ = sum(F.bit_count(x[i].bitwiseXOR(y[i])) for i in range(SIGNATURE_WORDS))
        return F.coalesce((100 + percent) * differ <= (100 - percent) * sizes, F.lit(True))

    # 2. Each index entry's pivot, and each group's leader.
    groups = members.where(F.col("leader") == F.col("node")).select("leader", "n_shingles", "rare", "signature")
    pivots = index.join(groups.select("leader", "rare"), "leader").groupBy("token").agg(
        F.min_by("leader", F.shiftleft("rare", 40) + F.shiftrightunsigned("leader", 24)).alias("pivot")
    )
    to_pivot = (
        index.join(pivots, "token").where(F.col("leader") != F.col("pivot"))
        .groupBy("leader", "pivot").agg(F.count(F.lit(1)).alias("tokens"))
        .join(groups.select("leader", "n_shingles", "signature"), "leader")
        .join(groups.select(
            F.col("leader").alias("pivot"), F.col("n_shingles").alias("pivot_size"), F.col("signature").alias("pivot_signature")
        ), "pivot")
        .where(fits(F.col("n_shingles"), F.col("pivot_size"), F.col("tokens")))
        .where(alike(F.col("signature"), F.col("pivot_signature"), F.col("n_shingles") + F.col("pivot_size")))
        .select(F.col("pivot").alias("a"), F.col("leader").alias("b"))
    )
    to_leader = members.where(F.col("node") != F.col("leader")).select(F.col("leader").alias("a"), F.col("node").alias("b"))
    links = verified(to_pivot.unionByName(to_leader), members, documents, size, percent)
    found = connected_components(links)
    # 3. Pairs that share an entry but no component yet.
    units = stored(
        members.join(found, "node", "left").select(
            "leader", "node", "n_shingles", "signature", F.coalesce("component", "node").alias("component")
        ),
        "shingle-units",
    )
    several = units.groupBy("leader").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    within = several.where(F.col("least") != F.col("most")).select("leader", F.col("leader").alias("token"))
    # The sets of a group that are in one component are one unit; it has a signature if it is a single set.
    single = F.min("node") == F.max("node")
    held = index.unionByName(within).join(
        units.groupBy("leader", "n_shingles", "component").agg(F.when(single, F.min("signature")).alias("signature")), "leader"
    )
    mixed = (
        held.groupBy("token", "component").agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("token").agg(F.max_by("component", "rows").alias("home"), F.count(F.lit(1)).alias("components"))
        .where(F.col("components") > 1).select("token", "home")
    )
    unit = F.struct("leader", "component", "n_shingles").alias("unit")
    open_ = stored(held.join(mixed, "token").select("token", unit, "signature", (F.col("component") == F.col("home")).alias("at_home")), "open-entries")
    x, y = F.col("x.unit"), F.col("y.unit")
    pairs = (
        open_.where(~F.col("at_home")).alias("x").join(open_.alias("y"), "token")
        .where((x["component"] != y["component"]) & (F.col("y.at_home") | (x < y)))  # each pair once
        .where(fits(x["n_shingles"], y["n_shingles"], F.least(x["n_shingles"], y["n_shingles"])))
        .where(alike(F.col("x.signature"), F.col("y.signature"), x["n_shingles"] + y["n_shingles"]))
        .groupBy(F.least(x, y).alias("x"), F.greatest(x, y).alias("y")).agg(F.count(F.lit(1)).alias("tokens"))
        .where((F.col("x.leader") == F.col("y.leader")) | fits(F.col("x.n_shingles"), F.col("y.n_shingles"), F.col("tokens")))
    )
    side = lambda end, node: units.select(
        F.col("leader").alias(f"{end}l"), F.col("component").alias(f"{end}c"), F.col("node").alias(node)
    )
    expanded = (
        pairs.select(F.col("x.leader").alias("xl"), F.col("x.component").alias("xc"), F.col("y.leader").alias("yl"), F.col("y.component").alias("yc"))
        .join(side("x", "a"), ["xl", "xc"]).join(side("y", "b"), ["yl", "yc"]).select("a", "b")
    )
    more = verified(expanded, members, documents, size, percent)
    if not more.isEmpty():
        found = connected_components(links.unionByName(more))
    placed = filled.select("doc_id", "row_key", "n_shingles", "node").join(found, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    names = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    columns = ["doc_id", "row_key", "n_shingles", "node", "component", "component_id"]
    return placed.join(names, "component").select(*columns).unionByName(
        sets.where(F.col("n_shingles") == 0)
        .withColumns({"component": F.lit(None).cast("long"), "component_id": F.col("doc_id")}).select(*columns)
    )


def one_per_component(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents, unchanged, without near duplicates: the smallest id of each component stays.

    Of rows with the same id and text one stays.  Documents without words all stay.
    """
    found = stored(near_duplicates(documents, size, percent), "shingle-components")
    key, chosen_key, rows_of = unused(documents, "key", "kept", "rows")
    filled = found.where(F.col("n_shingles") > 0)
    chosen = filled.groupBy("component").agg(
        F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias(chosen_key)
    )
    rows = filled.groupBy("row_key").agg(F.count(F.lit(1)).alias(rows_of))
    kept = chosen.join(rows, F.col(chosen_key) == F.col("row_key")).select(chosen_key, rows_of).unionByName(
        found.where(F.col("n_shingles") == 0).select(F.col("row_key").alias(chosen_key), F.lit(1).cast("long").alias(rows_of)).distinct()
    )
    joined = documents.withColumn(key, F.xxhash64("doc_id", "text")).join(kept, F.col(key) == F.col(chosen_key))
    once = joined.where(F.col(rows_of) == 1)
    repeated = joined.where(F.col(rows_of) > 1).dropDuplicates([key])
    return once.unionByName(repeated).select(*documents.columns)
