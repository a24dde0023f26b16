"""Find passages of benchmark items in documents.

An item is cut into windows of a fixed number of words; a document is hit
where it holds a whole window.  Containing all of a window means containing its
rarest shingle, so that one is enough as the window's prefix:

1. Every document's shingles are joined with the shingles of all items.  What
   matches is little, and is stored with its place.
2. Shingles are ordered by how often the documents hold them.  Each window is
   looked up by its rarest one, which gives the place where the window would
   have to start; places where it would not fit into the document are dropped.
3. The window is there if all its shingles stand at their places.  Only places
   around a rarest shingle are looked up, so common phrases add no work.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicstat.llm.columns import unused
from civicstat.llm.words import folded, words
from civicstat.scratch import stored

SHINGLE = 3


def _runs(texts: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Place and words of every run of ``width`` words; one empty row for a text without any."""
    names = [f"w{k}" for k in range(width)]
    word = F.col("words")
    shifted = [F.slice(word, k + 1, F.greatest(F.size(word) - (width - 1), F.lit(0))).alias(n) for k, n in enumerate(names)]
    runs = texts.select(*keys, F.size(word).cast("long").alias("n_words"), F.posexplode_outer(F.arrays_zip(*shifted)).alias("place", "run"))
    return runs.select(*keys, "n_words", "place", *[F.col(f"run.{n}").alias(n) for n in names])


def _row_key(id_: str) -> Column:
    """Names a row by its id and text, so rows that repeat an id stay apart."""
    return F.xxhash64(id_, "text")


def matches(documents: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """The places where documents hold a shingle of an item, and one row more for each document.

    The extra rows have a null ``shingle``; they carry ``n_words`` for documents
    without a match too, so the texts are read once.
    """
    names = [f"w{k}" for k in range(width)]
    texts = documents.select("doc_id", _row_key("doc_id").alias("row_key"), words(F.col("text")).alias("words"))
    # Lower-casing all letters is fast and finds a few matches too many; only A-Z count in `shingle`.
    loose = F.xxhash64(*[F.lower(n) for n in names])
    parts = items.select("loose").distinct().withColumn("match", F.lit(True))
    found = (
        _runs(texts, ["doc_id", "row_key"], width).withColumn("loose", loose).join(parts, "loose", "left")
        .where(F.col("match") | F.coalesce(F.col("place") == 0, F.lit(True)))
    )
    first = F.coalesce(F.col("place") == 0, F.lit(True))
    shingle = F.when(F.col("match"), F.xxhash64(*[folded(F.col(n)) for n in names]))
    return stored(found.select("doc_id", "row_key", "n_words", "place", first.alias("first"), shingle.alias("shingle")), "benchmark-matches")


def item_shingles(benchmark: DataFrame, width: int) -> DataFrame:
    """Shingles of the items that have ``width`` words or more; for widths under three, exactly ``width``."""
    names = [f"w{k}" for k in range(width)]
    items = benchmark.select("item_id", _row_key("item_id").alias("item_key"), words(F.col("text")).alias("words")).distinct()
    items = items.where(F.size("words") >= width if width == SHINGLE else F.size("words") == width)
    return stored(
        _runs(items, ["item_id", "item_key"], width).select(
            "item_id", "item_key", F.col("n_words").cast("int").alias("n"), F.col("place").alias("item_place"),
            F.xxhash64(*[F.lower(n) for n in names]).alias("loose"), F.xxhash64(*[folded(F.col(n)) for n in names]).alias("shingle"),
        ),
        "benchmark-shingles",
    )


def windows_found(held: DataFrame, parts: DataFrame, width: int, window: int) -> DataFrame:
    """``(row_key, item_id, start, length)`` of every item window that a document holds."""
    held = held.where(F.col("shingle").isNotNull()).select("row_key", "place", "shingle").distinct()
    often = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("often"))
    ranked = parts.join(often, "shingle")  # a window with a shingle that no document holds cannot be found
    length = F.least(F.col("n"), F.lit(window))
    inside = length - (width - 1)  # shingles in a window
    starts = parts.select("item_id", "item_key", "n", F.col("item_place").alias("from")).where(F.col("from") <= F.col("n") - length)
    members = starts.join(ranked.drop("item_id", "n"), "item_key").where(
        F.col("item_place").between(F.col("from"), F.col("from") + inside - 1)
    )
    first = Window.partitionBy("item_key", "from").orderBy("often", "shingle", "item_place")
    whole = Window.partitionBy("item_key", "from")
    anchors = (
        members.withColumn("rank", F.row_number().over(first)).withColumn("known", F.count(F.lit(1)).over(whole))
        .where((F.col("rank") == 1) & (F.col("known") == inside))
        .select("item_id", "item_key", "from", length.alias("length"), inside.alias("inside"), "shingle", (F.col("item_place") - F.col("from")).alias("offset"))
    )
    candidates = held.join(anchors, "shingle").select(
        "row_key", "item_id", "item_key", "from", "length", "inside", (F.col("place") - F.col("offset")).alias("start")
    ).where(F.col("start") >= 0)
    candidates = stored(candidates.withColumn("shift", F.col("start") - F.col("from")), "benchmark-candidates")
    # Where each item would lie in a document, and which of its shingles do stand there.
    reach = candidates.groupBy("row_key", "item_key", "shift").agg(
        F.min("from").alias("first"), F.max(F.col("from") + F.col("inside")).alias("end")
    )
    lying = (
        reach.join(parts.select("item_key", "item_place", "shingle"), "item_key")
        .where((F.col("item_place") >= F.col("first")) & (F.col("item_place") < F.col("end")))
        .withColumn("place", F.col("item_place") + F.col("shift"))
    )
    along = (
        lying.join(held, ["row_key", "place", "shingle"]).groupBy("row_key", "item_key", "shift")
        .agg(F.collect_set("item_place").alias("places"))
    )
    return (
        candidates.join(along, ["row_key", "item_key", "shift"])
        .where(F.size(F.array_intersect("places", F.sequence("from", F.col("from") + F.col("inside") - 1))) == F.col("inside"))
        .select("row_key", "item_id", "start", "length")
    )


def scan(documents: DataFrame, benchmark: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """One row per document with its number of words, and all item windows found.

    An item with fewer words than ``window`` is one window.  Items of one or two
    words, if there are any, need a scan of their own for each.
    """
    parts = item_shingles(benchmark, SHINGLE)
    held = matches(documents, parts, SHINGLE)
    found = windows_found(held, parts, SHINGLE, window)
    for width in range(1, SHINGLE):
        short = item_shingles(benchmark, width)
        if not short.isEmpty():
            found = found.unionByName(windows_found(matches(documents, short, width), short, width, window))
    return held.where("first").select("doc_id", "row_key", "n_words"), found


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: words, words inside item windows, and the items found.

    Returns doc_id, n_words, n_hit, item_ids (sorted as text) and contaminated.
    Null texts have no words.
    """
    rows, found = scan(documents, benchmark, window)
    found = stored(found, "benchmark-windows")
    hits = (
        found.select("row_key", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("place"))
        .distinct().groupBy("row_key").agg(F.count(F.lit(1)).alias("n_hit"))
    )
    items = found.groupBy("row_key").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return rows.join(hits.join(items, "row_key"), "row_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents, unchanged, that hold no item window."""
    name, = unused(documents, "found")
    found = scan(documents, benchmark, window)[1].select(F.col("row_key").alias(name)).distinct()
    return documents.join(found, _row_key("doc_id") == F.col(name), "left_anti")
