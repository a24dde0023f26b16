"""Drop lines that an earlier document holds too.

Only hashes of lines travel.  They are split into ranges and sorted by document
and place, so the first document with a line is met first, and every later one
loses it.  What a document keeps is a bitmap over its lines, packed as runs; the
texts are read again only to apply it.

The most frequent lines would each fill a task.  A sketch names a bounded number
of them, whose first documents are found by an aggregation and sent to all tasks.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicstat.llm.words import folded
from civicstat.scratch import stored

BLANKS = " \t\n\x0b\x0c\r"
#: Characters outside ASCII that may have a lower case of their own; those unknown to regular expressions may too.
OTHER_CAPITALS = r"[[^\x00-\x7F]&&[\p{IsUppercase}\p{Lt}\p{Cn}]]"
#: So many lines get the way for frequent ones; the sketch that finds them has ten times as many counters.
FREQUENT = 1000


def bare(line: Column) -> Column:
    """A line without blanks at its ends."""
    return F.trim(line, F.lit(BLANKS))


def line_key(line: Column) -> Column:
    """A bare line with A-Z lower-cased, which is slow only where other capitals occur."""
    line = bare(line)
    capitals = (F.octet_length(line) != F.length(line)) & line.rlike(OTHER_CAPITALS)
    return F.when(capitals, folded(line)).otherwise(F.lower(line))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def keep_bitmaps(documents: DataFrame, least: int = 10) -> DataFrame:
    """What the documents that lose lines keep: ``doc_id, text_hash, n_lines, n_dropped, kept``.

    A line of ``least`` characters or more stays only in the smallest ``doc_id``
    that holds it, there as often as it occurs.  ``kept`` lists runs of kept lines
    by their first line and length.  Rows with one id are one document; rows
    without an id are not compared and lose nothing.
    """
    lines = _lines(F.col("text"))
    places = documents.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.size(lines).alias("n_lines"), F.posexplode(lines).alias("place", "line")
    ).where(F.length(bare(F.col("line"))) >= least)
    key = line_key(F.col("line"))
    keys = stored(
        places.select("doc_id", "text_hash", "n_lines", "place", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")),
        "line-hashes",
    )

    sketch = keys.agg(F.expr(f"approx_top_k(h1, {FREQUENT}, {10 * FREQUENT})").alias("top"))
    frequent = sketch.select(F.explode("top.item").alias("h1"), F.lit(True).alias("frequent"))
    marked = keys.join(F.broadcast(frequent), "h1", "left")

    often = marked.where("frequent")
    first = often.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"))
    often = often.join(F.broadcast(first), ["h1", "h2"])

    in_order = Window.partitionBy("h1", "h2").orderBy("doc_id", "place")
    others = marked.where(F.col("frequent").isNull()).repartitionByRange("h1", "h2")
    others = others.withColumn("first", F.first("doc_id").over(in_order))

    dropped = often.select(others.columns).union(others).where(F.col("doc_id") > F.col("first"))
    gone = dropped.groupBy("doc_id", "text_hash", "n_lines").agg(F.sort_array(F.collect_set("place")).alias("gone"))
    runs = F.zip_with(
        F.concat(F.array(F.lit(-1)), "gone"), F.concat("gone", F.array("n_lines")),
        lambda last, next_: F.struct((last + 1).alias("first"), (next_ - last - 1).alias("lines")),
    )
    return gone.select(
        "doc_id", "text_hash", "n_lines", F.size("gone").alias("n_dropped"), F.filter(runs, lambda run: run["lines"] > 0).alias("kept")
    )


def without_repeated_lines(documents: DataFrame, least: int = 10) -> DataFrame:
    """One row per document: ``doc_id, n_lines, n_dropped, text``, the text without its dropped lines.

    Lines are parted by ``\\n``; a null or empty text is one empty line.  A
    document whose lines are all dropped keeps an empty text.
    """
    bitmaps = keep_bitmaps(documents, least).drop("n_lines")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_hash"))
    lines = _lines(F.col("text"))
    left = F.flatten(F.transform("kept", lambda run: F.slice(lines, run["first"] + 1, run["lines"])))
    return texts.join(bitmaps, ["doc_id", "text_hash"], "left").select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
    )
