"""Refreshing the metrics store from the export lines.

The four store reports (year, type, status, trend under the ``bucket``
policy) are computed from a single scan.  Every line is first reduced to
its four keys and counted per key combination; that small result is then
unpivoted into ``(kind, key)`` pairs and summed.  Both aggregations combine
partially inside their tasks, so the only data that crosses the network is
one row per key combination per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstat.operators.metrics import KIND_CELLS, KINDS, parse_tuple_line, upsert_metrics
from civicstat.operators.prepare import (
    BUCKET,
    UNKNOWN,
    bucket_undated,
    drop_headers,
    f,
    split_lines,
    status_text,
    undated,
    year_text,
)
from civicstat.sources.complaint_frame import TYPE


def _unpivot_counts(fine: DataFrame) -> DataFrame:
    """``(kind, key, complaint_count)`` from per-combination counts."""
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("key")) for k in KINDS]))
    exploded = fine.select(pairs.alias("p"), "n")
    return exploded.groupBy(F.col("p.kind").alias("kind"), F.col("p.key").alias("key")).agg(
        F.sum("n").cast("bigint").alias("complaint_count")
    )


def store_counts(lines: DataFrame) -> DataFrame:
    """Year, type, status and trend counts of the ``bucket`` reports, one scan.

    Returns ``kind, key, complaint_count``; the counts of each kind add up to
    the number of non-header lines.
    """
    rows = drop_headers(split_lines(lines), BUCKET)
    year = year_text(BUCKET)
    keyed = rows.select(
        year.alias("year"),
        bucket_undated(f(TYPE)).alias("type"),
        bucket_undated(status_text()).alias("status"),
        F.when(undated(), F.lit(UNKNOWN)).otherwise(F.concat(year, F.lit("#"), f(TYPE))).alias("trend"),
    )
    fine = keyed.groupBy(*KINDS).agg(F.count(F.lit(1)).alias("n"))
    return _unpivot_counts(fine)


def clean_store_counts(clean: DataFrame) -> DataFrame:
    """Year, type, status and trend counts from clean records, one pass.

    A record with an empty complaint date counts as ``Unknown`` under every
    kind; otherwise the year is the date's four-digit year, the type is the
    complaint type, the status follows the resolution text and the trend
    key is ``year#type``.
    """
    dated = F.col("complaint_date") != ""
    year = F.substring("complaint_date", 7, 4)
    unknown = F.lit(UNKNOWN)
    keyed = clean.select(
        F.when(dated, year).otherwise(unknown).alias("year"),
        F.when(dated, F.col("complaint_type")).otherwise(unknown).alias("type"),
        F.when(~dated, unknown)
        .when(F.col("resolution") == "", F.lit("Unresolved"))
        .otherwise(F.lit("Resolved"))
        .alias("status"),
        F.when(dated, F.concat(year, F.lit("#"), F.col("complaint_type"))).otherwise(unknown).alias("trend"),
    )
    fine = keyed.groupBy(*KINDS).agg(F.count(F.lit(1)).alias("n"))
    return _unpivot_counts(fine)


def refresh_metrics_from_clean(clean: DataFrame, store: DataFrame, written_at: Column | None = None) -> DataFrame:
    """The whole store after upserting counts computed from clean records."""
    ts = written_at if written_at is not None else F.current_timestamp()
    return upsert_metrics(store, shape_counts(clean_store_counts(clean), ts))


def shape_counts(
    counts: DataFrame, written_at: Column, value: Column | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Store rows from ``kind, key, complaint_count`` rows of any kind.

    Columns named in ``keep`` are carried through after the store columns.
    """
    kind = F.col("kind")

    def cell(i: int) -> Column:
        expr = None
        for k in KINDS:
            v = KIND_CELLS[k][i]
            lit = F.lit(v) if v is not None else F.col("key")
            expr = F.when(kind == k, lit) if expr is None else expr.when(kind == k, lit)
        return expr

    return counts.select(
        F.concat(kind, F.lit("#"), F.col("key")).alias("row_key"),
        kind.alias("kind"),
        cell(0).alias("family"),
        cell(1).alias("qualifier"),
        cell(2).alias("label"),
        (value if value is not None else F.col("complaint_count").cast("string")).alias("value"),
        written_at.cast("timestamp").alias("written_at"),
        *keep,
    )


def refresh_metrics(lines: DataFrame, store: DataFrame, written_at: Column | None = None) -> DataFrame:
    """The whole store after upserting the four reports computed from ``lines``.

    Counts are totals over all lines, never increments, so running it again
    on the same lines gives the same store.
    """
    ts = written_at if written_at is not None else F.current_timestamp()
    return upsert_metrics(store, shape_counts(store_counts(lines), ts))


def tuple_text(counts: DataFrame) -> DataFrame:
    """The ``(key,count)`` text line each report writes for the loaders."""
    return counts.select("kind", F.format_string("(%s,%d)", "key", "complaint_count").alias("line"), "key")


def load_tuple_text(text: DataFrame, written_at: Column) -> DataFrame:
    """Store rows from ``(key,count)`` lines by the rules of each kind's loader.

    Parentheses are removed and keys trimmed, so keys that become equal
    collide; among them the line whose key as computed is greatest wins
    (column ``_order``, for :func:`upsert_metrics`).
    """
    parsed = text.select("kind", parse_tuple_line(F.col("line"), F.col("kind")).alias("kv"), "key")
    parsed = parsed.where(F.col("kv").isNotNull()).select(
        "kind", F.col("kv.key").alias("key"), F.col("kv.value").alias("value"), F.col("key").alias("_order")
    )
    return shape_counts(parsed, written_at, F.col("value"), keep=("_order",))


def refresh_metrics_via_text(lines: DataFrame, store: DataFrame, written_at: Column | None = None) -> DataFrame:
    """The store after the text route: reports to ``(key,count)`` lines, then the loaders.

    Same counts as :func:`refresh_metrics`, but keys pass through the tuple
    text, so parentheses disappear and padding is trimmed before loading.
    """
    ts = written_at if written_at is not None else F.current_timestamp()
    return upsert_metrics(store, load_tuple_text(tuple_text(store_counts(lines)), ts), order="_order")


def metrics_drift_check(lines: DataFrame, store: DataFrame) -> DataFrame:
    """Compare stored values with counts recomputed from the lines, per row key.

    ``state`` is ``not_computed`` (stored only), ``not_stored`` (computed
    only), ``match`` or ``differs``.  Both sides are keyed by ``row_key``, so
    a full outer join on it lines them up; the computed side is one row per
    key and small next to the lines it was counted from.
    """
    computed = store_counts(lines).select(
        F.concat("kind", F.lit("#"), "key").alias("row_key"), F.col("complaint_count").alias("computed_count")
    )
    stored = store.select("row_key", F.col("value").alias("stored_value"), F.lit(True).alias("_stored"))
    joined = stored.join(computed, "row_key", "full_outer")
    state = (
        F.when(F.col("computed_count").isNull(), F.lit("not_computed"))
        .when(F.col("_stored").isNull(), F.lit("not_stored"))
        .when(F.col("stored_value") == F.col("computed_count").cast("string"), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return joined.select("row_key", "stored_value", "computed_count", state.alias("state"))
