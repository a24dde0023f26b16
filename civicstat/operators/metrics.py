"""The keyed metrics store: shaping report results into rows, importing
report tuple text, upserting, scanning by key prefix and auditing values.

A store row is ``row_key, kind, family, qualifier, label, value, written_at``
and the store holds one row per ``row_key``.  The four kinds and their fixed
cells are:

======  ==========  ===========  ===============  ===========================
kind    row key     family       qualifier        label
======  ==========  ===========  ===============  ===========================
year    year#Y      details      type             ``yearly_count``
type    type#T      details      type             the type
status  status#S    status       status_type      the status
trend   trend#K     details      type_year        the ``year#type`` key
======  ==========  ===========  ===============  ===========================

Upserts are pure DataFrame functions: the new store is computed from the
old one and written to a new snapshot location, so the previous snapshot is
never overwritten and a failed load leaves it intact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstat.functions.text import compact_split, count_text_problem, jtrim

STORE_COLUMNS = ("row_key", "kind", "family", "qualifier", "label", "value", "written_at")
KINDS = ("year", "type", "status", "trend")

# Fixed cells of each kind: (family, qualifier, label or None for "the key").
KIND_CELLS = {
    "year": ("details", "type", "yearly_count"),
    "type": ("details", "type", None),
    "status": ("status", "status_type", None),
    "trend": ("details", "type_year", None),
}

STORE_SCHEMA = (
    "row_key string, kind string, family string, qualifier string, "
    "label string, value string, written_at timestamp"
)


def check_kind(kind: str) -> str:
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}, got {kind!r}")
    return kind


def store_rows(keyed: DataFrame, kind: str, key: str, value: Column, written_at: Column) -> DataFrame:
    """Shape ``(key, value)`` rows of one kind into store rows."""
    family, qualifier, label = KIND_CELLS[check_kind(kind)]
    return keyed.select(
        F.concat(F.lit(kind + "#"), F.col(key)).alias("row_key"),
        F.lit(kind).alias("kind"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        (F.lit(label) if label is not None else F.col(key)).alias("label"),
        value.cast("string").alias("value"),
        written_at.cast("timestamp").alias("written_at"),
    )


def year_metrics(report: DataFrame, written_at: Column) -> DataFrame:
    """Store rows from a complaints-per-year report (either policy)."""
    return store_rows(report, "year", "year", F.col("complaint_count"), written_at)


def type_metrics(report: DataFrame, written_at: Column) -> DataFrame:
    """Store rows from a complaints-by-type report."""
    return store_rows(report, "type", "complaint_type", F.col("complaint_count"), written_at)


def status_metrics(report: DataFrame, written_at: Column) -> DataFrame:
    """Store rows from a resolution-status report (family ``status``)."""
    return store_rows(report, "status", "status", F.col("complaint_count"), written_at)


def trend_metrics(report: DataFrame, written_at: Column) -> DataFrame:
    """Store rows from a type-trends report, keyed by its ``year#type`` key."""
    return store_rows(report, "trend", "trend_key", F.col("complaint_count"), written_at)


def parse_tuple_line(line: Column, kind: Column | str) -> Column:
    """Parse a ``(key,count)`` text line by the rule of its loader.

    Every parenthesis is removed first.  ``year`` lines split on every comma,
    trailing empty parts dropped, and parse only with exactly two parts; the
    other kinds split at the first comma and parse only if there is one.
    Returns a ``struct<key, value>`` (both trimmed) or NULL.
    """
    kind = F.lit(kind) if isinstance(kind, str) else kind
    bare = F.translate(line, "()", "")
    year_parts = compact_split(bare, ",")
    first_split = F.split(bare, ",", 2)
    year_ok = F.size(year_parts) == 2
    other_ok = F.size(first_split) == 2
    key = F.when(kind == "year", F.get(year_parts, 0)).otherwise(F.get(first_split, 0))
    value = F.when(kind == "year", F.get(year_parts, 1)).otherwise(F.get(first_split, 1))
    ok = F.when(kind == "year", year_ok).otherwise(other_ok)
    return F.when(ok, F.struct(jtrim(key).alias("key"), jtrim(value).alias("value")))


def import_report_tuples(tuples: DataFrame) -> DataFrame:
    """Every tuple line that parses, as ``tuple_id, kind, key, value``."""
    parsed = tuples.select("tuple_id", "kind", parse_tuple_line(F.col("line"), F.col("kind")).alias("kv"))
    return parsed.where(F.col("kv").isNotNull()).select("tuple_id", "kind", "kv.key", "kv.value")


def tuple_store_rows(tuples: DataFrame, kind: str) -> DataFrame:
    """Store rows of one kind from report tuple lines, with their load order.

    ``written_at`` is the line's ``loaded_at``.  The load order ``_order`` is
    ``(loaded_at, source_file, line_no, tuple_id)``: the last line wins.
    """
    family, qualifier, label = KIND_CELLS[check_kind(kind)]
    lines = tuples.where(F.col("kind") == kind)
    parsed = lines.select(
        parse_tuple_line(F.col("line"), kind).alias("kv"),
        "loaded_at",
        F.struct("loaded_at", "source_file", "line_no", "tuple_id").alias("_order"),
    ).where(F.col("kv").isNotNull())
    return parsed.select(
        F.concat(F.lit(kind + "#"), F.col("kv.key")).alias("row_key"),
        F.lit(kind).alias("kind"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        (F.lit(label) if label is not None else F.col("kv.key")).alias("label"),
        F.col("kv.value").alias("value"),
        F.col("loaded_at").cast("timestamp").alias("written_at"),
        F.col("_order"),
    )


def all_store_rows(tuples: DataFrame) -> DataFrame:
    """Store rows of all four kinds from report tuple lines, with their load order."""
    return reduce(DataFrame.unionByName, [tuple_store_rows(tuples, kind) for kind in KIND_CELLS])


def load_all_kinds(tuples: DataFrame, store: DataFrame) -> DataFrame:
    """The store after loading the tuple lines of all four kinds."""
    return upsert_metrics(store, all_store_rows(tuples), order="_order")


def upsert_metrics(existing: DataFrame, incoming: DataFrame, order: str | None = None) -> DataFrame:
    """Insert or replace store rows by ``row_key``; the last write wins.

    Incoming rows outrank existing ones.  Among incoming rows with the same
    key, the one with the greatest ``order`` column wins (when given);
    values are never added up.  Keys absent from ``incoming`` keep their
    existing row.  One aggregation over the union does it: ``max_by`` is
    combined partially in every task, so a key repeated many times in the
    input costs one partial row per task.
    """
    seq_type = incoming.schema[order].dataType if order else "int"
    new_seq = F.col(order) if order else F.lit(None).cast("int")
    old = existing.select(
        F.struct(*STORE_COLUMNS).alias("r"),
        F.struct(F.lit(0).alias("src"), F.lit(None).cast(seq_type).alias("seq")).alias("o"),
    )
    new = incoming.select(
        F.struct(*STORE_COLUMNS).alias("r"),
        F.struct(F.lit(1).alias("src"), new_seq.alias("seq")).alias("o"),
    )
    winners = old.unionByName(new).groupBy(F.col("r.row_key").alias("_k")).agg(F.max_by("r", "o").alias("r"))
    return winners.select("r.*")


def scan_metrics(metrics: DataFrame, kind: str) -> DataFrame:
    """Store rows of one kind, selected by row-key prefix.

    Both predicates reach the Parquet scan; on a store partitioned by
    ``kind`` the first one also prunes whole partitions.
    """
    check_kind(kind)
    return metrics.where((F.col("kind") == kind) & F.col("row_key").startswith(kind + "#"))


def metrics_value_audit(metrics: DataFrame) -> DataFrame:
    """Every store row whose value a chart reader cannot parse, with the reason."""
    audited = metrics.select("row_key", "kind", "value", count_text_problem(F.col("value")).alias("reason"))
    return audited.where(F.col("reason").isNotNull())


def sorted_store(store: DataFrame) -> DataFrame:
    """Store columns in order, rows sorted by row key within each partition."""
    return store.select(*STORE_COLUMNS).sortWithinPartitions("row_key")


def empty_store(spark) -> DataFrame:
    """A store with no rows, for a first load."""
    return spark.createDataFrame([], STORE_SCHEMA)
