"""CSV-aware reading of complaint exports: record assembly, parsing, cleaning.

The export table holds physical lines.  A detail text with an embedded
newline splits one CSV record over several lines, so records are rebuilt
first:

* Within each export file, lines are taken in ``line_no`` order with one
  trailing carriage return removed.
* A line ends inside a quoted field when the number of ``"`` characters
  from the start of its record is odd (a doubled quote counts twice, so it
  never changes the state).  Such a line continues with the next line,
  joined by a newline; an open quote at the end of a file closes there.
* The quote state is followed block by block, as
  :mod:`civicstat.sources.blocks` explains, so no line is moved for it.
* Single-line records (almost all of them) need nothing more.  Only lines
  of multi-line records are grouped, keyed by the line that opens the record.

Records are then split into fields with a JVM regular expression: fields
are separated by commas outside quotes; a field starting with ``"`` is
quoted up to the next lone ``"``, inside which ``""`` stands for ``"``, and
any text after the closing quote up to the next comma is appended.  A quote
inside an unquoted field is an ordinary character.

Cleaning drops header records (first field ``COMPLAINT ID`` after removing
a leading U+FEFF and trimming) and records that are empty after trimming,
trims every field of U+0000-U+0020, turns missing fields into ``''`` and
normalises the two dates: ``M/d/yyyy`` (optionally followed by a space and
anything) that is a real calendar date becomes ``MM/dd/yyyy``; any other
date becomes ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstat.functions.text import jtrim
from civicstat.sources.blocks import DEFAULT_BLOCK, follow_quotes
from civicstat.sources.complaint_frame import FIELDS, HEADER_PREFIX

# One CSV field, quoted (with doubled quotes and trailing text) or unquoted;
# in a record it starts at the beginning or right after a comma.
_FIELD = r'("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
_CSV_FIELD = r"(?:^|(?<=,))" + _FIELD
# The parts of a quoted field: the quoted content and any text after it.
_QUOTED = r'^"((?:[^"]++|"")*+)"?([\s\S]*+)\z'
# A date as M/d/yyyy, alone or followed by a space and anything.
_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: [\s\S]*)?\z"

CLEAN_COLUMNS = (
    "line_id",
    "complaint_id",
    "complaint_type",
    "address",
    "inspector",
    "complaint_date",
    "resolution",
    "resolved_date",
)

MIN_FIELDS = 14
MAX_FIELDS = 16


def _odd_quotes(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"'), F.lit("")))) % 2 == 1


def assemble_records(lines: DataFrame, chunk: int = DEFAULT_BLOCK) -> DataFrame:
    """Rebuild CSV records from physical lines.

    Returns ``line_id`` (of the record's first line), ``export_file``,
    ``exported_at``, ``record`` (the lines joined by newlines) and
    ``unclosed`` (the file ended inside a quoted field).  A record never
    spans two export files.  ``chunk`` bounds the blocks in which lines are read.
    """
    base = lines.select(
        "line_id",
        "export_file",
        "exported_at",
        "line_no",
        F.when(F.endswith("line", F.lit("\r")), F.substr("line", F.lit(1), F.length("line") - 1)).otherwise(F.col("line")).alias("text"),
    ).withColumn("odd", _odd_quotes(F.col("text")))
    state = follow_quotes(base, chunk).withColumn("still_inside", F.col("inside") != F.col("odd"))

    single = state.where(~F.col("inside") & ~F.col("still_inside")).select(
        "line_id", "export_file", "exported_at", F.col("text").alias("record"), F.lit(False).alias("unclosed")
    )

    # A multi-line record opens on a line with an odd number of quotes and closes on the next such line.
    multi = state.where(F.col("inside") | F.col("still_inside")).withColumn(
        "start_no", F.when(F.col("inside"), F.col("opened")).otherwise(F.col("line_no"))
    )
    grouped = multi.groupBy("export_file", "start_no").agg(
        F.min("line_id").alias("line_id"),
        F.first("exported_at").alias("exported_at"),
        F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("_parts"),
        F.max_by("still_inside", "line_no").alias("_last_open"),
    )
    joined = grouped.select(
        "line_id",
        "export_file",
        "exported_at",
        F.array_join(F.transform("_parts", lambda p: p["text"]), "\n").alias("record"),
        F.col("_last_open").alias("unclosed"),
    )
    return single.unionByName(joined)


def _unquote(t: Column) -> Column:
    inner = F.replace(F.regexp_extract(t, _QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(t.startswith('"'), F.concat(inner, F.regexp_extract(t, _QUOTED, 2))).otherwise(t)


def csv_fields(record: Column) -> Column:
    """The fields of a CSV record, unquoted, as an array of strings."""
    return F.transform(F.regexp_extract_all(record, F.lit(_CSV_FIELD), 1), _unquote)


def first_csv_field(record: Column) -> Column:
    """The first field of a CSV record, unquoted, without splitting the rest."""
    return _unquote(F.regexp_extract(record, "^" + _FIELD, 1))


def normalise_date(c: Column) -> Column:
    """``MM/dd/yyyy`` for a real calendar date written ``M/d/yyyy``, else ``''``."""
    m = F.regexp_extract(c, _MDY, 1).try_cast("int")
    d = F.regexp_extract(c, _MDY, 2).try_cast("int")
    y = F.regexp_extract(c, _MDY, 3).try_cast("int")
    ym_ok = m.between(1, 12) & (y >= 1)
    month_days = F.when(ym_ok, F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1)))))
    ok = F.coalesce(ym_ok & d.between(F.lit(1), month_days), F.lit(False))
    text = F.concat_ws("/", F.lpad(m.cast("string"), 2, "0"), F.lpad(d.cast("string"), 2, "0"), F.lpad(y.cast("string"), 4, "0"))
    return F.when(ok, text).otherwise(F.lit(""))


def parsed_records(lines: DataFrame, chunk: int = DEFAULT_BLOCK) -> DataFrame:
    """Every assembled record with its fields, minus headers and empty records.

    Columns: ``line_id, export_file, exported_at, record, unclosed,
    fields, field_count``.
    """
    records = assemble_records(lines, chunk)
    # Filter on the first field alone, so the full split runs only on kept records.
    first = jtrim(F.regexp_replace(first_csv_field(F.col("record")), "^\ufeff", ""))
    keep = (jtrim("record") != "") & ~F.coalesce(first == HEADER_PREFIX, F.lit(False))
    # A comma that ends an unclosed quoted field is text: closing the quote keeps it from starting another field.
    closed = F.when(F.col("unclosed") & F.col("record").endswith(","), F.concat("record", F.lit('"'))).otherwise(F.col("record"))
    kept = records.where(keep).withColumn("fields", csv_fields(closed))
    return kept.withColumn("field_count", F.size("fields"))


def clean_fields(parsed: DataFrame, more: dict[str, int] | None = None) -> DataFrame:
    """Trim the named fields and normalise the dates of parsed records.

    ``more`` names further fields by their position.

    Keeps ``export_file``, ``exported_at``, ``field_count`` and ``unclosed``
    next to the clean columns, for the jobs that need them.
    """

    def fld(pos: int) -> Column:
        return F.coalesce(jtrim(F.get(F.col("fields"), pos)), F.lit(""))

    cols = {name: fld(pos) for name, pos in (FIELDS | (more or {})).items()}
    cols["complaint_date"] = normalise_date(cols["complaint_date"])
    cols["resolved_date"] = normalise_date(cols["resolved_date"])
    return parsed.select(
        "line_id",
        *[c.alias(n) for n, c in cols.items()],
        "export_file",
        "exported_at",
        "field_count",
        "unclosed",
    )


def clean_records(lines: DataFrame, chunk: int = DEFAULT_BLOCK, more: dict[str, int] | None = None) -> DataFrame:
    """Clean complaint records with their file, export time and field count."""
    return clean_fields(parsed_records(lines, chunk), more)


def clean_complaint_export(lines: DataFrame, chunk: int = DEFAULT_BLOCK) -> DataFrame:
    """Clean complaint records: one row per CSV record, headers and blanks dropped."""
    return clean_records(lines, chunk).select(*CLEAN_COLUMNS)


def quarantine_malformed_records(lines: DataFrame, chunk: int = DEFAULT_BLOCK) -> DataFrame:
    """Records that cannot be read as a complete complaint row, with the reason.

    ``unclosed_quote`` when the file ends inside a quoted field, else
    ``short_row`` under 14 fields, else ``too_many_fields`` over 16.
    """
    return quarantine_parsed(parsed_records(lines, chunk))


def _fault() -> Column:
    """Why a parsed record is malformed, else NULL."""
    return (
        F.when(F.col("unclosed"), F.lit("unclosed_quote"))
        .when(F.col("field_count") < MIN_FIELDS, F.lit("short_row"))
        .when(F.col("field_count") > MAX_FIELDS, F.lit("too_many_fields"))
    )


def quarantine_parsed(parsed: DataFrame) -> DataFrame:
    """The malformed records among already parsed records, with the reason."""
    flagged = parsed.select(
        "line_id", "export_file", _fault().alias("reason"), F.col("field_count").cast("int"), "record"
    )
    return flagged.where(F.col("reason").isNotNull())


def well_formed(parsed: DataFrame) -> DataFrame:
    """The parsed records that are not malformed, unchanged."""
    return parsed.where(_fault().isNull())


def clean_days() -> Column:
    """Calendar days from complaint to resolved date of clean records, else NULL."""
    start = F.when(F.col("complaint_date") != "", F.to_date("complaint_date", "MM/dd/yyyy"))
    end = F.when(F.col("resolved_date") != "", F.to_date("resolved_date", "MM/dd/yyyy"))
    return F.datediff(end, start)
