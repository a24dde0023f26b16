"""The positional complaint frame read by the report jobs.

A complaint line is split on every comma with quotes ignored: this is how
the export reports have always read their input, and they keep that
behaviour so their numbers stay comparable across runs.  CSV-aware reading
lives in :mod:`civicstat.sources.clean`.

Field positions (zero-based) and the header text found at each one:

====  ================  ==================
 pos   column            header text
====  ================  ==================
 0     complaint_id      COMPLAINT ID
 1     complaint_type    COMPLAINT TYPE
 2     address           ADDRESS
 8     inspector         INSPECTOR
 9     complaint_date    COMPLAINT DATE
 12    resolution        RESOLUTION
 13    resolved_date     RESOLVED DATE
====  ================  ==================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstat.functions.text import compact_split, split_all

# Field positions used by the reports.
ID, TYPE, ADDRESS, INSPECTOR, COMPLAINT_DATE, RESOLUTION, RESOLVED_DATE = 0, 1, 2, 8, 9, 12, 13

FIELDS = {
    "complaint_id": ID,
    "complaint_type": TYPE,
    "address": ADDRESS,
    "inspector": INSPECTOR,
    "complaint_date": COMPLAINT_DATE,
    "resolution": RESOLUTION,
    "resolved_date": RESOLVED_DATE,
}

# Header text of each field, as written in the first line of every export.
HEADER_TEXT = {
    ID: "COMPLAINT ID",
    TYPE: "COMPLAINT TYPE",
    ADDRESS: "ADDRESS",
    INSPECTOR: "INSPECTOR",
    COMPLAINT_DATE: "COMPLAINT DATE",
    RESOLUTION: "RESOLUTION",
}

HEADER_PREFIX = "COMPLAINT ID"


def line_fields(line: Column) -> Column:
    """Every comma-separated field, empty fields kept (quotes ignored)."""
    return split_all(line, ",")


def line_width(line: Column) -> Column:
    """Number of fields once trailing empty fields are removed ('' gives 1)."""
    return F.size(compact_split(line, ","))


def field(fields: Column, pos: int) -> Column:
    """Field ``pos`` of a split line, NULL past the end."""
    return F.get(fields, pos)


def to_complaints(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Turn a table of lines into the positional complaint frame.

    Keeps the columns in ``keep``, then adds the seven named fields (NULL
    past the end of the line, ``''`` for an empty field) and ``width``.
    """
    parts = line_fields(F.col(line_col))
    cols = [F.col(k) for k in keep]
    cols += [field(parts, pos).alias(name) for name, pos in FIELDS.items()]
    cols.append(line_width(F.col(line_col)).alias("width"))
    return lines.select(*cols)


def parse_complaint_lines(complaint_lines: DataFrame) -> DataFrame:
    """One complaint-frame row per physical line, headers and blanks included."""
    return to_complaints(complaint_lines)
