"""Row preparation shared by the reports: header removal, width checks, keys.

Two policies decide what happens to a dirty line:

``drop``
    A line counts only when it is wide enough to hold the report's field and
    that field is not its header text.  Trailing empty fields do not count
    towards the width.  Rows without a usable value are discarded.

``bucket``
    Every line counts except header lines (those starting with
    ``COMPLAINT ID``).  A line whose complaint date is missing or blank is
    counted under the key ``Unknown`` whatever the report's key is, and a
    date that does not have exactly three '/'-pieces gives the year
    ``Unknown``.  The counts of a report therefore add up to the number of
    lines read, which is what the metrics store expects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstat.functions.text import blank, date_parts, lenient_date
from civicstat.sources.complaint_frame import (
    COMPLAINT_DATE,
    HEADER_PREFIX,
    HEADER_TEXT,
    RESOLUTION,
    RESOLVED_DATE,
    line_fields,
    line_width,
)

DROP = "drop"
BUCKET = "bucket"
POLICIES = (DROP, BUCKET)
UNKNOWN = "Unknown"


def check_policy(policy: str) -> str:
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, got {policy!r}")
    return policy


def split_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_f`` (all fields, empties kept) and ``_w`` (width) to each line."""
    return lines.withColumn("_f", line_fields(F.col(line_col))).withColumn("_w", line_width(F.col(line_col)))


def f(pos: int) -> Column:
    """Field ``pos`` of the split line, NULL past the end."""
    return F.get(F.col("_f"), pos)


def drop_short_rows(split: DataFrame, pos: int) -> DataFrame:
    """``drop`` policy: keep rows wide enough to hold field ``pos``."""
    return split.where(F.col("_w") > pos)


def drop_headers(split: DataFrame, policy: str, pos: int | None = None, line_col: str = "line") -> DataFrame:
    """Remove header lines wherever they appear in a file.

    ``drop`` compares the report's own field with its header text; ``bucket``
    removes lines that start with ``COMPLAINT ID``.
    """
    if check_policy(policy) == DROP:
        return split.where(f(pos) != F.lit(HEADER_TEXT[pos]))
    return split.where(~F.col(line_col).startswith(HEADER_PREFIX))


def undated() -> Column:
    """True when the complaint date is missing or blank."""
    return blank(f(COMPLAINT_DATE))


def bucket_undated(key: Column) -> Column:
    """``bucket`` policy: an undated line is counted under ``Unknown``."""
    return F.when(undated(), F.lit(UNKNOWN)).otherwise(key)


def year_text(policy: str) -> Column:
    """The third '/'-piece of the complaint date, as written.

    ``drop`` needs at least three pieces (NULL otherwise, and the caller
    discards the row); ``bucket`` needs exactly three and gives ``Unknown``
    otherwise, undated lines included.
    """
    parts = date_parts(f(COMPLAINT_DATE))
    if check_policy(policy) == DROP:
        return F.when(F.size(parts) >= 3, F.get(parts, 2))
    return bucket_undated(F.when(F.size(parts) == 3, F.get(parts, 2)).otherwise(F.lit(UNKNOWN)))


def status_text() -> Column:
    """``Unresolved`` when the resolution text is missing or blank, else ``Resolved``."""
    return F.when(blank(f(RESOLUTION)), F.lit("Unresolved")).otherwise(F.lit("Resolved"))


def with_year(split: DataFrame, policy: str) -> DataFrame:
    """Add ``year``: the third '/'-piece of the complaint date under ``policy``."""
    return split.withColumn("year", year_text(policy))


def with_status(split: DataFrame) -> DataFrame:
    """Add ``status``: ``Unresolved`` for a blank resolution, else ``Resolved``."""
    return split.withColumn("status", status_text())


def with_resolution_days(split: DataFrame) -> DataFrame:
    """Add ``days``: calendar days from the complaint date to the resolved date.

    Both dates are parsed leniently; NULL when either does not parse.
    Negative spans are kept.
    """
    return split.withColumn("days", F.datediff(lenient_date(f(RESOLVED_DATE)), lenient_date(f(COMPLAINT_DATE))))
