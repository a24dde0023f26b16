"""Column expressions shared by every job.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them is a Python UDF.  They are written
to be safe under ANSI mode: indexing uses ``get`` and casts use ``try_cast``,
so a malformed value gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``jtrim``: every code point from U+0000 to U+0020.
TRIMMED_CHARS = "".join(chr(c) for c in range(0x21))

# A signed decimal integer with nothing around it.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Lenient m/d/y at the start of the text: 1-4 digits per part, blanks before
# each part, and no digit directly after the year.
_LENIENT_DATE = r"^[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})(?![0-9])"

INT_MIN = -2147483648
INT_MAX = 2147483647


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jtrim(c: Column | str) -> Column:
    """Trim every character from U+0000 to U+0020 at both ends.

    Spark's ``trim`` removes only spaces by default, so it is given the
    whole set: tabs, carriage returns and other control characters go too.
    """
    return F.trim(col_of(c), F.lit(TRIMMED_CHARS))


def blank(c: Column | str) -> Column:
    """True when the value is NULL or empty after ``jtrim``."""
    return F.coalesce(jtrim(c), F.lit("")) == F.lit("")


def compact_split(c: Column | str, sep: str) -> Column:
    """Split on every ``sep`` (one character) and drop the trailing empty pieces.

    This is the classic ``String.split`` contract: ``''`` gives one empty
    piece and a text made only of separators gives no piece at all.  The
    trailing separators are cut with ``rtrim``, which needs no regex.
    """
    if len(sep) != 1:
        raise ValueError("sep must be one character")
    c = col_of(c)
    stripped = F.rtrim(c, F.lit(sep))
    only_seps = (stripped == F.lit("")) & (c != F.lit(""))
    return F.when(only_seps, F.array().cast("array<string>")).otherwise(
        F.split(stripped, _regex_quote(sep), -1)
    )


def split_all(c: Column | str, sep: str) -> Column:
    """Split on every ``sep`` keeping every empty piece."""
    return F.split(col_of(c), _regex_quote(sep), -1)


def date_parts(c: Column | str) -> Column:
    """The '/'-separated pieces of a date text, trailing empty pieces dropped."""
    return compact_split(c, "/")


def lenient_date(c: Column | str) -> Column:
    """Parse ``m/d/y`` leniently, the way a lenient calendar would.

    The date is ``y-01-01`` plus ``m - 1`` months plus ``d - 1`` days, so
    ``02/30/2021`` is 2 March 2021 and month 13 rolls into the next year.
    Trailing text after the year is ignored.  A year of 0 or text that does
    not match gives NULL.
    """
    c = col_of(c)
    m = F.regexp_extract(c, _LENIENT_DATE, 1)
    d = F.regexp_extract(c, _LENIENT_DATE, 2)
    y = F.regexp_extract(c, _LENIENT_DATE, 3)
    mi, di, yi = (x.try_cast("int") for x in (m, d, y))
    # A text that does not match extracts '' for every part, so the year is
    # NULL and so is the date.
    base = F.make_date(F.when(yi > 0, yi), F.lit(1), F.lit(1))
    return F.when(yi > 0, F.date_add(F.add_months(base, mi - 1), di - 1))


def is_int_text(c: Column | str) -> Column:
    """True when the text is an optional sign followed by ASCII digits only."""
    return F.coalesce(col_of(c).rlike(_INTEGER_TEXT), F.lit(False))


def strict_int(c: Column | str) -> Column:
    """The text as a 32-bit integer value (returned as bigint), else NULL.

    Only an optional sign and ASCII digits are accepted: no blanks, no
    decimal point, and the value must fit in a signed 32-bit integer.
    """
    c = col_of(c)
    wide = c.try_cast("decimal(38,0)")
    ok = is_int_text(c) & wide.between(INT_MIN, INT_MAX)
    return F.when(ok, wide.cast("bigint"))


def count_text_problem(c: Column | str) -> Column:
    """Why a stored count text cannot be read as a 32-bit integer, else NULL."""
    c = col_of(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == "", F.lit("empty"))
        .when(is_int_text(c) & strict_int(c).isNull(), F.lit("out_of_range"))
        .when(~is_int_text(c), F.lit("not_integer"))
    )


def calendar_days(start: Column, end: Column) -> Column:
    """Whole calendar days from ``start`` to ``end`` (negative when earlier)."""
    return F.datediff(end, start)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / micros_per_day).cast("int"))


def _regex_quote(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch)
    return "".join(out)
