"""A plain-Python statement of the cleaning rules, used as a test oracle.

It reads the whole export table into memory, so it is only for the small
test tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import pyarrow.parquet as pq

EDGE = re.compile(r"^[\x00-\x20]+|[\x00-\x20]+\Z")
MDY = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: .*)?\Z", re.S)
FIELDS = {"complaint_id": 0, "complaint_type": 1, "address": 2, "inspector": 8,
          "complaint_date": 9, "resolution": 12, "resolved_date": 13}


def jtrim(s: str) -> str:
    return EDGE.sub("", s)


def norm_date(s: str) -> str:
    m = MDY.match(s)
    if not m:
        return ""
    try:
        d = dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return ""
    return f"{d.month:02d}/{d.day:02d}/{d.year:04d}"


def records(path: str):
    """Yield (line_id, export_file, exported_at, record_text, unclosed)."""
    table = pq.read_table(path).to_pylist()
    by_file: dict[str, list] = {}
    for r in table:
        by_file.setdefault(r["export_file"], []).append(r)
    for name, rows in by_file.items():
        rows.sort(key=lambda r: r["line_no"])
        current = None
        open_quote = False
        for r in rows:
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            if current is None:
                current = [r["line_id"], name, r["exported_at"], text]
            else:
                current[3] += "\n" + text
            open_quote ^= text.count('"') % 2 == 1
            if not open_quote:
                yield (*current, False)
                current = None
        if current is not None:
            yield (*current, True)


def parse(text: str) -> list[str]:
    if text == "":
        return [""]
    rows = list(csv.reader(io.StringIO(text, newline=""), strict=False))
    return rows[0] if rows else [""]


def clean(path: str) -> list[dict]:
    out = []
    for line_id, name, exported_at, text, unclosed in records(path):
        if jtrim(text) == "":
            continue
        fields = parse(text)
        if jtrim(fields[0].removeprefix("﻿")) == "COMPLAINT ID":
            continue
        row = {"line_id": line_id}
        for col, pos in FIELDS.items():
            row[col] = jtrim(fields[pos]) if pos < len(fields) else ""
        row["complaint_date"] = norm_date(row["complaint_date"])
        row["resolved_date"] = norm_date(row["resolved_date"])
        row["_export_file"] = name
        row["_exported_at"] = exported_at
        row["_field_count"] = len(fields)
        row["_unclosed"] = unclosed
        row["_record"] = text
        out.append(row)
    return out
