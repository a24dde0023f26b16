"""Queries over clean records against brute-force pandas versions of their rules."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from civicstat.plans import complaints as P
from tests.brute_clean import clean
from tests.conftest import data_dir, normalise, rows_of

SCALES = ["sf0.001", "odd"]


def records(scale: str) -> pd.DataFrame:
    return pd.DataFrame(clean(os.path.join(data_dir(scale), "complaint_lines.parquet")))


def days(df: pd.DataFrame) -> pd.Series:
    ok = (df.complaint_date != "") & (df.resolved_date != "")
    c = pd.to_datetime(df.complaint_date.where(ok), format="%m/%d/%Y")
    r = pd.to_datetime(df.resolved_date.where(ok), format="%m/%d/%Y")
    return (r - c).dt.days


def year(df: pd.DataFrame) -> pd.Series:
    return df.complaint_date.where(df.complaint_date != "").str[6:10].astype("Int64")


def as_rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NA else normalise(
            v.item() if isinstance(v, np.generic) else v) for v in rec))
    return sorted(out, key=repr)


def expected(name: str, df: pd.DataFrame) -> pd.DataFrame:
    d = df.assign(days=days(df), year=year(df))
    with_days = d[d.days.notna()]
    if name == "mean_resolution_days_by_type":
        g = with_days.groupby("complaint_type").days
        return pd.DataFrame({"n": g.size(), "avg_days": g.mean()}).reset_index()
    if name == "mean_resolution_days_by_year":
        g = with_days.groupby("year").days
        return pd.DataFrame({"n": g.size(), "avg_days": g.mean()}).reset_index()
    if name == "inspector_resolution_stats":
        x = d[d.inspector != ""]
        g = x.groupby("inspector")
        out = pd.DataFrame({"complaints": g.size(), "resolved": g.resolution.apply(lambda s: (s != "").sum())})
        out["unresolved"] = out.complaints - out.resolved
        out["avg_days"] = g.days.mean()
        return out.reset_index()
    if name == "monthly_complaint_counts":
        x = d[d.complaint_date != ""]
        m = x.complaint_date.str[6:10] + "-" + x.complaint_date.str[0:2]
        return m.value_counts().rename_axis("month").reset_index(name="complaint_count")
    if name == "top_addresses":
        x = d[d.address != ""].address.value_counts().rename_axis("address").reset_index(name="complaint_count")
        x = x.sort_values(["complaint_count", "address"], ascending=[False, True], key=None).head(20)
        x.insert(0, "rank", range(1, len(x) + 1))
        return x
    if name == "address_type_counts":
        return d.groupby(["address", "complaint_type"]).size().reset_index(name="complaint_count")
    if name == "inspector_type_counts":
        return d[d.inspector != ""].groupby(["inspector", "complaint_type"]).size().reset_index(name="complaint_count")
    if name in ("type_share_by_year", "type_year_over_year_change", "cumulative_type_counts"):
        x = d[d.year.notna()].groupby(["complaint_type", "year"]).size().reset_index(name="complaint_count")
        if name == "type_share_by_year":
            x["share"] = x.complaint_count / x.groupby("year").complaint_count.transform("sum")
            return x[["year", "complaint_type", "complaint_count", "share"]]
        if name == "cumulative_type_counts":
            x = x.sort_values(["complaint_type", "year"])
            x["cumulative_count"] = x.groupby("complaint_type").complaint_count.cumsum()
            return x
        prev = {(t, y): c for t, y, c in x.itertuples(index=False)}
        x["prev_count"] = [prev.get((t, y - 1), 0) for t, y in zip(x.complaint_type, x.year)]
        x["change"] = x.complaint_count - x.prev_count
        return x
    if name == "resolution_days_median_by_type":
        g = with_days.groupby("complaint_type").days
        return pd.DataFrame({"n": g.size(), "median_days": g.median(), "min_days": g.min(), "max_days": g.max()}).reset_index()
    if name == "resolution_rate_by_type":
        g = d.groupby("complaint_type")
        out = pd.DataFrame({"complaints": g.size(), "resolved": g.resolution.apply(lambda s: (s != "").sum())})
        out["resolved_share"] = out.resolved / out.complaints
        return out.reset_index()
    if name == "year_type_status_cube":
        y = d.complaint_date.where(d.complaint_date == "", d.complaint_date.str[6:10]).replace("", "Unknown")
        s = np.where(d.resolution != "", "Resolved", "Unresolved")
        x = pd.DataFrame({"year": y, "complaint_type": d.complaint_type, "status": s})
        parts = [
            x.groupby(["year", "complaint_type", "status"]).size().reset_index(name="complaint_count").assign(level="year_type_status"),
            x.groupby(["year", "complaint_type"]).size().reset_index(name="complaint_count").assign(level="year_type", status=None),
            x.groupby(["year"]).size().reset_index(name="complaint_count").assign(level="year", complaint_type=None, status=None),
            pd.DataFrame({"complaint_count": [len(x)], "level": ["total"], "year": [None], "complaint_type": [None], "status": [None]}),
        ]
        return pd.concat(parts)[["level", "year", "complaint_type", "status", "complaint_count"]]
    if name == "address_normalized_counts":
        key = d.address.str.upper().str.replace(r"\s+", " ", regex=True).str.strip(" ")
        x = d.assign(address_key=key)
        x = x[x.address_key != ""]
        g = x.groupby("address_key")
        return pd.DataFrame({"complaint_count": g.size(), "spellings": g.address.nunique()}).reset_index()
    if name in ("latest_complaint_versions", "open_complaint_backlog"):
        x = d[d.complaint_id != ""].sort_values(["_exported_at", "_export_file", "line_id"])
        last = x.groupby("complaint_id").tail(1).set_index("complaint_id")
        last["versions"] = x.groupby("complaint_id").size()
        last = last.reset_index()
        if name == "latest_complaint_versions":
            return last[["complaint_id", "line_id", "_exported_at", "complaint_type", "address", "inspector",
                         "complaint_date", "resolution", "resolved_date", "versions"]]
        o = last[last.resolution == ""]
        dates = pd.to_datetime(o.complaint_date.where(o.complaint_date != ""), format="%m/%d/%Y")
        g = o.assign(dd=[None if pd.isna(v) else v.date() for v in dates]).groupby("complaint_type")
        oldest = g.dd.apply(lambda s: min((v for v in s if v is not None), default=None))
        return pd.DataFrame({"open_count": g.size(), "oldest_open_date": oldest}).reset_index()
    if name == "conflicting_complaint_versions":
        x = d[d.complaint_id != ""]
        cols = ["complaint_type", "address", "inspector", "complaint_date", "resolution", "resolved_date"]
        g = x.groupby("complaint_id")
        out = pd.DataFrame({
            "records": g.size(),
            "distinct_versions": g[cols].apply(lambda t: len(t.drop_duplicates())),
            "status_changed": g.resolution.apply(lambda s: bool((s == "").any() and (s != "").any())),
        }).reset_index()
        return out[out.distinct_versions >= 2]
    if name == "complaint_arrival_lag":
        x = d[d.complaint_id != ""].sort_values(["_exported_at", "line_id"])
        first = x.groupby("complaint_id").head(1)
        exp_day = pd.to_datetime(first._exported_at, utc=True).dt.tz_localize(None).dt.normalize()
        cd = pd.to_datetime(first.complaint_date.where(first.complaint_date != ""), format="%m/%d/%Y")
        return pd.DataFrame({"complaint_id": first.complaint_id, "first_exported_at": first._exported_at,
                             "complaint_date": first.complaint_date, "lag_days": (exp_day - cd).dt.days})
    if name == "inspector_monthly_workload":
        x = d[(d.inspector != "") & (d.complaint_date != "")]
        m = x.complaint_date.str[6:10] + "-" + x.complaint_date.str[0:2]
        return x.assign(month=m).groupby(["inspector", "month"]).size().reset_index(name="complaint_count")
    if name == "open_complaint_aging":
        x = d[d.complaint_id != ""].sort_values(["_exported_at", "_export_file", "line_id"])
        last = x.groupby("complaint_id").tail(1)
        ref = pd.to_datetime(d._exported_at, utc=True).max().tz_localize(None).normalize()
        o = last[last.resolution == ""]
        start = pd.to_datetime(o.complaint_date.where(o.complaint_date != ""), format="%m/%d/%Y")
        age = (ref - start).dt.days

        def band(a):
            if pd.isna(a):
                return "undated"
            for limit, name in ((30, "0-30"), (90, "31-90"), (365, "91-365")):
                if a <= limit:
                    return name
            return "over 365"

        return o.assign(age_band=[band(a) for a in age]).groupby(["complaint_type", "age_band"]).size().reset_index(name="open_count")
    raise KeyError(name)


NAMES = [
    "mean_resolution_days_by_type", "mean_resolution_days_by_year", "inspector_resolution_stats",
    "monthly_complaint_counts", "top_addresses", "address_type_counts", "inspector_type_counts",
    "type_share_by_year", "type_year_over_year_change", "cumulative_type_counts",
    "resolution_days_median_by_type", "resolution_rate_by_type", "year_type_status_cube",
    "address_normalized_counts", "latest_complaint_versions", "open_complaint_backlog",
    "conflicting_complaint_versions", "complaint_arrival_lag", "inspector_monthly_workload",
    "open_complaint_aging",
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", NAMES)
def test_matches_brute_force(spark, name, scale):
    got = getattr(P, name)(spark, data_dir(scale))
    want = expected(name, records(scale))
    assert [c.lstrip("_") for c in want.columns] == got.columns
    assert rows_of(got) == as_rows(want)
