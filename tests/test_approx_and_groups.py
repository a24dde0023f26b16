"""Approximate aggregates within their stated error, and address groups
against a union-find over the same links."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from civicstat.operators.approx import _misra_gries
from civicstat.plans import complaints as P
from tests.brute_clean import clean
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd", "sf0.01"]


def recs(scale):
    return clean(os.path.join(data_dir(scale), "complaint_lines.parquet"))


def days_of(r):
    import datetime as dt

    if not r["complaint_date"] or not r["resolved_date"]:
        return None
    c = dt.datetime.strptime(r["complaint_date"], "%m/%d/%Y")
    e = dt.datetime.strptime(r["resolved_date"], "%m/%d/%Y")
    return (e - c).days


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_within_five_percent(spark, scale):
    exact = defaultdict(set)
    for r in recs(scale):
        if r["complaint_date"] and r["address"]:
            exact[int(r["complaint_date"][6:10])].add(r["address"])
    got = {row.year: row.approx_distinct for row in P.approx_distinct_addresses_by_year(spark, data_dir(scale)).collect()}
    assert set(got) == set(exact)
    for y, addrs in exact.items():
        assert abs(got[y] - len(addrs)) <= 0.05 * len(addrs)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_rank_error(spark, scale):
    values = defaultdict(list)
    for r in recs(scale):
        d = days_of(r)
        if d is not None:
            values[r["complaint_type"]].append(d)
    got = {row.complaint_type: row for row in P.approx_resolution_days_quantiles(spark, data_dir(scale)).collect()}
    assert set(got) == set(values)
    for t, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[t]
        assert row.n == n
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(p * n)
            assert v in vals
            # ranks (1-based) at which v occurs
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_bounds(spark, scale):
    counts = Counter(r["address"] for r in recs(scale) if r["address"])
    n = sum(counts.values())
    got = {row.address: row.approx_count for row in P.heavy_hitter_addresses(spark, data_dir(scale)).collect()}
    for a, c in counts.items():
        if c >= 0.01 * n:
            assert a in got
        if c < 0.009 * n:
            assert a not in got
    for a, est in got.items():
        assert abs(est - counts[a]) <= 0.001 * n


def test_summary_over_many_batches_keeps_its_bound():
    batches = [pd.DataFrame({"address": ["busy"] * 30 + [f"{b} {i}" for i in range(70)]}) for b in range(50)]
    (found,) = _misra_gries(9)(iter(batches))
    counts = found[~found["is_total"].astype(bool)].set_index("address")["est"]
    assert len(counts) <= 9
    assert 1500 - 5000 / 10 <= counts["busy"] <= 1500
    assert found.loc[found["is_total"].astype(bool), "est"].tolist() == [5000]


def _fold(a: str) -> str:
    return re.sub(r"\s+", " ", a.upper()).strip(" ")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_address_groups_match_union_find(spark, scale):
    rows = recs(scale)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = defaultdict(set)
    for r in rows:
        if r["address"]:
            parent.setdefault(r["address"], r["address"])
            groups["k:" + _fold(r["address"])].add(r["address"])
            if r["complaint_id"]:
                groups["i:" + r["complaint_id"]].add(r["address"])
    for members in groups.values():
        members = sorted(members)
        for m in members[1:]:
            union(members[0], m)
    comp = defaultdict(list)
    for a in parent:
        comp[find(a)].append(a)
    want = {a: (min(ms), len(ms)) for ms in comp.values() for a in ms}
    got = {r.address: (r.group_id, r.group_size) for r in P.address_variant_groups(spark, data_dir(scale)).collect()}
    assert got == want
