"""Complaints over time and space, against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from civicstat.operators.versions import latest_complaint_versions
from civicstat.plans import complaints
from civicstat.sources.clean import clean_records
from civicstat.sources.tables import complaint_lines
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def latest(spark, tables):
    more = {"latitude": 14, "longitude": 15}
    return latest_complaint_versions(clean_records(complaint_lines(spark, tables), more=more), tuple(more)).collect()


def day(text):
    return dt.datetime.strptime(text, "%m/%d/%Y").date() if text else None


def test_hotspot_scores(spark, tables, latest):
    cells = Counter()
    for r in latest:
        try:
            lat, lon = Decimal(r.latitude), Decimal(r.longitude)
        except ArithmeticError:
            continue
        if abs(lat) <= 90 and abs(lon) <= 180:
            cells[math.floor(lat * 100), math.floor(lon * 100)] += 1
    n, mean, spread = len(cells), statistics.fmean(cells.values()), statistics.pstdev(cells.values())
    found = complaints.complaint_hotspot_cells(spark, tables).collect()
    assert {(r.cell_lat, r.cell_lon): r.complaint_count for r in found} == cells
    for r in found:
        block = [cells[y, x] for y in range(r.cell_lat - 1, r.cell_lat + 2) for x in range(r.cell_lon - 1, r.cell_lon + 2) if (y, x) in cells]
        w = len(block)
        assert r.block_count == sum(block)
        if w == n or spread == 0:
            assert r.z_score is None
        else:
            assert r.z_score == pytest.approx((sum(block) - mean * w) / (spread * math.sqrt((n * w - w * w) / (n - 1))), abs=1e-9)


def test_monthly_backlog(spark, tables, latest):
    month = lambda d: d.replace(day=1)
    dated = [(r.complaint_type, day(r.complaint_date), max(day(r.complaint_date), day(r.resolved_date)) if r.resolution else None)
             for r in latest if r.complaint_date and (not r.resolution or r.resolved_date)]
    last = max(month(d) for _, d, _ in dated)
    wanted = set()
    for kind in {k for k, _, _ in dated}:
        mine = [(month(a), b and month(b)) for k, a, b in dated if k == kind]
        at = min(a for a, _ in mine)
        while at <= last:
            wanted.add((kind, at, sum(a == at for a, _ in mine), sum(b == at for _, b in mine),
                        sum(a <= at and (b is None or b > at) for a, b in mine)))
            at = (at + dt.timedelta(days=32)).replace(day=1)
    assert {tuple(r) for r in complaints.monthly_open_backlog(spark, tables).collect()} == wanted


def test_repeat_complaints(spark, tables, latest):
    fold = lambda text: " ".join(text.upper().split())
    groups = defaultdict(list)
    for r in latest:
        if r.complaint_date and fold(r.address):
            groups[fold(r.address), fold(r.complaint_type)].append(day(r.complaint_date))
    wanted = set()
    for key, days in groups.items():
        gaps = [min((abs((a - b).days) for j, b in enumerate(days) if i != j), default=999) for i, a in enumerate(days)]
        if min(gaps) <= 30:
            wanted.add((*key, len(days), sum(g <= 30 for g in gaps), min(gaps)))
    assert {tuple(r) for r in complaints.repeat_address_complaints(spark, tables).collect()} == wanted


def test_resolution_curve(spark, tables, latest):
    seen = complaint_lines(spark, tables).agg(F.max("exported_at")).first()[0].date()
    lasting = defaultdict(list)
    for r in latest:
        if r.complaint_date and (not r.resolution or r.resolved_date):
            days = ((day(r.resolved_date) if r.resolution else seen) - day(r.complaint_date)).days
            if days >= 0:
                lasting[r.complaint_type].append((days, bool(r.resolution)))
    found = {(r.complaint_type, r.days): r for r in complaints.resolution_time_curve(spark, tables).collect()}
    assert set(found) == {(k, d) for k, rows in lasting.items() for d, closed in rows if closed}
    for kind, rows in lasting.items():
        share = 1.0
        for days in sorted({d for d, closed in rows if closed}):
            at_risk, resolved = sum(d >= days for d, _ in rows), sum(r == (days, True) for r in rows)
            share *= 1 - resolved / at_risk
            row = found[kind, days]
            assert (row.at_risk, row.resolved) == (at_risk, resolved)
            assert row.share_open == pytest.approx(share, abs=1e-9)


def test_reports_on_clean_records(spark, tables):
    rows = complaints.clean_complaint_export(spark, tables).collect()
    found = {(r.report, r.report_key): (r.complaint_count, r.avg_days) for r in complaints.run_reports_on_clean_export(spark, tables).collect()}
    wanted = Counter()
    for r in rows:
        wanted["type", r.complaint_type] += 1
        wanted["address", r.address] += 1
        wanted["status", "Resolved" if r.resolution else "Unresolved"] += 1
        if r.inspector:
            wanted["inspector", f"Inspector {r.inspector}"] += 1
        if r.complaint_date:
            wanted["year", r.complaint_date[6:]] += 1
            wanted["trend", f"{r.complaint_date[6:]}#{r.complaint_type}"] += 1
    spans = [(day(r.resolved_date) - day(r.complaint_date)).days for r in rows if r.resolved_date and r.complaint_date]
    count, mean = found.pop(("resolution_days", "AverageDays"))
    assert (count, mean) == (len(spans), pytest.approx(statistics.fmean(spans)))
    assert found == {k: (n, None) for k, n in wanted.items()}
