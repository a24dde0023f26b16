"""Properties that must hold whatever the input: report consistency, the
chunked running aggregate, and independence from time zone and partitioning."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicstat.operators.running import running_aggregate
from civicstat.plans import complaints as C
from civicstat.plans import reports as R
from civicstat.sources.clean import clean_complaint_export
from civicstat.sources.tables import complaint_lines
from tests.conftest import data_dir, rows_of


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trends_sum_to_yearly_counts(spark, scale):
    d = data_dir(scale)
    for trends, years in ((R.type_trends_drop, R.complaints_per_year_drop), (R.type_trends_bucket, R.complaints_per_year_bucket)):
        summed = Counter()
        for r in trends(spark, d).collect():
            summed[r.year if r.year is not None else "Unknown"] += r.complaint_count
        assert summed == {r.year: r.complaint_count for r in years(spark, d).collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_status_breakdown_sums_both_ways(spark, scale):
    d = data_dir(scale)
    by_year, by_status = Counter(), Counter()
    for r in R.yearly_status_breakdown(spark, d).collect():
        by_year[r.year] += r.complaint_count
        by_status[r.status] += r.complaint_count
    assert by_year == {r.year: r.complaint_count for r in R.complaints_per_year_bucket(spark, d).collect()}
    assert by_status == {r.status: r.complaint_count for r in R.resolution_status_bucket(spark, d).collect()}


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=0, max_value=60), st.integers(min_value=-3, max_value=3)),
    min_size=1,
    max_size=40,
    unique_by=lambda t: (t[0], t[1]),
)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, chunk=st.integers(min_value=1, max_value=9), how=st.sampled_from(["sum", "max"]),
       inclusive=st.booleans())
def test_running_aggregate_matches_brute_force(spark, rows, chunk, how, inclusive):
    df = spark.createDataFrame(rows, "k string, pos long, v long")
    got = {(r.k, r.pos): r.out for r in running_aggregate(df, ["k"], "pos", "v", "out", how, inclusive, chunk).collect()}
    by_key = defaultdict(list)
    for k, pos, v in rows:
        by_key[k].append((pos, v))
    for k, items in by_key.items():
        items.sort()
        for i, (pos, _) in enumerate(items):
            seen = [v for _, v in items[: i + 1 if inclusive else i]]
            want = sum(seen) if how == "sum" else (max(seen) if seen else None)
            assert got[(k, pos)] == want


def test_results_do_not_depend_on_session_time_zone(spark):
    d = data_dir("odd")
    queries = (C.complaint_arrival_lag, C.open_complaint_aging, C.export_file_summary)
    base = [rows_of(q(spark, d)) for q in queries]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        shifted = [rows_of(q(spark, d)) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert shifted == base


def test_cleaning_does_not_depend_on_input_partitioning(spark):
    lines = complaint_lines(spark, data_dir("odd"))
    base = rows_of(clean_complaint_export(lines, chunk=64))
    shuffled = lines.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    assert rows_of(clean_complaint_export(shuffled, chunk=64)) == base
