"""The nearest resolved complaints against measuring the distance of all pairs."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from civicstat.operators.analytics import address_key
from civicstat.operators.nearest import CROWD, FIRST, cell_sizes, nearest_resolved_complaints
from civicstat.operators.versions import latest_complaint_versions
from civicstat.sources.clean import clean_records
from civicstat.sources.tables import complaint_lines
from tests.conftest import data_dir


def metres(a, b):
    (x, y), (u, v) = (tuple(map(math.radians, p)) for p in (a, b))
    half = math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(math.sqrt(min(1.0, half))), 2)


def check(frame):
    placed = []
    for r in frame.withColumn("type_key", address_key(F.col("complaint_type"))).collect():
        if all(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", x) for x in (r.latitude, r.longitude)):
            place = float(r.latitude), float(r.longitude)
            if abs(place[0]) <= 90 and abs(place[1]) <= 180:
                placed.append((r.complaint_id, r.type_key, place, r.resolution))
    wanted = {}
    for case, kind, place, resolution in placed:
        if not resolution:
            near = sorted((metres(place, p), i, text) for i, k, p, text in placed if text and k == kind)[:3]
            wanted[case] = [(i + 1, *x) for i, x in enumerate(near)]
    found = {}
    for r in nearest_resolved_complaints(frame).orderBy("complaint_id", "rank").collect():
        found.setdefault(r.complaint_id, []).append((r.rank, r.distance_m, r.resolved_id, r.resolution))
    assert found.keys() == {k for k, v in wanted.items() if v}
    for case, rows in found.items():
        assert [r[0] for r in rows] == [w[0] for w in wanted[case]]
        assert [r[1] for r in rows] == pytest.approx([w[1] for w in wanted[case]], abs=0.011)
        assert [r[2:] for r in rows] == [w[2:] for w in wanted[case]]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_nearest_of_all_pairs(spark, scale):
    more = {"latitude": 14, "longitude": 15}
    check(latest_complaint_versions(clean_records(complaint_lines(spark, data_dir(scale)), more=more), tuple(more)))


def test_crowded_lonely_and_far_places(spark):
    rng = random.Random(5)
    town = lambda: (f"{41.8 + rng.randint(0, 60) / 1000}", f"{-87.6 - rng.randint(0, 60) / 1000}")
    places = [town() for _ in range(250)] + [("41.8", "-87.6")] * 60 + [("0", "-0.0"), ("0", "179.999"), ("0", "-179.999"), ("89.9", "10"), ("89.9", "-170"), ("91", "0"), ("x", "1"), ("", "")]
    cases = [(f"c{i:03d}", rng.choice(["Dust", " dust", "Noise", "Rare"][: 3 if i else 4]), *p, rng.choice(["", "done"])) for i, p in enumerate(places)]
    check(spark.createDataFrame(cases, "complaint_id string, complaint_type string, latitude string, longitude string, resolution string"))


def test_cells_shrink_where_the_map_is_busy(spark):
    place = "'dust' type_key, 40 + id % 60 * 0.00003 there_lat, -83 - floor(id / 60) * 0.00003 there_lon"
    busy = spark.range(3600).selectExpr(*place.split(", "))
    sizes = cell_sizes(busy)
    first = busy.groupBy(F.floor(F.col("there_lat") / sizes[0]), F.floor(F.col("there_lon") / sizes[0])).count()
    assert first.agg(F.max("count")).first()[0] <= CROWD
    assert cell_sizes(busy.limit(CROWD))[0] == FIRST
