"""Nearest cells against all pairs, and gap ranges against a plain interval merge."""

from __future__ import annotations

import datetime as dt
import math
import random

from sunvault.operators import pv, sphere


def distance(a, b):
    (lat, lon), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_cells(spark):
    rng = random.Random(9)
    # Cells crowd at one place and are sparse elsewhere; some repeat a position, also as another longitude.
    cells = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(150)] + [(i, rng.uniform(50, 51), rng.uniform(0, 1)) for i in range(150, 600)]
    cells += [(900 + i, lat, lon + 360) for i, lat, lon in cells[:20]] + [(2000, None, 1.0), (2001, float("nan"), 1.0)]
    points = [(i, lat, lon) for i, (lat, lon) in enumerate([(90, 0), (-90, 50), (0, 180), (0, -180), (10, 179.99), (50.5, 0.5), (50.5, 0.5)])]
    points += [(i, rng.uniform(-90, 90), rng.uniform(-180, 540)) for i in range(10, 150)]
    df = spark.createDataFrame([(i, float(a), float(b)) for i, a, b in points] + [(5000, None, 1.0)], "id int, latitude double, longitude double")
    got = {r["id"]: r for r in sphere.nearest_cells(df, spark.createDataFrame(cells, "cell long, latitude double, longitude double")).collect()}
    assert len(got) == len(points)
    for i, lat, lon in points:
        want = min((round(distance((lat, lon), c[1:]), 5), c[0]) for c in cells[:-2])
        assert got[i]["cell"] == want[1] and abs(got[i]["distance_km"] - want[0]) < 1e-4


def test_without_cells(spark):
    points = spark.createDataFrame([(1.0, 2.0)], "latitude double, longitude double")
    assert sphere.nearest_cells(points, spark.createDataFrame([], "cell long, latitude double, longitude double")).collect() == []


def test_gap_ranges(spark):
    rng = random.Random(4)
    start, end = dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 20, 6)
    ranges = []
    for key, count in ((5, 3000), (30, 12), (60, 0)):
        for _ in range(count):
            a = start + dt.timedelta(minutes=rng.randrange(-3000, 30000))
            ranges.append((key, a, a + dt.timedelta(minutes=rng.choice([5, 30, 4000] if key == 30 else [1, 5]))))
    df = spark.createDataFrame(ranges * 2, "period_mins int, start_at timestamp, end_at timestamp")
    keys = spark.createDataFrame([(5,), (30,), (60,)], "period_mins int")
    got = sorted(tuple(r) for r in pv.gap_ranges(df, start, end, keys).select("period_mins", "start_at", "end_at").collect())
    want = []
    for key in (5, 30, 60):
        reach = start
        for _, a, b in sorted(r for r in ranges if r[0] == key):
            if min(a, end) > reach:
                want.append((key, reach, min(a, end)))
            reach = max(reach, b)
        if reach < end:
            want.append((key, reach, end))
    assert got == want
