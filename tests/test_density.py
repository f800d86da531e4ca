"""Dense areas, compared with measuring the distance of all points."""

from __future__ import annotations

import random
from math import asin, cos, radians, sin, sqrt

from helpers import assert_same_rows

from intakeflow.operators.density import density_areas


def distance(one, other):
    """Great-circle distance in km by the haversine formula."""
    (a, b), (c, d) = (map(radians, place) for place in (one, other))
    return 2 * 6371 * asin(min(1, sqrt(sin((c - a) / 2) ** 2 + cos(a) * cos(c) * sin((d - b) / 2) ** 2)))


def areas_by_distance(points):
    near = {i: [j for j in points if distance(points[i], points[j]) <= 10] for i in points}
    dense = {i for i in points if len(near[i]) >= 5}
    rows, seen = [], set()
    for start in sorted(dense):
        if start not in seen:
            area, ahead = {start}, [start]
            while ahead:
                new = dense.intersection(near[ahead.pop()]) - area
                area |= new
                ahead += new
            seen |= area
            rows += [(i, start, len(area)) for i in area]
    return rows


def test_areas_equal_measuring_all_distances(spark):
    chance = random.Random(6)
    places = []
    for lat, lon, spread, count in [(40, -75, 0.3, 250), (10, 180, 0.3, 200), (89.95, 0, 0.2, 60), (-89.99, 50, 0.1, 40), (0, 0, 0.02, 150)]:
        for _ in range(count):
            east = lon + chance.uniform(-spread, spread) * (900 if abs(lat) > 89 else 1)
            places.append((max(-90.0, min(lat + chance.uniform(-spread, spread), 90.0)), (east + 180) % 360 - 180))
    places += [(50.0, 5.0)] * 5 + [(51.0, 5.0)] * 4 + [(90.0, 1.0), (90.0, -100.0), (0.0, 180.0), (0.0, -180.0)]
    # two crowds whose nearest points are just within and just beyond the distance
    for lon, gap in ((20, 0.08992), (30, 0.08994)):
        places += [(-chance.uniform(0, 0.02), lon + 0.0) for _ in range(60)] + [(gap + chance.uniform(0, 0.02), lon + 0.0) for _ in range(60)]
        places += [(0.0, lon + 0.0), (gap, lon + 0.0)]
    points = {f"p{number}": place for number, place in enumerate(places)}
    expected = areas_by_distance(points)
    assert len({area for _, area, _ in expected}) > 8
    rows = [(name, float(lat), float(lon)) for name, (lat, lon) in points.items()]
    rows += [("n1", None, 5.0), ("n2", 50.0, None), ("n3", 999.0, 5.0), ("n4", 50.0, -181.0), ("n5", float("nan"), 5.0)]
    assert_same_rows(density_areas(spark.createDataFrame(rows, "id string, lat double, lon double"), 10, 5), expected)


def test_no_points(spark):
    assert density_areas(spark.createDataFrame([], "id string, lat double, lon double"), 10, 5).count() == 0
