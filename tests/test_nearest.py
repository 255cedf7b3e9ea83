"""The nearest street of every place against hand-worked cases and brute force."""

from __future__ import annotations

import math
import random

from atlasweave.operators.analytics import nearest_street
from tests.conftest import GEOM_DDL, area, line, point

PLACE = f"id long, place string, name string, geom {GEOM_DDL}"
ROAD = f"id long, highway string, name string, ref string, geom {GEOM_DDL}"


def nearest(spark, places, roads) -> dict:
    places = spark.createDataFrame([(i, "town", None, g) for i, g in places], PLACE)
    found = nearest_street(places, spark.createDataFrame(roads, ROAD)).collect()
    assert len(found) == places.select("id").distinct().count()
    return {r["place_id"]: (r["road_id"], r["street"], r["distance"]) for r in found}


def to_segment(x, y, a, b) -> float:
    (x1, y1), (x2, y2) = a, b
    length = (x2 - x1) ** 2 + (y2 - y1) ** 2
    t = min(1.0, max(0.0, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / length)) if length else 0.0
    return math.hypot(x - x1 - t * (x2 - x1), y - y1 - t * (y2 - y1))


def test_hand_worked_places(spark):
    roads = [
        (7, "path", " Long Road ", None, line(0, 0, 10, 0)),
        (7, "path", " Long Road ", None, line(0, 0, 10, 0)),  # a repeated row
        (3, "path", "far", None, line(0, 100, 10, 100)),
        (5, "path", "twin", None, line(10, 0, 10, -5)),
        (1, "path", None, "rn1", line(0, 3, 10, 3)),  # only a ref
        (2, "path", "  ", None, line(0, 3, 10, 3)),
        (4, None, "no road", None, line(0, 3, 10, 3)),
    ]
    places = [
        (1, point(5, 3)),
        (1, point(5, 3)),
        (2, point(13, 4)),  # equally near to both roads that meet in (10, 0)
        (3, area([[4, 97, 6, 97, 6, 99, 4, 99]])),
        (4, {"kind": "area", "parts": []}),
        (5, point(5, -1e7)),
    ]
    assert nearest(spark, places, roads) == {
        1: (7, "long road", 3.0),
        2: (5, "twin", 5.0),
        3: (3, "far", 2.0),
        4: (None, None, None),
        5: (5, "twin", math.hypot(5, 1e7 - 5)),
    }


def test_no_street_at_all(spark):
    assert nearest(spark, [(1, point(0, 0))], [(1, "path", None, "rn1", line(0, 3, 10, 3))]) == {1: (None, None, None)}
    assert nearest(spark, [(1, point(0, 4))], [(1, "path", "a dot", None, line(3, 0))]) == {1: (1, "a dot", 5.0)}


def test_equals_brute_force(spark):
    pick = random.Random(8)
    paths = {}
    for k in range(400):  # short streets in three towns, and some roads between them
        cx, cy = pick.choice([(0, 0), (5000, 200), (90_000, 70_000)])
        x, y, reach = cx + pick.gauss(0, 300), cy + pick.gauss(0, 300), 20_000 if k % 40 == 0 else 40
        path = [(x, y)]
        for _ in range(pick.randrange(1, 6)):
            path.append((path[-1][0] + pick.gauss(0, reach), path[-1][1] + pick.gauss(0, reach)))
        paths[k] = path
    roads = [(k, "path", f"s{k}", None, line(*[c for v in p for c in v])) for k, p in paths.items()]
    at = {k: (pick.choice([0, 5000, 90_000, 40_000]) + pick.gauss(0, 900), pick.choice([0, 70_000, -300_000]) + pick.gauss(0, 900)) for k in range(300)}
    got = nearest(spark, [(k, point(*v)) for k, v in at.items()], roads)
    for k, (x, y) in at.items():
        distance, road = min((min(to_segment(x, y, a, b) for a, b in zip(p, p[1:], strict=False)), r) for r, p in paths.items())
        assert got[k][0] == road and math.isclose(got[k][2], distance, rel_tol=1e-9, abs_tol=1e-6)
