"""How far children cover their unit, on hand-worked shapes and by sampling points."""

from __future__ import annotations

import math

import numpy as np
import pytest

from atlasweave.operators import coverage
from atlasweave.operators.hierarchy import LEVELS
from tests.conftest import GEOM_DDL, area, rect


def covered(spark, rows) -> dict:
    """``rows`` per level: (id, parent id, geom)."""
    levels = {}
    for above, spec in zip((None, *LEVELS[:-1]), LEVELS, strict=True):
        parent = above.id_column if above else "no_parent"
        levels[spec.name] = spark.createDataFrame(rows.get(spec.name, []), f"id long, {parent} long, geom {GEOM_DDL}")
    return {(r["hierarchy_level"], r["id"]): (r["n_children"], r["gap"], r["overlap"]) for r in coverage.unit_coverage(levels).collect()}


def star(cx, cy, reach, points, turn=0.0):
    at = [(reach * (1 if k % 2 else 0.45), turn + math.pi * k / points) for k in range(2 * points)]
    return [c for r, a in at for c in (cx + r * math.cos(a), cy + r * math.sin(a))]


@pytest.mark.parametrize("edges_per_band", [4096, 6])
def test_hand_worked_units(spark, monkeypatch, edges_per_band):
    monkeypatch.setattr(coverage, "EDGES_PER_BAND", edges_per_band)
    hole = [[0, 0, 10, 0, 10, 10, 0, 10], [2, 2, 6, 2, 6, 8, 2, 8]]
    rows = {
        "country": [(1, None, rect(0, 0, 10, 10)), (2, None, rect(50, 0, 60, 10)), (3, None, area([[0, 0, 5, 0, 9, 0]])), (4, None, {"kind": "area", "parts": []})],
        "province": [
            (10, 1, rect(0, 0, 5, 10)),
            (11, 1, rect(4, 0, 8, 10)),  # one column is in both, two are in none
            (12, 1, rect(-5, -5, 0, 20)),  # outside
            (13, 99, rect(0, 0, 10, 10)),  # of a country that isn't there
            (14, None, rect(0, 0, 10, 10)),
        ],
        "city": [(10, 10, rect(0, 0, 5, 10)), (20, 11, area(hole)), (21, 11, rect(4, 1, 5, 3))],
    }
    expected = {
        (2, 1): (3, 0.2, 0.1),
        (2, 2): (0, 1.0, 0.0),
        (2, 3): (0, None, None),
        (2, 4): (0, None, None),
        (4, 10): (1, 0.0, 0.0),  # a unit repeated below itself
        (4, 11): (2, 11 / 40, 1 / 40),
        (4, 12): (0, 1.0, 0.0),
        (4, 13): (0, 1.0, 0.0),
        (4, 14): (0, 1.0, 0.0),
        **{(6, k): (0, 1.0, 0.0) for k in (10, 20, 21)},
    }
    got = covered(spark, rows)
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, abs=1e-9), key


def test_crossing_stars_equal_sampled_points(spark):
    shapes = [star(0, 0, 10, 7), star(2, 1, 8, 5, 0.3), star(-3, -2, 7, 6, 1.1), star(1, -4, 6, 4, 0.7)]
    got = covered(spark, {"country": [(1, None, area([shapes[0]]))], "province": [(10**17 + k, 1, area([s])) for k, s in enumerate(shapes[1:])]})
    x, y = np.random.default_rng(3).uniform(-10, 10, (2, 400_000))

    def inside(ring):
        v = np.array(ring).reshape(-1, 2)
        held = np.zeros(len(x), bool)
        for (x1, y1), (x2, y2) in zip(v, np.roll(v, -1, axis=0), strict=True):
            held ^= ((y1 > y) != (y2 > y)) & (x < (x2 - x1) * (y - y1) / (y2 - y1) + x1)
        return held

    children = sum(inside(s).astype(int) for s in shapes[1:])[inside(shapes[0])]
    assert got[2, 1] == pytest.approx((3, (children == 0).mean(), (children > 1).mean()), abs=0.01)


def test_slabs_of_equal_height_for_many_vertices():
    rings = [np.array(star(0, 0, reach, 2000)).reshape(-1, 2) for reach in (10, 6)]
    edges = np.vstack([np.hstack([r, np.roll(r, -1, axis=0)]) for r in rings])
    whole, gap, overlap = coverage.covered_areas(edges, np.repeat([0, 1], 4000), -10.0, 10.0)
    assert gap / whole == pytest.approx(1 - 0.36, abs=0.005) and overlap == 0
