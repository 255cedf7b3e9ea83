"""Small exact geometry cases: anchors, lengths, areas and strict containment."""

from __future__ import annotations

import pytest

from atlasweave.functions.geometry import area_anchor, geom_area, geom_length, line_anchor
from atlasweave.operators.spatial import containment_pairs
from conftest import GEOM_DDL, area, line

SQUARE = [0, 0, 10, 0, 10, 10, 0, 10]
CASES = {
    "square": (area([SQUARE]), (5, 5), [(5, 5)], [(0, 5), (0, 0)]),
    "uneven_u": (
        area([[0, 0, 10, 0, 10, 10, 7, 10, 7, 2, 2, 2, 2, 10, 0, 10]]),
        (8.5, 6),
        [(1, 5)],
        [(5, 5), (2, 5)],
    ),
    "even_u": (area([[0, 0, 10, 0, 10, 10, 8, 10, 8, 2, 2, 2, 2, 10, 0, 10]]), (1, 6), [(7, 1)], [(5, 5)]),
    "donut": (area([SQUARE, [2, 2, 6, 2, 6, 8, 2, 8]]), (8, 5), [(1, 5)], [(5, 5), (2, 5)]),
    "two_parts": (
        area([[0, 0, 2, 0, 2, 20, 0, 20]], [[5, 0, 9, 0, 9, 2, 5, 2]]),
        (7, 1),
        [(1, 5), (7, 1)],
        [(5, 5)],
    ),
    "diamond": (area([[5, 0, 10, 5, 5, 10, 0, 5]]), (5, 7.5), [(5, 5), (1, 5)], [(7, 1)]),
}


@pytest.fixture(scope="module")
def shapes(spark):
    rows = [(i, name, g) for i, (name, (g, *_)) in enumerate(CASES.items())]
    return spark.createDataFrame(rows, f"aid long, name string, geom {GEOM_DDL}")


def test_area_anchor(shapes):
    got = {r["name"]: (r["a"]["x"], r["a"]["y"]) for r in shapes.select("name", area_anchor("geom").alias("a")).collect()}
    for name, (_, anchor, _, _) in CASES.items():
        assert got[name] == pytest.approx(anchor), name


def test_strict_containment(spark, shapes):
    pts, expect = [], set()
    pid = 0
    for i, (name, (_, _, inside, outside)) in enumerate(CASES.items()):
        for p in inside + outside:
            pts.append((pid, float(p[0]), float(p[1])))
            if p in inside:
                expect.add((pid, i))
            pid += 1
    points = spark.createDataFrame(pts, "pid long, x double, y double")
    pairs = containment_pairs(points, shapes.select("aid", "geom"), ["pid"], ["aid"])
    got = {(r.pid, r.aid) for r in pairs.collect()}
    # A point of one case may lie inside another case's shape; check only same-case pairs.
    case_of = {}
    pid = 0
    for i, (_, (_, _, inside, outside)) in enumerate(CASES.items()):
        for _p in inside + outside:
            case_of[pid] = i
            pid += 1
    got_same = {(p, a) for p, a in got if case_of[p] == a}
    assert got_same == expect


LINES = [
    ((0, 0, 10, 0), (5, 0)),
    ((0, 0, 2, 0, 2, 8), (2, 3)),
    ((0, 0, 4, 0, 4, 4), (4, 0)),
    ((0, 0, 0, 0, 6, 8), (3, 4)),
    ((0, 0, 4, 0, 4, 4, 0, 4, 0, 0), (4, 4)),
]


def test_line_anchor(spark):
    df = spark.createDataFrame([(i, line(*c)) for i, (c, _) in enumerate(LINES)], f"id long, geom {GEOM_DDL}")
    got = {r.id: (r.a.x, r.a.y) for r in df.select("id", line_anchor("geom").alias("a")).collect()}
    for i, (_, mid) in enumerate(LINES):
        assert got[i] == pytest.approx(mid)


def test_zero_length_line_gives_first_vertex(spark):
    df = spark.createDataFrame([(1, line(3, 4, 3, 4))], f"id long, geom {GEOM_DDL}")
    r = df.select(line_anchor("geom").alias("a")).first()
    assert (r.a.x, r.a.y) == (3.0, 4.0)


def test_area_and_length(spark):
    df = spark.createDataFrame(
        [(1, area([SQUARE, [2, 2, 6, 2, 6, 8, 2, 8]])), (2, line(0, 0, 3, 4, 3, 8))], f"id long, geom {GEOM_DDL}"
    )
    got = {r.id: (r.a, r.l) for r in df.select("id", geom_area("geom").alias("a"), geom_length("geom").alias("l")).collect()}
    assert got[1][0] == pytest.approx(76.0)
    assert got[2][1] == pytest.approx(9.0)
