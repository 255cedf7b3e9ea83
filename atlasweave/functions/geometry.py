"""Planar geometry as JVM-side column expressions over the ``GEOM`` struct.

Everything here is built from Spark's higher-order functions (``transform``,
``aggregate``, ``filter``, ``zip_with``), so it runs inside the executor JVM with no
Python round trip. Each function returns a ``Column``; none of them divides without a
guard, because ANSI mode raises on a zero divisor.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS = 6378137.0  # web-Mercator sphere radius, metres

_EMPTY_EDGES = "array<struct<x1:double,y1:double,x2:double,y2:double>>"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def point_geom(x: Column, y: Column) -> Column:
    """A ``point`` geometry holding one vertex."""
    return F.struct(
        F.lit("point").alias("kind"),
        F.array(F.array(F.array(F.struct(x.alias("x"), y.alias("y"))))).alias("parts"),
    )


def line_geom(vertices: Column) -> Column:
    """A ``line`` geometry from an array of ``struct<x, y>``."""
    return F.struct(F.lit("line").alias("kind"), F.array(F.array(vertices)).alias("parts"))


def area_geom(parts: Column) -> Column:
    """An ``area`` geometry from ``array<array<array<struct<x, y>>>>``."""
    return F.struct(F.lit("area").alias("kind"), parts.alias("parts"))


def web_mercator(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Project degrees to EPSG:3857 metres; longitude is not range-checked."""
    x = F.lit(EARTH_RADIUS) * lon * F.lit(math.pi / 180.0)
    y = F.lit(EARTH_RADIUS) * F.ln(F.tan(F.lit(math.pi / 4.0) + lat * F.lit(math.pi / 360.0)))
    return x, y


def ring_edges(ring: Column) -> Column:
    """Consecutive vertex pairs of a ring as ``array<struct<x1, y1, x2, y2>>``."""
    m = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.zip_with(
        F.slice(ring, 1, m),
        F.slice(ring, 2, m),
        lambda a, b: F.struct(
            a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")
        ),
    )


def geom_edges(geom: Column | str) -> Column:
    """All edges of all rings of all parts."""
    g = _c(geom)
    return F.coalesce(
        F.flatten(F.transform(g["parts"], lambda p: F.flatten(F.transform(p, ring_edges)))),
        F.array().cast(_EMPTY_EDGES),
    )


def geom_vertices(geom: Column | str) -> Column:
    """All vertices of all rings of all parts, in order."""
    g = _c(geom)
    return F.flatten(F.flatten(g["parts"]))


def vertex_count(geom: Column | str) -> Column:
    """Number of vertices, closing vertices included."""
    return F.coalesce(F.size(geom_vertices(geom)), F.lit(0))


def _seg_len(e: Column) -> Column:
    return F.hypot(e["x2"] - e["x1"], e["y2"] - e["y1"])


def ring_length(ring: Column) -> Column:
    """Sum of planar segment lengths of one ring."""
    return F.aggregate(ring_edges(ring), F.lit(0.0), lambda acc, e: acc + _seg_len(e))


def geom_length(geom: Column | str) -> Column:
    """Sum of planar segment lengths over every ring of the geometry."""
    return F.aggregate(geom_edges(geom), F.lit(0.0), lambda acc, e: acc + _seg_len(e))


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area of a ring: positive when counter-clockwise.

    Coordinates are taken relative to the ring's first vertex. The sum is the same, but
    with web-Mercator coordinates in the millions the unshifted products cancel and lose
    most of the digits of a small area.
    """
    o = F.try_element_at(ring, F.lit(1))
    return F.aggregate(
        ring_edges(ring),
        F.lit(0.0),
        lambda acc, e: acc + ((e["x1"] - o["x"]) * (e["y2"] - o["y"]) - (e["x2"] - o["x"]) * (e["y1"] - o["y"])),
    ) * F.lit(0.5)


def geom_area(geom: Column | str) -> Column:
    """Sum over parts of |shell| minus the |holes| (coordinate units squared)."""
    g = _c(geom)

    def part_area(p: Column) -> Column:
        areas = F.transform(p, lambda r: F.abs(ring_signed_area(r)))
        shell = F.coalesce(F.try_element_at(areas, F.lit(1)), F.lit(0.0))
        total = F.aggregate(areas, F.lit(0.0), lambda acc, a: acc + a)
        return shell - (total - shell)

    return F.coalesce(
        F.aggregate(F.transform(g["parts"], part_area), F.lit(0.0), lambda acc, a: acc + a),
        F.lit(0.0),
    )


def bbox(geom: Column | str) -> Column:
    """``struct<minx, miny, maxx, maxy>`` over all vertices."""
    vs = geom_vertices(geom)
    xs = F.transform(vs, lambda v: v["x"])
    ys = F.transform(vs, lambda v: v["y"])
    return F.struct(
        F.array_min(xs).alias("minx"),
        F.array_min(ys).alias("miny"),
        F.array_max(xs).alias("maxx"),
        F.array_max(ys).alias("maxy"),
    )


def line_anchor(geom: Column | str, fraction: float = 0.5) -> Column:
    """The point where the running planar length first reaches ``fraction`` of the total.

    Walks the first ring of the first part; zero-length segments are passed over and a
    line of zero length gives its first vertex. Returns ``struct<x, y>``.

    The target length travels in the accumulator: an expression from outside a lambda
    would be evaluated again for every element, making the walk quadratic.
    """
    g = _c(geom)
    ring = F.try_element_at(F.try_element_at(g["parts"], F.lit(1)), F.lit(1))
    edges = ring_edges(ring)
    first = F.try_element_at(ring, F.lit(1))
    init = F.struct(
        F.lit(0.0).alias("cum"),
        F.lit(False).alias("done"),
        first["x"].alias("x"),
        first["y"].alias("y"),
        (F.aggregate(edges, F.lit(0.0), lambda acc, e: acc + _seg_len(e)) * F.lit(float(fraction))).alias("target"),
    )

    def step(s: Column, e: Column) -> Column:
        ln = _seg_len(e)
        target = s["target"]
        hit = (~s["done"]) & (ln > 0) & (s["cum"] + ln >= target)
        t = F.try_divide(target - s["cum"], ln)
        return F.when(
            hit,
            F.struct(
                (s["cum"] + ln).alias("cum"),
                F.lit(True).alias("done"),
                (e["x1"] + t * (e["x2"] - e["x1"])).alias("x"),
                (e["y1"] + t * (e["y2"] - e["y1"])).alias("y"),
                target.alias("target"),
            ),
        ).otherwise(
            F.struct(
                F.when(s["done"], s["cum"]).otherwise(s["cum"] + ln).alias("cum"),
                s["done"].alias("done"),
                s["x"].alias("x"),
                s["y"].alias("y"),
                target.alias("target"),
            )
        )

    res = F.aggregate(edges, init, step)
    return F.struct(res["x"].alias("x"), res["y"].alias("y"))


def _scan_crossing(e: Column, y0: Column) -> Column:
    """x where edge ``e`` crosses the horizontal line ``y0``, NULL if it does not straddle it."""
    straddles = (e["y1"] > y0) != (e["y2"] > y0)
    slope = F.try_divide(e["y2"] - e["y1"], e["x2"] - e["x1"])
    x = F.when(e["x1"] == e["x2"], e["x1"]).otherwise(e["x1"] + F.try_divide(y0 - e["y1"], slope))
    return F.when(straddles, x)


def area_anchor(geom: Column | str) -> Column:
    """One interior point of an area (not the centroid), as ``struct<x, y>``.

    Per part: the scan line ``y0`` is the mean of the highest vertex y at or below the
    middle of the part's y-range and the lowest vertex y above it (holes included). The
    crossings of all ring edges with ``y0`` are sorted and paired; the anchor is the middle
    of the widest interval over all parts, at that part's ``y0``. Ties go to the earlier
    part, then the leftmost interval. No interval gives NULL x and y.
    """
    g = _c(geom)
    # Stage 1: per part, its rings and all vertex ys.
    s1 = F.transform(
        g["parts"],
        lambda p: F.struct(
            p.alias("rings"),
            F.flatten(F.transform(p, lambda r: F.transform(r, lambda v: v["y"]))).alias("ys"),
        ),
    )
    # Stage 2: the scan line of each part.
    s2 = F.transform(
        s1,
        lambda q: F.struct(
            q["rings"].alias("rings"),
            q["ys"].alias("ys"),
            ((F.array_min(q["ys"]) + F.array_max(q["ys"])) / 2.0).alias("cy"),
        ),
    )
    s3 = F.transform(
        s2,
        lambda q: F.struct(
            q["rings"].alias("rings"),
            (
                (
                    F.array_max(F.filter(q["ys"], lambda y: y <= q["cy"]))
                    + F.array_min(F.filter(q["ys"], lambda y: y > q["cy"]))
                )
                / 2.0
            ).alias("y0"),
        ),
    )
    # Stage 3: sorted crossings of the scan line.
    s4 = F.transform(
        s3,
        lambda q: F.struct(
            q["y0"].alias("y0"),
            F.array_sort(
                F.filter(
                    F.flatten(
                        F.transform(
                            q["rings"],
                            lambda r: F.transform(ring_edges(r), lambda e: _scan_crossing(e, q["y0"])),
                        )
                    ),
                    lambda x: x.isNotNull(),
                )
            ).alias("xs"),
        ),
    )
    # Stage 4: intervals (1st-2nd, 3rd-4th, ...) with their width and middle.
    intervals = F.flatten(
        F.transform(
            s4,
            lambda q: F.filter(
                F.transform(
                    q["xs"],
                    lambda x, i: F.when(
                        (i % 2 == 0) & (i + 1 < F.size(q["xs"])),
                        F.struct(
                            (F.try_element_at(q["xs"], i + 2) - x).alias("w"),
                            ((x + F.try_element_at(q["xs"], i + 2)) / 2.0).alias("x"),
                            q["y0"].alias("y"),
                        ),
                    ),
                ),
                lambda s: s.isNotNull(),
            ),
        )
    )
    init = F.struct(
        F.lit(-1.0).alias("w"), F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y")
    )
    best = F.aggregate(intervals, init, lambda acc, s: F.when(s["w"] > acc["w"], s).otherwise(acc))
    return F.struct(best["x"].alias("x"), best["y"].alias("y"))


def geom_anchor(geom: Column | str) -> Column:
    """The location used to place a feature: its vertex for a point, the area anchor for an
    area, the half-length point for a line."""
    g = _c(geom)
    first = F.try_element_at(F.try_element_at(F.try_element_at(g["parts"], F.lit(1)), F.lit(1)), F.lit(1))
    return (
        F.when(g["kind"] == "point", F.struct(first["x"].alias("x"), first["y"].alias("y")))
        .when(g["kind"] == "area", area_anchor(g))
        .otherwise(line_anchor(g))
    )
