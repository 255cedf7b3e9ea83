"""Relation areas: member ways stitched into rings, holes nested, one (multi)polygon each.

The member lines of every relation are gathered by an equi-join and a shuffle on the
relation id; each relation is then assembled in one ``applyInPandas`` group, so memory is
bounded by the largest boundary, not by the table. Inside the group the work is numpy:
end-point chaining, a crossing test of neighbouring segments and ring nesting.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasweave.session import ship_package

ASSEMBLED = (
    "id long, ok boolean, n_parts int, n_holes int, area double, "
    "px array<array<array<double>>>, py array<array<array<double>>>"
)


def _signed_area(r: np.ndarray) -> float:
    x, y = (r - r[0]).T  # near the origin, so that small areas keep their digits
    return 0.5 * float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))


def chain_rings(lines: list[np.ndarray]) -> list[np.ndarray] | None:
    """Join lines end to end at equal end vertices (reversing as needed) into closed rings.

    A ring closes as soon as the walk comes back to an end vertex it has passed, so rings
    that touch there stay apart whatever the order of the lines. Returns None when a ring
    stays open.
    """
    closed = [ln for ln in lines if len(ln) >= 2 and tuple(ln[0]) == tuple(ln[-1])]
    open_ = [ln for ln in lines if len(ln) < 2 or tuple(ln[0]) != tuple(ln[-1])]
    ends: dict[tuple, list[int]] = {}
    for i, ln in enumerate(open_):
        for v in (tuple(ln[0]), tuple(ln[-1])):
            ends.setdefault(v, []).append(i)
    left = set(range(len(open_)))
    for first in range(len(open_)):
        if first not in left:
            continue
        at = tuple(open_[first][0])
        passed, pieces = {at: 0}, []
        while True:
            candidates = ends[at]
            while candidates and candidates[-1] not in left:
                candidates.pop()
            if not candidates:
                break
            i = candidates.pop()
            left.discard(i)
            line = open_[i] if tuple(open_[i][0]) == at else open_[i][::-1]
            pieces.append(line)
            at = tuple(line[-1])
            if at in passed:
                ring = pieces[passed[at] :]
                del pieces[passed[at] :]
                passed = {v: n for v, n in passed.items() if n <= len(pieces)}
                closed.append(np.concatenate([ring[0][:1], *(piece[1:] for piece in ring)]))
            else:
                passed[at] = len(pieces)
        if pieces:
            return None
    return closed


def _close_pairs(segs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of segments whose bounding boxes meet.

    The plane is cut into horizontal bands about as high as a mean segment. Within a band
    the segments are sorted by their left end, and each meets those that begin before it
    ends, so neither a long segment nor a crowded band costs more than its real neighbours.
    """
    lo, hi = np.minimum(segs[:, :2], segs[:, 2:]), np.maximum(segs[:, :2], segs[:, 2:])
    height = float((hi - lo).max(axis=1).mean()) or 1.0
    band = np.floor((np.stack([lo[:, 1], hi[:, 1]]) - lo[:, 1].min()) / height).astype(np.int64)
    times = band[1] - band[0] + 1
    seg = np.repeat(np.arange(len(segs)), times)
    row = np.arange(len(seg)) - np.repeat(np.cumsum(times) - times, times) + band[0][seg]
    order = np.lexsort([lo[seg, 0], row])
    seg, row = seg[order], row[order]
    stops = np.empty(len(seg), np.int64)
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    for s, e in zip(starts, [*starts[1:], len(seg)], strict=True):
        stops[s:e] = s + np.searchsorted(lo[seg[s:e], 0], hi[seg[s:e], 0], "right")
    partners = np.maximum(stops - np.arange(len(seg)) - 1, 0)
    a = np.repeat(np.arange(len(seg)), partners)
    b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(partners) - partners, partners)
    pairs = np.unique(np.sort(np.stack([seg[a], seg[b]], axis=1), axis=1), axis=0)
    one, two = pairs.T
    meet = (lo[one, 1] <= hi[two, 1]) & (lo[two, 1] <= hi[one, 1])
    return one[meet], two[meet]


def _orient(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Side of the line a-b on which c lies: 1 left, -1 right, 0 on it."""
    return np.sign((b[:, 0] - a[:, 0]) * (c[:, 1] - a[:, 1]) - (b[:, 1] - a[:, 1]) * (c[:, 0] - a[:, 0]))


def _passes_through(point: tuple, one: tuple, two: tuple) -> bool:
    """Whether two paths through ``point`` cross there; each has a vertex before and after.

    They cross when the neighbours of the second path lie on different sides of the first.
    """

    def angle(v) -> float:
        return float(np.arctan2(v[1] - point[1], v[0] - point[0]))

    turn = 2 * np.pi
    out = (angle(one[1]) - angle(one[0])) % turn
    before, after = ((angle(v) - angle(one[0])) % turn for v in two)
    if 0 in (before, after) or out in (before, after):
        return False  # they run along each other, which is found from the segments
    return (before < out) != (after < out)


def rings_cross(rings: list[np.ndarray]) -> bool:
    """True when two rings, or a ring and itself, cross or share a stretch of boundary.

    Rings may touch in single points. Where they meet in a vertex, the order of the edges
    around it tells a crossing from a touch.
    """
    segs = np.vstack([np.hstack([r[:-1], r[1:]]) for r in rings])
    segs = segs[(segs[:, :2] != segs[:, 2:]).any(axis=1)]
    if len(segs) < 2:
        return False
    a, b = _close_pairs(segs)
    p, q, r, s = segs[a, :2], segs[a, 2:], segs[b, :2], segs[b, 2:]
    sides = np.stack([_orient(p, q, r), _orient(p, q, s), _orient(r, s, p), _orient(r, s, q)])
    if ((sides[0] * sides[1] < 0) & (sides[2] * sides[3] < 0)).any():
        return True
    along = (sides == 0).all(axis=0)
    shared = np.minimum(np.maximum(p, q), np.maximum(r, s)) - np.maximum(np.minimum(p, q), np.minimum(r, s))
    if (along & (shared >= 0).all(axis=1) & (shared > 0).any(axis=1)).any():
        return True
    # Where paths meet in a point: each path once, with the vertices before and after it.
    meetings: dict[tuple, set[tuple]] = {}
    ends = {tuple(v): [] for v in np.concatenate([p[(sides[2] == 0)], q[(sides[3] == 0)], r[(sides[0] == 0)], s[(sides[1] == 0)]])}
    for ring in rings:
        corners = ring[:-1][(ring[:-1] != ring[1:]).any(axis=1)]
        for k, v in enumerate(map(tuple, corners)):
            if v in ends:
                meetings.setdefault(v, set()).add((tuple(corners[k - 1]), tuple(corners[(k + 1) % len(corners)])))
    for side, vertex, from_, to in ((sides[2], p, r, s), (sides[3], q, r, s), (sides[0], r, p, q), (sides[1], s, p, q)):
        inner = (side == 0) & (vertex != from_).any(axis=1) & (vertex != to).any(axis=1)
        inner &= ((vertex >= np.minimum(from_, to)) & (vertex <= np.maximum(from_, to))).all(axis=1)
        for v, before, after in zip(vertex[inner], from_[inner], to[inner], strict=True):
            meetings.setdefault(tuple(v), set()).add((tuple(before), tuple(after)))
    return any(
        _passes_through(point, one, two) for point, paths in meetings.items() if len(paths) > 1 for one, two in combinations(paths, 2)
    )


def _inside(pt: np.ndarray, ring: np.ndarray) -> bool:
    x, y = pt
    x1, y1, x2, y2 = ring[:-1, 0], ring[:-1, 1], ring[1:, 0], ring[1:, 1]
    c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    crosses = ((y1 > y) != (y2 > y)) & ((c > 0) == (y2 > y1))
    return bool(np.count_nonzero(crosses) % 2)


def _probe(ring: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """A point on the ring that lies on none of the others.

    Rings that don't cross meet only where one has a vertex. So the point is taken on the
    longest edge, in the middle of the widest stretch between vertices that touch it.
    """
    edges = ring[1:] - ring[:-1]
    k = int(np.hypot(*edges.T).argmax())
    start, edge = ring[k], edges[k]
    length = float(np.hypot(*edge))
    away = np.vstack([*others, ring[:1]]) - start
    along, aside = away @ edge / length**2, (away[:, 0] * edge[1] - away[:, 1] * edge[0]) / length
    touched = along[(np.abs(aside) <= 1e-9 * length) & (along > 0) & (along < 1)]
    stops = np.sort(np.concatenate([[0.0, 1.0], touched]))
    widest = int(np.diff(stops).argmax())
    return start + edge * (stops[widest] + stops[widest + 1]) / 2


def nest_rings(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Group rings into parts: each shell followed by its holes.

    A ring inside an odd number of other rings is a hole of the smallest ring around it.
    """
    areas = [abs(_signed_area(r)) for r in rings]
    probes = [_probe(r, [*rings[:i], *rings[i + 1 :]]) for i, r in enumerate(rings)]
    around = [[j for j in range(len(rings)) if j != i and _inside(probes[i], rings[j])] for i in range(len(rings))]
    parts: dict[int, list[np.ndarray]] = {}
    order = []
    for i, r in enumerate(rings):
        if len(around[i]) % 2 == 0:
            parts.setdefault(i, [r])
            order.append(i)
    for i, r in enumerate(rings):
        if len(around[i]) % 2 == 1:
            owner = min(around[i], key=lambda j: areas[j])
            parts.setdefault(owner, [rings[owner]]).append(r)
    return [parts[i] for i in order]


def assemble(pdf: pd.DataFrame) -> pd.DataFrame:
    """One relation's member lines (``xs``, ``ys`` per member, ``missing`` flags) to one row."""
    rid = int(pdf["rel_id"].iloc[0])
    fail = pd.DataFrame([{"id": rid, "ok": False, "n_parts": 0, "n_holes": 0, "area": 0.0, "px": [], "py": []}])
    if pdf["missing"].any():
        return fail
    lines = [np.column_stack([np.asarray(x, dtype=float), np.asarray(y, dtype=float)]) for x, y in zip(pdf["xs"], pdf["ys"])]
    rings = chain_rings(lines)
    if not rings or any(len(r) < 4 or _signed_area(r) == 0 for r in rings):
        return fail
    if rings_cross(rings):
        return fail
    parts = nest_rings(rings)
    n_holes = sum(len(p) - 1 for p in parts)
    area = sum(abs(_signed_area(p[0])) - sum(abs(_signed_area(h)) for h in p[1:]) for p in parts)
    return pd.DataFrame(
        [
            {
                "id": rid,
                "ok": True,
                "n_parts": len(parts),
                "n_holes": n_holes,
                "area": area,
                "px": [[r[:, 0].tolist() for r in p] for p in parts],
                "py": [[r[:, 1].tolist() for r in p] for p in parts],
            }
        ]
    )


def relation_areas(current_relations: DataFrame, lines: DataFrame) -> DataFrame:
    """``(id, n_parts, n_holes, area, geom)`` for relations whose member ways close into
    non-crossing rings. Node and relation members are ignored; a member way without a line
    drops the relation."""
    members = current_relations.select(F.col("id").alias("rel_id"), F.posexplode("members").alias("idx", "m")).where(
        F.col("m.type") == "way"
    )
    ring = F.col("geom.parts")[0][0]
    line_xy = lines.select(
        F.col("id").alias("way_id"),
        F.transform(ring, lambda v: v["x"]).alias("xs"),
        F.transform(ring, lambda v: v["y"]).alias("ys"),
    )
    joined = members.select("rel_id", "idx", F.col("m.ref").alias("way_id")).join(line_xy, "way_id", "left")
    joined = joined.select("rel_id", "idx", "xs", "ys", F.col("xs").isNull().alias("missing"))
    ship_package(current_relations.sparkSession)
    built = joined.groupBy("rel_id").applyInPandas(assemble, ASSEMBLED).where("ok")
    geom_parts = F.transform(
        F.col("px"),
        lambda part, i: F.transform(
            part,
            lambda xs, j: F.zip_with(
                xs, F.col("py")[i][j], lambda x, y: F.struct(x.alias("x"), y.alias("y"))
            ),
        ),
    )
    return built.select(
        "id",
        "n_parts",
        "n_holes",
        "area",
        F.struct(F.lit("area").alias("kind"), geom_parts.alias("parts")).alias("geom"),
    )
