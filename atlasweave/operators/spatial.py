"""Strict point-in-area containment joins that plan as hash joins.

A bare containment predicate would plan as a nested-loop join. Instead each join runs in
two equi-join steps:

1. **Candidates.** Every area gets a grid level whose square cell (side ``4**level``
   coordinate units) is at least as large as its bounding box, so it covers at most 2x2
   cells of that level. Points are keyed by their cell at each level in use (a handful).
   Joining on ``(level, cell_x, cell_y)`` and testing the bounding box yields the
   (point, area) pairs worth an exact test. Big and small areas live at different
   levels, so a country's outline is never copied into thousands of cells.
2. **Exact test.** Each area's edges are bucketed into horizontal rows of the area
   (about ``edges_per_row`` edges each). A candidate pair joins only the edges of the row
   holding the point, on ``(area, row)``. The even-odd rule counts edges that straddle the
   point's y and cross to its right; a point on any edge or vertex is not contained. The
   test has no division: with ``c = (x2-x1)*(y-y1) - (y2-y1)*(x-x1)``, an edge counts when
   ``(y1 > y) != (y2 > y)`` and ``(c > 0) == (y2 > y1)``.

Both joins are equi-joins, so Catalyst picks a broadcast hash join when a side is small
and a shuffle join otherwise. The few coarse cells, which all points of a country share, are
joined apart and always broadcast, so those points stay where they are. The aggregation per pair is partial, so only
contributing edge hits are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasweave.functions.geometry import bbox, geom_edges
from atlasweave.sources.tables import stored

EDGES_PER_ROW = 16
# Cells of the coarsest levels that are joined apart, by broadcast: about 2 MB.
COARSE_CELLS = 20_000


def _cell(v: Column, lvl: Column) -> Column:
    return F.floor(v / F.pow(F.lit(4.0), lvl))


def _row_of(y: Column, y0: Column, rh: Column, nrows: Column) -> Column:
    r = F.coalesce(F.floor(F.try_divide(y - y0, rh)), F.lit(0))
    return F.least(F.greatest(r, F.lit(0)), nrows - 1)


@dataclass(frozen=True)
class AreaIndex:
    """The lookup tables of a containment join, built once and reusable.

    ``cells``: one row per covered grid cell with the area's bounding box and row layout.
    ``edge_rows``: one row per edge and area row it spans. ``levels``: the grid levels in
    use, a handful of small integers.
    """

    keys: tuple[str, ...]
    cells: DataFrame
    edge_rows: DataFrame
    levels: tuple[int, ...]
    coarse: tuple[int, ...]


def index_areas(
    areas: DataFrame,
    keys: Sequence[str],
    geom: str = "geom",
    edges_per_row: int = EDGES_PER_ROW,
    materialize: Callable[[DataFrame], DataFrame] = stored,
) -> AreaIndex:
    """Index ``areas`` (unique ``keys``, a ``geom`` column) for containment joins.

    The per-area geometry work (bounding box, edge list, row layout) is done once and
    materialised with ``materialize`` (by default into the shared workspace), because the cells, the
    edge rows and the level list all read it. Areas without vertices are left out.
    """
    keys = list(keys)
    meta = materialize(
        areas.select(*keys, bbox(geom).alias("bb"), geom_edges(geom).alias("edges"))
        .where(F.col("bb.minx").isNotNull())
        .select(*keys, "bb.*", "edges")
        .withColumn("extent", F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny")))
        .withColumn(
            "lvl",
            F.ceil(F.log(4.0, F.greatest(F.col("extent"), F.lit(1e-9)))).cast("int"),
        )
        .withColumn(
            "nrows",
            F.greatest(F.ceil(F.size("edges") / F.lit(float(edges_per_row))), F.lit(1)).cast("int"),
        )
        .withColumn("rh", (F.col("maxy") - F.col("miny")) / F.col("nrows"))
    )
    cells = (
        meta.select(
            *keys,
            "minx",
            "miny",
            "maxx",
            "maxy",
            "lvl",
            "nrows",
            "rh",
            F.explode(
                F.sequence(_cell(F.col("minx"), F.col("lvl")), _cell(F.col("maxx"), F.col("lvl")))
            ).alias("cx"),
            F.sequence(_cell(F.col("miny"), F.col("lvl")), _cell(F.col("maxy"), F.col("lvl"))).alias("cys"),
        )
        .select("*", F.explode("cys").alias("cy"))
        .drop("cys")
    )
    e = F.col("e")
    edge_rows = (
        meta.select(*keys, "miny", "rh", "nrows", F.explode("edges").alias("e"))
        .select(
            *keys,
            e["x1"].alias("x1"),
            e["y1"].alias("y1"),
            e["x2"].alias("x2"),
            e["y2"].alias("y2"),
            F.explode(
                F.sequence(
                    _row_of(F.least(e["y1"], e["y2"]), F.col("miny"), F.col("rh"), F.col("nrows")),
                    _row_of(F.greatest(e["y1"], e["y2"]), F.col("miny"), F.col("rh"), F.col("nrows")),
                )
            ).alias("row"),
        )
    )
    # At most a few dozen distinct values: the level is the log4 of an extent.
    areas_at = {r["lvl"]: r["n"] for r in meta.groupBy("lvl").agg(F.count("*").alias("n")).collect()}
    coarse, held = [], 0
    for level in sorted(areas_at, reverse=True):
        held += 4 * areas_at[level]  # cells of an area
        if held > COARSE_CELLS:
            break
        coarse.append(level)
    return AreaIndex(tuple(keys), cells, edge_rows, tuple(sorted(areas_at)), tuple(coarse))


def containment_pairs(
    points: DataFrame,
    areas: DataFrame | AreaIndex,
    point_keys: Sequence[str],
    area_keys: Sequence[str],
    x: str = "x",
    y: str = "y",
    geom: str = "geom",
    edges_per_row: int = EDGES_PER_ROW,
) -> DataFrame:
    """Pairs (point keys, area keys) where the area strictly contains the point.

    Strict means inside by the even-odd rule over all rings of all parts (holes excluded)
    and on no edge or vertex. Points with a NULL coordinate match nothing. Keys must be
    unique on each side; key names must not clash between the sides. ``areas`` is either
    a frame with a ``geom`` column or an :class:`AreaIndex` built by :func:`index_areas`.
    """
    point_keys, area_keys = list(point_keys), list(area_keys)
    index = areas if isinstance(areas, AreaIndex) else index_areas(areas, area_keys, geom, edges_per_row)
    if list(index.keys) != area_keys:
        raise ValueError(f"index keys {index.keys} differ from area keys {area_keys}")
    cells, edge_rows = index.cells, index.edge_rows
    levels = list(index.levels) or [0]

    located = points.select(*point_keys, F.col(x).alias("px"), F.col(y).alias("py")).where("px IS NOT NULL AND py IS NOT NULL")

    def candidates(at: list[int], cells: DataFrame) -> DataFrame:
        pts = (
            located.select("*", F.explode(F.array(*[F.lit(v) for v in at])).alias("lvl"))
            .withColumn("cx", _cell(F.col("px"), F.col("lvl")))
            .withColumn("cy", _cell(F.col("py"), F.col("lvl")))
        )
        return pts.join(cells, ["lvl", "cx", "cy"]).where("px BETWEEN minx AND maxx AND py BETWEEN miny AND maxy")

    # All points of a country share its few coarse cells; a shuffle would send them to few tasks.
    coarse, fine = list(index.coarse), [v for v in levels if v not in index.coarse]
    cand = candidates(coarse or [0], F.broadcast(cells.where(F.col("lvl").isin(coarse))))
    if fine:
        cand = cand.unionByName(candidates(fine, cells.where(F.col("lvl").isin(fine))))
    cand = cand.select(
        *point_keys,
        *area_keys,
        "px",
        "py",
        _row_of(F.col("py"), F.col("miny"), F.col("rh"), F.col("nrows")).alias("row"),
    )
    hits = cand.join(edge_rows, [*area_keys, "row"])
    x1, y1, x2, y2, px, py = (F.col(c) for c in ("x1", "y1", "x2", "y2", "px", "py"))
    c = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    crosses = ((y1 > py) != (y2 > py)) & ((c > 0) == (y2 > y1))
    on_edge = (
        (c == 0)
        & (px >= F.least(x1, x2))
        & (px <= F.greatest(x1, x2))
        & (py >= F.least(y1, y2))
        & (py <= F.greatest(y1, y2))
    )
    flagged = hits.select(
        *point_keys, *area_keys, crosses.alias("crosses"), on_edge.alias("on_edge")
    ).where(F.col("crosses") | F.col("on_edge"))
    return (
        flagged.groupBy(*point_keys, *area_keys)
        .agg(
            F.sum(F.col("crosses").cast("int")).alias("n_cross"),
            F.max(F.col("on_edge").cast("int")).alias("border"),
        )
        .where((F.col("n_cross") % 2 == 1) & (F.col("border") == 0))
        .select(*point_keys, *area_keys)
    )


def containment_left(
    points: DataFrame,
    areas: DataFrame,
    point_keys: Sequence[str],
    area_keys: Sequence[str],
    **kw,
) -> DataFrame:
    """Every point with each area containing it; a point in none keeps one row of NULLs."""
    pairs = containment_pairs(points, areas, point_keys, area_keys, **kw)
    return points.select(*point_keys).join(pairs, list(point_keys), "left")
