"""The nearest line to every point, by descending a pyramid of grid cells.

Lines are cut into short pieces, each filed under the grid cell of its middle. The occupied
cells form a pyramid: a cell of the next coarser grid covers 4x4 cells. Each point starts at
the few top cells and descends. On every level the point keeps only cells that may hold its
nearest line: those no farther away than the farthest corner of some other occupied cell.
So a point beside a road and one far outside the country both end at a handful of fine
cells, and only the pieces filed there are measured.

All joins are equi-joins on cells. The coarse levels have few cells, so Spark broadcasts
them; on the fine levels the points spread over many keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atlasweave.functions.geometry import geom_edges, geom_vertices
from atlasweave.sources.tables import stored

FAN_OUT = 4
SEGMENTS_PER_CELL = 4  # how many segments of mean length fit along the side of a fine cell


def _segments(lines: DataFrame, key: str) -> DataFrame:
    """``key, x1, y1, x2, y2``, the lower end first so that equal segments measure equally.

    A line of a single vertex is a segment without length.
    """
    point = F.transform(geom_vertices("geom"), lambda v: F.struct(v["x"].alias("x1"), v["y"].alias("y1"), v["x"].alias("x2"), v["y"].alias("y2")))
    edges = lines.select(key, F.explode(F.when(F.size(point) == 1, point).otherwise(geom_edges("geom"))).alias("e"))
    lower_first = F.expr("e.x1 < e.x2 OR (e.x1 = e.x2 AND e.y1 <= e.y2)")
    turned = F.struct(F.col("e.x2").alias("x1"), F.col("e.y2").alias("y1"), F.col("e.x1").alias("x2"), F.col("e.y1").alias("y2"))
    return edges.select(key, F.when(lower_first, F.col("e")).otherwise(turned).alias("e")).select(key, "e.*")


def _distance_to_segment(x: Column, y: Column) -> Column:
    """Distance to the segment ``x1, y1, x2, y2``; at its ends that to the very vertex."""
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    dx, dy = x2 - x1, y2 - y1
    along = (x - x1) * dx + (y - y1) * dy
    aside = F.abs((x - x1) * dy - (y - y1) * dx)
    return (
        F.when(along <= 0, F.hypot(x - x1, y - y1))
        .when(along >= dx * dx + dy * dy, F.hypot(x - x2, y - y2))
        .otherwise(F.try_divide(aside, F.hypot(dx, dy)))
    )


def _cell_distances(side: float) -> tuple[Column, Column]:
    """Distances from ``x, y`` to the nearest point and the farthest corner of cell ``cx, cy``."""
    near, far = [], []
    for v, c in (("x", "cx"), ("y", "cy")):
        low, high = F.col(c) * side - F.col(v), F.col(v) - (F.col(c) + 1) * side
        near.append(F.greatest(low, high, F.lit(0.0)))
        far.append(F.greatest(F.abs(low), F.abs(high)))
    return F.hypot(*near), F.hypot(*far)


def nearest_lines(points: DataFrame, lines: DataFrame, point_key: str, line_key: str) -> DataFrame:
    """The line nearest to every point, however far: ``point_key, line_key, distance``.

    ``points`` has unique keys with ``x`` and ``y``; ``lines`` has ``geom``, and rows may be
    repeated. The distance is the smallest planar one to any point of the line. Of equally
    near lines the smallest key wins. Points without a coordinate give no row, and neither
    does any point when there is no line.
    """
    segments = _segments(lines, line_key)
    length = F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
    wide, high = F.max("x2") - F.min("x1"), F.max(F.greatest("y1", "y2")) - F.min(F.least("y1", "y2"))
    mean, width = segments.agg(F.avg(length), F.greatest(wide, high)).first()
    points = points.select(point_key, "x", "y").where("x IS NOT NULL AND y IS NOT NULL")
    if mean is None:
        return points.select(point_key, F.lit(None).cast(lines.schema[line_key].dataType).alias(line_key), F.lit(0.0).alias("distance")).limit(0)
    side = SEGMENTS_PER_CELL * mean or width or 1.0

    parts = F.greatest(F.ceil(length / side), F.lit(1))
    cut = segments.withColumn("parts", parts).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    middle = (F.col("part") + 0.5) / F.col("parts")
    cell = [F.floor((F.col(f"{v}1") + middle * (F.col(f"{v}2") - F.col(f"{v}1"))) / side).alias(f"c{v}") for v in "xy"]
    pieces = stored(cut.select(line_key, "x1", "y1", "x2", "y2", *cell))
    occupied = stored(pieces.select("cx", "cy").distinct())

    levels = 1
    while side * FAN_OUT**levels < width:
        levels += 1
    coarse = lambda level: [F.floor(F.col(c) / FAN_OUT**level).alias(c) for c in ("cx", "cy")]
    top = [F.struct(F.lit(r["cx"]).alias("cx"), F.lit(r["cy"]).alias("cy")) for r in occupied.select(*coarse(levels)).distinct().collect()]  # four at most
    found = points.withColumn("cell", F.explode(F.array(*top))).select(point_key, "x", "y", "cell.*")
    for level in reversed(range(levels)):
        below = occupied.select(*coarse(level)).distinct()
        below = below.select(*[F.floor(F.col(c) / FAN_OUT).alias(f"p{c}") for c in ("cx", "cy")], "cx", "cy")
        above = found.withColumnsRenamed({"cx": "pcx", "cy": "pcy"})
        nearest, farthest = _cell_distances(side * FAN_OUT**level)
        reach = F.min(farthest).over(Window.partitionBy(point_key))
        # A piece may reach out of its cell by half its length; a little more covers rounding.
        found = above.join(below, ["pcx", "pcy"]).withColumns({"near": nearest, "reach": reach}).where(F.col("near") <= F.col("reach") + 0.51 * side)
        found = found.select(point_key, "x", "y", "cx", "cy")
    measured = found.join(pieces, ["cx", "cy"]).select(point_key, F.struct(_distance_to_segment(F.col("x"), F.col("y")).alias("distance"), line_key).alias("line"))
    best = measured.groupBy(point_key).agg(F.min("line").alias("line"))
    return best.select(point_key, F.col(f"line.{line_key}").alias(line_key), "line.distance")
