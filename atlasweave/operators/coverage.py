"""How well the children of every administrative unit cover it: gaps and overlaps.

A unit and its children are cut into horizontal slabs at all their vertices. On the line
through the middle of a slab, the crossings from left to right tell where the unit is, and
under how many children. Between vertices every border is straight, so width times height is
the exact area unless borders cross within the slab; slabs are thin enough to bound that.
Where there are too many vertices, slabs of equal height do; a border's error is then at most
half a slab.

A unit is cut into bands by the number of its edges and its children's, so a group stays
small however many children a unit has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasweave.functions.geometry import geom_edges
from atlasweave.operators.hierarchy import LEVELS
from atlasweave.session import ship_package

EDGES_PER_BAND = 4096
LEAST_SLABS, MOST_SLABS = 128, 1024  # in a band
UNIT = ["hierarchy_level", "id"]


def covered_areas(edges: np.ndarray, owner: np.ndarray, low: float, high: float) -> tuple[float, float, float]:
    """Area of a unit between two heights; how much of it is in no child, and in several.

    ``edges`` has the columns x1, y1, x2, y2. ``owner`` tells whose they are, 0 for the unit's
    own. Inside follows the even-odd rule over all edges of an owner.
    """
    x1, y1, x2, y2 = edges.T
    stops = np.unique(np.clip(np.concatenate([y1, y2, np.linspace(low, high, LEAST_SLABS + 1)]), low, high))
    if len(stops) > MOST_SLABS:
        stops = np.linspace(low, high, MOST_SLABS + 1)
    middle, height = (stops[1:] + stops[:-1]) / 2, np.diff(stops)
    first, last = np.searchsorted(middle, np.minimum(y1, y2)), np.searchsorted(middle, np.maximum(y1, y2))
    times = last - first
    edge = np.repeat(np.arange(len(edges)), times)
    slab = np.arange(len(edge)) - np.repeat(np.cumsum(times) - times, times) + first[edge]
    x = x1[edge] + (middle[slab] - y1[edge]) * ((x2 - x1)[edge] / (y2 - y1)[edge])

    # Every owner crosses a line an even number of times: in, out, in, out.
    order = np.lexsort([x, owner[edge], slab])
    x, slab, own = x[order], slab[order], owner[edge][order] == 0
    turn = 1 - 2 * (np.arange(len(x)) % 2)
    order = np.lexsort([x, slab])
    within = np.cumsum((turn * own)[order])[:-1] == 1
    children = np.cumsum((turn * ~own)[order])[:-1]
    piece = np.where(within, np.diff(x[order]) * height[slab[order]][:-1], 0.0)
    return float(piece.sum()), float(piece[children == 0].sum()), float(piece[children > 1].sum())


def _measure(frame: pd.DataFrame) -> pd.DataFrame:
    owner = np.where(frame["own"], 0, pd.factorize(frame["child"])[0] + 1)
    low, high = frame["low"].iloc[0], frame["high"].iloc[0]
    areas = covered_areas(frame[["x1", "y1", "x2", "y2"]].to_numpy(), owner, low, high)
    return frame[UNIT].iloc[:1].assign(area=areas[0], gap=areas[1], overlap=areas[2])


def unit_coverage(levels: dict[str, DataFrame]) -> DataFrame:
    """``(hierarchy_level, id, n_children, gap, overlap)`` for every unit that may have children.

    The children of a unit are the rows of the next level table that name it as their direct
    parent. ``gap`` is the share of its area inside none of them, ``overlap`` the share inside
    two or more; parts of children outside the unit don't count. Both are NULL for a unit
    without area.
    """
    shapes = None
    for above, below in zip(LEVELS[:-1], LEVELS[1:], strict=True):
        own = levels[above.name].selectExpr(f"{above.level} AS hierarchy_level", "id", "id AS child", "true AS own", "geom")
        children = levels[below.name].selectExpr(f"{above.level} AS hierarchy_level", f"{above.id_column} AS id", "id AS child", "false AS own", "geom")
        both = own.unionByName(children)
        shapes = both if shapes is None else shapes.unionByName(both)
    sloped = F.filter(geom_edges("geom"), lambda e: e["y1"] != e["y2"])
    shapes = shapes.where("id IS NOT NULL").select(*UNIT, "child", "own", sloped.alias("edges"))
    heights = F.when(F.col("own"), F.flatten(F.transform("edges", lambda e: F.array(e["y1"], e["y2"]))))
    units = shapes.groupBy(*UNIT).agg(
        F.min(F.array_min(heights)).alias("bottom"),
        F.max(F.array_max(heights)).alias("top"),
        F.count_if(~F.col("own")).alias("n_children"),
        F.count_if("own").alias("listed"),
        F.ceil(F.sum(F.size("edges")) / EDGES_PER_BAND).alias("bands"),
    )
    units = units.where("listed > 0").withColumn("step", (F.col("top") - F.col("bottom")) / F.greatest("bands", F.lit(1)))

    def band(y):
        return F.least(F.floor((y - F.col("bottom")) / F.col("step")), F.col("bands") - 1)

    edges = shapes.join(units.where("top > bottom"), UNIT).select(*UNIT, "child", "own", "bottom", "top", "bands", "step", F.inline("edges"))
    edges = edges.where("greatest(y1, y2) > bottom AND least(y1, y2) < top")
    spans = F.sequence(F.greatest(band(F.least("y1", "y2")), F.lit(0)), band(F.greatest("y1", "y2")))
    edges = edges.withColumn("band", F.explode(spans))
    low = F.col("bottom") + F.col("band") * F.col("step")
    edges = edges.select(*UNIT, "band", "child", "own", "x1", "y1", "x2", "y2", low.alias("low"), (low + F.col("step")).alias("high"))
    ship_package(edges.sparkSession)
    parts = edges.groupBy(*UNIT, "band").applyInPandas(_measure, "hierarchy_level int, id long, area double, gap double, overlap double")
    areas = parts.groupBy(*UNIT).agg(*[F.sum(c).alias(c) for c in ("area", "gap", "overlap")])
    share = {c: F.when(F.col("area") > 0, F.col(c) / F.col("area")).alias(c) for c in ("gap", "overlap")}
    return units.select(*UNIT, "n_children").join(areas, UNIT, "left").select(*UNIT, "n_children", *share.values())
