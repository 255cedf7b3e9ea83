"""Incremental rebuild: redo the spatial work only where boundaries or roads changed.

A rebuild's costly part is geometric: which units contain each unit's anchor (the unit
links) and which units contain each road's midpoint (the road pairs). Both are kept in a
state folder with the rows they were computed from; of a road's line, which takes most of
the room, the state holds the midpoint and a print. On the next run:

- changed units are the ids whose level, name or geometry differ (added and removed
  included); their old and new bounding boxes mark where containment may have changed;
- a unit is touched when it changed or its anchor lies in one of those boxes; a road is
  touched when its row changed or its midpoint lies in one of them;
- links and pairs of untouched items are kept (minus those pointing at changed units,
  which only touched items can have), and only touched items are joined spatially again;
- the level tables and the road table are then rebuilt from links and pairs by
  equi-joins, exactly as a full rebuild does, and written with the same checks. Buckets
  of rows that come out as before keep their files, in the state folder too.

A point outside every box keeps its containment: no area that changed can contain it,
before or after. The result equals a full rebuild of the new tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasweave.functions.geometry import bbox, line_anchor
from atlasweave.operators.hierarchy import (
    LEVELS,
    build_levels,
    distinct_units,
    level_memberships,
    named_rows,
    unit_index,
    unit_links,
)
from atlasweave.operators.quality import table_sizes
from atlasweave.operators.spatial import containment_pairs
from atlasweave.plans.rebuild import publish_domain
from atlasweave.sources.table_set import commit_tables, read_tables
from atlasweave.sources.tables import stored

STATE_TABLES = ("units", "roads", "links", "road_pairs")


def _print(geom: str) -> Column:
    """128 bits that stand for a geometry when versions are compared, its rings' lengths included."""
    lengths = F.transform(F.col(geom)["parts"], lambda part: F.transform(part, F.size))
    parts = F.transform(F.col(geom)["parts"], F.size)
    return F.struct(F.xxhash64(geom, lengths, parts).alias("a"), F.xxhash64(F.lit(1), geom, lengths, parts).alias("b"))


def _road_keys(rows: DataFrame) -> DataFrame:
    """Named roads, one row per id, with the midpoint and a print of the line in place of the line."""
    return rows.select(
        "id", "name", "ref", "highway", _print("geom").alias("line"), line_anchor("geom", 0.5).alias("middle")
    ).dropDuplicates(["id"])


def _road_table(rows: DataFrame, pairs: DataFrame, levels: dict[str, DataFrame]) -> DataFrame:
    """Named roads with, per level, the smallest id of that level's rows containing the midpoint.

    Repeated rows are dropped where the join has brought the rows of an id together.
    """
    hits = pairs.join(level_memberships(levels), "unit_id")
    specs = list(reversed(LEVELS))
    per_road = hits.groupBy("road_id").agg(
        *[F.min(F.when(F.col("unit_level") == s.level, F.col("unit_id"))).alias(s.id_column) for s in specs]
    )
    return rows.join(per_road.withColumnRenamed("road_id", "id"), "id", "left").dropDuplicates(["id"]).select(
        "id", "name", "ref", "highway", "geom", *[s.id_column for s in specs]
    )


def _levels(units: DataFrame, links: DataFrame) -> dict[str, DataFrame]:
    return build_levels(units, "first", materialize=lambda _n, df: stored(df), links=links)


def full_build(spark: SparkSession, boundaries: DataFrame, roads: DataFrame, state: str, target: str) -> DataFrame:
    """A complete rebuild that also stores the state an incremental run starts from."""
    units = stored(distinct_units(boundaries))
    named = stored(_road_keys(named_rows(roads)))
    index = unit_index(units)
    links = stored(unit_links(units, index))
    anchors = named.select(F.col("id").alias("road_id"), "middle.x", "middle.y")
    pairs = stored(containment_pairs(anchors, index, ["road_id"], ["unit_id"]))
    levels = _levels(units, links)
    written = publish_domain(spark, {**levels, "road": stored(_road_table(named_rows(roads), pairs, levels))}, target)
    commit_tables(spark, state, dict(zip(STATE_TABLES, (units, named, links, pairs), strict=True)))
    return table_sizes(written)


def _changed(old: DataFrame, new: DataFrame, cols: list[str]) -> DataFrame:
    """Ids present on one side only or differing in any of ``cols``."""
    o = old.select("id", F.lit(True).alias("_old"), *[F.col(c).alias(f"o_{c}") for c in cols])
    n = new.select("id", F.lit(True).alias("_new"), *[F.col(c).alias(f"n_{c}") for c in cols])
    same = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    for c in cols:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    return o.join(n, "id", "full_outer").where(~same).select("id").distinct()


def _boxes(geoms: DataFrame) -> DataFrame:
    """One rectangle area per geometry: its bounding box, keyed by ``box_id``."""
    b = bbox("geom")
    corners = [("minx", "miny"), ("maxx", "miny"), ("maxx", "maxy"), ("minx", "maxy"), ("minx", "miny")]
    ring = F.array(*[F.struct(F.col(f"bb.{x}").alias("x"), F.col(f"bb.{y}").alias("y")) for x, y in corners])
    return (
        geoms.select(F.monotonically_increasing_id().alias("box_id"), b.alias("bb"))
        .where(F.col("bb.minx").isNotNull())
        .select("box_id", F.struct(F.lit("area").alias("kind"), F.array(F.array(ring)).alias("parts")).alias("geom"))
    )


def _in_boxes(points: DataFrame, key: str, boxes: DataFrame) -> DataFrame:
    """Distinct ``key`` values of points strictly inside any box."""
    return containment_pairs(points, boxes, [key], ["box_id"]).select(key).distinct()


def incremental_rebuild(
    spark: SparkSession, boundaries: DataFrame, roads: DataFrame, state: str, target: str, new_state: str
) -> DataFrame:
    """Rebuild the eight domain tables under ``target`` from the new raw tables.

    ``state`` holds what :func:`full_build` (or an earlier incremental run) stored; the
    updated state is written to ``new_state``, which may be the same folder. Returns
    ``(item, cnt)``: the eight table sizes, then ``changed_units``, ``touched_units``,
    ``changed_roads`` and ``touched_roads``.
    """
    old_units, old_roads, old_links, old_pairs = (read_tables(spark, state)[t] for t in STATE_TABLES)

    units = stored(distinct_units(boundaries))
    named = stored(_road_keys(named_rows(roads)))
    if "geom" in old_roads.columns:  # states once held the lines themselves
        old_roads = _road_keys(old_roads)
    old_areas, areas = (u.select("id", "hierarchy_level", "name", _print("geom").alias("area")) for u in (old_units, units))
    changed_units = stored(_changed(old_areas, areas, ["hierarchy_level", "name", "area"]))
    changed_roads = stored(_changed(old_roads, named, ["name", "ref", "highway", "line"]))

    moved = old_units.join(changed_units, "id", "left_semi").select("geom").unionByName(
        units.join(changed_units, "id", "left_semi").select("geom")
    )
    boxes = stored(_boxes(moved))

    unit_pts = units.select("id", F.col("ax").alias("x"), F.col("ay").alias("y"))
    touched_units = stored(_in_boxes(unit_pts, "id", boxes).unionByName(changed_units).distinct())
    road_pts = named.select(F.col("id").alias("road_id"), "middle.x", "middle.y")
    touched_roads = stored(
        _in_boxes(road_pts, "road_id", boxes)
        .unionByName(changed_roads.select(F.col("id").alias("road_id")))
        .distinct()
    )

    index = unit_index(units)
    kept_links = old_links.join(touched_units, "id", "left_anti").join(
        changed_units.select(F.col("id").alias("parent_id")), "parent_id", "left_anti"
    )
    new_links = unit_links(units.join(touched_units, "id", "left_semi"), index)
    links = stored(kept_links.select("id", "parent_id").unionByName(new_links))

    kept_pairs = old_pairs.join(touched_roads, "road_id", "left_anti").join(
        changed_units.select(F.col("id").alias("unit_id")), "unit_id", "left_anti"
    )
    fresh = road_pts.join(touched_roads, "road_id", "left_semi")
    pairs = stored(
        kept_pairs.select("road_id", "unit_id")
        .unionByName(containment_pairs(fresh, index, ["road_id"], ["unit_id"]))
        .join(named.select(F.col("id").alias("road_id")), "road_id", "left_semi")
    )

    levels = _levels(units, links)
    written = publish_domain(spark, {**levels, "road": stored(_road_table(named_rows(roads), pairs, levels))}, target)
    commit_tables(spark, new_state, dict(zip(STATE_TABLES, (units, named, links, pairs), strict=True)))
    counts = [
        ("changed_units", changed_units),
        ("touched_units", touched_units),
        ("changed_roads", changed_roads),
        ("touched_roads", touched_roads),
    ]
    extra = [df.agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(n).alias("table"), "cnt") for n, df in counts]
    out = table_sizes(written)
    for e in extra:
        out = out.unionByName(e)
    return out.withColumnRenamed("table", "item")
