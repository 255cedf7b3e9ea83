"""Element history to raw feature tables: current versions, points, lines, areas and the
boundary, road and place extraction rules.

Ids follow the feature-table encoding: node places keep the node id, way places use
``-way id`` and boundaries use ``-(10**17 + relation id)``, so ids never collide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasweave.functions.geometry import area_geom, line_geom, point_geom, ring_length, ring_signed_area, web_mercator

RELATION_ID_OFFSET = 100000000000000000
# admin_level must read as a decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def latest_versions(elements: DataFrame) -> DataFrame:
    """The current row of every element id: its highest version, deleted ones removed.

    ``(id, version)`` identifies a row, so exact repeats count once; file order and
    timestamps play no part. One partial aggregate per id (``max_by``), so the shuffle
    carries at most one row per id and map task.
    """
    cols = [c for c in elements.columns if c != "id"]
    return (
        elements.groupBy("id")
        .agg(F.max_by(F.struct(*cols), F.col("version")).alias("cur"))
        .select("id", "cur.*")
        .where(F.col("visible"))
    )


def latest_elements(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """``(type, id, version, ts)`` of every current node, way and relation."""
    return _union(
        [
            latest_versions(df).select(F.lit(t).alias("type"), "id", "version", "ts")
            for t, df in (("node", nodes), ("way", ways), ("relation", relations))
        ]
    )


def node_points(current_nodes: DataFrame, crs: int = 3857) -> DataFrame:
    """``(id, x, y)`` of current nodes with a location and -90 < lat < 90.

    ``crs=3857`` projects to web-Mercator metres; ``crs=4326`` keeps degrees.
    """
    n = current_nodes.where(
        F.col("lon").isNotNull() & F.col("lat").isNotNull() & (F.col("lat") > -90) & (F.col("lat") < 90)
    )
    if crs == 3857:
        x, y = web_mercator(F.col("lon"), F.col("lat"))
    elif crs == 4326:
        x, y = F.col("lon"), F.col("lat")
    else:
        raise ValueError(f"crs must be 3857 or 4326, not {crs}")
    return n.select("id", x.alias("x"), y.alias("y"))


def way_lines(current_ways: DataFrame, points: DataFrame) -> DataFrame:
    """``(id, n_vertices, length, geom)``: each way's node list resolved to a line.

    Refs without a point are skipped and consecutive equal points collapse; a way needs
    two vertices. The refs are exploded and equi-joined to the points, then gathered per
    way in list order.
    """
    refs = current_ways.select(F.col("id").alias("way_id"), F.posexplode("refs").alias("pos", "ref"))
    located = refs.join(points.select(F.col("id").alias("ref"), "x", "y"), "ref")
    gathered = located.groupBy("way_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "x", "y"))).alias("vs")
    )
    # Each vertex meets its predecessor in the list, so repeats fall out in one pass.
    vertex = "struct<pos:int,x:double,y:double>"
    pairs = F.zip_with(
        F.concat(F.array(F.lit(None).cast(vertex)), F.col("vs")),
        F.col("vs"),
        lambda before, v: F.struct(v["x"].alias("x"), v["y"].alias("y"), ((before["x"] == v["x"]) & (before["y"] == v["y"])).alias("repeats")),
    )
    moved = F.filter(pairs, lambda v: v["x"].isNotNull() & ~F.coalesce(v["repeats"], F.lit(False)))
    return (
        gathered.select(F.col("way_id").alias("id"), F.transform(moved, lambda v: F.struct(v["x"], v["y"])).alias("ring"))
        .where(F.size("ring") >= 2)
        .select(
            "id",
            F.size("ring").alias("n_vertices"),
            ring_length(F.col("ring")).alias("length"),
            line_geom(F.col("ring")).alias("geom"),
        )
    )


def way_areas(lines: DataFrame) -> DataFrame:
    """``(id, area, geom)``: closed lines of four or more vertices with non-zero area."""
    ring = F.col("geom.parts")[0][0]
    first, last = F.try_element_at(ring, F.lit(1)), F.try_element_at(ring, F.lit(-1))
    return (
        lines.select("id", ring.alias("ring"))
        .where((F.size("ring") >= 4) & (first["x"] == last["x"]) & (first["y"] == last["y"]))
        .select("id", F.abs(ring_signed_area(F.col("ring"))).alias("area"), "ring")
        .where(F.col("area") != 0)
        .select("id", "area", area_geom(F.array(F.array(F.col("ring")))).alias("geom"))
    )


def parse_admin_level(raw) -> tuple:
    """``(readable, level)`` for an admin_level tag value column.

    Surrounding white space is ignored; the rest must be a decimal number. An integral
    value is the level; a fraction is readable with a NULL level.
    """
    s = F.regexp_replace(raw, r"^\s+|\s+$", "")
    readable = raw.isNotNull() & s.rlike(DECIMAL_PATTERN)
    d = s.try_cast("double")
    level = F.when(readable & (d == F.floor(d)), d.try_cast("int"))
    return readable, level


def admin_relations(current_relations: DataFrame) -> DataFrame:
    """Current relations tagged ``boundary=administrative`` with an admin_level tag,
    with ``readable`` and ``level`` columns."""
    readable, level = parse_admin_level(F.col("tags")["admin_level"])
    return current_relations.where(
        (F.col("tags")["boundary"] == "administrative") & F.col("tags")["admin_level"].isNotNull()
    ).withColumn("readable", readable).withColumn("level", level)


def extract_boundaries(current_relations: DataFrame, areas: DataFrame) -> DataFrame:
    """Raw boundary rows: administrative relations with a readable level and an area."""
    rel = admin_relations(current_relations).where(F.col("readable"))
    return rel.join(areas.select("id", "geom"), "id").select(
        (-(F.lit(RELATION_ID_OFFSET) + F.col("id"))).alias("id"),
        F.col("level").alias("hierarchy_level"),
        F.col("tags")["name"].alias("name"),
        F.coalesce(F.col("tags"), F.create_map().cast("map<string,string>")).alias("tags"),
        "geom",
    )


def extract_roads(current_ways: DataFrame, lines: DataFrame) -> DataFrame:
    """Raw road rows: ways with a highway tag and a line (closed ways stay lines)."""
    t = F.col("tags")
    return (
        current_ways.where(t["highway"].isNotNull())
        .select("id", "tags")
        .join(lines.select("id", "geom"), "id")
        .select("id", t["highway"].alias("highway"), t["name"].alias("name"), t["ref"].alias("ref"), "tags", "geom")
    )


def extract_place_ways(current_ways: DataFrame, areas: DataFrame) -> DataFrame:
    """Raw place rows from ways with a place tag and an area; id is ``-way id``."""
    t = F.col("tags")
    return (
        current_ways.where(t["place"].isNotNull())
        .select("id", "tags")
        .join(areas.select("id", "geom"), "id")
        .select((-F.col("id")).alias("id"), t["place"].alias("place"), t["name"].alias("name"), "tags", "geom")
    )


def extract_place_nodes(current_nodes: DataFrame, points: DataFrame) -> DataFrame:
    """Raw place rows from nodes with a place tag and a point."""
    t = F.col("tags")
    return (
        current_nodes.where(t["place"].isNotNull())
        .select("id", "tags")
        .join(points, "id")
        .select("id", t["place"].alias("place"), t["name"].alias("name"), "tags", point_geom(F.col("x"), F.col("y")).alias("geom"))
    )


def import_rejects(
    current_nodes: DataFrame,
    current_ways: DataFrame,
    current_relations: DataFrame,
    points: DataFrame,
    lines: DataFrame,
    areas: DataFrame,
    relation_areas: DataFrame,
) -> DataFrame:
    """``(type, id, reason)`` for tagged elements the import drops."""
    t = F.col("tags")
    rel = admin_relations(current_relations)
    bad_level = rel.where(~F.col("readable")).select(F.lit("relation").alias("type"), "id", F.lit("bad_level").alias("reason"))
    no_area_rel = (
        rel.where(F.col("readable"))
        .select("id")
        .join(relation_areas.select("id"), "id", "left_anti")
        .select(F.lit("relation").alias("type"), "id", F.lit("no_area").alias("reason"))
    )
    tagged_ways = current_ways.where(t["highway"].isNotNull() | t["place"].isNotNull()).select(
        "id", t["place"].isNotNull().alias("is_place")
    )
    no_line = tagged_ways.join(lines.select("id"), "id", "left_anti").select(
        F.lit("way").alias("type"), "id", F.lit("no_line").alias("reason")
    )
    no_area_way = (
        tagged_ways.where("is_place")
        .join(lines.select("id"), "id", "left_semi")
        .join(areas.select("id"), "id", "left_anti")
        .select(F.lit("way").alias("type"), "id", F.lit("no_area").alias("reason"))
    )
    no_point = (
        current_nodes.where(t["place"].isNotNull())
        .select("id")
        .join(points.select("id"), "id", "left_anti")
        .select(F.lit("node").alias("type"), "id", F.lit("no_point").alias("reason"))
    )
    return _union([bad_level, no_area_rel, no_line, no_area_way, no_point])
