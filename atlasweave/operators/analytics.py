"""Reports over the built tables: road statistics, unit statistics, lookups and profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasweave.functions.geometry import geom_anchor, geom_area, geom_length, geom_vertices, line_anchor, vertex_count
from atlasweave.functions.text import normalize_name
from atlasweave.operators.components import connected_components
from atlasweave.operators.hierarchy import LEVEL_BY_NAME, LEVELS, ROAD_UNIT_COLUMNS, parent_of, point_unit_pairs
from atlasweave.operators.graph import REL_TYPES
from atlasweave.operators.nearest import nearest_lines
from atlasweave.operators.spatial import AreaIndex


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def roads_per_unit(road: DataFrame) -> DataFrame:
    """``(hierarchy_level, unit_id, n_roads, n_named)`` over the seven unit columns.

    One pass: each road row is unfolded into its (level, unit) pairs, then grouped once.
    """
    pairs = F.array(
        *[F.struct(F.lit(LEVEL_BY_NAME[c[:-3]].level).alias("hierarchy_level"), F.col(c).alias("unit_id")) for c in ROAD_UNIT_COLUMNS]
    )
    named = F.col("name").isNotNull() & (F.col("name") != "")
    return (
        road.select(named.alias("named"), F.inline(pairs))
        .where(F.col("unit_id").isNotNull())
        .groupBy("hierarchy_level", "unit_id")
        .agg(F.count(F.lit(1)).alias("n_roads"), F.count(F.when(F.col("named"), F.lit(1))).alias("n_named"))
    )


def road_length_per_province(road: DataFrame) -> DataFrame:
    """``(province_id, n_roads, total_length)``; roads in no province form the NULL group."""
    return road.groupBy("province_id").agg(
        F.count(F.lit(1)).alias("n_roads"), F.sum(geom_length("geom")).alias("total_length")
    )


def highway_mix_per_city(road: DataFrame) -> DataFrame:
    """``(city_id, highway, n_roads)``; roads in no city form the NULL city group."""
    return road.groupBy("city_id", "highway").agg(F.count(F.lit(1)).alias("n_roads"))


def route_summary(roads: DataFrame) -> DataFrame:
    """Per normalised ref: pieces, vertices, planar length and extent of the numbered route.

    Each road's measures are computed on its own row, then combined per ref, so a hot ref
    (a trunk route split into many pieces) is partially aggregated before the shuffle.
    """
    vs = geom_vertices("geom")
    per_road = (
        roads.where(F.col("ref").isNotNull())
        .select(
            "id",
            normalize_name("ref").alias("ref"),
            vertex_count("geom").alias("nv"),
            geom_length("geom").alias("len"),
            F.array_min(F.transform(vs, lambda v: v["x"])).alias("minx"),
            F.array_min(F.transform(vs, lambda v: v["y"])).alias("miny"),
            F.array_max(F.transform(vs, lambda v: v["x"])).alias("maxx"),
            F.array_max(F.transform(vs, lambda v: v["y"])).alias("maxy"),
        )
        .dropDuplicates(["id"])  # repeated rows are equal: the measures are shuffled, not the geometry
    )
    return per_road.groupBy("ref").agg(
        F.count(F.lit(1)).alias("n_ways"),
        F.sum("nv").cast("bigint").alias("n_vertices"),
        F.sum("len").alias("total_length"),
        F.min("minx").alias("min_x"),
        F.min("miny").alias("min_y"),
        F.max("maxx").alias("max_x"),
        F.max("maxy").alias("max_y"),
    )


def unit_area_stats(levels: dict[str, DataFrame]) -> DataFrame:
    """``(table, n_units, total_area, min_area, max_area)`` per level table."""
    frames = []
    for i, s in enumerate(LEVELS):
        a = geom_area("geom")
        frames.append(
            levels[s.name]
            .select(a.alias("a"))
            .agg(F.count(F.lit(1)).alias("n_units"), F.sum("a").alias("total_area"), F.min("a").alias("min_area"), F.max("a").alias("max_area"))
            .select(F.lit(s.name).alias("table"), "n_units", "total_area", "min_area", "max_area", F.lit(i).alias("_o"))
        )
    return _union(frames).orderBy("_o").drop("_o")


def roads_per_grid_cell(roads: DataFrame, size: float = 10000.0, fraction: float = 0.5) -> DataFrame:
    """Road-midpoint density: ``(cell_x, cell_y, n_roads)`` over distinct road ids."""
    a = line_anchor("geom", fraction)
    return (
        roads.select("id", a.alias("a"))
        .dropDuplicates(["id"])
        .where(F.col("a.x").isNotNull())
        .select(
            F.floor(F.col("a.x") / F.lit(float(size))).cast("bigint").alias("cell_x"),
            F.floor(F.col("a.y") / F.lit(float(size))).cast("bigint").alias("cell_y"),
        )
        .groupBy("cell_x", "cell_y")
        .agg(F.count(F.lit(1)).alias("n_roads"))
    )


def approx_distinct_names_per_level(boundaries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalised names per raw level (NULL names skipped)."""
    return (
        boundaries.select("id", "hierarchy_level", "name")
        .dropDuplicates(["id"])
        .groupBy("hierarchy_level")
        .agg(F.approx_count_distinct(normalize_name("name"), rsd).cast("double").alias("approx_names"))
    )


def approx_vertex_quantiles(boundaries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of vertex counts per level."""
    return (
        boundaries.select("id", "hierarchy_level", vertex_count("geom").cast("bigint").alias("nv"))
        .dropDuplicates(["id"])
        .groupBy("hierarchy_level")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("nv", [0.5, 0.9], accuracy).alias("q"),
        )
        .select("hierarchy_level", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def place_locations(places: DataFrame) -> DataFrame:
    """Distinct places with their location: the vertex of a point, the anchor of an area."""
    return (
        places.dropDuplicates(["id"])
        .withColumn("_loc", geom_anchor("geom"))
        .withColumn("x", F.col("_loc.x"))
        .withColumn("y", F.col("_loc.y"))
        .drop("_loc")
    )


def nearest_street(places: DataFrame, roads: DataFrame) -> DataFrame:
    """``(place_id, road_id, street, distance)``: the named road nearest to every place.

    Roads with only a ref, or with a blank name, are no streets. Of equally near streets the
    smallest id wins. A place without a location, or every place when there is no street,
    keeps NULLs.
    """
    streets = roads.where("highway IS NOT NULL").select(F.col("id").alias("road_id"), normalize_name("name").alias("street"), "geom").where("street <> ''")
    located = place_locations(places).select(F.col("id").alias("place_id"), "x", "y")
    near = nearest_lines(located, streets, "place_id", "road_id")
    names = streets.select("road_id", "street").dropDuplicates(["road_id"])
    found = near.join(names, "road_id").select("place_id", "road_id", "street", "distance")
    return located.select("place_id").join(found, "place_id", "left")


def place_admin_lookup(places: DataFrame, levels: dict[str, DataFrame], flat: DataFrame, index: AreaIndex | None = None) -> DataFrame:
    """Each place in the deepest unit containing it, with its locality's address label.

    ``index`` may be the containment index of all raw units, so that none is built here.
    """
    loc = place_locations(places)
    pts = loc.select(F.col("id").alias("place_id"), "x", "y")
    pairs = point_unit_pairs(pts, levels, "place_id", index)
    per = pairs.groupBy("place_id").agg(
        *[F.min(F.when(F.col("unit_level") == s.level, F.col("unit_id"))).alias(f"u{s.level}") for s in LEVELS]
    )
    deep = list(reversed(LEVELS))
    unit_id = F.coalesce(*[F.col(f"u{s.level}") for s in deep])
    unit_level = F.coalesce(*[F.when(F.col(f"u{s.level}").isNotNull(), F.lit(s.level)) for s in deep])
    per = per.select("place_id", unit_id.alias("unit_id"), unit_level.alias("unit_level"), F.col("u9").alias("_loc_id"))
    labels = flat.select(F.col("locality_id").alias("_loc_id"), "label").dropDuplicates(["_loc_id"])
    return (
        loc.select(F.col("id").alias("place_id"), normalize_name("place").alias("place"), normalize_name("name").alias("name"))
        .join(per, "place_id", "left")
        .join(labels, "_loc_id", "left")
        .select("place_id", "place", "name", "unit_id", "unit_level", "label")
    )


def admin_select_lists(levels: dict[str, DataFrame]) -> DataFrame:
    """Per parent and edge type: number of child rows and their sorted distinct names."""
    frames = []
    for s in LEVELS[1:]:
        pcol = parent_of(s).id_column
        frames.append(
            levels[s.name]
            .where(F.col(pcol).isNotNull())
            .select(F.col(pcol).alias("parent_id"), F.lit(REL_TYPES[s.name]).alias("rel_type"), "name")
        )
    good = F.when(F.col("name").isNotNull() & (F.col("name") != ""), F.col("name"))
    return (
        _union(frames)
        .groupBy("parent_id", "rel_type")
        .agg(F.count(F.lit(1)).alias("n_children"), F.array_sort(F.collect_set(good)).alias("names"))
    )


def road_networks(current_ways: DataFrame) -> DataFrame:
    """``(way_id, network_id, n_ways)``: which highways hang together through shared nodes.

    The ways at a node are each joined to the smallest of them, so a junction of many ways
    gives as many links as it has ways.
    """
    roads = current_ways.where(F.col("tags")["highway"].isNotNull()).select(F.col("id").alias("way_id"), "refs")
    passes = roads.select("way_id", F.explode("refs").alias("node")).where(F.col("node").isNotNull())
    smallest = passes.groupBy("node").agg(F.min("way_id").alias("first_way"))
    links = passes.join(smallest, "node").where("way_id <> first_way").select("way_id", "first_way")
    networks = connected_components(links).select(F.col("node").alias("way_id"), F.col("component").alias("network_id"))
    found = roads.select("way_id").join(networks, "way_id", "left").select("way_id", F.coalesce("network_id", "way_id").alias("network_id"))
    return found.join(found.groupBy("network_id").agg(F.count("*").alias("n_ways")), "network_id").select("way_id", "network_id", "n_ways")
