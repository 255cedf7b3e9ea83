"""Property-graph projection of the hierarchy: admin and road vertices, HAS_CHILD and
IN_ADMIN edges, and traversals over the admin tree.

A vertex is keyed by ``(kind, osm_id)``; admin units and roads are unique separately.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasweave.functions.text import empty_to_null, null_to_empty
from atlasweave.operators.hierarchy import LEVELS, ROAD_UNIT_COLUMNS, parent_of
from atlasweave.sources.tables import stored

# Edge type stored for each child level, named after the child.
REL_TYPES = {
    "province": "HAS_PROVINCE",
    "city": "HAS_CITY",
    "municipality": "HAS_MUNICIPALITY",
    "neighborhood": "HAS_NEIGHBORHOOD",
    "locality": "HAS_LOCALITY",
    "bloc": "HAS_BLOC",
}
# Vertex label for each hierarchy level.
LEVEL_LABELS = {2: "Country", 4: "Province", 6: "City", 7: "Municipality", 8: "Neighborhood", 9: "Locality", 10: "Bloc"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def admin_nodes(levels: dict[str, DataFrame]) -> DataFrame:
    """Every row of every level table: ``(id, name, hierarchy_level, type)``; NULL name as ''."""
    return _union(
        [
            levels[s.name].select("id", null_to_empty("name").alias("name"), "hierarchy_level", F.lit(s.name).alias("type"))
            for s in LEVELS
        ]
    )


def admin_edges(levels: dict[str, DataFrame]) -> DataFrame:
    """One ``(parent_id, child_id, rel_type)`` row per level row with a non-NULL direct parent."""
    frames = []
    for s in LEVELS[1:]:
        pcol = parent_of(s).id_column
        frames.append(
            levels[s.name]
            .where(F.col(pcol).isNotNull())
            .select(F.col(pcol).alias("parent_id"), F.col("id").alias("child_id"), F.lit(REL_TYPES[s.name]).alias("rel_type"))
        )
    return _union(frames)


def road_nodes(road: DataFrame) -> DataFrame:
    """``(id, name, ref, highway)`` of every road row, NULL text as ''."""
    return road.select("id", *[null_to_empty(c).alias(c) for c in ("name", "ref", "highway")])


def road_admin_edges(road: DataFrame) -> DataFrame:
    """``(road_id, admin_osm_id)``: the deepest non-NULL unit of each road, bloc first."""
    return (
        road.select(F.col("id").alias("road_id"), F.coalesce(*[F.col(c) for c in ROAD_UNIT_COLUMNS]).alias("admin_osm_id"))
        .where(F.col("admin_osm_id").isNotNull())
    )


def merge_admin_vertices(nodes: DataFrame) -> DataFrame:
    """One admin vertex per id: properties from its deepest row, labels from all its rows.

    ``''`` names become NULL; labels are 'Admin' plus one label per level the id has.
    """
    label = F.create_map(*[x for k, v in LEVEL_LABELS.items() for x in (F.lit(k), F.lit(v))])[F.col("hierarchy_level")]
    return (
        nodes.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("osm_id"))
        .agg(
            F.max_by(F.struct("name", "hierarchy_level", "type"), F.col("hierarchy_level")).alias("top"),
            F.collect_set(label).alias("_labels"),
        )
        .select(
            "osm_id",
            F.array_sort(F.array_union(F.array(F.lit("Admin")), F.col("_labels"))).alias("labels"),
            empty_to_null(F.col("top.name")).alias("name"),
            F.col("top.hierarchy_level").alias("hierarchy_level"),
            F.col("top.type").alias("type"),
        )
    )


def merge_child_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Distinct HAS_CHILD edges whose two ends are admin vertices; self-loops stay."""
    ids = vertices.select(F.col("osm_id").alias("_id"))
    return (
        edges.join(ids, F.col("parent_id") == F.col("_id"), "left_semi")
        .join(ids, F.col("child_id") == F.col("_id"), "left_semi")
        .select(F.col("parent_id").alias("src"), F.col("child_id").alias("dst"), F.lit("HAS_CHILD").alias("relationship"), F.col("rel_type").alias("type"))
        .distinct()
    )


def merge_road_vertices(nodes: DataFrame) -> DataFrame:
    """One road vertex per id, '' text as NULL."""
    return (
        nodes.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("osm_id"))
        .agg(F.max(F.struct("name", "ref", "highway")).alias("v"))
        .select("osm_id", *[empty_to_null(F.col(f"v.{c}")).alias(c) for c in ("name", "ref", "highway")])
    )


def merge_road_edges(edges: DataFrame, road_vertices: DataFrame, admin_vertices: DataFrame) -> DataFrame:
    """Distinct IN_ADMIN edges whose road and admin ends both exist."""
    return (
        edges.join(road_vertices.select(F.col("osm_id").alias("road_id")), "road_id", "left_semi")
        .join(admin_vertices.select(F.col("osm_id").alias("admin_osm_id")), "admin_osm_id", "left_semi")
        .select(F.col("road_id").alias("src"), F.col("admin_osm_id").alias("dst"), F.lit("IN_ADMIN").alias("relationship"))
        .distinct()
    )


def graph_vertices(admin_vertices: DataFrame, road_vertices: DataFrame) -> DataFrame:
    """The stored vertex table: admin and road vertices keyed by ``(kind, osm_id)``."""
    admins = admin_vertices.select(
        F.lit("admin").alias("kind"),
        "osm_id",
        "labels",
        "name",
        "hierarchy_level",
        "type",
        F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("string").alias("highway"),
    )
    roads = road_vertices.select(
        F.lit("road").alias("kind"),
        "osm_id",
        F.array(F.lit("Road")).alias("labels"),
        "name",
        F.lit(None).cast("int").alias("hierarchy_level"),
        F.lit(None).cast("string").alias("type"),
        "ref",
        "highway",
    )
    return admins.unionByName(roads)


def graph_edges(child_edges: DataFrame, road_edges: DataFrame) -> DataFrame:
    """The stored edge table: ``(src_kind, src, dst_kind, dst, relationship, type)``."""
    a = child_edges.select(F.lit("admin").alias("src_kind"), "src", F.lit("admin").alias("dst_kind"), "dst", "relationship", "type")
    r = road_edges.select(
        F.lit("road").alias("src_kind"), "src", F.lit("admin").alias("dst_kind"), "dst", "relationship", F.lit(None).cast("string").alias("type")
    )
    return a.unionByName(r)


def _tree_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .distinct()
        .join(vertices.select(F.col("osm_id").alias("src")), "src", "left_semi")
        .join(vertices.select(F.col("osm_id").alias("dst")), "dst", "left_semi")
    )


class CyclicGraphError(ValueError):
    """The child edges run in a circle, so a vertex would be its own ancestor."""


def _reject_cycle(on_cycle: DataFrame) -> None:
    found = on_cycle.take(5)
    if found:
        raise CyclicGraphError(f"edges run in a circle through {[r[0] for r in found]}")


def ancestor_paths(vertices: DataFrame, edges: DataFrame, materialize=stored) -> DataFrame:
    """``(osm_id, root_id, depth, path)``: each vertex's ancestors from the root down.

    Self-loops are ignored and each vertex is expected to have at most one parent. The
    walk goes down from the roots one level per step (a join of the frontier with the
    edges), so it takes as many steps as the tree is deep; ``materialize`` cuts the lineage
    of each step. Edges that run in a circle raise :class:`CyclicGraphError`.
    """
    e = _tree_edges(vertices, edges)
    ids = vertices.select("osm_id").distinct()
    roots = ids.join(e.select(F.col("dst").alias("osm_id")), "osm_id", "left_anti")
    frontier = materialize(roots.select("osm_id", F.array().cast("array<bigint>").alias("path")))
    done = [frontier]
    while True:
        nxt = frontier.join(e, frontier["osm_id"] == e["src"]).select(
            F.col("dst").alias("osm_id"), F.concat(F.col("path"), F.array(F.col("src"))).alias("path")
        )
        nxt = materialize(nxt)
        if nxt.isEmpty():
            break
        _reject_cycle(nxt.where(F.array_contains("path", F.col("osm_id"))))
        done.append(nxt)
        frontier = nxt
    allp = _union(done)
    _reject_cycle(ids.join(allp, "osm_id", "left_anti"))  # no root leads to a circle of its own
    return allp.select(
        "osm_id",
        F.coalesce(F.try_element_at("path", F.lit(1)), F.col("osm_id")).alias("root_id"),
        F.size("path").cast("int").alias("depth"),
        "path",
    )


def descendant_counts(vertices: DataFrame, edges: DataFrame, materialize=stored) -> DataFrame:
    """``(osm_id, descendants, depth)``: reachable vertices below each vertex and the
    longest edge path to one of them.

    Computed as a transitive closure of ``(ancestor, descendant, distance)`` pairs grown
    one edge per step, keeping the longest distance per pair, so it also holds when a
    vertex is reachable along several paths. Self-loops are ignored; longer circles raise
    :class:`CyclicGraphError`.
    """
    e = _tree_edges(vertices, edges)
    reach = materialize(e.select(F.col("src").alias("a"), F.col("dst").alias("d"), F.lit(1).alias("dist")))
    frontier = reach
    while True:
        step = (
            frontier.join(e, frontier["d"] == e["src"])
            .select("a", F.col("dst").alias("d"), (F.col("dist") + 1).alias("dist"))
            .groupBy("a", "d")
            .agg(F.max("dist").alias("dist"))
        )
        # Keep only pairs that are new or got longer.
        better = step.join(reach.withColumnRenamed("dist", "_old"), ["a", "d"], "left").where(
            F.col("_old").isNull() | (F.col("dist") > F.col("_old"))
        ).drop("_old")
        better = materialize(better)
        if better.isEmpty():
            break
        _reject_cycle(better.where("a = d").select("a"))
        reach = materialize(
            reach.unionByName(better).groupBy("a", "d").agg(F.max("dist").alias("dist"))
        )
        frontier = better
    per = reach.groupBy(F.col("a").alias("osm_id")).agg(
        F.count(F.lit(1)).alias("descendants"), F.max("dist").cast("int").alias("depth")
    )
    return (
        vertices.select("osm_id")
        .distinct()
        .join(per, "osm_id", "left")
        .select("osm_id", F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants"), F.coalesce("depth", F.lit(0)).alias("depth"))
    )
