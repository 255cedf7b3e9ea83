"""The graph job: built tables to admin and road vertices and their edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasweave.operators import graph as G
from atlasweave.operators.hierarchy import LEVEL_NAMES
from atlasweave.sources.graph_csv import write_graph_csv
from atlasweave.sources.tables import stored


class GraphIntegrityError(RuntimeError):
    """A stored graph has a repeated vertex key or an edge with a missing end."""


def export_frames(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four interchange row sets of the built tables."""
    levels = {n: tables[n] for n in LEVEL_NAMES}
    return {
        "admin_nodes": G.admin_nodes(levels),
        "admin_edges": G.admin_edges(levels),
        "roads": G.road_nodes(tables["road"]),
        "road_admin_edges": G.road_admin_edges(tables["road"]),
    }


def merged_graph(frames: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """``(admin vertices, road vertices, child edges, road edges)`` from interchange rows."""
    av = stored(G.merge_admin_vertices(frames["admin_nodes"]))
    rv = stored(G.merge_road_vertices(frames["roads"]))
    ce = G.merge_child_edges(frames["admin_edges"], av)
    re_ = G.merge_road_edges(frames["road_admin_edges"], rv, av)
    return av, rv, ce, re_


def replace_graph(spark: SparkSession, vertices: DataFrame, edges: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``<target>/vertices`` and ``<target>/edges`` after checking that vertex
    keys are unique and every edge has both ends; returns the stored tables."""
    v = stored(vertices)
    e = stored(edges)
    dup = v.groupBy("kind", "osm_id").count().where("count > 1").limit(1).collect()
    if dup:
        raise GraphIntegrityError(f"repeated vertex key {tuple(dup[0])[:2]}")
    keys = v.select("kind", "osm_id")
    dangling = (
        e.join(keys.withColumnRenamed("kind", "src_kind").withColumnRenamed("osm_id", "src"), ["src_kind", "src"], "left_anti")
        .unionByName(
            e.join(keys.withColumnRenamed("kind", "dst_kind").withColumnRenamed("osm_id", "dst"), ["dst_kind", "dst"], "left_anti")
        )
        .limit(1)
        .collect()
    )
    if dangling:
        raise GraphIntegrityError(f"edge with a missing end: {tuple(dangling[0])}")
    v.write.mode("overwrite").parquet(f"{target}/vertices")
    e.write.mode("overwrite").parquet(f"{target}/edges")
    return spark.read.parquet(f"{target}/vertices"), spark.read.parquet(f"{target}/edges")


def build_graph(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Export the interchange CSVs, merge the same rows into a graph and replace the stored
    one. Returns ``(item, cnt)`` for Admin, Road, HAS_CHILD and IN_ADMIN."""
    frames = export_frames(tables)
    write_graph_csv(frames, f"{target}/csv")
    av, rv, ce, re_ = merged_graph(frames)
    v, e = replace_graph(spark, G.graph_vertices(av, rv), G.graph_edges(ce, re_), f"{target}/graph")
    counts = [
        v.where(F.col("kind") == "admin").agg(F.count(F.lit(1)).alias("cnt")).select(F.lit("Admin").alias("item"), "cnt"),
        v.where(F.col("kind") == "road").agg(F.count(F.lit(1)).alias("cnt")).select(F.lit("Road").alias("item"), "cnt"),
        e.where(F.col("relationship") == "HAS_CHILD").agg(F.count(F.lit(1)).alias("cnt")).select(F.lit("HAS_CHILD").alias("item"), "cnt"),
        e.where(F.col("relationship") == "IN_ADMIN").agg(F.count(F.lit(1)).alias("cnt")).select(F.lit("IN_ADMIN").alias("item"), "cnt"),
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
