"""The import job: element history to the raw boundary, road and place tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasweave.functions.geometry import bbox
from atlasweave.operators import elements as E
from atlasweave.operators.rings import relation_areas
from atlasweave.sources.pbf import element_tables, read_elements
from atlasweave.sources.tables import stored

RAW_TABLES = ("osm_boundaries", "osm_roads", "osm_places")


@dataclass
class Extract:
    """Current elements and the geometry built from them."""

    nodes: DataFrame
    ways: DataFrame
    relations: DataFrame
    points: DataFrame
    lines: DataFrame
    areas: DataFrame
    relation_areas: DataFrame


def current_elements(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    return E.latest_versions(nodes), E.latest_versions(ways), E.latest_versions(relations)


def build_extract(nodes: DataFrame, ways: DataFrame, relations: DataFrame, crs: int = 3857) -> Extract:
    """Current elements, points, lines and areas, each stored once.

    Lines are built only for ways the tables use: roads, places and members of
    administrative relations. Other ways (buildings and the like) are never resolved,
    which keeps the way-node join proportional to what is extracted.
    """
    cn, cw, cr = (stored(df) for df in current_elements(nodes, ways, relations))
    pts = stored(E.node_points(cn, crs))
    admin = E.admin_relations(cr)
    t = F.col("tags")
    tagged = cw.where(t["highway"].isNotNull() | t["place"].isNotNull()).select("id")
    members = admin.select(F.explode("members").alias("m")).where(F.col("m.type") == "way").select(F.col("m.ref").alias("id"))
    needed = tagged.unionByName(members).distinct()
    lines = stored(E.way_lines(cw.join(needed, "id", "left_semi"), pts))
    areas = stored(E.way_areas(lines))
    rareas = stored(relation_areas(admin.drop("readable", "level"), lines))
    return Extract(cn, cw, cr, pts, lines, areas, rareas)


def extract_tables(x: Extract) -> dict[str, DataFrame]:
    """The three raw feature tables of an extract."""
    places = E.extract_place_nodes(x.nodes, x.points).unionByName(E.extract_place_ways(x.ways, x.areas))
    return {
        "osm_boundaries": E.extract_boundaries(x.relations, x.relation_areas),
        "osm_roads": E.extract_roads(x.ways, x.lines),
        "osm_places": places,
    }


def rejects(x: Extract) -> DataFrame:
    return E.import_rejects(x.nodes, x.ways, x.relations, x.points, x.lines, x.areas, x.relation_areas)


def import_extract(
    spark: SparkSession,
    nodes: DataFrame,
    ways: DataFrame,
    relations: DataFrame,
    target: str,
    crs: int = 3857,
) -> DataFrame:
    """Write ``osm_boundaries``, ``osm_roads``, ``osm_places`` and ``import_rejects`` under
    ``target`` (replacing earlier copies) and return ``(table, cnt)`` read back.

    Every output is a pure function of the input, so a rerun, or a run restarted after a
    stop, overwrites the tables with the same rows.
    """
    x = build_extract(nodes, ways, relations, crs)
    for name, df in extract_tables(x).items():
        df.write.mode("overwrite").parquet(f"{target}/{name}")
    rejects(x).write.mode("overwrite").parquet(f"{target}/import_rejects")
    frames = [
        spark.read.parquet(f"{target}/{n}").agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(n).alias("table"), "cnt")
        for n in RAW_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def import_file(spark: SparkSession, path: str, target: str, crs: int = 3857) -> DataFrame:
    """Read the map extract at ``path`` and write the raw tables under ``target``.

    A missing file raises ``FileNotFoundError`` before anything is replaced. Returns one
    row per row written: ``table``, ``id``, the raw ``name`` and the extent of the geometry.
    """
    elements = stored(read_elements(spark, path))
    import_extract(spark, *element_tables(elements), target, crs)
    frames = []
    for name in RAW_TABLES:
        box = bbox("geom")
        extent = [box[side].alias(column) for side, column in (("minx", "min_x"), ("miny", "min_y"), ("maxx", "max_x"), ("maxy", "max_y"))]
        frames.append(spark.read.parquet(f"{target}/{name}").select(F.lit(name).alias("table"), "id", "name", *extent))
    return frames[0].unionByName(frames[1]).unionByName(frames[2])
