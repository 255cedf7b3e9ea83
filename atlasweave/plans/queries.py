"""Named queries over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

Shared intermediate results (distinct units with anchors, the level tables, the rebuilt
domain tables) are stored once per session and folder, in the session's shared
workspace, and reused by every query that reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasweave.functions.geometry import line_anchor
from atlasweave.functions.text import normalize_name
from atlasweave.operators import addresses, analytics, elements, graph, hierarchy, quality
from atlasweave.operators.coverage import unit_coverage
from atlasweave.operators.rings import relation_areas
from atlasweave.operators.spatial import containment_left, containment_pairs
from atlasweave.plans import rebuild
from atlasweave.sources.tables import fresh_workspace, read_table, stored, table_path

_MEMO: dict[tuple, object] = {}


def _files(spark: SparkSession, path: str) -> tuple:
    """Name, size and time of every file under a path, by whatever file system holds it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(where, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def clear_cache() -> None:
    """Forget the shared intermediate tables, so the next query builds them again."""
    _MEMO.clear()


def _memo(spark: SparkSession, folder: str, what: str, make, reads: tuple[str, ...] = ("osm_boundaries",)):
    """The result kept for this session and folder, made anew once a table it reads has changed."""
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), what)
    state = tuple(_files(spark, table_path(folder, t)) for t in reads)
    if key not in _MEMO or _MEMO[key][0] != state:
        _MEMO[key] = (state, make())
    return _MEMO[key][1]


def boundaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "osm_boundaries")


def roads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "osm_roads")


def places(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "osm_places")


def units(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw boundaries with their area anchors, stored."""
    return _memo(spark, folder, "units", lambda: stored(hierarchy.distinct_units(boundaries(spark, folder))))


def unit_index(spark: SparkSession, folder: str):
    """Containment index over the distinct raw units (materialised once)."""
    return _memo(spark, folder, "unit_index", lambda: hierarchy.unit_index(units(spark, folder)))


def unit_links(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-in-unit pairs of the raw units, stored."""
    return _memo(
        spark, folder, "unit_links", lambda: stored(hierarchy.unit_links(units(spark, folder), unit_index(spark, folder)))
    )


def levels_all(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Level tables keeping one row per matching parent row (stored)."""
    return _memo(
        spark,
        folder,
        "levels_all",
        lambda: hierarchy.build_levels(
            units(spark, folder), "all", materialize=lambda _n, df: stored(df), links=unit_links(spark, folder)
        ),
    )


def domain_levels(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The seven level tables as the rebuild job builds them; the roads are not read."""
    return _memo(
        spark,
        folder,
        "domain_levels",
        lambda: hierarchy.build_levels(
            units(spark, folder), "first", materialize=lambda _n, df: stored(df), links=unit_links(spark, folder)
        ),
    )


def domain(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The eight domain tables: the level tables and the roads attached to them."""
    levels = domain_levels(spark, folder)
    road = _memo(
        spark,
        folder,
        "domain_road",
        lambda: stored(hierarchy.attach_roads(roads(spark, folder), levels, "first", index=unit_index(spark, folder))),
        reads=("osm_boundaries", "osm_roads"),
    )
    return {**levels, "road": road}


def domain_attributes(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The eight domain tables without geometries, for jobs that write none.

    Containment is tested as for :func:`domain`; the areas and lines just do not travel on
    with the rows.
    """

    def make() -> dict[str, DataFrame]:
        own = units(spark, folder)
        bare = own.withColumn("geom", F.lit(None).cast(own.schema["geom"].dataType))
        levels = hierarchy.build_levels(bare, "first", materialize=lambda _n, df: stored(df), links=unit_links(spark, folder))
        road = hierarchy.attach_roads(roads(spark, folder), levels, "first", index=unit_index(spark, folder))
        return {**{n: df.drop("geom") for n, df in levels.items()}, "road": stored(road.drop("geom"))}

    return _memo(spark, folder, "domain_attributes", make, reads=("osm_boundaries", "osm_roads"))


def domain_address(spark: SparkSession, folder: str) -> DataFrame:
    return addresses.address_units(domain_levels(spark, folder))


# --- projections and anchors -------------------------------------------------------


def q_normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    return boundaries(spark, folder).select("id", "name").dropDuplicates(["id"]).select("id", normalize_name("name").alias("name"))


def q_named_roads(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.named_roads(roads(spark, folder)).drop("geom")


def q_area_anchors(spark: SparkSession, folder: str) -> DataFrame:
    return units(spark, folder).select("id", F.col("ax").alias("x"), F.col("ay").alias("y"))


def q_line_anchors(spark: SparkSession, folder: str, fraction: float = 0.5) -> DataFrame:
    # Repeated rows are equal, so two numbers per row are shuffled instead of its geometry.
    r = roads(spark, folder).select("id", line_anchor("geom", fraction).alias("a")).select("id", "a.x", "a.y")
    return r.dropDuplicates(["id"])


# --- containment joins -------------------------------------------------------------


def q_containment_join(spark: SparkSession, folder: str) -> DataFrame:
    pts = q_line_anchors(spark, folder).withColumnRenamed("id", "road_id")
    u = units(spark, folder)
    pairs = containment_pairs(pts, u.select(F.col("id").alias("boundary_id"), "geom"), ["road_id"], ["boundary_id"])
    return pairs.join(u.select(F.col("id").alias("boundary_id"), "hierarchy_level"), "boundary_id").select(
        "road_id", "boundary_id", "hierarchy_level"
    )


def q_containment_left_join(spark: SparkSession, folder: str) -> DataFrame:
    loc = analytics.place_locations(places(spark, folder)).select(F.col("id").alias("place_id"), "x", "y")
    areas = units(spark, folder).where(F.col("hierarchy_level") == 9).select(F.col("id").alias("boundary_id"), "geom")
    return containment_left(loc, areas, ["place_id"], ["boundary_id"])


def q_containment_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    return quality.containment_anti_join(units(spark, folder), unit_links(spark, folder))


# --- level tables (every matching parent kept) ---------------------------------------


def q_build_country(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.build_country(boundaries(spark, folder).dropDuplicates(["id"]))


def q_build_province(spark: SparkSession, folder: str) -> DataFrame:
    return levels_all(spark, folder)["province"]


def q_build_city(spark: SparkSession, folder: str) -> DataFrame:
    return levels_all(spark, folder)["city"]


def q_build_municipality(spark: SparkSession, folder: str) -> DataFrame:
    return levels_all(spark, folder)["municipality"]


def q_build_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    return levels_all(spark, folder)["neighborhood"]


def q_build_locality(spark: SparkSession, folder: str) -> DataFrame:
    return levels_all(spark, folder)["locality"]


def q_build_bloc(spark: SparkSession, folder: str) -> DataFrame:
    return levels_all(spark, folder)["bloc"]


def q_mirror_units(spark: SparkSession, folder: str) -> DataFrame:
    upper = hierarchy.distinct_units(boundaries(spark, folder).where("hierarchy_level IN (2, 4)"))
    return hierarchy.mirror_units(hierarchy.build_levels(upper, "all", upto="province")["province"])


def q_attach_roads(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.attach_roads(roads(spark, folder), levels_all(spark, folder), "all", index=unit_index(spark, folder))


# --- whole rebuild and views ---------------------------------------------------------


def q_rebuild_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    target = fresh_workspace(spark, "rebuild")
    return rebuild.rebuild_hierarchy(spark, boundaries(spark, folder), roads(spark, folder), target)


def q_address_units(spark: SparkSession, folder: str) -> DataFrame:
    return domain_address(spark, folder)


def q_address_units_flat(spark: SparkSession, folder: str) -> DataFrame:
    return addresses.address_units_flat(domain_address(spark, folder))


def q_validate_addresses(spark: SparkSession, folder: str, given: DataFrame | None = None) -> DataFrame:
    """Check ``given`` addresses, by default the raw names of every locality and its province."""
    if given is None:
        u = units(spark, folder)
        provinces = u.where("hierarchy_level = 4").select(F.col("id").alias("parent_id"), F.col("name").alias("province"))
        around = unit_links(spark, folder).join(provinces, "parent_id").groupBy("id").agg(F.min_by("province", "parent_id").alias("province"))
        localities = u.where("hierarchy_level = 9").select("id", F.col("name").alias("locality"))
        given = localities.join(around, "id", "left").withColumnRenamed("id", "address_id")
    return addresses.validate_addresses(given, domain_address(spark, folder))


def q_hierarchy_sample(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return addresses.hierarchy_sample(domain_address(spark, folder), n)


# --- checks --------------------------------------------------------------------------


def q_level_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return quality.level_histogram(boundaries(spark, folder))


def q_table_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_sizes(domain(spark, folder))


def q_containment_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.containment_audit(domain_levels(spark, folder), units(spark, folder), unit_links(spark, folder))


def q_check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    tables = {**levels_all(spark, folder), "road": q_attach_roads(spark, folder)}
    return quality.check_unique_keys(tables)


def q_dropped_units(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dropped_units(units(spark, folder), domain_levels(spark, folder), unit_links(spark, folder))


def q_ambiguous_parents(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ambiguous_parents(units(spark, folder), levels_all(spark, folder), unit_links(spark, folder))


def q_road_chain_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = domain(spark, folder)
    return quality.road_chain_gaps(t["road"], t)


def q_duplicate_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_raw_rows(
        {n: read_table(spark, folder, n).select("id") for n in ("osm_boundaries", "osm_roads", "osm_places")}
    )


def q_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    from atlasweave.plans.checks import quality_report

    return quality_report(boundaries(spark, folder), domain(spark, folder), units(spark, folder), unit_links(spark, folder))


# --- graph ---------------------------------------------------------------------------


def q_admin_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return graph.admin_nodes(domain_levels(spark, folder))


def q_admin_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.admin_edges(domain_levels(spark, folder))


def q_road_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return graph.road_nodes(domain(spark, folder)["road"])


def q_road_admin_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.road_admin_edges(domain(spark, folder)["road"])


def q_merge_admin_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return graph.merge_admin_vertices(q_admin_nodes(spark, folder))


def q_merge_child_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.merge_child_edges(q_admin_edges(spark, folder), q_merge_admin_vertices(spark, folder))


def q_merge_road_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return graph.merge_road_vertices(q_road_nodes(spark, folder))


def q_merge_road_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.merge_road_edges(
        q_road_admin_edges(spark, folder), q_merge_road_vertices(spark, folder), q_merge_admin_vertices(spark, folder)
    )


def _admin_graph(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    v = stored(q_merge_admin_vertices(spark, folder))
    e = stored(q_merge_child_edges(spark, folder))
    return v, e


def q_admin_ancestor_paths(spark: SparkSession, folder: str) -> DataFrame:
    v, e = _admin_graph(spark, folder)
    return graph.ancestor_paths(v, e, materialize=stored)


def q_admin_descendant_counts(spark: SparkSession, folder: str) -> DataFrame:
    v, e = _admin_graph(spark, folder)
    return graph.descendant_counts(v, e, materialize=stored)


# --- analytics -----------------------------------------------------------------------


def q_roads_per_unit(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.roads_per_unit(domain(spark, folder)["road"])


def q_road_length_per_province(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.road_length_per_province(domain(spark, folder)["road"])


def q_highway_mix_per_city(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.highway_mix_per_city(domain(spark, folder)["road"])


def q_route_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.route_summary(roads(spark, folder))


def q_unit_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return unit_coverage(domain_levels(spark, folder))


def q_road_networks(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.road_networks(current_elements(spark, folder, "osm_ways"))


def q_unit_area_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.unit_area_stats(domain_levels(spark, folder))


def q_roads_per_grid_cell(spark: SparkSession, folder: str, size: float = 10000.0) -> DataFrame:
    return analytics.roads_per_grid_cell(roads(spark, folder), size)


def q_approx_distinct_names_per_level(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_names_per_level(boundaries(spark, folder))


def q_approx_vertex_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_vertex_quantiles(boundaries(spark, folder))


def q_place_admin_lookup(spark: SparkSession, folder: str) -> DataFrame:
    lv = domain_levels(spark, folder)
    labels = addresses.address_units_flat(domain_address(spark, folder))
    return analytics.place_admin_lookup(places(spark, folder), lv, labels, unit_index(spark, folder))


def q_nearest_street(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.nearest_street(places(spark, folder), roads(spark, folder))


def q_admin_select_lists(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.admin_select_lists(domain_levels(spark, folder))


# --- element history and import ------------------------------------------------------


def element_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_table(spark, folder, n) for n in ("osm_nodes", "osm_ways", "osm_relations"))


def current_elements(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return _memo(
        spark,
        folder,
        f"current {table}",
        lambda: stored(elements.latest_versions(read_table(spark, folder, table))),
        reads=(table,),
    )


def node_points(spark: SparkSession, folder: str) -> DataFrame:
    return _memo(
        spark,
        folder,
        "node_points",
        lambda: stored(elements.node_points(current_elements(spark, folder, "osm_nodes"))),
        reads=("osm_nodes",),
    )


def way_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all current ways; relations are not read."""
    return _memo(
        spark,
        folder,
        "way_lines",
        lambda: stored(elements.way_lines(current_elements(spark, folder, "osm_ways"), node_points(spark, folder))),
        reads=("osm_nodes", "osm_ways"),
    )


def relation_polygons(spark: SparkSession, folder: str) -> DataFrame:
    return _memo(
        spark,
        folder,
        "relation_areas",
        lambda: stored(relation_areas(current_elements(spark, folder, "osm_relations"), way_lines(spark, folder))),
        reads=("osm_nodes", "osm_ways", "osm_relations"),
    )


def q_latest_elements(spark: SparkSession, folder: str) -> DataFrame:
    return elements.latest_elements(*element_tables(spark, folder))


def q_node_points(spark: SparkSession, folder: str) -> DataFrame:
    return node_points(spark, folder)


def q_way_lines(spark: SparkSession, folder: str) -> DataFrame:
    return way_lines(spark, folder)


def q_way_areas(spark: SparkSession, folder: str) -> DataFrame:
    return elements.way_areas(way_lines(spark, folder))


def q_relation_areas(spark: SparkSession, folder: str) -> DataFrame:
    return relation_polygons(spark, folder)


def q_extract_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    return elements.extract_boundaries(current_elements(spark, folder, "osm_relations"), relation_polygons(spark, folder))


def q_extract_roads(spark: SparkSession, folder: str) -> DataFrame:
    return elements.extract_roads(current_elements(spark, folder, "osm_ways"), way_lines(spark, folder))


def q_extract_place_ways(spark: SparkSession, folder: str) -> DataFrame:
    return elements.extract_place_ways(current_elements(spark, folder, "osm_ways"), q_way_areas(spark, folder))


def q_extract_place_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return elements.extract_place_nodes(current_elements(spark, folder, "osm_nodes"), node_points(spark, folder))


def q_extract_places(spark: SparkSession, folder: str) -> DataFrame:
    return q_extract_place_nodes(spark, folder).unionByName(q_extract_place_ways(spark, folder))


def q_import_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return elements.import_rejects(
        *[current_elements(spark, folder, t) for t in ("osm_nodes", "osm_ways", "osm_relations")],
        node_points(spark, folder),
        way_lines(spark, folder),
        q_way_areas(spark, folder),
        relation_polygons(spark, folder),
    )


def q_import_extract(spark: SparkSession, folder: str) -> DataFrame:
    from atlasweave.plans.importer import import_extract

    return import_extract(spark, *element_tables(spark, folder), fresh_workspace(spark, "import"))


def q_validate_elements(spark: SparkSession, folder: str) -> DataFrame:
    from atlasweave.operators.history import element_violations, validation_summary

    quarantine = fresh_workspace(spark, "quarantine")
    element_violations(*element_tables(spark, folder)).write.mode("overwrite").parquet(quarantine)
    return validation_summary(spark.read.parquet(quarantine))


def q_element_changes_between(
    spark: SparkSession, folder: str, t1: str = "2024-01-01 00:00:00", t2: str = "2025-01-01 00:00:00"
) -> DataFrame:
    from atlasweave.operators.history import element_changes_between

    return element_changes_between(*element_tables(spark, folder), t1, t2)


def q_upsert_elements(spark: SparkSession, folder: str, cut: str = "2024-01-01 00:00:00") -> DataFrame:
    from atlasweave.operators.history import element_versions, merge_snapshot, newest_per_element, utc_time

    rows = element_versions(*element_tables(spark, folder))
    ts_cut = utc_time(cut)
    base = fresh_workspace(spark, "snapshot")
    newest_per_element(rows.where(F.col("ts") < ts_cut)).write.mode("overwrite").parquet(f"{base}/v0")
    merged = merge_snapshot(spark.read.parquet(f"{base}/v0"), rows.where(F.col("ts") >= ts_cut))
    merged.write.mode("overwrite").parquet(f"{base}/v1")
    return spark.read.parquet(f"{base}/v1").where("visible").select("type", "id", "version", "ts")


# --- graph job, sinks and the end-to-end refresh ------------------------------------


def q_build_graph(spark: SparkSession, folder: str) -> DataFrame:
    from atlasweave.plans.graph_job import build_graph

    return build_graph(spark, domain_attributes(spark, folder), fresh_workspace(spark, "graph"))


def q_write_graph_csv(spark: SparkSession, folder: str) -> DataFrame:
    from atlasweave.plans.graph_job import export_frames
    from atlasweave.sources.graph_csv import count_data_rows, write_graph_csv

    out = fresh_workspace(spark, "graph_csv")
    write_graph_csv(export_frames(domain_attributes(spark, folder)), out)
    return count_data_rows(spark, out)


def q_read_graph_csv(spark: SparkSession, folder: str) -> DataFrame:
    from atlasweave.plans.graph_job import export_frames
    from atlasweave.sources.graph_csv import read_admin_nodes, write_graph_csv

    out = fresh_workspace(spark, "graph_csv")
    write_graph_csv(export_frames(domain_attributes(spark, folder)), out)
    return read_admin_nodes(spark, out)


def q_replace_graph(spark: SparkSession, folder: str) -> DataFrame:
    from atlasweave.plans.graph_job import replace_graph

    av = q_merge_admin_vertices(spark, folder)
    rv = q_merge_road_vertices(spark, folder)
    v, _e = replace_graph(
        spark,
        graph.graph_vertices(av, rv),
        graph.graph_edges(q_merge_child_edges(spark, folder), q_merge_road_edges(spark, folder)),
        fresh_workspace(spark, "graph_store"),
    )
    return v


def q_publish_domain_tables(spark: SparkSession, folder: str, database: str = "atlas_published") -> DataFrame:
    from atlasweave.sources.catalog import publish_tables

    return publish_tables(spark, domain(spark, folder), database, location=fresh_workspace(spark, "catalog", database))


def q_dump_tables(spark: SparkSession, folder: str) -> DataFrame:
    from atlasweave.sources.catalog import dump_tables

    tables = {n: read_table(spark, folder, n) for n in ("osm_boundaries", "osm_roads", "osm_places")}
    tables.update(domain(spark, folder))
    return dump_tables(spark, tables, fresh_workspace(spark, "dump"))


def q_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    from atlasweave.plans.refresh import full_refresh

    return full_refresh(spark, *element_tables(spark, folder), fresh_workspace(spark, "refresh"))
