"""Queries over a hierarchy small enough to work out by hand."""

from __future__ import annotations

import pytest

from atlasweave.operators import addresses, analytics, graph
from atlasweave.plans.graph_job import build_graph, replace_graph
from atlasweave.schema import GEOM
from atlasweave.sources.catalog import dump_tables, publish_tables

# Province 2 is also the city of that name; locality 6 hangs below a neighbourhood that is absent.
LEVELS = {
    "country": ("id long, name string, hierarchy_level int", [(1, "congo", 2)]),
    "province": ("id long, name string, hierarchy_level int, country_id long", [(2, "kinshasa", 4, 1), (3, None, 4, 1)]),
    "city": ("id long, name string, hierarchy_level int, province_id long, country_id long", [(2, "kinshasa", 6, 2, 1)]),
    "municipality": ("id long, name string, hierarchy_level int, city_id long", [(4, "gombe", 7, 2)]),
    "neighborhood": ("id long, name string, hierarchy_level int, municipality_id long", [(5, "", 8, 4)]),
    "locality": (
        "id long, name string, hierarchy_level int, neighborhood_id long, municipality_id long, city_id long, province_id long, country_id long",
        [(6, "croix", 9, 99, 4, 2, 2, 1), (7, "fleuve", 9, 5, 4, 2, 2, 1), (8, None, 9, None, None, None, 3, 1)],
    ),
    "bloc": ("id long, name string, hierarchy_level int, locality_id long", [(9, "a", 10, 7), (10, "b", 10, None)]),
}
ROADS = [(20, "av. x", "", None, None, 7, 5, 4, 2, 2, 1), (21, "", "rn1", "trunk", None, None, None, None, None, 3, 1), (22, None, None, "path", *[None] * 7)]
ROAD_COLUMNS = (
    "id long, name string, ref string, highway string, bloc_id long, locality_id long, neighborhood_id long, "
    "municipality_id long, city_id long, province_id long, country_id long"
)


@pytest.fixture(scope="module")
def tables(spark):
    levels = {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in LEVELS.items()}
    return {**levels, "road": spark.createDataFrame(ROADS, ROAD_COLUMNS)}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_addresses(tables):
    units = addresses.address_units(tables)
    assert rows(units) == [
        (6, "croix", None, None, 4, "gombe", 2, "kinshasa", 2, "kinshasa", 1, "congo"),
        (7, "fleuve", 5, "", 4, "gombe", 2, "kinshasa", 2, "kinshasa", 1, "congo"),
        (8, None, None, None, None, None, None, None, 3, None, 1, "congo"),
    ]
    assert rows(addresses.address_units_flat(units)) == [(6, "croix, kinshasa, kinshasa"), (7, "fleuve, , kinshasa, kinshasa"), (8, "")]
    assert rows(addresses.hierarchy_sample(units, 1)) == [("croix", None, "gombe", "kinshasa", "kinshasa", "congo")]


def test_address_validation(spark, tables):
    twice = spark.createDataFrame([(k, "twin", "kinshasa") for k in (50, 51)], "locality_id long, locality_name string, province_name string")
    known = addresses.address_units(tables).select(*twice.columns).union(twice)
    asked = [(1, " CROIX ", "Kinshasa"), (2, "croíx", "kinshasa"), (3, "twin", "kinshasa"), (4, None, "kinshasa"), (5, "fleuve", " ")]
    got = addresses.validate_addresses(spark.createDataFrame(asked, "address_id long, locality string, province string"), known)
    assert rows(got) == [(1, 1, "valid", 6), (2, 0, "unknown", None), (3, 2, "ambiguous", None), (4, 0, "unknown", None), (5, 0, "unknown", None)]


def test_places_in_their_deepest_unit(spark):
    def square(x, side):
        ring = [{"x": float(a), "y": float(b)} for a, b in ((x, 0), (x + side, 0), (x + side, side), (x, side), (x, 0))]
        return {"kind": "area", "parts": [[ring]]}

    boundary = f"id long, name string, hierarchy_level int, geom {GEOM.simpleString()}"
    empty = spark.createDataFrame([], boundary)
    levels = {name: empty for name in LEVELS} | {
        "country": spark.createDataFrame([(1, "congo", 2, square(0, 100))], boundary),
        "locality": spark.createDataFrame([(6, "croix", 9, square(10, 10))], boundary),
    }
    at = [(1, "Town ", " A", 15, 5), (2, "town", None, 50, 5), (3, "town", "c", 500, 5)]
    places = [(i, kind, name, {"kind": "point", "parts": [[[{"x": float(x), "y": float(y)}]]]}) for i, kind, name, x, y in at]
    places = spark.createDataFrame(places, f"id long, place string, name string, geom {GEOM.simpleString()}")
    labels = spark.createDataFrame([(6, "croix, kinshasa")], "locality_id long, label string")
    assert rows(analytics.place_admin_lookup(places, levels, labels)) == [
        (1, "town", "a", 6, 9, "croix, kinshasa"),
        (2, "town", None, 1, 2, None),
        (3, "town", "c", None, None, None),
    ]


def test_road_networks(spark):
    highway = {"highway": " Track "}
    ways = [(5, [1, 2], highway), (3, [2, 9], highway), (8, [9, 4, 9], highway), (7, [], highway), (6, [40, 41], highway), (1, [1, 40], {"building": "yes"}), (2, [1], None)]
    got = analytics.road_networks(spark.createDataFrame(ways, "id long, refs array<long>, tags map<string,string>"))
    assert rows(got) == [(3, 3, 3), (5, 3, 3), (6, 6, 1), (7, 7, 1), (8, 3, 3)]


def test_edges_and_merged_graph(tables):
    edges = graph.admin_edges(tables)
    assert rows(edges) == sorted(
        [
            (1, 2, "HAS_PROVINCE"),
            (1, 3, "HAS_PROVINCE"),
            (2, 2, "HAS_CITY"),
            (2, 4, "HAS_MUNICIPALITY"),
            (4, 5, "HAS_NEIGHBORHOOD"),
            (99, 6, "HAS_LOCALITY"),
            (5, 7, "HAS_LOCALITY"),
            (7, 9, "HAS_BLOC"),
        ],
        key=str,
    )
    assert rows(graph.road_admin_edges(tables["road"])) == [(20, 7), (21, 3)]
    vertices = graph.merge_admin_vertices(graph.admin_nodes(tables))
    children = graph.merge_child_edges(edges, vertices)
    assert children.count() == 7  # the edge from the absent neighbourhood is gone
    paths = {r[0]: r[1:] for r in rows(graph.ancestor_paths(vertices, children))}
    assert paths[9] == (1, 5, [1, 2, 4, 5, 7]) and paths[6] == (6, 0, []) and paths[1] == (1, 0, [])
    counts = {r[0]: r[1:] for r in rows(graph.descendant_counts(vertices, children))}
    assert counts == {1: (6, 5), 2: (4, 4), 3: (0, 0), 4: (3, 3), 5: (2, 2), 6: (0, 0), 7: (1, 1), 8: (0, 0), 9: (0, 0), 10: (0, 0)}


def test_select_lists(tables):
    got = {(r["parent_id"], r["rel_type"]): (r["n_children"], r["names"]) for r in analytics.admin_select_lists(tables).collect()}
    assert got[1, "HAS_PROVINCE"] == (2, ["kinshasa"])
    assert got[4, "HAS_NEIGHBORHOOD"] == (1, [])


def test_walks_follow_any_depth_and_refuse_circles(spark):
    from atlasweave.sources.tables import stored

    vertices = spark.range(70).withColumnRenamed("id", "osm_id")
    chain = spark.createDataFrame([(k, k + 1) for k in range(69)], "src long, dst long")
    deepest = graph.ancestor_paths(vertices, chain, materialize=stored).where("osm_id = 69").first()
    assert (deepest["root_id"], deepest["depth"], deepest["path"]) == (0, 69, list(range(69)))
    for circle in ([(1, 2), (2, 3), (3, 1)], [(0, 1), (1, 2), (2, 3), (3, 1)]):
        edges = spark.createDataFrame(circle, "src long, dst long")
        for walk in (graph.ancestor_paths, graph.descendant_counts):
            with pytest.raises(graph.CyclicGraphError):
                walk(vertices.where("osm_id < 4"), edges, materialize=stored).collect()


def test_graph_job_and_stored_graph(spark, tables, scratch):
    assert rows(build_graph(spark, tables, f"{scratch}/job")) == [("Admin", 10), ("HAS_CHILD", 7), ("IN_ADMIN", 2), ("Road", 3)]
    admins = graph.merge_admin_vertices(graph.admin_nodes(tables))
    roads = graph.merge_road_vertices(graph.road_nodes(tables["road"]))
    children = graph.merge_child_edges(graph.admin_edges(tables), admins)
    inside = graph.merge_road_edges(graph.road_admin_edges(tables["road"]), roads, admins)
    for _ in range(2):  # the second graph takes the place of the first
        vertices, edges = replace_graph(spark, graph.graph_vertices(admins, roads), graph.graph_edges(children, inside), f"{scratch}/graph")
        assert (vertices.count(), edges.count()) == (13, 9)
    assert rows(vertices.where("osm_id IN (2, 21)").select("kind", "osm_id", "labels", "name", "ref")) == [
        ("admin", 2, ["Admin", "City", "Province"], "kinshasa", None),
        ("road", 21, ["Road"], None, "rn1"),
    ]


def test_copies_hold_the_same_rows(spark, tables, scratch):
    dump_tables(spark, tables, f"{scratch}/dump").collect()
    publish_tables(spark, tables, "hand_worked", location=f"{scratch}/hand_worked").collect()
    for name, df in tables.items():
        assert rows(spark.table(f"hand_worked.{name}")) == rows(df)
        assert rows(spark.read.schema(df.schema).parquet(f"{scratch}/dump/{name}")) == rows(df)
