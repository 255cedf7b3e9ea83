"""Import, validation and refresh over a few elements made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from atlasweave.operators.history import element_changes_between, element_violations, validation_summary
from atlasweave.plans.importer import import_extract
from atlasweave.plans.refresh import full_refresh
from atlasweave.schema import NODES, RELATIONS, WAYS

WHEN = datetime(2024, 6, 1, 23, 30, tzinfo=timezone.utc)


def node(i, lon, lat, tags=None, version=1, visible=True):
    return (i, version, WHEN, visible, lon, lat, tags)


def way(i, refs, tags=None, version=1):
    return (i, version, WHEN, True, refs, tags)


def boundary(i, members, level="2", **tags):
    return (i, 1, WHEN, True, [("way", m, "outer") for m in members], {"boundary": "administrative", "admin_level": level, **tags})


def elements(spark, nodes, ways, relations):
    return tuple(spark.createDataFrame(rows, schema) for rows, schema in ((nodes, NODES), (ways, WAYS), (relations, RELATIONS)))


@pytest.fixture()
def country(spark):
    corners = [node(k, *at) for k, at in enumerate([(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.5, 0.2), (0.5, 0.6)])]
    places = [node(10, 0.5, 0.5, {"place": "town", "name": "mid"}), node(11, None, None, {"place": "town"})]
    ways = [way(1, [0, 1, 2]), way(2, [0, 3, 2]), way(3, [4, 4, 5], {"highway": "path", "name": "lane"}), way(4, [4, 99], {"highway": "path"})]
    ways += [way(5, [0, 1, 2, 0], {"place": "farm"}), way(6, [0, 1, 0], {"place": "farm"})]
    relations = [boundary(1, [1, 2], name="Land"), boundary(2, [1]), boundary(3, [1, 2], "x"), boundary(4, [1, 77])]
    return elements(spark, corners + places, ways, relations)


def test_import_writes_and_rejects(spark, country, scratch):
    assert {tuple(r) for r in import_extract(spark, *country, scratch).collect()} == {("osm_boundaries", 1), ("osm_roads", 1), ("osm_places", 2)}
    land = spark.read.parquet(f"{scratch}/osm_boundaries").first()
    assert (land["id"], land["hierarchy_level"], land["name"]) == (-(10**17) - 1, 2, "Land")
    assert {r["id"] for r in spark.read.parquet(f"{scratch}/osm_places").collect()} == {10, -5}
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/import_rejects").collect()} == {
        ("relation", 2, "no_area"),
        ("relation", 3, "bad_level"),
        ("relation", 4, "no_area"),
        ("way", 4, "no_line"),
        ("way", 6, "no_area"),
        ("node", 11, "no_point"),
    }


def test_refresh_follows_its_input_and_resumes(spark, country, scratch):
    def run(tables, **how):
        return {r["item"]: r["cnt"] for r in full_refresh(spark, *tables, scratch, **how).collect()}

    first = run(country)
    assert len(first) == 15 and first["country"] == first["road"] == 1 and first["osm_places"] == 2
    assert run(country) == first
    empty = tuple(t.limit(0) for t in country)
    assert set(run(empty, stop_after="import").values()) == {0}
    marker = spark.read.parquet(f"{scratch}/_steps/import").first()["run"]
    assert set(run(empty).values()) == {0}
    assert spark.read.parquet(f"{scratch}/_steps/graph").first()["run"] == marker  # the stopped run went on
    assert run(country) == first


def test_conflicting_versions_and_dangling_refs(spark):
    nodes = [node(1, 0.0, 0.0), node(1, 0.0, 0.0), node(2, 0.0, None), node(2, None, 0.0), node(3, 200.0, 95.0)]
    ways = [way(1, [1, 2], {}), way(1, [1, 2], None), way(2, [1, 50]), way(2, [1, 50]), way(3, [1])]
    relations = [boundary(1, [1]), boundary(2, [60])]
    found = validation_summary(element_violations(*elements(spark, nodes, ways, relations)))
    assert {tuple(r) for r in found.collect()} == {
        ("osm_nodes", "version_conflict", 2),
        ("osm_nodes", "null_location", 2),
        ("osm_nodes", "lon_out_of_range", 1),
        ("osm_nodes", "lat_out_of_range", 1),
        ("osm_ways", "version_conflict", 2),
        ("osm_ways", "dangling_ref", 2),
        ("osm_ways", "short_way", 1),
        ("osm_relations", "dangling_ref", 1),
    }


def test_times_are_utc_in_any_session(spark, country):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert element_changes_between(*country, "2024-06-01 23:29:59", "2024-06-01 23:30:00").where(F.col("change") == "created").count() == 18
        assert element_changes_between(*country, "2024-06-01 23:30:00", "2025-01-01").count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
