"""Whole-job invariants: repeatable rebuilds, a NULL id stopping the rebuild, lossless CSV export, and
containment plans that never fall back to nested loops."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlasweave.operators.quality import DOMAIN_TABLES
from atlasweave.plans import queries as Q
from atlasweave.plans.graph_job import export_frames
from atlasweave.plans.incremental import _road_keys
from atlasweave.plans.rebuild import DuplicateKeyError, read_domain_tables, rebuild_hierarchy
from atlasweave.sources.graph_csv import read_admin_nodes, write_graph_csv
from atlasweave.schema import GEOM
from atlasweave.sources.tables import read_table
from tests.conftest import line


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rebuild_twice_gives_the_same_tables(spark, folder, scratch):
    b, r = read_table(spark, folder, "osm_boundaries"), read_table(spark, folder, "osm_roads")
    rebuild_hierarchy(spark, b, r, f"{scratch}/one").collect()
    rebuild_hierarchy(spark, b, r, f"{scratch}/one").collect()
    rebuild_hierarchy(spark, b, r, f"{scratch}/two").collect()
    one, two = read_domain_tables(spark, f"{scratch}/one"), read_domain_tables(spark, f"{scratch}/two")
    for name in DOMAIN_TABLES:
        assert _same(one[name], two[name]), name


def test_repeated_ids_stop_the_rebuild(spark, folder, scratch):
    b, r = read_table(spark, folder, "osm_boundaries"), read_table(spark, folder, "osm_roads")
    rebuild_hierarchy(spark, b, r, scratch).collect()
    before = read_domain_tables(spark, scratch)["country"].count()
    # A made-up broken input: a copy of one country that has lost its id.
    broken = b.where(F.col("hierarchy_level") == 2).limit(1).withColumn("id", F.lit(None).cast("long"))
    with pytest.raises(DuplicateKeyError):
        rebuild_hierarchy(spark, b.unionByName(broken), r, scratch).collect()
    assert read_domain_tables(spark, scratch)["country"].count() == before


def test_csv_export_reads_back(spark, folder, scratch):
    tables = Q.domain(spark, folder)
    frames = export_frames(tables)
    write_graph_csv(frames, scratch)
    got = read_admin_nodes(spark, scratch)
    want = frames["admin_nodes"].select(
        "id", F.nullif("name", F.lit("")).alias("name"), "hierarchy_level", "type"
    )
    assert _same(got, want)


def test_graph_export_leaves_geometries_behind(spark, folder):
    tables = Q.domain_attributes(spark, folder)
    assert not any("geom" in df.columns for df in tables.values())
    got, want = export_frames(tables), export_frames(Q.domain(spark, folder))
    assert all(_same(got[name], want[name]) for name in want)


def test_containment_plans_use_hash_joins(spark, folder):
    plan = Q.q_containment_join(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan


def test_incremental_state_compares_roads_without_their_lines(spark):
    rings = [line(0, 0, 4, 0, 4, 4), line(0, 0, 4, 0, 4, 5)]
    rows = spark.createDataFrame([(k, "a", "b", "c", g) for k, g in enumerate([*rings, rings[0]])], T.StructType.fromDDL("id long, name string, ref string, highway string").add("geom", GEOM))
    keys = {r["id"]: r for r in _road_keys(rows.unionByName(rows)).collect()}
    assert len(keys) == 3 and "geom" not in keys[0].asDict()
    assert keys[0]["line"] == keys[2]["line"] != keys[1]["line"]
