"""Streaming jobs end where the batch jobs do, also after a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from atlasweave.plans import queries as Q
from atlasweave.sources.tables import read_table
from atlasweave.streaming import jobs as S
from atlasweave.streaming.tables import commit_layer, live_layers, read_newest


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_latest_nodes_survive_a_stop(spark, folder):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Several files, so the stream runs in several micro-batches.
    read_table(spark, folder, "osm_nodes").repartition(5).write.parquet(f"{base}/in")
    args = (spark, f"{base}/in", f"{base}/table", f"{base}/cp")
    S.maintain_latest_nodes(*args, max_files_per_trigger=1, max_batches=2)
    got = S.maintain_latest_nodes(*args, max_files_per_trigger=1)
    want = Q.q_latest_elements(spark, folder).where("type = 'node'").select("id", "version", "ts")
    assert _same(got.select("id", "version", "ts"), want)


def test_streamed_roads_match_the_batch_import(spark, folder):
    got = S.q_stream_extract_roads(spark, folder).drop("tags")
    assert _same(got, Q.q_extract_roads(spark, folder).drop("tags"))


def test_streamed_attachment_matches_the_rebuild(spark, folder):
    got = S.q_stream_attach_roads(spark, folder)
    assert _same(got, Q.domain(spark, folder)["road"].drop("geom"))


def test_edits_per_day_counts_every_distinct_version(spark, folder):
    got = S.q_edits_per_day(spark, folder)
    versions = sum(
        read_table(spark, folder, t).select("id", "version").distinct().count()
        for t in ("osm_nodes", "osm_ways", "osm_relations")
    )
    assert got.agg(F.sum("edits")).collect()[0][0] == versions
    per_day = got.groupBy("day").agg(F.sum("edits").alias("n"))
    rows = (
        read_table(spark, folder, "osm_nodes").select(F.lit("n").alias("t"), "id", "version", "ts")
        .unionByName(read_table(spark, folder, "osm_ways").select(F.lit("w").alias("t"), "id", "version", "ts"))
        .unionByName(read_table(spark, folder, "osm_relations").select(F.lit("r").alias("t"), "id", "version", "ts"))
        .dropDuplicates(["t", "id", "version"])
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    assert _same(per_day, rows)


def test_small_batches_write_little(spark, scratch):
    everything = spark.range(400).selectExpr("id", "1 AS version", "true AS visible")
    commit_layer(spark, scratch, 0, everything)
    for batch in range(1, 8):
        changed = [(batch, batch + 1, True), (100, 9 - batch, batch != 1), (1000 + batch, 1, True)]
        commit_layer(spark, scratch, batch, spark.createDataFrame(changed, everything.schema))
    got = {r["id"]: (r["version"], r["visible"]) for r in read_newest(spark, scratch, everything.schema).collect()}
    expected = {k: (1, True) for k in range(400)} | {k: (k + 1, True) for k in range(1, 8)} | {1000 + k: (1, True) for k in range(1, 8)}
    assert got == expected | {100: (8, False)}
    written = [spark.read.parquet(f"{scratch}/v={b}").count() for b in range(8)]
    assert written == [400, 401, 3, 403, 3, 5, 3, 407]
    assert [live_layers(n) for n in (0, 1, 6, 7, 8)] == [[], [0], [5, 3], [6, 5, 3], [7]]
