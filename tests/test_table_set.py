"""Tables committed together: all of a commit or nothing, and only changed buckets written."""

from __future__ import annotations

import glob
import os

import pytest

from atlasweave.sources import table_set
from atlasweave.sources.table_set import commit_tables, read_tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_only_changed_buckets_are_written(spark, scratch, monkeypatch):
    monkeypatch.setattr(table_set, "ROWS_PER_BUCKET", 10)
    roads = spark.createDataFrame([(k, f"road {k}", [k]) for k in range(300)], "id long, name string, at array<long>")
    units = spark.createDataFrame([(k, None) for k in range(5)], "id long, name string")
    commit_tables(spark, scratch, {"roads": roads, "units": units})
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch}/data/**/*.parquet", recursive=True)}
    changed = roads.selectExpr("id", "if(id = 7, 'new', name) AS name", "at").where("id <> 8").repartition(3)
    got = commit_tables(spark, scratch, {"roads": changed, "units": units})
    assert rows(got["roads"]) == rows(changed) and rows(got["units"]) == rows(units)
    after = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch}/data/**/*.parquet", recursive=True)}
    assert {f: t for f, t in after.items() if f in files} == files
    assert 1 <= len(after) - len(files) <= 2


def test_a_stop_between_two_tables_leaves_the_old_set(spark, scratch):
    old = {name: spark.createDataFrame([(1, name)], "id long, name string") for name in ("a", "b")}
    commit_tables(spark, scratch, old)
    new = spark.createDataFrame([(2, "new")], "id long, name string")
    with pytest.raises(Exception, match="stopped"):
        commit_tables(spark, scratch, {"a": new, "b": new.selectExpr("id", "raise_error('stopped') AS name")})
    assert {n: rows(df) for n, df in read_tables(spark, scratch).items()} == {n: rows(df) for n, df in old.items()}
    with pytest.raises(FileNotFoundError):
        read_tables(spark, f"{scratch}/elsewhere")


def test_empty_tables_other_columns_and_growth(spark, scratch, monkeypatch):
    monkeypatch.setattr(table_set, "ROWS_PER_BUCKET", 10)
    empty = spark.createDataFrame([], "id long, name string")
    assert rows(commit_tables(spark, scratch, {"t": empty})["t"]) == []
    wider = spark.range(400).selectExpr("id", "CAST(id AS string) AS name", "id AS more")
    assert rows(commit_tables(spark, scratch, {"t": wider})["t"]) == rows(wider)
    assert commit_tables(spark, scratch, {"t": empty})["t"].count() == 0
