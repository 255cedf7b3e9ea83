"""Copies of built tables: into a catalog database, or as files into a folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _counts(frames: list[tuple[str, DataFrame]], label: str = "table") -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(n).alias(label), "cnt") for n, df in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_tables(
    spark: SparkSession, tables: dict[str, DataFrame], database: str, location: str | None = None
) -> DataFrame:
    """Create ``database`` if absent and replace the given tables in it.

    Other tables of the database are untouched. Returns ``(table, cnt)`` read back from
    the catalog. ``location`` places a new database's files (a shared folder on a cluster).
    """
    db = _check_name(database)
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    for name, df in tables.items():
        df.write.mode("overwrite").format("parquet").saveAsTable(f"{db}.{_check_name(name)}")
    return _counts([(n, spark.table(f"{db}.{n}")) for n in tables])


def dump_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table as ``<folder>/<name>`` (Parquet), replacing an earlier copy of the
    same table and leaving other contents alone. Returns ``(table, cnt)`` read back."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{_check_name(name)}")
    return _counts([(n, spark.read.parquet(f"{folder}/{n}")) for n in tables])
