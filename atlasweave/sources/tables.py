"""Typed access to the element and feature tables, and the job workspace."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasweave.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    Known tables are read with their declared schema (columns in declared order), so a
    file with extra or reordered columns still gives the same frame.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder for written intermediate and output tables.

    It lives under the shared checkpoint folder the session names
    (``SparkContext.getCheckpointDir`` or ``spark.checkpoint.dir``), so every executor
    can read what another wrote.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return "/".join([base.rstrip("/"), "atlasweave", *parts])


def fresh_workspace(spark: SparkSession, *parts: str) -> str:
    """A new, unused workspace folder."""
    return workspace(spark, *parts, uuid.uuid4().hex)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once into the session's shared workspace and read it back.

    The step is then computed a single time, has no lineage to repeat when an executor is
    lost, and gives every later reader the same rows.
    """
    path = fresh_workspace(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
