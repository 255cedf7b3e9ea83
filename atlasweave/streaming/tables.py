"""Versioned tables maintained by streaming micro-batches.

A maintained table is a folder of versions, ``<table>/v=<batch id>``, plus a commit log
``<table>/_log`` of batch ids. A micro-batch writes its version (overwrite, so a replayed
batch rewrites the same files) and then appends its id to the log; readers take the
newest logged version. Together with the stream's checkpoint this gives exactly-once
results: a batch replayed after a failure produces the same version again.

A large table is kept in layers instead, so that a small batch writes little. The layer of
every second batch holds two batches, that of every fourth holds four, and so on: a table
of n batches is read from about log n layers, and a row is written about log n times.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def committed_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """Newest committed batch id (below ``before`` when given), or None."""
    try:
        log = spark.read.parquet(f"{table}/_log")
    except AnalysisException:
        return None
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    row = log.agg(F.max("batch_id")).first()
    return None if row is None or row[0] is None else int(row[0])


def read_version(spark: SparkSession, table: str, schema: T.StructType, version: int | None) -> DataFrame:
    """The rows of one version, or an empty frame of ``schema`` when there is none."""
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/v={version}")


def read_current(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    return read_version(spark, table, schema, committed_version(spark, table))


def commit(spark: SparkSession, table: str, batch_id: int, rows: DataFrame) -> None:
    """Write ``rows`` as version ``batch_id`` and log it."""
    rows.write.mode("overwrite").parquet(f"{table}/v={batch_id}")
    spark.createDataFrame([(int(batch_id),)], "batch_id long").write.mode("append").parquet(f"{table}/_log")


def live_layers(batches: int, after: int = 0) -> list[int]:
    """Batch ids whose layers hold the first ``batches`` batches without the first ``after``."""
    layers = []
    while batches > after:
        layers.append(batches - 1)
        batches -= batches & -batches  # a layer holds as many batches as its lowest set bit says
    return layers


def _read_layers(spark: SparkSession, table: str, schema: T.StructType, layers: list[int]) -> DataFrame:
    if not layers:
        return spark.createDataFrame([], schema)
    logged = spark.read.parquet(f"{table}/_log").where(F.col("batch_id").isin(layers)).distinct().collect()
    return spark.read.schema(schema).parquet(*[f"{table}/v={r['batch_id']}" for r in logged])


def newest_rows(df: DataFrame) -> DataFrame:
    """Per id the row with the highest ``version``."""
    cols = [c for c in df.columns if c != "id"]
    return df.groupBy("id").agg(F.max_by(F.struct(*cols), F.col("version")).alias("r")).select("id", "r.*")


def commit_layer(spark: SparkSession, table: str, batch_id: int, rows: DataFrame) -> None:
    """Add the rows of a batch (``id``, ``version`` and more) to a table kept in layers."""
    batches = batch_id + 1
    merged = live_layers(batch_id, batches - (batches & -batches))
    earlier = _read_layers(spark, table, rows.schema, merged if committed_version(spark, table, before=batch_id) is not None else [])
    commit(spark, table, batch_id, newest_rows(earlier.unionByName(rows) if merged else rows))


def read_newest(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Per id the row with the highest version of all committed batches."""
    last = committed_version(spark, table)
    return newest_rows(_read_layers(spark, table, schema, [] if last is None else live_layers(last + 1)))
