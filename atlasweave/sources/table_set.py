"""Tables that change together, stored in buckets of rows.

A commit writes the buckets whose rows have changed into a folder of its own and then, as
one file, a manifest that names the folder of every bucket of every table. Readers follow
the newest manifest: they see a commit as a whole or not at all, and a stop halfway leaves
the old tables readable. Buckets with the same rows as before keep their files.
"""

from __future__ import annotations

import math
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000
REGROW = 4  # buckets are dealt anew once they hold so many times as many rows
MANIFEST = "commit long, table string, schema string, buckets int, bucket int, path string, state string"


def _newest_manifest(spark: SparkSession, folder: str) -> list:
    """A row per bucket of the newest commit, and one without a path for every table."""
    try:
        log = spark.read.schema(MANIFEST).parquet(f"{folder}/_manifest")
    except AnalysisException:
        return []
    last = log.agg(F.max("commit")).first()[0]
    return log.where(F.col("commit") == last).collect()


def read_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables of the newest commit under ``folder``, by name."""
    rows = _newest_manifest(spark, folder)
    if not rows:
        raise FileNotFoundError(f"no tables in {folder}")
    found = {}
    for table in [r for r in rows if r["path"] is None]:
        paths = [f"{folder}/{r['path']}/bucket={r['bucket']}" for r in rows if r["table"] == table["table"] and r["path"] is not None]
        found[table["table"]] = spark.read.schema(table["schema"]).parquet(*paths) if paths else spark.createDataFrame([], table["schema"])
    return found


def commit_tables(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace the tables under ``folder`` by the given ones at once, and read them back.

    Rows are dealt into buckets by the first column. The tables are read twice, so they
    should be stored already. Only one job may write to a folder at a time.
    """
    before = _newest_manifest(spark, folder)
    commit = before[0]["commit"] + 1 if before else 0
    run = f"data/{uuid.uuid4().hex}"

    def write(name: str) -> list[tuple]:
        df = tables[name]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        old = [r for r in before if r["table"] == name and r["schema"] == schema]
        needed = max(1, 2 ** math.ceil(math.log2(max(df.count(), 1) / ROWS_PER_BUCKET)))
        buckets = old[0]["buckets"] if old and old[0]["buckets"] * REGROW >= needed else needed
        dealt = df.withColumn("bucket", F.pmod(F.xxhash64(df.columns[0]), F.lit(buckets)).cast("int"))
        row = F.xxhash64(*df.columns)
        # The same for the same rows in any order.
        state = F.concat_ws(" ", F.count("*"), F.bit_xor(row), F.sum(F.shiftright(row, 32)))
        states = {r["bucket"]: r["state"] for r in dealt.groupBy("bucket").agg(state.alias("state")).collect()}
        kept = {r["bucket"]: r["path"] for r in old if r["buckets"] == buckets and r["path"] is not None and states.get(r["bucket"]) == r["state"]}
        changed = [b for b in states if b not in kept]
        if changed:
            rows = dealt if len(changed) == len(states) else dealt.where(F.col("bucket").isin(changed))
            rows.repartition("bucket").write.partitionBy("bucket").parquet(f"{folder}/{run}/{name}")
        paths = [(commit, name, schema, buckets, b, kept.get(b, f"{run}/{name}"), s) for b, s in states.items()]
        return [(commit, name, schema, buckets, None, None, None), *paths]

    with ThreadPoolExecutor(len(tables) or 1) as pool:  # small tables leave most of a cluster idle
        manifest = [row for rows in pool.map(write, tables) for row in rows]
    spark.createDataFrame(manifest, MANIFEST).coalesce(1).write.mode("append").parquet(f"{folder}/_manifest")
    return read_tables(spark, folder)
