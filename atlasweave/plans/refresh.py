"""The end-to-end refresh: import, rebuild and graph, resumable after a stop.

Each step writes its tables before the next reads them, then records a marker under
``<target>/_steps/<step>`` with its counts, the run it belongs to and a checksum of the
input. A call with the same input resumes the last run when that run did not finish. With
other input, or after a finished run, a new run starts and repeats every step. A failed
step leaves no marker, so later steps do not run and their outputs keep their contents.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasweave.plans.graph_job import build_graph
from atlasweave.plans.importer import import_extract
from atlasweave.plans.rebuild import read_domain_tables, rebuild_hierarchy

STEPS = ("import", "rebuild", "graph")
MARKER = "item string, cnt bigint, run string, input string"


def _marker(spark: SparkSession, target: str, step: str) -> DataFrame | None:
    try:
        return spark.read.schema(MARKER).parquet(f"{target}/_steps/{step}")
    except AnalysisException:
        return None


def _written_by(marker: DataFrame | None) -> tuple[str, str] | None:
    """Run and input checksum of a marker."""
    row = marker.select("run", "input").first() if marker is not None else None
    return tuple(row) if row else None


def _input_checksum(*tables: DataFrame) -> str:
    """Depends on every value of the tables and not on the order of their rows."""
    parts = []
    for df in tables:
        row = F.xxhash64(F.to_json(F.struct(*df.columns)))
        parts += df.agg(F.count("*"), F.bit_xor(row), F.sum(row % 1_000_003)).first()
    return ",".join(map(str, parts))


def full_refresh(
    spark: SparkSession,
    nodes: DataFrame,
    ways: DataFrame,
    relations: DataFrame,
    target: str,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the three jobs in order under ``target`` and return ``(item, cnt)``: rows
    written by the import, the eight domain tables and the graph vertex and edge kinds.

    ``stop_after`` ends the run after that step (as an interrupted run would).
    """
    raw, dom, gr = f"{target}/raw", f"{target}/domain", f"{target}/graph_job"
    checksum = _input_checksum(nodes, ways, relations)
    begun, ended = (_written_by(_marker(spark, target, step)) for step in (STEPS[0], STEPS[-1]))
    resumes = begun is not None and begun[1] == checksum and begun != ended
    run = begun[0] if resumes else uuid.uuid4().hex
    out = None
    for step in STEPS:
        if _written_by(_marker(spark, target, step)) != (run, checksum):
            if step == "import":
                made = import_extract(spark, nodes, ways, relations, raw)
            elif step == "rebuild":
                made = rebuild_hierarchy(spark, spark.read.parquet(f"{raw}/osm_boundaries"), spark.read.parquet(f"{raw}/osm_roads"), dom)
            else:
                made = build_graph(spark, read_domain_tables(spark, dom), gr)
            made = made.toDF("item", "cnt").select("item", F.col("cnt").cast("bigint"), F.lit(run).alias("run"), F.lit(checksum).alias("input"))
            made.write.mode("overwrite").parquet(f"{target}/_steps/{step}")
        counts = _marker(spark, target, step).select("item", "cnt")
        out = counts if out is None else out.unionByName(counts)
        if stop_after == step:
            break
    return out
