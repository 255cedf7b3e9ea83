"""Streaming versions of the import and attachment steps, and edit statistics.

Every job reads its source with ``readStream`` (Parquet files, declared schema), runs
until the available input is processed (``availableNow``) and keeps its progress in a
checkpoint folder, so a restarted job continues where it stopped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from atlasweave.operators import elements as E
from atlasweave.operators.hierarchy import LEVELS, attach_roads
from atlasweave.schema import NODES, RELATIONS, ROADS, WAYS
from atlasweave.sources.tables import fresh_workspace, read_table, table_path
from atlasweave.streaming.tables import commit, commit_layer, newest_rows, read_current, read_newest

ROAD_VERSIONS = StructType().add("id", "long").add("version", "integer").add("road", ROADS)
ATTACHED = (
    "id long, name string, ref string, highway string, "
    + ", ".join(f"{s.id_column} long" for s in reversed(LEVELS))
)
EDITS = "day date, type string, edits long, deletions long"


def stream_source(folder: str, name: str) -> str:
    """File-source pattern for ``<folder>/<name>.parquet``, a single file or a dataset folder."""
    return f"{table_path(folder, name)}*"


class _Stop(Exception):
    """Raised inside a micro-batch to end a run early, as a crash would."""


def _run(stream: DataFrame, checkpoint: str, on_batch, output_mode: str = "append", max_batches: int | None = None):
    """Run ``on_batch`` over the stream until the available input is processed.

    ``max_batches`` ends the run before the micro-batch after that many (as a crash
    would): earlier batches are committed in the checkpoint, and a later run with the
    same checkpoint resumes after them.
    """
    seen = {"n": 0}

    def guarded(df: DataFrame, batch_id: int) -> None:
        if max_batches is not None and seen["n"] >= max_batches:
            raise _Stop()
        on_batch(df, batch_id)
        seen["n"] += 1

    q = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(guarded)
        .trigger(availableNow=True)
        .start()
    )
    try:
        q.awaitTermination()
    except StreamingQueryException:
        if max_batches is None or seen["n"] < max_batches:
            raise


def maintain_latest_nodes(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None, max_batches=None
) -> DataFrame:
    """Keep ``table`` equal to the current nodes of everything that arrived on ``source``.

    Per id the highest version wins, so a late lower version never replaces the held one;
    a non-visible newest version deletes the node (a tombstone is kept so that an older
    version arriving later cannot bring it back). Returns the current rows.
    """
    reader = spark.readStream.schema(NODES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        commit_layer(spark, table, batch_id, batch)

    _run(stream, checkpoint, upsert, max_batches=max_batches)
    return read_newest(spark, table, NODES).where("visible").select("id", "version", "ts", "lon", "lat", "tags")


def maintain_roads(
    spark: SparkSession,
    source: str,
    nodes: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_batches=None,
) -> DataFrame:
    """Keep the raw road table current while way versions arrive on ``source``.

    Node locations come from ``nodes`` (read whole). Each micro-batch adds a row for every
    way in it, with its version; a deleted way, or one that lost its highway tag or its line,
    has no ``road`` in that row and so leaves the table. Returns the current roads.
    """
    points = E.node_points(E.latest_versions(nodes))
    reader = spark.readStream.schema(WAYS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        newest = newest_rows(batch)
        made = E.extract_roads(newest.where("visible"), E.way_lines(newest.where("visible"), points))
        made = made.select("id", F.struct(*ROADS.names).alias("road"))
        commit_layer(spark, table, batch_id, newest.select("id", "version").join(made, "id", "left"))

    _run(stream, checkpoint, upsert, max_batches=max_batches)
    return read_newest(spark, table, ROAD_VERSIONS).where("road IS NOT NULL").select("road.*")


def attach_streamed_roads(
    spark: SparkSession,
    source: str,
    levels: dict[str, DataFrame],
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_batches=None,
) -> DataFrame:
    """Attach roads arriving on ``source`` to static level tables, each road once.

    Repeated rows of a road are dropped by a streaming de-duplication on the id (its state
    lives in the checkpoint), and each micro-batch writes its own output folder, replaced
    when a batch is replayed, so a restart neither loses nor repeats a road.
    """
    reader = spark.readStream.schema(ROADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).dropDuplicates(["id"])

    def emit(batch: DataFrame, batch_id: int) -> None:
        attached = attach_roads(batch, levels, "first").drop("geom")
        attached.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    _run(stream, checkpoint, emit, max_batches=max_batches)
    try:
        return spark.read.schema(ATTACHED).parquet(f"{out}/batch=*")
    except AnalysisException:
        return spark.createDataFrame([], ATTACHED)


def edits_per_day(
    spark: SparkSession,
    sources: dict[str, str],
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_batches=None,
) -> DataFrame:
    """Edits per UTC day and element type over the three element streams.

    An edit is a distinct ``(type, id, version)``. The daily windows are kept in the
    streaming aggregation state with no watermark, so a late row still updates its day;
    each micro-batch writes the complete (small: days x types) result.
    """
    schemas = {"node": NODES, "way": WAYS, "relation": RELATIONS}
    streams = []
    for typ, path in sources.items():
        reader = spark.readStream.schema(schemas[typ])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(reader.parquet(path).select(F.lit(typ).alias("type"), "id", "version", "ts", "visible"))
    edits = streams[0]
    for s in streams[1:]:
        edits = edits.unionByName(s)
    agg = (
        edits.dropDuplicates(["type", "id", "version"])
        .groupBy(F.window("ts", "1 day").alias("w"), "type")
        .agg(F.count(F.lit(1)).alias("edits"), F.count(F.when(~F.col("visible"), F.lit(1))).alias("deletions"))
        .select(F.date_from_unix_date(F.floor(F.unix_seconds("w.start") / 86400).cast("int")).alias("day"), "type", "edits", "deletions")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        commit(spark, out, batch_id, batch)

    _run(agg, checkpoint, write, output_mode="complete", max_batches=max_batches)
    return read_current(spark, out, spark.createDataFrame([], EDITS).schema)


# --- named queries -------------------------------------------------------------------


def q_stream_latest_nodes(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_workspace(spark, "stream_nodes")
    return maintain_latest_nodes(spark, stream_source(folder, "osm_nodes"), f"{base}/table", f"{base}/checkpoint")


def q_stream_extract_roads(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_workspace(spark, "stream_roads")
    return maintain_roads(
        spark, stream_source(folder, "osm_ways"), read_table(spark, folder, "osm_nodes"), f"{base}/table", f"{base}/checkpoint"
    )


def q_stream_attach_roads(spark: SparkSession, folder: str) -> DataFrame:
    from atlasweave.plans.queries import domain_levels

    base = fresh_workspace(spark, "stream_attach")
    return attach_streamed_roads(spark, stream_source(folder, "osm_roads"), domain_levels(spark, folder), f"{base}/out", f"{base}/checkpoint")


def q_edits_per_day(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_workspace(spark, "edits")
    sources = {t: stream_source(folder, n) for t, n in (("node", "osm_nodes"), ("way", "osm_ways"), ("relation", "osm_relations"))}
    return edits_per_day(spark, sources, f"{base}/out", f"{base}/checkpoint")
