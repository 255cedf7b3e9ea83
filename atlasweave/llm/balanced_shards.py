"""Shards of nearly equal byte size, each a contiguous piece of one global order.

The rows are reduced to their sizes, range-partitioned in the global order and numbered by
partition. Per-partition totals, one small row each, give every partition the number of
bytes before it; a running sum inside the partition does the rest, so each row knows its
place on one long line of bytes. That line is cut at equal targets.

Equal texts lie side by side in the global order. A cut that would fall into such a group
moves to the group's end if that is near enough, so only groups too large for that are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlasweave.llm.storage import stored

ORDER = ["digest", "id", "size"]


def byte_line(rows: DataFrame) -> DataFrame:
    """``id, digest, size`` and more to the same with ``start`` (bytes before) and ``place`` (rows before)."""
    dealt = stored(rows.repartitionByRange(*ORDER).withColumn("part", F.spark_partition_id()))
    totals = dealt.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    before = totals.select("part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows")])

    within = Window.partitionBy("part").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    summed = dealt.repartitionByRange("part").withColumns({"upto": F.sum("size").over(within), "nth": F.count("*").over(within)})
    placed = summed.join(F.broadcast(before), "part")
    return placed.select(
        *rows.columns,
        (F.col("bytes_before") + F.col("upto") - F.col("size")).alias("start"),
        (F.col("rows_before") + F.col("nth") - 1).alias("place"),
    )


def cut_places(line: DataFrame, shards: int, slack: float) -> list[int]:
    """Where the second and each later shard starts, in bytes; at most ``shards`` rows are collected."""
    total = line.agg(F.max(F.col("start") + F.col("size"))).first()[0] or 0
    line = line.withColumn("stop", F.col("start") + F.col("size"))
    on_cut = line.where(F.expr(f"start * {shards} div {max(total, 1)} < stop * {shards} div {max(total, 1)}"))
    on_cut = on_cut.select("digest", F.col("start").alias("row_start"), F.col("stop").alias("row_stop"))
    groups = line.join(F.broadcast(on_cut.select("digest").distinct()), "digest").groupBy("digest").agg(F.min("start").alias("first"), F.max("stop").alias("last"))
    rows = on_cut.join(groups, "digest").orderBy("row_start").collect()
    cuts = []
    for k in range(1, shards):
        target = total * k / shards
        row = next((r for r in rows if r["row_start"] < target <= r["row_stop"]), None)
        if row is None:
            cuts.append(total)
            continue
        group_end = min(row["first"], row["last"], key=lambda p: abs(p - target))
        row_end = min(row["row_start"], row["row_stop"], key=lambda p: abs(p - target))
        cuts.append(group_end if abs(group_end - target) <= slack * total / shards else row_end)
    return cuts


def balanced_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", row_bytes: int = 16, slack: float = 0.05
) -> DataFrame:
    """Put every document into one of ``shards`` contiguous shards of nearly equal size.

    The size of a document is its UTF-8 length plus ``row_bytes``; NULL counts as the empty
    text. Returns one row per input row: the id column, ``size``, ``text_crc32`` (unsigned),
    ``shard`` (from 0) and ``slot`` (its place in the shard, from 0 without gaps). A cut
    keeps equal texts together when it has to move by no more than ``slack`` of a shard for
    that, and else falls between two documents. A document larger than a shard fills one of
    its own, and shards beside it may stay empty, as they do when there are fewer documents
    than shards. Rows without an id and rows that repeat one are placed like any other.
    The result does not depend on how the input is partitioned. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text).alias("digest"),
        (F.octet_length(text).cast("long") + row_bytes).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    line = stored(byte_line(rows))
    cuts = F.array(*[F.lit(c).cast("long") for c in cut_places(line, shards, slack)])
    sharded = line.withColumn("shard", F.size(F.filter(cuts, lambda c: c <= F.col("start"))))
    first = sharded.groupBy("shard").agg(F.min("place").alias("first"))  # one row per shard
    return sharded.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the documents under ``path``, a folder ``shard=<n>`` for each shard, in slot order.

    ``placed`` comes from :func:`balanced_shards`; the ids have to be unique. A shard may be
    larger than one task can hold: it is then written as several files in order.
    """
    where = placed.select(F.col(id_col).alias("placed_id"), F.col("shard").alias("shard"), F.col("slot").alias("slot"))
    rest = [docs[c] for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.join(where, docs[id_col] == where["placed_id"]).select(*rest, where["shard"], where["slot"])
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
