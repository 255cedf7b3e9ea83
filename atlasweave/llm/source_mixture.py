"""Mixing sources toward target weights with whole blocks of words.

The mix is a number of equal blocks. Sainte-Lague apportionment hands them to the sources
by their targets: each further block goes to the source with the highest quotient of its
target and the next odd number. The blocks of a source are handed on to its shards in the
same way. Within a shard the documents lie end to end in a seeded order, cut into blocks;
the shard's quota takes whole rounds of all its blocks and then a run of blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlasweave.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def apportion(votes: np.ndarray, seats: int) -> np.ndarray:
    """Seats per entry by the highest quotients votes / (2 * seats + 1); ties to the first."""
    votes = np.asarray(votes, float)
    if seats <= 0 or votes.sum() <= 0:
        return np.zeros(len(votes), np.int64)
    low, high = 0.0, 2 * votes.sum()  # votes for one seat: too many seats at low, too few at high
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        if np.floor(votes / middle + 0.5).sum() > seats:
            low = middle
        else:
            high = middle
    given = np.floor(votes / high + 0.5).astype(np.int64)
    missing = int(seats - given.sum())
    next_in_line = np.argsort(-votes / (2 * given + 1), kind="stable")[:missing]
    given[next_in_line] += 1
    return given


def source_targets(sizes: dict[str | None, int], weights: list[float], most_repeats: int) -> dict[str | None, float]:
    """Words wanted from each source.

    The sources in code point order, NULL last, take the weights in turn and share the
    total. No target exceeds ``most_repeats`` times its source; the excess goes to the
    others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, target = float(sum(sizes.values())), list(order), {}
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if share * weight[s] > most_repeats * sizes[s]]
        if not full:
            return target | {s: share * weight[s] for s in open_sources}
        for s in full:
            target[s] = float(most_repeats * sizes[s])
            left -= target[s]
        open_sources = [s for s in open_sources if s not in target]
    return target


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    most_repeats: int = 3,
    block_words: int = 128,
    shard_words: int = 1_000_000,
    seed: int = 1,
) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    The mix has as many words as the input. Returns one row per input row: the id column,
    ``size`` (words of the text, 0 for NULL), ``source_size``, ``target`` (of the source)
    and ``taken`` (words taken, repeats counted; at most ``most_repeats`` times ``size``).
    The same input and seed give the same mix. NULL is a source like any other. Rows that
    repeat an id are documents of their own. The table of sources, one row each, passes
    through the driver; documents do not. Other columns are ignored.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), words.alias("size")))
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, list(weights), most_repeats)
    names = list(sizes)
    blocks = apportion(np.array([targets[s] for s in names]), round(sum(targets.values()) / block_words))
    table = [(s, sizes[s], targets[s], int(b), sizes[s] // shard_words + 1) for s, b in zip(names, blocks, strict=True)]
    sources = spark.createDataFrame(table, "name string, source_size long, target double, blocks long, shards long")

    placed = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
    placed = placed.withColumn("place", F.xxhash64(F.lit(seed), "id", "size")).withColumn("shard", F.expr("pmod(place, shards)"))
    shards = placed.groupBy("name", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("blocks").alias("blocks")
    )

    def quotas(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("shard", ignore_index=True)
        wanted = apportion(frame["shard_size"].to_numpy(), int(frame["blocks"].iloc[0])) * block_words
        frame["quota"] = np.minimum(wanted, most_repeats * frame["shard_size"])
        return frame[["name", "shard", "shard_size", "quota"]]

    quota = shards.groupBy("name").applyInPandas(quotas, "name string, shard long, shard_size long, quota long")
    quota = quota.withColumnRenamed("name", "of_source").withColumnRenamed("shard", "of_shard")
    matched = F.col("name").eqNullSafe(F.col("of_source")) & (F.col("shard") == F.col("of_shard"))

    in_order = Window.partitionBy("name", "shard").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    laid = placed.withColumn("stop", F.sum("size").over(in_order)).join(quota, matched)
    rounds, rest = F.expr("quota div greatest(shard_size, 1)"), F.expr("quota % greatest(shard_size, 1)")
    part = F.greatest(F.lit(0), F.least("stop", rest) - (F.col("stop") - F.col("size")))
    return laid.select(F.col("id").alias(id_col), "size", "source_size", "target", (rounds * F.col("size") + part).cast("long").alias("taken"))
