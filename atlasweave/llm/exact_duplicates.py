"""Exact duplicate documents by merging runs of text digests, round by round.

Each row is reduced to the digest of its text. The digests are dealt into runs, and every
round merges a few neighbouring runs into one: equal digests meet, their rows are counted
and the identifier to keep moves up. A text that a third of the corpus repeats is reduced
within each run first, so no later round sees more than one row per run for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasweave.llm.storage import stored

RUNS = 256
FAN_IN = 16
IDENTITY = ["digest", "check", "length"]


def text_digests(docs: DataFrame) -> DataFrame:
    """``id, text`` to ``id`` and what identifies a text: SHA-256, a second hash, its length."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("id", F.unhex(F.sha2(text, 256)).alias("digest"), F.xxhash64(text).alias("check"), F.octet_length(text).alias("length"))


def merged_runs(digests: DataFrame, keep: str) -> DataFrame:
    """One row per text: ``keep_id`` and ``group_size``."""
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    runs = digests.withColumns({"run": F.pmod(F.xxhash64("id"), F.lit(RUNS)), "keep_id": F.col("id"), "group_size": F.lit(1).cast("long")})
    width = RUNS
    while width > 1:
        width //= FAN_IN
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / FAN_IN))
            .groupBy("run", *IDENTITY)
            .agg(chosen("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
    return runs.drop("run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Find rows with the same text and name the one to keep.

    ``keep`` is "smallest" or "largest", by id. Returns one row per input row: the id
    column, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (lowercase hex of the
    UTF-8 text). NULL counts as the empty text. Among equal texts a row without an id stays
    only when none has one. Rows that repeat an id and its text share their result. Other
    columns are ignored.
    """
    digests = stored(text_digests(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))))
    found = digests.join(merged_runs(digests, keep), IDENTITY)
    return found.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
