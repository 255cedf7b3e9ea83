"""From raw documents to a training mix: five stages, each on all that the one before kept.

1. Texts in no known language go.
2. Of equal texts, one row stays.
3. Of near duplicates, one document stays.
4. Documents that contain a benchmark item go.
5. The sources are mixed to their target weights; ``taken`` is how many words of a document
   the mix takes, repeats counted, and documents of which it takes none go.

A stage gets the session, the documents and the folder with the other tables. All but the
last return the columns they got. Rows without an id pass stages 3 and 4 as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasweave.llm.benchmark_leaks import benchmark_leaks
from atlasweave.llm.exact_duplicates import exact_duplicates
from atlasweave.llm.languages import fit_languages, in_known_language
from atlasweave.llm.near_duplicates import near_duplicates
from atlasweave.llm.source_mixture import mix_sources
from atlasweave.llm.storage import stored
from atlasweave.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return in_known_language(docs, fit_languages(docs))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    found = stored(exact_duplicates(docs).select(F.col("doc_id").alias("id"), "kept", "text_sha256"))
    dropped = found.where("NOT kept")
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    same_row = docs["doc_id"].eqNullSafe(dropped["id"]) & (digest == dropped["text_sha256"])
    left = docs.join(dropped, same_row, "left_anti")
    repeated = found.where("kept").groupBy("id", "text_sha256").count().where("count > 1")
    return left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return docs.join(near_duplicates(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    leaks = stored(benchmark_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct())
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    taken = mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("taken").alias("taken")).where("taken > 0")
    others = [docs[c] for c in docs.columns if c != "taken"]
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["id"])).select(*others, taken["taken"])


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to ``<folder>/documents.parquet``, writing each one's result."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
