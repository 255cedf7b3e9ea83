"""Corpus queries over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasweave.llm.balanced_shards import balanced_shards
from atlasweave.llm.benchmark_leaks import benchmark_leaks
from atlasweave.llm.exact_duplicates import exact_duplicates
from atlasweave.llm.language_model import score_texts
from atlasweave.llm.languages import fit_languages, identify_languages
from atlasweave.llm.license_notices import license_notices
from atlasweave.llm.line_repeats import kept_text, repeated_lines, text_lines
from atlasweave.llm.near_duplicates import near_duplicates
from atlasweave.llm.source_mixture import mix_sources
from atlasweave.llm.token_alignment import align_tokens
from atlasweave.llm.toxicity import fit_toxicity, score_toxicity
from atlasweave.llm.url_rules import Rule, judge_urls
from atlasweave.llm.whitening import whiten
from atlasweave.sources.tables import read_table

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share most of their word pairs, grouped under their smallest id."""
    return near_duplicates(documents(spark, folder), shingle=2)


def id_remainder(divisor: int) -> Column:
    """A fixed pseudo-random remainder of the document id, for held-out sets."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, folder)
    held_out = id_remainder(4) == 2
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "unlikeness")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages the URL rules allow, aliases included."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def repeated_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines repeat an earlier document and what text is left."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = docs.join(repeated_lines(docs), "doc_id", "left")
    return found.select(
        "doc_id",
        F.size(text_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(kept_text(F.col("text"), F.col("bitmap")), 256).alias("kept_sha256"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain an item of the benchmark, and where."""
    return benchmark_leaks(documents(spark, folder), read_table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is to a language model trained on nine tenths of them."""
    docs = documents(spark, folder)
    held_out = id_remainder(10) == 0
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix of the sources by weight."""
    return mix_sources(documents(spark, folder))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the same text; the latest id of each group stays."""
    return exact_duplicates(documents(spark, folder), keep="largest")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licence notices the documents carry, and where."""
    return license_notices(documents(spark, folder))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are toxic, learned from the labelled ones."""
    docs = documents(spark, folder)
    chain = fit_toxicity(docs, read_table(spark, folder, "labels"), {"low_quality": "quality = 0", "toxic": "toxic = 1"})
    return score_toxicity(docs, chain).select("doc_id", "toxic", "toxic_probability", "low_quality_probability")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal byte size."""
    placed = balanced_shards(documents(spark, folder), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    where = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(documents(spark, folder), f"{where}/byte_bpe_50k.json", f"{where}/piece_bpe_32k.model")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, a row for each."""
    white = whiten(read_table(spark, folder, "embeddings"), components=32)
    rows = white.select("*", F.posexplode("whitened").alias("at", "value"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.get("explained", F.col("at")).alias("explained"),
        "identity_error",
    )
