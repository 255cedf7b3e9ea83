"""Large ids beside a missing one come back unchanged from every operator that runs Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from atlasweave.llm.benchmark_leaks import benchmark_leaks
from atlasweave.llm.language_model import score_texts
from atlasweave.llm.languages import fit_languages, identify_languages
from atlasweave.llm.license_notices import license_notices
from atlasweave.llm.near_duplicates import near_duplicates
from atlasweave.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.samples import frame, words

ITEM = " ".join(words(3, 20))
TEXT = f"{ITEM}\nReleased under the MIT License"
IDS = [2**60 + 1, None, 2**53 + 1, -(2**62) - 1]


def languages(docs):
    return identify_languages(docs, fit_languages(docs))


def toxicity(docs):
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    return score_toxicity(docs, fit_toxicity(docs, labels, {"toxic": "toxic = 1"}))


def leaks(docs):
    return benchmark_leaks(docs, docs.sparkSession.createDataFrame([(2**60 + 3, ITEM)], "item_id long, text string"))


@pytest.mark.parametrize("operator", [near_duplicates, languages, leaks, lambda d: score_texts(d, F.lit(True)), license_notices, toxicity])
def test_large_ids_beside_null(spark, operator):
    docs = frame(spark, [(i, TEXT, "aa") for i in IDS]).coalesce(1)
    found = operator(docs)
    assert found.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
    assert sorted(r["doc_id"] or 0 for r in found.collect()) == sorted(i or 0 for i in IDS)
