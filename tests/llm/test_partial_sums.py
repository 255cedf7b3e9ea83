"""In what batches rows reach Python to be added up."""

import numpy as np
from pyspark.sql import functions as F

from atlasweave.llm import language_model
from atlasweave.llm.partial_sums import summed_rows

LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def batch_sizes(df, *limit):
    """The numbers of rows that batches have."""
    return summed_rows(df, lambda batch: np.bincount([batch.num_rows], minlength=21)[None], "long", *limit)[0].nonzero()[0].tolist()


def test_large_rows_reach_python_one_at_a_time(spark):
    usual = spark.conf.get(LIMIT)
    large = spark.range(0, 20, 1, 1).select(F.repeat(F.lit("x"), 1_000_000).cast("binary").alias("value"))
    assert batch_sizes(large, 1_000_000) == [1]
    assert spark.conf.get(LIMIT) == usual


def test_language_model_trains_on_one_stored_batch_at_a_time(spark, monkeypatch):
    passed = []

    def noted(df, partial, kind, *limit):
        passed.append(batch_sizes(df, *limit))
        return summed_rows(df, partial, kind, *limit)

    monkeypatch.setattr(language_model, "summed_rows", noted)
    monkeypatch.setattr(language_model, "ROUNDS", 1)
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(1_000_000)), lambda k: (k % 1000).cast("string")))
    docs = spark.range(0, 3, 1, 1).select(F.col("id").alias("doc_id"), text.alias("text"))
    assert language_model.score_texts(docs, F.lit(True)).count() == 3
    assert passed == [[1], [1]]
