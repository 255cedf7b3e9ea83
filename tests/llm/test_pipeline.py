"""The corpus pipeline on a small folder of tables made up for the test."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.samples import edited, frame, words


def test_every_stage_takes_effect(spark, scratch):
    clean = [(k, " ".join(words(k, 200)), "xx", f"s{k % 3}") for k in range(40)]
    item = " ".join(words(777, 40))
    rows = [
        *clean,
        clean[0],
        (100, clean[1][1], "xx", "s1"),
        (101, " ".join(edited(1, words(2, 200), 2)), "xx", "s1"),
        (102, " ".join(words(900, 50)) + " " + item, "xx", "s2"),
        (103, "12 34 %%", "xx", "s2"),
        (104, None, None, None),
    ]
    frame(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == frame(spark, []).columns
        left.append(docs.count())
    assert left == [44, 42, 41, 40]
    assert sorted(r["doc_id"] for r in docs.collect()) == list(range(40))
    mixed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in mixed} <= set(range(40))
    assert abs(sum(r["taken"] for r in mixed) - 8000) <= 128 * 3
