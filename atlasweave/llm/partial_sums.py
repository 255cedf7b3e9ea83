"""Adding up long vectors that the tasks of a pass have summed each for its own rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from atlasweave.session import ship_package


@contextmanager
def arrow_batches(spark: SparkSession, most_bytes: int | None) -> Iterator[None]:
    """Let jobs run inside pass rows to Python in batches that end at ``most_bytes``; None keeps the session's limit."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    usual = spark.conf.get(name)
    spark.conf.set(name, most_bytes or usual)
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def summed_rows(
    df: DataFrame, partial: Callable[[pa.RecordBatch], np.ndarray], kind: str, most_bytes: int | None = None
) -> np.ndarray | None:
    """The sum over all batches of ``partial(batch)``, a matrix of the same shape for each.

    A task adds up its own batches. The rows of the matrix then meet row by row, so one
    group holds a single row per task, and only the finished matrix reaches the driver.
    ``kind`` is "long" or "double". Rows of megabytes each need ``most_bytes``, at which a
    batch ends: a task holds its batch several times over while it is passed to Python.
    Returns None without any row.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = partial(batch)
                total = part if total is None else total + part
        for k, row in enumerate([] if total is None else total):
            yield pa.RecordBatch.from_pydict({"row": pa.array([k], pa.int32()), "entries": pa.array([row])})

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        parts = np.sort(np.stack(frame["entries"].to_list()), axis=0)  # the same sum in whatever order they arrive
        return pd.DataFrame({"row": frame["row"].iloc[:1], "entries": [parts.sum(axis=0)]})

    ship_package(df.sparkSession)
    schema = f"row int, entries array<{kind}>"
    with arrow_batches(df.sparkSession, most_bytes):
        rows = df.mapInArrow(add, schema).groupBy("row").applyInPandas(merge, schema).collect()
    return np.array([r["entries"] for r in sorted(rows, key=lambda r: r["row"])]) if rows else None
