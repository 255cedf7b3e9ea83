"""Whitened embeddings: uncorrelated components of unit variance, the strongest first.

Entries are first put on a grid of whole numbers, so sums over any number of vectors are
exact and the same in every order. One pass sums the vectors, a second their centred
products; both leave a row per task and dimension to add up. The leading eigenpairs of the
covariance come from spectrum slicing, a third pass projects every vector on them, and a
last one measures how far the result is from being white.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasweave.llm.partial_sums import summed_rows
from atlasweave.llm.spectrum import leading_eigenpairs
from atlasweave.llm.storage import stored

LEAST_SHARE = 1e-12  # of the whole variance: a weaker component is rounding and can't be scaled to one
LONG_LIMIT = 2**63


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def on_grid(vector: Column, steps: float, offset: int) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + offset)


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The first column, arrays of one length, as a matrix with a row for each."""
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance (divisor ``n``) of a single column of arrays whose sums are known."""

    def products(batch: pa.RecordBatch) -> np.ndarray:
        centred = (n * as_matrix(batch) - sums) / n
        return centred.T @ centred

    return summed_rows(vectors, products, "double") / n


def squared_lengths(rows: np.ndarray) -> list[int | None]:
    """Exact sums of squares of whole numbers; None where one exceeds a 64-bit integer."""
    most = int(np.abs(rows).max(initial=0))
    if most * most * rows.shape[1] < LONG_LIMIT:
        return (rows * rows).sum(axis=1).tolist()
    exact = [sum(v * v for v in row) for row in rows.tolist()]
    return [e if e < LONG_LIMIT else None for e in exact]


def whiten(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32, steps: float = 64, offset: int = 1_000_000
) -> DataFrame:
    """Project vectors on their leading principal components and scale these to unit variance.

    An entry ``c`` becomes the whole number ``floor(steps * c) + offset``. Returns a row per
    usable vector: the id column, ``n`` (usable vectors), ``deviation`` (exact sum over the
    dimensions of ``(n * x - sum of x)`` squared; NULL beyond 64 bits), ``whitened`` (an
    array with a value per component), ``explained`` (each component's share of the whole
    variance) and ``identity_error`` (largest absolute difference of the measured covariance
    of ``whitened`` from the identity).

    Vectors that are NULL or empty or hold an entry that is NULL or not finite are left out,
    as are those of another length than most. Components without variance are left out too,
    so equal vectors get empty arrays. Rows without an id and rows that repeat one count
    like any other. Other columns are ignored.
    """
    given = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where(usable(F.col("v")))
    lengths = {r["length"]: r["n"] for r in given.groupBy(F.size("v").alias("length")).agg(F.count("*").alias("n")).collect()}
    length = max(lengths, key=lambda k: (lengths[k], k), default=0)
    n = lengths.get(length, 0)
    placed = given.where(F.size("v") == length).select(on_grid(F.col("v"), steps, offset).alias("x"), "id")
    vectors, values, trace = np.zeros((0, length)), np.zeros(0), 1.0
    sums = np.zeros(length, np.int64)
    if n:
        sums = summed_rows(placed.select("x"), lambda b: as_matrix(b).sum(axis=0, keepdims=True), "long")[0]
        spread = covariance(placed.select("x"), n, sums)
        if (trace := float(np.trace(spread)) or 1.0) and spread.any():
            values, vectors = leading_eigenpairs(spread, components)
            vectors, values = vectors[values > LEAST_SHARE * trace], values[values > LEAST_SHARE * trace]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = n * as_matrix(batch) - sums
                white = (rows / n) @ vectors.T / np.sqrt(values)
                ends = np.arange(len(rows) + 1, dtype=np.int32) * len(values)
                arrays = [pa.ListArray.from_arrays(ends, white.ravel()), batch.column("id"), pa.array(squared_lengths(rows), pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, ["whitened", "id", "deviation"])

    kind = placed.schema["id"].dataType.simpleString()
    white = stored(placed.mapInArrow(project, f"whitened array<double>, id {kind}, deviation long"))
    error = 0.0
    if len(values):
        drift = summed_rows(white.select("whitened"), lambda b: as_matrix(b).sum(axis=0, keepdims=True), "double")[0]
        error = float(np.abs(covariance(white.select("whitened"), n, drift) - np.eye(len(values))).max())
    return white.select(
        F.col("id").alias(id_col),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*[F.lit(float(v / trace)) for v in values]).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
