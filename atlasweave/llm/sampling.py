"""Bounded samples for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 10**15
MARGIN = 4


def drawn(place: Column, size: int, total: Column) -> Column:
    """Whether a row belongs to a share that holds about MARGIN times ``size`` of ``total`` rows.

    Picking the sample from such a share keeps what every task sends small, however many
    tasks there are.
    """
    return F.pmod(F.xxhash64(place), F.lit(STEPS)) * total < F.lit(float(MARGIN * size * STEPS))


def bounded_sample(df: DataFrame, size: int, key: str) -> DataFrame:
    """At most ``size`` rows, those with the lowest hashes of ``key``; the same ones every time."""
    place = F.xxhash64(key)
    return df.where(drawn(place, size, F.lit(float(df.count())))).orderBy(place, key).limit(size)
