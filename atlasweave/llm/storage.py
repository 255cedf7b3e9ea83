"""Writing steps of a corpus job to the shared workspace, so later steps read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from atlasweave.session import ship_package
from atlasweave.sources import tables


def stored(df: DataFrame) -> DataFrame:
    """:func:`atlasweave.sources.tables.stored` for steps that run this package's Python on executors."""
    ship_package(df.sparkSession)
    return tables.stored(df)
