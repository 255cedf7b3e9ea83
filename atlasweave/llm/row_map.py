"""Python steps over rows that carry an id through."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def map_rows(df: DataFrame, step: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], columns: str) -> DataFrame:
    """``df.mapInPandas`` for a step that returns the column ``id`` as it got it, then ``columns``.

    pandas turns a column of whole numbers into floating point where a batch also holds a
    NULL, which changes numbers above 2^53. Such ids therefore pass through the step as text.
    """
    kind = df.schema["id"].dataType
    if not isinstance(kind, IntegralType):
        return df.mapInPandas(step, f"id {kind.simpleString()}, {columns}")
    found = df.withColumn("id", F.col("id").cast("string")).mapInPandas(step, f"id string, {columns}")
    return found.withColumn("id", F.col("id").cast(kind))
