"""The check job: the level histogram, table sizes and containment audit in one result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasweave.operators.quality import containment_audit, level_histogram, table_sizes


def quality_report(boundaries: DataFrame, tables: dict[str, DataFrame], units: DataFrame, links: DataFrame) -> DataFrame:
    """``(report, item, cnt)`` rows: ``levels``, ``sizes`` and ``containment``.

    ``units`` are the distinct raw boundaries with anchors, ``links`` which of them lie in which.
    """
    levels = level_histogram(boundaries).select(
        F.lit("levels").alias("report"),
        F.coalesce(F.col("hierarchy_level").cast("string"), F.lit("null")).alias("item"),
        "cnt",
    )
    sizes = table_sizes(tables).select(F.lit("sizes").alias("report"), F.col("table").alias("item"), "cnt")
    audit = containment_audit(tables, units, links).select(
        F.lit("containment").alias("report"), F.col("check").alias("item"), F.col("bad_count").alias("cnt")
    )
    return levels.unionByName(sizes).unionByName(audit)
