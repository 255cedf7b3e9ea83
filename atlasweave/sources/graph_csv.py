"""Graph interchange files: the four CSV exports and typed reading of the admin nodes.

Fields holding a comma, quote or line break are quoted and inner quotes doubled; an
empty string is written as ``""`` and outer spaces are kept, so reading back by header
gives the same values, with ``""`` read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRAPH_FILES = ("admin_nodes", "admin_edges", "roads", "road_admin_edges")

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}

ADMIN_NODES_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "name", "hierarchy_level", "type")])


def write_graph_csv(frames: dict[str, DataFrame], folder: str) -> None:
    """Write each frame as ``<folder>/<name>`` (a CSV dataset with header), replacing it."""
    for name in GRAPH_FILES:
        frames[name].write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(f"{folder}/{name}")


def read_graph_text(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Read an exported file by its header, every field as text."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(f"{folder}/{name}")


def read_admin_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Admin node rows as the graph load sees them: empty ids dropped, integers parsed
    (NULL when not integer text), empty names as NULL."""
    raw = read_graph_text(spark, folder, "admin_nodes", ADMIN_NODES_TEXT)
    return raw.where(F.col("id").isNotNull() & (F.col("id") != "")).select(
        F.col("id").try_cast("bigint").alias("id"),
        F.nullif(F.col("name"), F.lit("")).alias("name"),
        F.col("hierarchy_level").try_cast("int").alias("hierarchy_level"),
        "type",
    )


def count_data_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``(file, cnt)``: data rows of each exported file, header excluded."""
    frames = [
        spark.read.options(**CSV_READ_OPTIONS).csv(f"{folder}/{n}").agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(n).alias("file"), "cnt")
        for n in GRAPH_FILES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
