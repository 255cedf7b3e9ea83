"""The rebuild job: raw boundaries and roads to the eight domain tables and two views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atlasweave.operators.addresses import address_units, address_units_flat
from atlasweave.operators.hierarchy import attach_roads, build_levels, distinct_units, unit_index, unit_links
from atlasweave.operators.quality import DOMAIN_TABLES, check_unique_keys, table_sizes
from atlasweave.sources.table_set import commit_tables, read_tables
from atlasweave.sources.tables import stored


class DuplicateKeyError(RuntimeError):
    """A built table has a NULL or repeated id; nothing was replaced."""


def build_domain_tables(
    boundaries: DataFrame, roads: DataFrame, on_ambiguous: str = "first"
) -> dict[str, DataFrame]:
    """The seven level tables and the road table, each stored before the next reads it.

    One containment index over the distinct units serves both the unit-in-unit links,
    from which every level is linked by equi-joins, and the road attachment.
    """
    units = stored(distinct_units(boundaries))
    index = unit_index(units)
    links = stored(unit_links(units, index))
    levels = build_levels(units, on_ambiguous, materialize=lambda _n, df: stored(df), links=links)
    road = stored(attach_roads(roads, levels, on_ambiguous, index=index))
    return {**levels, "road": road}


def read_domain_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The eight tables written by :func:`rebuild_hierarchy` under ``target``."""
    return read_tables(spark, target)


def register_address_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Define the ``address_units`` and ``address_units_flat`` temporary views."""
    au = address_units(tables)
    au.createOrReplaceTempView("address_units")
    address_units_flat(spark.table("address_units")).createOrReplaceTempView("address_units_flat")


def publish_domain(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """Check the eight tables, replace those under ``target`` by them at once and define the views."""
    bad = check_unique_keys(tables).limit(20).collect()
    if bad:
        raise DuplicateKeyError(f"NULL or repeated ids: {[tuple(r) for r in bad]}")
    written = commit_tables(spark, target, {name: tables[name] for name in DOMAIN_TABLES})
    register_address_views(spark, written)
    return written


def rebuild_hierarchy(
    spark: SparkSession,
    boundaries: DataFrame,
    roads: DataFrame,
    target: str,
    on_ambiguous: str = "first",
) -> DataFrame:
    """Replace the eight domain tables under ``target`` and define the address views.

    Every table is built and checked before any is replaced: a NULL or repeated id raises
    :class:`DuplicateKeyError` and leaves the previous tables in place. All eight change in
    one commit, so a stop at any point leaves a set that belongs together. Returns
    ``(table, cnt)`` read back from the written tables.
    """
    tables = build_domain_tables(boundaries, roads, on_ambiguous)
    return table_sizes(publish_domain(spark, tables, target))
