"""Element history: validation, changes between two times and snapshot merges."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasweave.operators.elements import latest_versions

MEMBER_TYPES = ("node", "way", "relation")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _comparable(df: DataFrame) -> list:
    """All columns in a hashable form (maps become sorted entry arrays)."""
    out = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "map":
            out.append(F.array_sort(F.map_entries(F.col(f.name))))
        else:
            out.append(F.col(f.name))
    return out


def element_violations(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """``(table, rule, row)`` for every row breaking an element rule (repeats included).

    ``row`` is the offending row as a JSON string, ready for a quarantine table.
    """
    n, w, r = (df.withColumn("_table", F.lit(t)) for df, t in ((nodes, "osm_nodes"), (ways, "osm_ways"), (relations, "osm_relations")))
    frames = []

    def rule(df: DataFrame, name: str, cond) -> DataFrame:
        row = F.to_json(F.struct(*[c for c in df.columns if not c.startswith("_")]))
        return df.where(cond).select("_table", F.lit(name).alias("rule"), row.alias("row"))

    frames.append(rule(n, "null_location", F.col("visible") & (F.col("lon").isNull() | F.col("lat").isNull())))
    frames.append(rule(n, "lon_out_of_range", F.col("visible") & ((F.col("lon") < -180) | (F.col("lon") > 180))))
    frames.append(rule(n, "lat_out_of_range", (F.col("lat") < -90) | (F.col("lat") > 90)))
    frames.append(rule(w, "short_way", F.col("visible") & (F.coalesce(F.size("refs"), F.lit(0)) < 2)))
    frames.append(
        rule(r, "bad_member_type", F.exists("members", lambda m: ~F.coalesce(m["type"].isin(*MEMBER_TYPES), F.lit(False))))
    )
    # Version conflicts: an (id, version) with rows that differ in some column.
    for df in (n, w, r):
        states = df.select("id", "version", F.struct(*_comparable(df.drop("_table"))).alias("state")).distinct()
        conflicted = states.groupBy("id", "version").count().where("count > 1").select("id", "version")
        frames.append(rule(df.join(conflicted, ["id", "version"], "left_semi"), "version_conflict", F.lit(True)))
    # Dangling references: a way ref or relation member naming no row of its table.
    way_refs = w.select("id", "version", "refs", F.explode("refs").alias("ref")).where(F.col("ref").isNotNull())
    dangling = way_refs.join(nodes.select(F.col("id").alias("ref")).distinct(), "ref", "left_anti")
    frames.append(rule(w.join(dangling, ["id", "version", "refs"], "left_semi"), "dangling_ref", F.lit(True)))
    members = r.select("id", "version", "members", F.explode("members").alias("m")).select("id", "version", "members", "m.type", "m.ref")
    named = nodes.select(F.lit("node").alias("type"), F.col("id").alias("ref")).union(ways.select(F.lit("way"), "id")).distinct()
    dangling = members.where(F.col("type").isin("node", "way")).join(named, ["type", "ref"], "left_anti")
    frames.append(rule(r.join(dangling, ["id", "version", "members"], "left_semi"), "dangling_ref", F.lit(True)))
    return _union(frames).withColumnRenamed("_table", "table")


def validation_summary(violations: DataFrame) -> DataFrame:
    """``(table, rule, bad_rows)`` from the violation rows."""
    return violations.groupBy("table", "rule").agg(F.count(F.lit(1)).alias("bad_rows"))


def utc_time(text: str) -> Column:
    """An ISO date or date and time as a timestamp; without an offset it is UTC."""
    moment = datetime.fromisoformat(text)
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc))


def _state_at(df: DataFrame, t: str) -> DataFrame:
    return latest_versions(df.where(F.col("ts") <= utc_time(t))).select("id", "version")


def element_changes_between(
    nodes: DataFrame, ways: DataFrame, relations: DataFrame, t1: str = "2024-01-01", t2: str = "2025-01-01"
) -> DataFrame:
    """``(type, id, change, version_before, version_after)`` between the states at t1 and t2."""
    frames = []
    for typ, df in (("node", nodes), ("way", ways), ("relation", relations)):
        a = _state_at(df, t1).withColumnRenamed("version", "version_before")
        b = _state_at(df, t2).withColumnRenamed("version", "version_after")
        j = a.join(b, "id", "full")
        change = (
            F.when(F.col("version_before").isNull(), F.lit("created"))
            .when(F.col("version_after").isNull(), F.lit("deleted"))
            .when(F.col("version_before") != F.col("version_after"), F.lit("modified"))
        )
        frames.append(
            j.select(F.lit(typ).alias("type"), "id", change.alias("change"), "version_before", "version_after").where(
                F.col("change").isNotNull()
            )
        )
    return _union(frames)


def element_versions(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """All element rows as ``(type, id, version, ts, visible)``."""
    return _union(
        [df.select(F.lit(t).alias("type"), "id", "version", "ts", "visible") for t, df in (("node", nodes), ("way", ways), ("relation", relations))]
    )


def newest_per_element(rows: DataFrame) -> DataFrame:
    """Highest version per ``(type, id)``; deleted elements kept as tombstones."""
    return rows.groupBy("type", "id").agg(F.max_by(F.struct("version", "ts", "visible"), F.col("version")).alias("v")).select(
        "type", "id", "v.version", "v.ts", "v.visible"
    )


def merge_snapshot(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge newer versions into a snapshot: a higher version replaces the stored one, a
    lower or equal one is ignored, a non-visible newest version is kept as a tombstone.

    Merging the same batch twice changes nothing.
    """
    return newest_per_element(snapshot.unionByName(batch))
