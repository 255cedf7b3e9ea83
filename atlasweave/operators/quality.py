"""Data-quality reports on raw boundaries and built tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasweave.operators.hierarchy import LEVEL_BY_NAME, LEVELS, ROAD_UNIT_COLUMNS, level_memberships, parent_of
from atlasweave.operators.spatial import containment_pairs

DOMAIN_TABLES = ("country", "province", "city", "municipality", "neighborhood", "locality", "bloc", "road")
# Child -> parent pairs the containment audit checks (no bloc pair).
AUDIT_PAIRS = (
    ("province", "country"),
    ("city", "province"),
    ("municipality", "city"),
    ("neighborhood", "municipality"),
    ("locality", "neighborhood"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def level_histogram(boundaries: DataFrame) -> DataFrame:
    """Rows per hierarchy level (repeats included), ascending with NULL last."""
    return (
        boundaries.groupBy("hierarchy_level")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("hierarchy_level").asc_nulls_last())
    )


def table_sizes(tables: dict[str, DataFrame], names=DOMAIN_TABLES) -> DataFrame:
    """``(table, cnt)`` in the order given; an empty table reports 0."""
    frames = [
        tables[n].agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(n).alias("table"), "cnt", F.lit(i).alias("_o"))
        for i, n in enumerate(names)
    ]
    return _union(frames).orderBy("_o").drop("_o")


def containment_audit(levels: dict[str, DataFrame], units: DataFrame, links: DataFrame, pairs=AUDIT_PAIRS) -> DataFrame:
    """For each child -> parent pair, children whose area anchor lies in no parent row.

    The parent ids stored in ``levels`` are ignored: the test uses the geometric pairs of
    :func:`unit_links`, so one containment join serves every pair of levels. Those pairs
    leave out a unit within itself, which counts for a province listed as a city too.
    """
    itself = units.where(F.col("ax").isNotNull()).select("id", F.col("id").alias("parent_id"))
    inside = links.select("id", "parent_id").union(itself)
    frames = []
    for i, (child, parent) in enumerate(pairs):
        found = inside.join(levels[parent].select(F.col("id").alias("parent_id")).distinct(), "parent_id", "left_semi").select("id")
        # Count child rows, not ids: a repeated child row counts each time.
        bad = levels[child].join(found, "id", "left_anti").agg(F.count(F.lit(1)).alias("bad_count"))
        frames.append(bad.select(F.lit(f"{child}->{parent}").alias("check"), "bad_count", F.lit(i).alias("_o")))
    return _union(frames).orderBy("_o").drop("_o")


def check_unique_keys(tables: dict[str, DataFrame], names=DOMAIN_TABLES) -> DataFrame:
    """``(table, id, cnt)`` for every NULL or repeated id of each table."""
    frames = [
        tables[n]
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("id").isNull() | (F.col("cnt") > 1))
        .select(F.lit(n).alias("table"), "id", "cnt")
        for n in names
    ]
    return _union(frames)


def duplicate_raw_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table, id, cnt)`` for ids written more than once in each raw table."""
    return _union(
        [
            df.groupBy("id").agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1).select(F.lit(n).alias("table"), "id", "cnt")
            for n, df in tables.items()
        ]
    )


def _parent_level_of(level: Column) -> Column:
    """The level directly above ``level`` (NULL for levels outside the seven)."""
    pairs = []
    for spec in LEVELS[1:]:
        pairs += [F.lit(spec.level), F.lit(parent_of(spec).level)]
    return F.create_map(*pairs)[level]


def raw_parent_links(units: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """``(id, hierarchy_level, parent_id)``: raw units and the raw boundaries of the level
    directly above that contain their anchor. Used by the drop and ambiguity reports.

    ``links`` are the unit-in-unit pairs of :func:`~atlasweave.operators.hierarchy.unit_links`
    over the same units; without them each level pair is joined spatially.
    """
    if links is not None:
        kids = units.select("id", "hierarchy_level")
        parents = units.select(F.col("id").alias("parent_id"), F.col("hierarchy_level").alias("parent_level"))
        return (
            links.join(kids, "id")
            .join(parents, "parent_id")
            .where(F.col("parent_level") == _parent_level_of(F.col("hierarchy_level")))
            .select("id", "hierarchy_level", "parent_id")
        )
    frames = []
    for spec in LEVELS[1:]:
        parent = parent_of(spec)
        kids = units.where(F.col("hierarchy_level") == spec.level).select("id", F.col("ax").alias("x"), F.col("ay").alias("y"))
        areas = units.where(F.col("hierarchy_level") == parent.level).select(F.col("id").alias("parent_id"), "geom")
        frames.append(
            containment_pairs(kids, areas, ["id"], ["parent_id"]).select("id", F.lit(spec.level).alias("hierarchy_level"), "parent_id")
        )
    return _union(frames)


def containment_anti_join(units: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Raw units of levels 4-10 whose anchor lies in no raw unit of the level directly above."""
    used = [s.level for s in LEVELS[1:]]
    candidates = units.where(F.col("hierarchy_level").isin(used)).select("id", "hierarchy_level")
    linked = raw_parent_links(units, links).select("id").distinct()
    return candidates.join(linked, "id", "left_anti")


def dropped_units(units: DataFrame, levels: dict[str, DataFrame], links: DataFrame | None = None) -> DataFrame:
    """Raw units of levels 4-10 missing from their level table, with the reason.

    ``outside_parent_level``: the anchor lies in no raw unit of the level above;
    ``parent_dropped``: it lies in raw parents, none of which made it into the level above.
    """
    used = [s.level for s in LEVELS[1:]]
    built = _union(
        [levels[s.name].select("id", F.lit(s.level).alias("hierarchy_level")) for s in LEVELS[1:]]
    ).distinct()
    missing = units.where(F.col("hierarchy_level").isin(used)).select("id", "hierarchy_level").join(
        built, ["id", "hierarchy_level"], "left_anti"
    )
    has_raw_parent = raw_parent_links(units, links).select("id").distinct().withColumn("_p", F.lit(True))
    return missing.join(has_raw_parent, "id", "left").select(
        "id",
        "hierarchy_level",
        F.when(F.col("_p"), F.lit("parent_dropped")).otherwise(F.lit("outside_parent_level")).alias("reason"),
    )


def ambiguous_parents(units: DataFrame, levels: dict[str, DataFrame], links: DataFrame | None = None) -> DataFrame:
    """Raw units whose anchor lies in at least two distinct rows of the parent level table.

    For level 6 the mirrored province is not a candidate unit (it is no raw level-6 row).
    With ``links`` (unit-in-unit pairs over the same units) no spatial join is needed: a
    level row's area is the area of the unit with its id.
    """
    if links is not None:
        kids = units.select("id", "hierarchy_level")
        members = level_memberships(levels).select(F.col("unit_id").alias("parent_id"), F.col("unit_level").alias("parent_level"))
        found = (
            links.join(kids, "id")
            .join(members, "parent_id")
            .where(F.col("parent_level") == _parent_level_of(F.col("hierarchy_level")))
            .select("id", "hierarchy_level", "parent_id")
        )
    else:
        frames = []
        for spec in LEVELS[1:]:
            parent = parent_of(spec)
            kids = units.where(F.col("hierarchy_level") == spec.level).select("id", F.col("ax").alias("x"), F.col("ay").alias("y"))
            areas = levels[parent.name].select(F.col("id").alias("parent_id"), "geom").dropDuplicates(["parent_id"])
            frames.append(containment_pairs(kids, areas, ["id"], ["parent_id"]).withColumn("hierarchy_level", F.lit(spec.level)))
        found = _union(frames)
    return (
        found.groupBy("id", "hierarchy_level")
        .agg(F.countDistinct("parent_id").alias("n_parents"), F.min("parent_id").alias("min_parent_id"))
        .where(F.col("n_parents") >= 2)
    )


def road_chain_gaps(road: DataFrame, levels: dict[str, DataFrame]) -> DataFrame:
    """Roads whose unit ids do not form one ancestor chain.

    The deepest non-NULL level decides: ``gap`` when a higher level of the road is NULL,
    else ``mismatch`` when an ancestor id stored in that unit's row differs from the
    road's id at that level.
    """
    cols = list(ROAD_UNIT_COLUMNS)  # bloc first
    deepest = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(LEVEL_BY_NAME[c[:-3]].level)) for c in cols])
    r = road.select("id", *cols).withColumn("deepest_level", deepest).where(F.col("deepest_level").isNotNull())
    gap_terms = []
    for i, c in enumerate(cols):
        lvl = LEVEL_BY_NAME[c[:-3]].level
        higher = cols[i + 1 :]
        if higher:
            gap_terms.append((F.col("deepest_level") == lvl) & reduce(lambda a, b: a | b, [F.col(h).isNull() for h in higher]))
    gap = reduce(lambda a, b: a | b, gap_terms)
    frames = []
    for spec in LEVELS:
        if not spec.ancestors:
            continue
        unit = levels[spec.name].select(F.col("id").alias("_uid"), *[F.col(a).alias(f"_u_{a}") for a in spec.ancestors])
        mism = reduce(
            lambda a, b: a | b, [~F.col(f"_u_{a}").eqNullSafe(F.col(a)) for a in spec.ancestors]
        )
        sub = (
            r.where((F.col("deepest_level") == spec.level) & ~gap)
            .join(unit, F.col(spec.id_column) == F.col("_uid"))
            .where(mism)
            .select("id", "deepest_level")
            .distinct()
        )
        frames.append(sub.withColumn("issue", F.lit("mismatch")))
    gaps = r.where(gap).select("id", "deepest_level").distinct().withColumn("issue", F.lit("gap"))
    return _union([gaps, *frames])
