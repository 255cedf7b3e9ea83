"""Administrative levels linked by containment, and roads attached to them.

Seven level tables, country down to bloc, are built one after another. A unit of a level
links only to a row of the level directly above whose area strictly contains the unit's
area anchor; a unit with no such parent is left out, and with it every unit below it.
Ancestor ids are copied from the parent row rather than looked up again.

``on_ambiguous`` decides what happens when an anchor lies in several parent rows:
``'all'`` keeps one row per parent row, ``'first'`` keeps only the parent with the
smallest id. The city level always keeps one row per id (smallest province, then
country). The province named in ``mirror_names`` is repeated as a city with its own id and
geometry, parented by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlasweave.functions.geometry import area_anchor, line_anchor
from atlasweave.functions.text import normalize_name
from atlasweave.operators.spatial import AreaIndex, containment_pairs, index_areas


@dataclass(frozen=True)
class LevelSpec:
    """One level table: its name, boundary level and ancestor id columns (parent first)."""

    name: str
    level: int
    ancestors: tuple[str, ...]

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"


# The seven administrative levels and the ancestor columns each table stores. The bloc
# table carries no municipality id.
LEVELS: tuple[LevelSpec, ...] = (
    LevelSpec("country", 2, ()),
    LevelSpec("province", 4, ("country_id",)),
    LevelSpec("city", 6, ("province_id", "country_id")),
    LevelSpec("municipality", 7, ("city_id", "province_id", "country_id")),
    LevelSpec("neighborhood", 8, ("municipality_id", "city_id", "province_id", "country_id")),
    LevelSpec("locality", 9, ("neighborhood_id", "municipality_id", "city_id", "province_id", "country_id")),
    LevelSpec("bloc", 10, ("locality_id", "neighborhood_id", "city_id", "province_id", "country_id")),
)
LEVEL_BY_NAME = {s.name: s for s in LEVELS}
LEVEL_NAMES = tuple(s.name for s in LEVELS)
# The province repeated as a city.
MIRROR_NAMES = ("kinshasa",)

ROAD_UNIT_COLUMNS = tuple(s.id_column for s in reversed(LEVELS))

Materialize = Callable[[str, DataFrame], DataFrame]


def _identity(_name: str, df: DataFrame) -> DataFrame:
    return df


def parent_of(spec: LevelSpec) -> LevelSpec | None:
    i = LEVELS.index(spec)
    return LEVELS[i - 1] if i > 0 else None


def level_columns(spec: LevelSpec) -> list[str]:
    return ["id", "name", "hierarchy_level", "geom", *spec.ancestors]


def distinct_units(boundaries: DataFrame) -> DataFrame:
    """Raw boundaries, one row per id, with their area anchor ``(ax, ay)``.

    Rows sharing an id are copies, so any one of them stands for the id.
    """
    return (
        boundaries.select("id", "hierarchy_level", "name", "geom")
        .dropDuplicates(["id"])
        .withColumn("anchor", area_anchor("geom"))
        .select("id", "hierarchy_level", "name", "geom", F.col("anchor.x").alias("ax"), F.col("anchor.y").alias("ay"))
    )


def build_country(units: DataFrame) -> DataFrame:
    """Every level-2 boundary, with no spatial or name test."""
    return units.where(F.col("hierarchy_level") == 2).select(
        "id", normalize_name("name").alias("name"), F.lit(2).alias("hierarchy_level"), "geom"
    )


def unit_index(units: DataFrame) -> AreaIndex:
    """Containment index over every distinct unit area, keyed by ``unit_id``."""
    return index_areas(units.select(F.col("id").alias("unit_id"), "geom"), ["unit_id"])


def unit_links(units: DataFrame, index: AreaIndex | None = None) -> DataFrame:
    """``(id, parent_id)``: every unit whose area anchor lies strictly inside another unit.

    One spatial join covers all levels at once; each level then links by equi-joins on
    these pairs. A unit lies in a handful of others (its ancestors and any overlapping
    copies), so the result stays proportional to the number of units.
    """
    index = index or unit_index(units)
    pts = units.select("id", F.col("ax").alias("x"), F.col("ay").alias("y"))
    return (
        containment_pairs(pts, index, ["id"], ["unit_id"])
        .where(F.col("id") != F.col("unit_id"))
        .select("id", F.col("unit_id").alias("parent_id"))
    )


def anchor_links(
    units: DataFrame,
    parents: DataFrame,
    level: int,
    on_ambiguous: str = "all",
    links: DataFrame | None = None,
) -> DataFrame:
    """``(id, parent_id)`` for level-``level`` units whose anchor lies in a parent row.

    ``parents`` may hold an id several times; its geometry is tested once per id. With
    ``links`` (from :func:`unit_links`, whose areas are the units' own) the test is a
    lookup: a parent row's area is the area of the unit with its id.
    """
    children = units.where(F.col("hierarchy_level") == level)
    if links is None:
        pts = children.select("id", F.col("ax").alias("x"), F.col("ay").alias("y"))
        areas = parents.select(F.col("id").alias("parent_id"), "geom").dropDuplicates(["parent_id"])
        pairs = containment_pairs(pts, areas, ["id"], ["parent_id"])
    else:
        parent_ids = parents.select(F.col("id").alias("parent_id")).distinct()
        pairs = links.join(children.select("id"), "id", "left_semi").join(parent_ids, "parent_id").select("id", "parent_id")
    if on_ambiguous == "first":
        pairs = pairs.groupBy("id").agg(F.min("parent_id").alias("parent_id"))
    elif on_ambiguous != "all":
        raise ValueError(f"on_ambiguous must be 'all' or 'first', not {on_ambiguous!r}")
    return pairs


def link_level(
    units: DataFrame,
    parents: DataFrame,
    spec: LevelSpec,
    on_ambiguous: str = "all",
    links: DataFrame | None = None,
) -> DataFrame:
    """Level table ``spec`` from raw units and the rows of the level above.

    One row per (unit, parent row) pair; the parent's own ancestor ids are copied.
    """
    parent = parent_of(spec)
    found = anchor_links(units, parents, spec.level, on_ambiguous, links)
    copied = [a for a in spec.ancestors[1:]]
    prow = parents.select(F.col("id").alias("parent_id"), *copied)
    linked = found.join(prow, "parent_id").select(
        "id", F.col("parent_id").alias(parent.id_column), *copied
    )
    own = units.where(F.col("hierarchy_level") == spec.level).select(
        "id", normalize_name("name").alias("name"), F.lit(spec.level).alias("hierarchy_level"), "geom"
    )
    return own.join(linked, "id").select(*level_columns(spec))


def mirror_units(
    province: DataFrame,
    names: Sequence[str] = MIRROR_NAMES,
    mode: str = "always",
    linked_cities: DataFrame | None = None,
) -> DataFrame:
    """City-shaped copies of the provinces whose normalised name is in ``names``.

    With ``mode='if_missing'`` a province is skipped when one of its linked level-6 units
    (``linked_cities``) has the same normalised name.
    """
    rows = province.where(normalize_name("name").isin(list(names))).select(
        "id",
        "name",
        F.lit(6).alias("hierarchy_level"),
        "geom",
        F.col("id").alias("province_id"),
        "country_id",
    )
    if mode == "if_missing":
        if linked_cities is None:
            raise ValueError("mode 'if_missing' needs the linked cities")
        present = linked_cities.select(
            F.col("province_id").alias("id"), normalize_name("name").alias("name")
        ).distinct()
        rows = rows.join(present, ["id", "name"], "left_anti")
    elif mode != "always":
        raise ValueError(f"mode must be 'always' or 'if_missing', not {mode!r}")
    return rows.select(*level_columns(LEVEL_BY_NAME["city"]))


def build_city(
    units: DataFrame,
    province: DataFrame,
    mirror_names: Sequence[str] = MIRROR_NAMES,
    mirror_mode: str = "always",
    links: DataFrame | None = None,
) -> DataFrame:
    """Linked level-6 units plus the mirrored provinces, one row per id.

    Among an id's candidates the smallest province id wins, then the smallest country id.
    """
    spec = LEVEL_BY_NAME["city"]
    linked = link_level(units, province, spec, "all", links)
    mirrored = mirror_units(province, mirror_names, mirror_mode, linked)
    w = Window.partitionBy("id").orderBy(F.col("province_id").asc_nulls_last(), F.col("country_id").asc_nulls_last())
    return (
        linked.unionByName(mirrored)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def build_levels(
    units: DataFrame,
    on_ambiguous: str = "all",
    materialize: Materialize = _identity,
    upto: str = "bloc",
    mirror_names: Sequence[str] = MIRROR_NAMES,
    mirror_mode: str = "always",
    links: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the level tables from country down to ``upto``, in order.

    ``materialize(name, df)`` is applied to every level before the next one reads it
    (a written table), so each level's plan starts from stored rows.
    ``links`` are the unit-in-unit pairs of :func:`unit_links`; when absent they are
    computed (and materialised as ``'links'``) first, so the whole hierarchy costs one
    spatial join.
    """
    if links is None:
        links = materialize("links", unit_links(units))
    out: dict[str, DataFrame] = {}
    for spec in LEVELS:
        if spec.name == "country":
            df = build_country(units)
        elif spec.name == "city":
            df = build_city(units, out["province"], mirror_names, mirror_mode, links)
        else:
            df = link_level(units, out[parent_of(spec).name], spec, on_ambiguous, links)
        out[spec.name] = materialize(spec.name, df)
        if spec.name == upto:
            break
    return out


def named_rows(roads: DataFrame) -> DataFrame:
    """:func:`named_roads` with its repeated rows."""
    return roads.where(F.col("highway").isNotNull() & (F.col("name").isNotNull() | F.col("ref").isNotNull())).select(
        "id",
        normalize_name("name").alias("name"),
        normalize_name("ref").alias("ref"),
        normalize_name("highway").alias("highway"),
        "geom",
    )


def named_roads(roads: DataFrame) -> DataFrame:
    """Roads with a highway and a name or ref, one row per id, text normalised.

    The test uses raw values, so a blank name passes and is stored as ''.
    """
    return named_rows(roads).dropDuplicates(["id"])


def road_anchors(roads: DataFrame, fraction: float = 0.5) -> DataFrame:
    """``(id, x, y)``: the point at ``fraction`` of each road's planar length, one row per id."""
    return roads.select("id", line_anchor("geom", fraction).alias("a")).select("id", "a.x", "a.y").dropDuplicates(["id"])


def level_memberships(levels: dict[str, DataFrame]) -> DataFrame:
    """``(unit_level, unit_id)``: the distinct ids of every level table."""
    frames = [
        levels[s.name].select(F.lit(s.level).alias("unit_level"), F.col("id").alias("unit_id"))
        for s in LEVELS
        if s.name in levels
    ]
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    return stacked.distinct()


def unit_geometries(levels: dict[str, DataFrame]) -> DataFrame:
    """``(unit_id, geom)``, one row per id found in any level table.

    A level row's geometry is its boundary's, so an id stands for the same area in every
    level (the mirrored province is one area listed as a province and as a city).
    """
    frames = [levels[s.name].select(F.col("id").alias("unit_id"), "geom") for s in LEVELS if s.name in levels]
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    return stacked.dropDuplicates(["unit_id"])


def point_unit_pairs(
    points: DataFrame, levels: dict[str, DataFrame], key: str, index: AreaIndex | None = None
) -> DataFrame:
    """``(key, unit_level, unit_id)`` for every level row strictly containing a point.

    ``points`` has ``key``, ``x`` and ``y``. Containment is tested once per distinct unit
    area; the level of each match comes from an equi-join with the level memberships.
    ``index`` may be any :func:`unit_index` whose areas include the level rows' (the
    index of all raw units serves, since a level row's area is its unit's).
    """
    index = index or index_areas(unit_geometries(levels), ["unit_id"])
    pairs = containment_pairs(points.select(key, "x", "y"), index, [key], ["unit_id"])
    return pairs.join(level_memberships(levels), "unit_id").select(key, "unit_level", "unit_id")


def road_unit_pairs(
    roads: DataFrame, levels: dict[str, DataFrame], fraction: float = 0.5, index: AreaIndex | None = None
) -> DataFrame:
    """``(road_id, unit_level, unit_id)`` for every level row strictly containing a road's anchor."""
    anchors = road_anchors(roads, fraction).withColumnRenamed("id", "road_id")
    return point_unit_pairs(anchors, levels, "road_id", index)


def attach_roads(
    roads: DataFrame,
    levels: dict[str, DataFrame],
    on_ambiguous: str = "all",
    fraction: float = 0.5,
    index: AreaIndex | None = None,
) -> DataFrame:
    """The road table: named roads with, per level, the unit containing their midpoint.

    Each level is matched independently, so the ids need not form a chain. With
    ``'first'`` each level takes its smallest containing id; with ``'all'`` a road gives
    one row per combination of its containing ids. Roads contained nowhere stay, with
    NULL ids. The geometry is shuffled once: repeated rows are dropped where the join has
    brought the rows of an id together.
    """
    rows = named_rows(roads)
    pairs = road_unit_pairs(rows, levels, fraction, index)
    specs = [s for s in reversed(LEVELS)]
    if on_ambiguous == "first":
        per_road = pairs.groupBy("road_id").agg(
            *[F.min(F.when(F.col("unit_level") == s.level, F.col("unit_id"))).alias(s.id_column) for s in specs]
        )
        out = rows.join(per_road.withColumnRenamed("road_id", "id"), "id", "left").dropDuplicates(["id"])
    elif on_ambiguous == "all":
        per_road = pairs.groupBy("road_id").agg(
            *[
                F.array_sort(F.collect_set(F.when(F.col("unit_level") == s.level, F.col("unit_id")))).alias(s.id_column)
                for s in specs
            ]
        )
        out = rows.join(per_road.withColumnRenamed("road_id", "id"), "id", "left").dropDuplicates(["id"])
        for s in specs:
            out = out.withColumn(s.id_column, F.explode_outer(s.id_column))
    else:
        raise ValueError(f"on_ambiguous must be 'all' or 'first', not {on_ambiguous!r}")
    return out.select("id", "name", "ref", "highway", "geom", *[s.id_column for s in specs])
