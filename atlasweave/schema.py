"""Declared schemas of the element and feature tables.

A geometry is ``GEOM = struct<kind, parts>``: ``parts`` nests part, ring and vertex.
``kind`` is ``point``, ``line`` or ``area``. An area part is its closed shell followed by
its holes; a line is one part with one open ring; a point is one part, one ring, one
vertex. One type serves all kinds because the place table mixes them.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
PART = T.ArrayType(RING)
GEOM = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("parts", T.ArrayType(PART)),
    ]
)
TAGS = T.MapType(T.StringType(), T.StringType())

MEMBER = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("ref", T.LongType()),
        T.StructField("role", T.StringType()),
    ]
)

NODES = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("version", T.IntegerType(), False),
        T.StructField("ts", T.TimestampType(), False),
        T.StructField("visible", T.BooleanType(), False),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("tags", TAGS),
    ]
)

WAYS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("version", T.IntegerType(), False),
        T.StructField("ts", T.TimestampType(), False),
        T.StructField("visible", T.BooleanType(), False),
        T.StructField("refs", T.ArrayType(T.LongType()), False),
        T.StructField("tags", TAGS),
    ]
)

RELATIONS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("version", T.IntegerType(), False),
        T.StructField("ts", T.TimestampType(), False),
        T.StructField("visible", T.BooleanType(), False),
        T.StructField("members", T.ArrayType(MEMBER), False),
        T.StructField("tags", TAGS),
    ]
)

BOUNDARIES = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("hierarchy_level", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("tags", TAGS, False),
        T.StructField("geom", GEOM, False),
    ]
)

ROADS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("highway", T.StringType(), False),
        T.StructField("name", T.StringType()),
        T.StructField("ref", T.StringType()),
        T.StructField("tags", TAGS, False),
        T.StructField("geom", GEOM, False),
    ]
)

PLACES = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("place", T.StringType(), False),
        T.StructField("name", T.StringType()),
        T.StructField("tags", TAGS, False),
        T.StructField("geom", GEOM, False),
    ]
)

TABLE_SCHEMAS = {
    "osm_nodes": NODES,
    "osm_ways": WAYS,
    "osm_relations": RELATIONS,
    "osm_boundaries": BOUNDARIES,
    "osm_roads": ROADS,
    "osm_places": PLACES,
}

ELEMENT_TABLES = {"node": "osm_nodes", "way": "osm_ways", "relation": "osm_relations"}
