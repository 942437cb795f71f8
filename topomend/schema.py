"""Declared schemas of the topographic layers and the shared geometry type.

Geometry is a plain nested column rather than a UDT so that every coordinate
operation stays inside Catalyst:

    vertex = struct<x: double, y: double, z: double>      (z null in 2D)
    geom   = struct<kind: string, srid: int, parts: array<array<array<vertex>>>>

``parts`` holds parts > rings > vertices. Ring 0 of a polygon part is its
shell, later rings are holes. Lines have one ring per part.
"""

from __future__ import annotations

from pyspark.sql import types as T

VERTEX = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)
RING = T.ArrayType(VERTEX)
GEOM = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(RING))),
    ]
)

# The projected reference system of the mapping database (metres).
DEFAULT_SRID = 5016

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()


def _fields(*pairs):
    return T.StructType([T.StructField(n, t) for n, t in pairs])


LAYER_SCHEMAS: dict[str, T.StructType] = {
    "contours": _fields(
        ("id", _L), ("geom", GEOM), ("contour_type", _S), ("parish", _S),
        ("valid_from", _TS), ("valid_to", _TS),
    ),
    "road_segments": _fields(
        ("id", _L), ("geom", GEOM), ("vertical_position", _S), ("segment_type", _S),
        ("road_name", _S), ("parish", _S), ("valid_from", _TS), ("valid_to", _TS),
    ),
    "road_edges": _fields(
        ("id", _L), ("geom", GEOM), ("parish", _S), ("valid_from", _TS), ("valid_to", _TS),
    ),
    "road_links": _fields(("segment_id", _L), ("edge_id", _L), ("valid_from", _TS)),
    "breaklines": _fields(
        ("id", _L), ("geom", GEOM), ("parish", _S), ("valid_from", _TS), ("valid_to", _TS),
    ),
    "stream_axes": _fields(
        ("id", _L), ("geom", GEOM), ("vertical_position", _S), ("stream_name", _S),
        ("parish", _S), ("valid_from", _TS), ("valid_to", _TS),
    ),
    "water_areas": _fields(
        ("id", _L), ("geom", GEOM), ("parish", _S), ("valid_from", _TS), ("valid_to", _TS),
    ),
    "structures": _fields(
        ("id", _L), ("geom", GEOM), ("structure_type", _S), ("parish", _S),
        ("valid_from", _TS), ("valid_to", _TS),
    ),
    "traffic_islands": _fields(
        ("id", _L), ("geom", GEOM), ("parish", _S), ("valid_from", _TS), ("valid_to", _TS),
    ),
    "sheet_contours": _fields(
        ("id", _L), ("geom", GEOM), ("contour_type", _S), ("parish", _S),
        ("valid_from", _TS), ("valid_to", _TS),
    ),
    "connectors": _fields(
        ("gid", _L), ("geojson", _S), ("label", _S), ("created_at", _TS),
    ),
}

GEOMETRY_LAYERS = (
    "contours", "road_segments", "road_edges", "breaklines",
    "stream_axes", "water_areas", "structures",
)

# The tables that whole-database reports list: all but deliveries and helper layers.
REPORTED_TABLES = (*GEOMETRY_LAYERS, "road_links", "connectors")

# Geometry kinds each layer must hold.
REQUIRED_KINDS: dict[str, tuple[str, ...]] = {
    "contours": ("line",),
    "road_segments": ("line",),
    "road_edges": ("line",),
    "breaklines": ("line",),
    "stream_axes": ("line",),
    "water_areas": ("polygon",),
    "structures": ("point", "line", "polygon"),
}

# Schema of a contact point between a feature and a contour.
POINTS_SCHEMA = _fields(
    ("feature_id", _L), ("contour_id", _L),
    ("x", T.DoubleType()), ("y", T.DoubleType()), ("z", T.DoubleType()),
)

# Schema of a geometry exploded to one row per vertex.
VERTEX_ROWS_SCHEMA = _fields(
    ("id", _L), ("valid_from", _TS), ("part", T.IntegerType()), ("ring", T.IntegerType()),
    ("pos", T.IntegerType()), ("x", T.DoubleType()), ("y", T.DoubleType()), ("z", T.DoubleType()),
)
