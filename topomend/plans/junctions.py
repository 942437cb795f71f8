"""Places where features meet in 2D but not in elevation.

Snapping takes a contour's elevation from its first vertex and gives it to everything that the contour touches, so
pieces of one contour that disagree, and layers that share a vertex at different heights, are worth a look before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topomend.functions.geometry import explode_vertices, first_vertex_col, last_item_col, usable_col
from topomend.sources.layers import read_layer, read_layers

VERTEX_LAYERS = ("contours", "road_segments", "road_edges", "breaklines", "stream_axes", "water_areas")


def piece_ends(contours: DataFrame) -> DataFrame:
    """Distinct (id, elevation, x, y) of both ends of every part; the elevation is the Z of the contour's first vertex."""
    ends = F.explode(F.flatten(F.transform("geom.parts", lambda p: F.array(
        F.get(F.get(p, 0), 0), last_item_col(F.get(p, F.size(p) - 1))))))
    rows = contours.filter(usable_col("geom")).select("id", first_vertex_col("geom")["z"].alias("elevation"), ends.alias("end"))
    return rows.select("id", "elevation", "end.x", "end.y").filter("x IS NOT NULL AND y IS NOT NULL").distinct()


def elevation_breaks(ends: DataFrame) -> DataFrame:
    """Pairs of pieces with different elevations that share an end; ``ends`` as of ``piece_ends``.

    Ends where all pieces agree, however many, drop out before any pairs are made.
    """
    uneven = ends.groupBy("x", "y").agg(F.min("elevation").alias("low"), F.max("elevation").alias("high"),
                                        F.count_if(F.col("elevation").isNull()).alias("none"), F.count("elevation").alias("some")) \
        .filter("low < high OR none > 0 AND some > 0").select("x", "y")
    ends = ends.join(uneven, ["x", "y"], "left_semi")
    side = lambda s: ends.select(F.col("id").alias(f"id_{s}"), F.col("elevation").alias(f"elevation_{s}"), "x", "y")
    return side("a").join(side("b"), ["x", "y"]).filter((F.col("id_a") < F.col("id_b"))
                                                        & ~F.col("elevation_a").eqNullSafe(F.col("elevation_b"))) \
        .select("id_a", "id_b", "x", "y", "elevation_a", "elevation_b")


def contour_piece_joins(spark: SparkSession, root: str) -> DataFrame:
    """Contour pieces of both surveys that share an end vertex but not an elevation."""
    layers = read_layers(spark, root, "contours", "sheet_contours")
    return elevation_breaks(piece_ends(layers["contours"].select("id", "geom").unionByName(layers["sheet_contours"].select("id", "geom"))))


def z_conflicts(layers: dict[str, DataFrame]) -> DataFrame:
    """Places (x, y) where at least two features of any layers have a vertex, and not all at one Z.

    One exchange by place tells which ones differ; it only carries the extremes of each place, so a place that very many
    features use is no burden. Features are counted for the conflicts alone.
    """
    def vertices(name: str) -> DataFrame:
        rows = layers[name].filter(usable_col("geom")).select(F.lit(name).alias("layer"), "id", "geom")
        return explode_vertices(rows, ["layer", "id"], "geom").filter("z IS NOT NULL").select("x", "y", "z", "layer", "id")

    found = reduce(DataFrame.unionByName, map(vertices, layers))
    feature = F.struct("layer", "id")
    places = found.groupBy("x", "y").agg(F.min("z").alias("min_z"), F.max("z").alias("max_z"),
                                         (F.min(feature) < F.max(feature)).alias("several")) \
        .filter("several AND min_z < max_z").drop("several")
    features = found.join(places.select("x", "y"), ["x", "y"], "left_semi").select("x", "y", "layer", "id").distinct() \
        .groupBy("x", "y").agg(F.count("*").cast("int").alias("n_features"), F.array_sort(F.collect_set("layer")).alias("layers"))
    return places.join(features, ["x", "y"]).select("x", "y", "n_features", "min_z", "max_z", "layers")


def shared_vertex_z_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Vertices that features of the six snapped layers share in 2D, but not in Z."""
    return z_conflicts({name: read_layer(spark, root, name, ["id", "geom"]) for name in VERTEX_LAYERS})
