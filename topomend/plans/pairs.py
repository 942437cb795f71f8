"""Feature pairs from spatial joins: coarse box pairs and exact touch pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topomend.functions.geometry import all_vertices_col, bbox_cols, orient, outline_segments_col
from topomend.operators.masks import covers_point_col
from topomend.operators.spatial_join import box_join
from topomend.sources.layers import read_layer

# Cells for joining whole features (larger than for segments).
FEATURE_CELL = 1000.0


def feature_boxes(layer: DataFrame, prefix: str) -> DataFrame:
    """``<p>id``, ``<p>row`` (a hash of the geometry) and the 2D box of every row with a geometry."""
    return layer.filter(F.col("geom").isNotNull()).select(
        F.col("id").alias(f"{prefix}id"), F.xxhash64("geom").alias(f"{prefix}row"), *bbox_cols("geom", prefix))


def feature_shapes(layer: DataFrame, prefix: str) -> DataFrame:
    """``<p>id``, ``<p>row``, ``<p>geom`` and its segments and vertices, of every row with a geometry."""
    return layer.filter(F.col("geom").isNotNull()).select(
        F.col("id").alias(f"{prefix}id"), F.xxhash64("geom").alias(f"{prefix}row"), F.col("geom").alias(f"{prefix}geom"),
        outline_segments_col("geom").alias(f"{prefix}segs"), all_vertices_col("geom").alias(f"{prefix}verts"))


def box_pairs(left: DataFrame, right: DataFrame, cell: float = FEATURE_CELL) -> DataFrame:
    """Distinct (left id, right id) whose closed boxes overlap or touch."""
    a = feature_boxes(left, "a_").select("a_id", "a_min_x", "a_min_y", "a_max_x", "a_max_y")
    b = feature_boxes(right, "b_").select("b_id", "b_min_x", "b_min_y", "b_max_x", "b_max_y")
    j = box_join(a, b, ("a_min_x", "a_min_y", "a_max_x", "a_max_y"), ("b_min_x", "b_min_y", "b_max_x", "b_max_y"), cell)
    return j.select("a_id", "b_id").distinct()


def road_contour_box_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Road centrelines and contours whose bounding boxes overlap (the coarse filter)."""
    seg = read_layer(spark, root, "road_segments", ["id", "geom"])
    con = read_layer(spark, root, "contours", ["id", "geom"])
    return box_pairs(seg, con).select(F.col("a_id").alias("segment_id"), F.col("b_id").alias("contour_id"))


def segments_touch_col(s: Column, t: Column) -> Column:
    """True when two segments (x0, y0, x1, y1 structs) share a point."""
    d1 = orient(t["x0"], t["y0"], t["x1"], t["y1"], s["x0"], s["y0"])
    d2 = orient(t["x0"], t["y0"], t["x1"], t["y1"], s["x1"], s["y1"])
    d3 = orient(s["x0"], s["y0"], s["x1"], s["y1"], t["x0"], t["y0"])
    d4 = orient(s["x0"], s["y0"], s["x1"], s["y1"], t["x1"], t["y1"])

    def within(px, py, q):
        return ((px >= F.least(q["x0"], q["x1"])) & (px <= F.greatest(q["x0"], q["x1"]))
                & (py >= F.least(q["y0"], q["y1"])) & (py <= F.greatest(q["y0"], q["y1"])))

    proper = (((d1 > 0) & (d2 < 0)) | ((d1 < 0) & (d2 > 0))) & (((d3 > 0) & (d4 < 0)) | ((d3 < 0) & (d4 > 0)))
    return (
        proper
        | ((d1 == 0) & within(s["x0"], s["y0"], t)) | ((d2 == 0) & within(s["x1"], s["y1"], t))
        | ((d3 == 0) & within(t["x0"], t["y0"], s)) | ((d4 == 0) & within(t["x1"], t["y1"], s))
    )


def geometries_touch_col(a: str, b: str) -> Column:
    """Exact test that two geometries of any kind share at least one XY point.

    ``a`` and ``b`` are column prefixes with ``geom``, ``segs`` and ``verts``
    columns (see ``feature_shapes``). Boundaries that cross or touch share a
    point; otherwise one must hold a vertex of the other (a point inside a
    polygon, a line or box inside a polygon, or a polygon inside a box).
    Holes are outside.
    """
    ga, gb = F.col(f"{a}geom"), F.col(f"{b}geom")
    sa, sb = F.col(f"{a}segs"), F.col(f"{b}segs")
    va, vb = F.col(f"{a}verts"), F.col(f"{b}verts")
    boundary = F.exists(sa, lambda s: F.exists(sb, lambda t: segments_touch_col(s, t)))
    a_in_b = F.exists(va, lambda v: covers_point_col(gb, v["x"], v["y"], sb, vb))
    b_in_a = F.exists(vb, lambda v: covers_point_col(ga, v["x"], v["y"], sa, va))
    return boundary | a_in_b | b_in_a


def structure_water_area_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Structures paired with the water polygons they touch or lie in.

    Only ids and boxes go to the grid cells; geometries join the pairs whose boxes overlap.
    """
    st = read_layer(spark, root, "structures", ["id", "geom"])
    wa = read_layer(spark, root, "water_areas", ["id", "geom"])
    near = box_join(feature_boxes(st, "a_"), feature_boxes(wa, "b_"), ("a_min_x", "a_min_y", "a_max_x", "a_max_y"),
                    ("b_min_x", "b_min_y", "b_max_x", "b_max_y"), FEATURE_CELL)
    both = near.select("a_id", "a_row", "b_id", "b_row").distinct() \
        .join(feature_shapes(st, "a_"), ["a_id", "a_row"]).join(feature_shapes(wa, "b_"), ["b_id", "b_row"])
    hit = both.filter(geometries_touch_col("a_", "b_"))
    return hit.select(F.col("a_id").alias("structure_id"), F.col("b_id").alias("water_area_id")).distinct()
