"""Exact point-in-geometry tests and spatial semi/anti joins against masks.

A mask row covers a point when the point lies inside a polygon (holes are
outside) or on its boundary, on a line, or on a point. The test has no
tolerance. Candidate (point, mask) pairs come from a grid join of the
point's cell with the cells of the mask's box, so each pair is tested once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topomend.functions.geometry import all_vertices_col, bbox_cols, outline_segments_col
from topomend.operators.spatial_join import DEFAULT_CELL_SIZE, cell_of, cover_cells


def on_segments_col(segments: Column, px: Column, py: Column) -> Column:
    """True when (px, py) lies exactly on one of the segments."""
    return F.exists(
        segments,
        lambda s: (
            ((s["x1"] - s["x0"]) * (py - s["y0"]) - (s["y1"] - s["y0"]) * (px - s["x0"]) == 0)
            & (px >= F.least(s["x0"], s["x1"])) & (px <= F.greatest(s["x0"], s["x1"]))
            & (py >= F.least(s["y0"], s["y1"])) & (py <= F.greatest(s["y0"], s["y1"]))
        ),
    )


def crossing_parity_col(segments: Column, px: Column, py: Column) -> Column:
    """True when a ray from (px, py) towards +x crosses the segments an odd number of times."""
    crossings = F.aggregate(
        segments, F.lit(0),
        lambda acc, s: acc + F.when(
            ((s["y0"] > py) != (s["y1"] > py))
            & (px < s["x0"] + (py - s["y0"]) * (s["x1"] - s["x0"]) / (s["y1"] - s["y0"])),
            1,
        ).otherwise(0),
    )
    return (crossings % 2) == 1


def covers_point_col(geom: Column, px: Column, py: Column, segs: Column | None = None,
                     verts: Column | None = None) -> Column:
    """Exact test that a geometry of any kind covers the point (px, py).

    ``segs`` and ``verts`` may pass precomputed segment and vertex arrays of
    ``geom`` (columns), so that the test inside a higher-order function does
    not rebuild them for every point.
    """
    segs = outline_segments_col(geom) if segs is None else segs
    verts = all_vertices_col(geom) if verts is None else verts
    return (
        F.when(geom.isNull(), F.lit(False))
        .when(geom["kind"] == "polygon", on_segments_col(segs, px, py) | crossing_parity_col(segs, px, py))
        .when(geom["kind"] == "line", on_segments_col(segs, px, py))
        .otherwise(F.exists(verts, lambda v: (v["x"] == px) & (v["y"] == py)))
    )


def points_in_masks(points: DataFrame, masks: DataFrame, mask_id: str = "id",
                    cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Pairs of a point row (all its columns) and the id of a mask that covers it.

    ``points`` needs ``x`` and ``y``; ``masks`` needs ``mask_id`` and ``geom``.
    Output: the point columns plus ``mask_id`` (named ``mask_id``).
    """
    m = masks.filter(F.col("geom").isNotNull()).select(
        F.col(mask_id).alias("_mask_id"), F.col("geom").alias("_mgeom"), *bbox_cols("geom", "_m")
    )
    m = cover_cells(m, ("_mmin_x", "_mmin_y", "_mmax_x", "_mmax_y"), cell_size, names=("_mcx", "_mcy"))
    p = points.withColumn("_pcx", cell_of("x", cell_size)).withColumn("_pcy", cell_of("y", cell_size))
    cond = (
        (F.col("_pcx") == F.col("_mcx")) & (F.col("_pcy") == F.col("_mcy"))
        & (F.col("x") >= F.col("_mmin_x")) & (F.col("x") <= F.col("_mmax_x"))
        & (F.col("y") >= F.col("_mmin_y")) & (F.col("y") <= F.col("_mmax_y"))
    )
    joined = p.join(m, cond, "inner").filter(covers_point_col(F.col("_mgeom"), F.col("x"), F.col("y")))
    return joined.select(*points.columns, F.col("_mask_id").alias("mask_id"))


def drop_points_on(points: DataFrame, masks: DataFrame, keys: list[str], mask_id: str = "id",
                   cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Spatial anti-join: the points that no mask covers."""
    covered = points_in_masks(points.select(*keys), masks, mask_id, cell_size).select(*keys).distinct()
    return points.join(covered, keys, "left_anti")
