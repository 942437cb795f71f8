"""Contact points of each snap job: which features meet which contours, and where.

Each function takes the layers as DataFrames and returns distinct rows
(feature_id, contour_id, x, y, z). They differ only in which features take
part:

* road centrelines and stream centrelines at ground level ('0' exactly);
* road edges the edge job may move (see ``filters.snappable_edge_reasons``);
* every breakline;
* every ring of every water polygon, less the points a culvert covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topomend.operators.contacts import contour_crossings
from topomend.operators.filters import culverts, ground_level, ground_level_edges
from topomend.operators.masks import drop_points_on, points_in_masks
from topomend.operators.spatial_join import DEFAULT_CELL_SIZE

POINT_KEYS = ["feature_id", "contour_id", "x", "y"]


def road_segment_points(road_segments: DataFrame, contours: DataFrame,
                        cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Contacts of ground-level road centrelines with contours."""
    return contour_crossings(ground_level(road_segments), contours, cell_size=cell_size)


def road_edge_points(road_edges: DataFrame, road_links: DataFrame, road_segments: DataFrame,
                     contours: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Contacts of the snappable road edges with contours."""
    edges = ground_level_edges(road_edges, road_links, road_segments)
    return contour_crossings(edges, contours, cell_size=cell_size)


def breakline_points(breaklines: DataFrame, contours: DataFrame,
                     cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Contacts of every terrain breakline with contours."""
    return contour_crossings(breaklines, contours, cell_size=cell_size)


def stream_axis_points(stream_axes: DataFrame, contours: DataFrame,
                       cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Contacts of ground-level stream centrelines with contours."""
    return contour_crossings(ground_level(stream_axes), contours, cell_size=cell_size)


def water_area_all_points(water_areas: DataFrame, contours: DataFrame,
                          cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Contacts of water polygon rings (shells and holes) with contours, culverts not applied."""
    return contour_crossings(water_areas, contours, cell_size=cell_size)


def water_area_points(water_areas: DataFrame, contours: DataFrame, structures: DataFrame,
                      cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Water-outline contacts that no culvert covers (the points the water job applies)."""
    pts = water_area_all_points(water_areas, contours, cell_size)
    return drop_points_on(pts, culverts(structures), POINT_KEYS, cell_size=cell_size)


def water_area_culvert_points(water_areas: DataFrame, contours: DataFrame, structures: DataFrame,
                              cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Water-outline contacts a culvert removes, one row per covering culvert id."""
    pts = water_area_all_points(water_areas, contours, cell_size)
    hits = points_in_masks(pts, culverts(structures), "id", cell_size)
    return hits.select(*POINT_KEYS, "z", F.col("mask_id").alias("structure_id")).distinct()
