"""Attribute filters that choose which features a job moves or links.

Codes are compared exactly as stored: a null code fails both the include and
the exclude form, and a padded value such as ``'0 '`` is not ``'0'``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Code values used by the jobs.
GROUND_LEVEL = "0"            # vertical position at ground level
CULVERT = "6"                 # structure type of a culvert
UNLINKED_SEGMENT_TYPES = ("6", "7")  # segment types that never get road edges


def select_by_code(layer: DataFrame, column: str, include: Iterable[str] | None = None,
                   exclude: Iterable[str] | None = None) -> DataFrame:
    """Keep rows whose code is in ``include`` and not in ``exclude``; null never passes."""
    cond = F.col(column).isNotNull()
    if include is not None:
        cond = cond & F.col(column).isin(list(include))
    if exclude is not None:
        cond = cond & ~F.col(column).isin(list(exclude))
    return layer.filter(cond)


def ground_level(layer: DataFrame, column: str = "vertical_position") -> DataFrame:
    """Rows at ground level (code exactly '0')."""
    return select_by_code(layer, column, include=[GROUND_LEVEL])


def culverts(structures: DataFrame) -> DataFrame:
    """Structures of the culvert type."""
    return select_by_code(structures, "structure_type", include=[CULVERT])


def linkable_segments(road_segments: DataFrame, exclude_types=UNLINKED_SEGMENT_TYPES) -> DataFrame:
    """Road centrelines that may be linked to edges: any non-null type but ``exclude_types``."""
    return select_by_code(road_segments, "segment_type", exclude=exclude_types)


def snappable_edge_reasons(road_edges: DataFrame, road_links: DataFrame, road_segments: DataFrame) -> DataFrame:
    """Edge ids the edge snap job moves, with the reason (id, reason).

    An edge is snappable when it has no link ('no_link'), a link to a segment
    id that does not exist ('missing_segment'), or a link to a segment row of
    any version at ground level or with a null position ('ground').
    """
    edges = road_edges.select("id").distinct()
    links = road_links.select("segment_id", "edge_id").distinct()
    seg_pos = road_segments.groupBy(F.col("id").alias("segment_id")).agg(
        F.max(F.when(F.col("vertical_position").isNull() | (F.col("vertical_position") == GROUND_LEVEL), 1)
              .otherwise(0)).alias("_ground")
    )
    per_link = links.join(seg_pos, "segment_id", "left").groupBy("edge_id").agg(
        F.max(F.when(F.col("_ground").isNull(), 1).otherwise(0)).alias("_missing"),
        F.max(F.coalesce(F.col("_ground"), F.lit(0))).alias("_ground"),
    )
    joined = edges.join(per_link, edges["id"] == per_link["edge_id"], "left")
    reason = (
        F.when(F.col("edge_id").isNull(), "no_link")
        .when(F.col("_missing") == 1, "missing_segment")
        .when(F.col("_ground") == 1, "ground")
    )
    return joined.select("id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def ground_level_edges(road_edges: DataFrame, road_links: DataFrame, road_segments: DataFrame) -> DataFrame:
    """The road edge rows the edge snap job moves (all their columns)."""
    ids = snappable_edge_reasons(road_edges, road_links, road_segments).select("id")
    return road_edges.join(ids, "id", "left_semi")
