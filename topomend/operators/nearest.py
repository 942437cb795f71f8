"""Nearest-neighbour join without a distance limit.

Points look for their nearest neighbour level by level, in grid cells that grow fourfold. All points within one cell
length lie in the neighbouring cells, so a neighbour found no farther away than that is the nearest one, and its point
is settled. Points still open at a level have no neighbour within the length of the cells before. Only a few of them fit
into a cell, which keeps every level's join small even where the points they meet are dense.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topomend.operators.spatial_join import cell_of
from topomend.session import cut_lineage

GROWTH = 4.0


def nearest_others(points: DataFrame, cell: float) -> DataFrame:
    """(id, near_id, distance) of the nearest point of another owner, for every point that has one.

    ``points`` holds id, owner, x and y; ids are unique, and points of one owner don't see each other. Ties go to the
    smaller x, then y. ``cell`` is the cell length of the first level, a usual distance between neighbours.
    """
    points = cut_lineage(points.select("id", "owner", "x", "y"))
    extent = points.agg(F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y")).cast("double")).first()[0]
    waiting, found = points, points.select("id", F.col("id").alias("near_id"), F.lit(0.0).alias("distance")).limit(0)
    while extent is not None and not waiting.isEmpty():
        steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
        asking = waiting.select(F.col("id"), F.col("owner").alias("_owner"), F.col("x").alias("_x"), F.col("y").alias("_y"),
                                F.explode(F.transform(steps, lambda i: cell_of("x", cell) + i)).alias("_cx")) \
            .select("*", F.explode(F.transform(steps, lambda i: cell_of("_y", cell) + i)).alias("_cy"))
        others = points.select(F.col("id").alias("near_id"), "owner", "x", "y", cell_of("x", cell).alias("_cx"),
                               cell_of("y", cell).alias("_cy"))
        away = F.hypot((F.col("x") - F.col("_x")).cast("double"), (F.col("y") - F.col("_y")).cast("double"))
        near = asking.join(others, ["_cx", "_cy"]).filter("owner <> _owner").groupBy("id") \
            .agg(F.min(F.struct(away.alias("distance"), "x", "y", "near_id")).alias("n")).select("id", "n.near_id", "n.distance")
        if cell >= extent:  # the neighbouring cells hold all points
            return found.unionByName(near)
        settled = cut_lineage(near.filter(F.col("distance") <= cell))
        found = found.unionByName(settled)
        waiting = cut_lineage(waiting.join(settled, "id", "left_anti"))
        cell *= GROWTH
    return found
