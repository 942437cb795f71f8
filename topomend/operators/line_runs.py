"""Linework cut into short runs of consecutive segments, dealt by grid cell.

A run holds each vertex once and the columns of its row once, so dealing runs exchanges far less than dealing single
segments. A ring's runs are about as long as a given cell size, and go to cells four times as large: most touch one
or two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topomend.functions.geometry import explode_rings
from topomend.operators.spatial_join import cover_cells

#: Usual length of a run, in cell sizes.
RUN_LENGTH = 1
#: Side of the cells that runs are dealt by, in cell sizes.
RUN_CELLS = 4
#: No run has more segments than this.
LONGEST_RUN = 32


def run_box(name: str = "") -> list[Column]:
    """(minx, miny, maxx, maxy) of a run; vertices that are not numbers don't count."""
    def numbers(c):
        return F.transform(F.col(f"{name}{c}"), lambda v: F.nanvl(v, F.lit(None).cast("double")))

    return [end(numbers(c)).alias(f"{name}{side}{c[0]}") for side, end in (("min", F.array_min), ("max", F.array_max)) for c in ("xs", "ys")]


def _closing_vertex() -> Column:
    """Number of the vertex that closes a polygon's ring; null for other rings."""
    first, last = F.get("r", 0), F.get("r", F.size("r") - 1)
    return F.when((F.col("kind") == "polygon") & (first["x"] == last["x"]) & (first["y"] == last["y"]), F.size("r") - 1)


def dealt_runs(rows: DataFrame, keep: list[str], cell_size: float, keys: list[str] | None = None, pad: float = 0.0) -> DataFrame:
    """Runs of the rows' ``geom``, one row for each cell (_cx, _cy) that a run's padded box touches.

    Output: the ``keep`` columns, ``xs`` and ``ys``. Repeated rows have equal runs, which are collapsed once they are dealt,
    so that a large group of copies doesn't multiply the pairs of a join. With ``keys`` runs are dealt by these columns and
    the cell, and tell their place as well: part, ring, ``start`` (number of the first segment) and ``closing`` (number of the
    vertex that closes a polygon's ring, else null).
    """
    rings = explode_rings(rows.withColumn("kind", F.col("geom.kind")), [*keep, "kind"], "geom").filter(F.size("r") > 1) \
        .withColumn("closing", _closing_vertex())
    steps = F.zip_with("r", F.slice("r", 2, 1 << 30), lambda a, b: F.coalesce(F.abs(b["x"] - a["x"]) + F.abs(b["y"] - a["y"]), F.lit(0.0)))
    rings = rings.withColumn("_length", F.aggregate(steps, F.lit(0.0), lambda total, step: total + step))
    fitting = F.when(F.col("_length") > 0, F.lit(float(RUN_LENGTH * cell_size)) * (F.size("r") - 1) / F.col("_length")).otherwise(LONGEST_RUN)
    rings = rings.withColumn("_n", F.greatest(F.least(fitting, F.lit(float(LONGEST_RUN))), F.lit(1.0)).cast("int"))
    place = ["part", "ring", "closing"] if keys else []
    runs = rings.select(*keep, *place, F.explode_outer(F.transform(
        F.sequence(F.lit(0), F.size("r") - 2, F.col("_n")),
        lambda i: F.struct(i.alias("start"), F.slice("r", i + 1, F.col("_n") + 1).alias("v")))).alias("_run"))
    runs = runs.select(*keep, *place, *(["_run.start"] if keys else []), F.col("_run.v.x").alias("xs"), F.col("_run.v.y").alias("ys"))
    boxed = runs.select("*", *run_box())
    cells = cover_cells(boxed, ("minx", "miny", "maxx", "maxy"), RUN_CELLS * cell_size, pad)
    return cells.drop("minx", "miny", "maxx", "maxy").repartition(*(keys or []), "_cx", "_cy").dropDuplicates()


def run_segments_col(name: str = "") -> Column:
    """The segments of a run as structs (i, x0, y0, x1, y1); ``i`` counts from the run's start."""
    points = F.arrays_zip(F.col(f"{name}xs").alias("x"), F.col(f"{name}ys").alias("y"))
    n = F.size(f"{name}xs") - 1
    pairs = F.zip_with(F.slice(points, 1, n), F.slice(points, 2, n), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return F.transform(pairs, lambda s, i: F.struct(
        i.alias("i"), s["a"]["x"].alias("x0"), s["a"]["y"].alias("y0"), s["b"]["x"].alias("x1"), s["b"]["y"].alias("y1")))
