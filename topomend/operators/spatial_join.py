"""Bounding-box joins on a uniform grid.

Catalyst has no spatial index, so a theta join on box overlap would become a
nested loop. Instead each row is replicated to the grid cells its box covers
and the two sides are equi-joined on the cell. A pair whose boxes overlap in
several cells is kept only in the cell holding the lower-left corner of the
overlap, so every pair appears once without a global ``distinct``.

The join is meant for *segments* (short, bounded boxes), never for whole
features: a long contour would otherwise be copied to every cell of its box.
The number of cells a row covers is bounded by (extent / cell_size + 1)^2, so
the cell size should be a few times the typical segment length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default grid cell in map units; a few times the usual segment length.
DEFAULT_CELL_SIZE = 50.0


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cell_of(c: str | Column, cell_size: float) -> Column:
    """Grid index of a coordinate."""
    return F.floor(_c(c) / F.lit(cell_size)).cast("long")


def cover_cells(df: DataFrame, box: tuple[str | Column, ...], cell_size: float,
                pad: float = 0.0, names: tuple[str, str] = ("_cx", "_cy")) -> DataFrame:
    """Replicate each row to every grid cell its (padded) box touches."""
    minx, miny, maxx, maxy = map(_c, box)
    cx, cy = names
    return (
        df.withColumn(cx, F.explode(F.sequence(cell_of(minx - pad, cell_size), cell_of(maxx + pad, cell_size))))
        .withColumn(cy, F.explode(F.sequence(cell_of(miny - pad, cell_size), cell_of(maxy + pad, cell_size))))
    )


def box_join(left: DataFrame, right: DataFrame,
             left_box: tuple[str | Column, ...], right_box: tuple[str | Column, ...],
             cell_size: float = DEFAULT_CELL_SIZE, extra_keys: list[tuple[str, str]] | None = None) -> DataFrame:
    """Inner join of rows whose closed 2D boxes overlap or touch.

    ``left`` and ``right`` must not share column names. Boxes are columns or
    expressions; these are not stored with the copies. ``extra_keys`` adds
    equality keys (left column, right column) to the cell keys, for joins
    that pair rows of one feature only.
    """
    lminx, lminy, lmaxx, lmaxy = map(_c, left_box)
    rminx, rminy, rmaxx, rmaxy = map(_c, right_box)
    lc = cover_cells(left, left_box, cell_size, names=("_lcx", "_lcy"))
    rc = cover_cells(right, right_box, cell_size, names=("_rcx", "_rcy"))
    cond = (
        (F.col("_lcx") == F.col("_rcx")) & (F.col("_lcy") == F.col("_rcy"))
    )
    for a, b in extra_keys or []:
        cond = cond & (F.col(a) == F.col(b))
    cond = (
        cond
        & (lminx <= rmaxx) & (rminx <= lmaxx) & (lminy <= rmaxy) & (rminy <= lmaxy)
        & (F.col("_lcx") == cell_of(F.greatest(lminx, rminx), cell_size))
        & (F.col("_lcy") == cell_of(F.greatest(lminy, rminy), cell_size))
    )
    return lc.join(rc, cond, "inner").drop("_lcx", "_lcy", "_rcx", "_rcy")


def segment_box_cols(prefix: str = "") -> list[Column]:
    """Box columns of a segment row holding x0, y0, x1, y1."""
    p = prefix
    return [
        F.least(F.col(f"{p}x0"), F.col(f"{p}x1")).alias(f"{p}minx"),
        F.least(F.col(f"{p}y0"), F.col(f"{p}y1")).alias(f"{p}miny"),
        F.greatest(F.col(f"{p}x0"), F.col(f"{p}x1")).alias(f"{p}maxx"),
        F.greatest(F.col(f"{p}y0"), F.col(f"{p}y1")).alias(f"{p}maxy"),
    ]


def estimate_cell_size(segments: DataFrame, quantile: float = 0.9, factor: float = 4.0,
                       floor: float = 1.0, rel_error: float = 0.01) -> float:
    """Cell size from the distribution of segment extents.

    Uses ``approxQuantile`` (one pass, bounded memory) of max(|dx|, |dy|) so
    that most segments touch one to four cells.
    """
    ext = segments.select(
        F.greatest(F.abs(F.col("x1") - F.col("x0")), F.abs(F.col("y1") - F.col("y0"))).alias("e")
    )
    q = ext.approxQuantile("e", [quantile], rel_error)
    if not q or q[0] is None or q[0] <= 0:
        return DEFAULT_CELL_SIZE
    return max(floor, float(q[0]) * factor)
