"""Exact 2D contact points between a feature layer and the contour layer.

A contact is an XY point shared by a feature's linework (every ring of every
part) and a contour line, with no tolerance:

* a proper crossing of two segments gives the crossing point;
* a segment end point lying on the other segment gives that end point, which
  covers touches, T-junctions, shared vertices and the ends and inner
  vertices of a collinear overlap.

Each point takes the Z of the contour's first vertex; the feature's own Z is
ignored. The work is a grid join of short *runs of segments* (see
``line_runs``), one column expression per candidate pair of segments and a
final aggregation that collapses repeats (repeated rows, shared vertices,
versions of one id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topomend.functions.geometry import first_vertex_col, orient, usable_col
from topomend.operators.line_runs import RUN_CELLS, dealt_runs, run_box, run_segments_col
from topomend.operators.spatial_join import DEFAULT_CELL_SIZE, cell_of, segment_box_cols
from topomend.schema import DEFAULT_SRID


def _prefixed_runs(layer: DataFrame, id_col: str, prefix: str, srid: int, cell_size: float,
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """Runs of segments of the usable rows of a layer by grid cell, with their boxes and columns renamed ``<prefix>...``."""
    extra = extra or {}
    base = layer.filter(usable_col("geom", srid)).select(
        F.col(id_col).alias("id"), "geom", *[c.alias(n) for n, c in extra.items()])
    runs = dealt_runs(base, ["id", *extra], cell_size)
    runs = runs.select(*[F.col(c).alias(f"{prefix}{c}") for c in ("id", *extra, "xs", "ys", "_cx", "_cy")])
    return runs.select("*", *run_box(prefix))


def _touching(segments: Column, minx: Column, miny: Column, maxx: Column, maxy: Column) -> Column:
    """The segments whose box overlaps or touches another box."""
    return F.filter(segments, lambda s: (
        (F.least(s["x0"], s["x1"]) <= maxx) & (F.greatest(s["x0"], s["x1"]) >= minx)
        & (F.least(s["y0"], s["y1"]) <= maxy) & (F.greatest(s["y0"], s["y1"]) >= miny)))


def _segment_pairs(fs: DataFrame, cs: DataFrame, cell_size: float) -> DataFrame:
    """Pairs of segments whose boxes overlap or touch, of runs that meet in a cell; each pair once."""
    box = ("minx", "miny", "maxx", "maxy")
    a, b = ([F.col(f"{p}{c}") for c in box] for p in ("a_", "b_"))
    pairs = fs.join(cs, (
        (F.col("a__cx") == F.col("b__cx")) & (F.col("a__cy") == F.col("b__cy"))
        & (a[0] <= b[2]) & (b[0] <= a[2]) & (a[1] <= b[3]) & (b[1] <= a[3])
        & (F.col("a__cx") == cell_of(F.greatest(a[0], b[0]), RUN_CELLS * cell_size))
        & (F.col("a__cy") == cell_of(F.greatest(a[1], b[1]), RUN_CELLS * cell_size))))
    ends = ("x0", "y0", "x1", "y1")
    # A plain explode would have its array computed once more, in a filter below the join.
    pairs = pairs.select("a_id", "b_id", "b_z", "b_xs", "b_ys", F.explode_outer(_touching(run_segments_col("a_"), *b)).alias("s")).filter("s IS NOT NULL") \
        .select("a_id", "b_id", "b_z", "b_xs", "b_ys", *[F.col(f"s.{c}").alias(f"a_{c}") for c in ends])
    near = _touching(run_segments_col("b_"), *segment_box_cols("a_"))
    return pairs.select("a_id", "b_id", "b_z", *[f"a_{c}" for c in ends], F.explode_outer(near).alias("s")).filter("s IS NOT NULL") \
        .select("a_id", "b_id", "b_z", *[f"a_{c}" for c in ends], *[F.col(f"s.{c}").alias(f"b_{c}") for c in ends])


def _within_box(px: Column, py: Column, p: str) -> Column:
    return (
        (px >= F.least(F.col(f"{p}x0"), F.col(f"{p}x1"))) & (px <= F.greatest(F.col(f"{p}x0"), F.col(f"{p}x1")))
        & (py >= F.least(F.col(f"{p}y0"), F.col(f"{p}y1"))) & (py <= F.greatest(F.col(f"{p}y0"), F.col(f"{p}y1")))
    )


def segment_contacts_col(a: str = "a_", b: str = "b_") -> Column:
    """Array of the points shared by segment ``a`` and segment ``b`` (0 to 5 entries, repeats possible)."""
    ax0, ay0, ax1, ay1 = (F.col(f"{a}{c}") for c in ("x0", "y0", "x1", "y1"))
    bx0, by0, bx1, by1 = (F.col(f"{b}{c}") for c in ("x0", "y0", "x1", "y1"))
    d1 = orient(bx0, by0, bx1, by1, ax0, ay0)
    d2 = orient(bx0, by0, bx1, by1, ax1, ay1)
    d3 = orient(ax0, ay0, ax1, ay1, bx0, by0)
    d4 = orient(ax0, ay0, ax1, ay1, bx1, by1)
    proper = (
        (((d1 > 0) & (d2 < 0)) | ((d1 < 0) & (d2 > 0)))
        & (((d3 > 0) & (d4 < 0)) | ((d3 < 0) & (d4 > 0)))
    )
    t = d1 / (d1 - d2)

    def pt(x, y):
        return F.struct(x.alias("x"), y.alias("y"))

    cands = F.array(
        F.when(proper, pt(ax0 + t * (ax1 - ax0), ay0 + t * (ay1 - ay0))),
        F.when((d1 == 0) & _within_box(ax0, ay0, b), pt(ax0, ay0)),
        F.when((d2 == 0) & _within_box(ax1, ay1, b), pt(ax1, ay1)),
        F.when((d3 == 0) & _within_box(bx0, by0, a), pt(bx0, by0)),
        F.when((d4 == 0) & _within_box(bx1, by1, a), pt(bx1, by1)),
    )
    return F.filter(cands, lambda p: p.isNotNull())


def contour_crossings(features: DataFrame, contours: DataFrame, feature_id: str = "id",
                      cell_size: float = DEFAULT_CELL_SIZE, srid: int = DEFAULT_SRID) -> DataFrame:
    """Distinct contact points (feature_id, contour_id, x, y, z) of two layers.

    Rows with a null geometry or another SRID give no contacts. A contour
    that contributes a point but has no Z on its first vertex fails the job,
    naming the contour.
    """
    fs = _prefixed_runs(features, feature_id, "a_", srid, cell_size)
    cs = _prefixed_runs(contours, "id", "b_", srid, cell_size, {"z": first_vertex_col("geom")["z"]})
    pairs = _segment_pairs(fs, cs, cell_size)
    pts = pairs.select(
        "a_id", "b_id", "b_z", F.explode(segment_contacts_col("a_", "b_")).alias("p")
    )
    agg = pts.groupBy(
        F.col("a_id").alias("feature_id"), F.col("b_id").alias("contour_id"),
        F.col("p.x").alias("x"), F.col("p.y").alias("y"),
    ).agg(F.min("b_z").alias("z"))
    z = F.when(
        F.col("z").isNull(),
        F.raise_error(F.concat(F.lit("contour "), F.col("contour_id").cast("string"),
                               F.lit(" has no Z on its first vertex"))),
    ).otherwise(F.col("z"))
    return agg.select("feature_id", "contour_id", "x", "y", z.alias("z"))


def contours_missing_first_z(contours: DataFrame, srid: int = DEFAULT_SRID) -> DataFrame:
    """Ids of usable contours whose first vertex has no Z."""
    return contours.filter(usable_col("geom", srid) & first_vertex_col("geom")["z"].isNull()).select("id").distinct()


def require_contour_z(contours: DataFrame, srid: int = DEFAULT_SRID) -> None:
    """Fail, naming the contour, when a contour's first vertex lacks Z."""
    bad = contours_missing_first_z(contours, srid).limit(1).collect()
    if bad:
        raise ValueError(f"contour {bad[0]['id']} has no Z on its first vertex")
