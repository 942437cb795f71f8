"""Snapping a layer to its own contact points.

Rule, applied per line part or ring with XY distances and a tolerance
(strictly below it counts as near):

1. The points keyed to a row are made distinct by XY; at one XY the lowest Z
   wins.
2. A point near a vertex replaces its nearest vertex (x, y and z, even at
   distance zero). One point per vertex: the nearest point wins, ties by the
   point's (x, y).
3. Every other point near a segment is inserted into its nearest segment
   (ties to the lower segment index), ordered along it.
4. A polygon ring's closing vertex follows its first. Everything else keeps
   its coordinates, and rows without points pass through untouched.

The work is split into two distributed steps:

* **edits** - points are joined to short runs of the rows they belong to on
  (key, grid cell), so each point meets only the few segments around it.
  Two small aggregations pick each point's nearest vertex and each vertex's
  winning point; the losers pick their nearest segment. The result is one
  small edit list per key.
* **rebuild** - the edit list is joined to the layer by key and applied
  inside the row with higher-order functions: original vertices and
  inserted points are merged with one ``array_sort`` on (vertex index,
  kind, position along the segment). No per-vertex shuffle is needed and
  every input row and column is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topomend.operators.line_runs import RUN_CELLS, dealt_runs, run_box, run_segments_col
from topomend.operators.spatial_join import DEFAULT_CELL_SIZE, cell_of

DEFAULT_TOLERANCE = 0.01


def snap_edits(layer: DataFrame, points: DataFrame, key: str = "id", point_key: str = "feature_id",
               tolerance: float = DEFAULT_TOLERANCE, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Edits (key, array of edits) that snap each row of ``layer`` to its points.

    An edit is (_row, part, ring, kind, k, t, x, y, z): ``kind`` 0 replaces
    vertex ``k``; kind 1 inserts a vertex into segment ``k`` at fraction ``t``.
    ``_row`` is a hash of the row's geometry, so rows of one key that share a
    geometry share edits while other versions get their own.
    """
    run_cell = RUN_CELLS * cell_size
    rows = layer.filter(F.col("geom").isNotNull()).select(F.col(key).alias("_k"), F.xxhash64("geom").alias("_row"), "geom")
    runs = dealt_runs(rows, ["_k", "_row"], cell_size, ["_k"], tolerance).select("*", *run_box())
    # One point per (key, x, y), the lowest z wins. Equal points are in one cell, so the join's exchange serves this, too.
    pts = (
        points.select(F.col(point_key).alias("_pk"), F.col("x").alias("px"), F.col("y").alias("py"), "z",
                      cell_of("x", run_cell).alias("_pcx"), cell_of("y", run_cell).alias("_pcy"))
        .repartition("_pk", "_pcx", "_pcy").groupBy("_pk", "_pcx", "_pcy", "px", "py").agg(F.min("z").alias("pz"))
    )
    near = F.filter(run_segments_col(), lambda s: (
        (F.col("px") >= F.least(s["x0"], s["x1"]) - tolerance) & (F.col("px") <= F.greatest(s["x0"], s["x1"]) + tolerance)
        & (F.col("py") >= F.least(s["y0"], s["y1"]) - tolerance) & (F.col("py") <= F.greatest(s["y0"], s["y1"]) + tolerance)))
    cand = runs.join(pts, (
        (F.col("_k") == F.col("_pk")) & (F.col("_cx") == F.col("_pcx")) & (F.col("_cy") == F.col("_pcy"))
        & (F.col("px") >= F.col("minx") - tolerance) & (F.col("px") <= F.col("maxx") + tolerance)
        & (F.col("py") >= F.col("miny") - tolerance) & (F.col("py") <= F.col("maxy") + tolerance))) \
        .select("_k", "_row", "part", "ring", "closing", "start", "px", "py", "pz", F.explode_outer(near).alias("s")).filter("s IS NOT NULL") \
        .select("_k", "_row", "part", "ring", "closing", (F.col("start") + F.col("s.i")).alias("seq"), "px", "py", "pz", "s.*")
    dx = F.col("x1") - F.col("x0")
    dy = F.col("y1") - F.col("y0")
    l2 = dx * dx + dy * dy
    t_raw = F.when(l2 > 0, ((F.col("px") - F.col("x0")) * dx + (F.col("py") - F.col("y0")) * dy) / l2).otherwise(0.0)
    t = F.least(F.greatest(t_raw, F.lit(0.0)), F.lit(1.0))
    cand = cand.select(
        "_k", "_row", "part", "ring", "closing", "seq", "px", "py", "pz",
        t.alias("t"),
        F.hypot(F.col("px") - (F.col("x0") + t * dx), F.col("py") - (F.col("y0") + t * dy)).alias("dseg"),
        F.hypot(F.col("px") - F.col("x0"), F.col("py") - F.col("y0")).alias("d0"),
        F.hypot(F.col("px") - F.col("x1"), F.col("py") - F.col("y1")).alias("d1"),
    ).filter(F.col("dseg") < tolerance)

    ring_keys = ["_k", "_row", "part", "ring"]
    point_cols = ["px", "py", "pz"]

    # From here on every step groups by the ring plus more columns, so one
    # exchange on the ring serves them all, and a feature of many rings is spread.
    cand = cand.repartition(*ring_keys)

    # Each candidate row offers its nearer valid end vertex (closing vertices
    # of closed rings excluded; they follow the first vertex).
    def vertex(pos, d):
        ok = (d < tolerance) & ~F.col("closing").eqNullSafe(pos)
        return F.when(ok, F.struct(d.alias("d"), pos.alias("pos")))

    v0 = vertex(F.col("seq"), F.col("d0"))
    v1 = vertex(F.col("seq") + 1, F.col("d1"))
    near_v = F.when(v0.isNull(), v1).when(v1.isNull(), v0).otherwise(F.least(v0, v1))
    per_point = cand.groupBy(*ring_keys, *point_cols).agg(
        F.min(near_v).alias("v"),
        F.min_by(F.struct("seq", "t"), F.struct("dseg", "seq")).alias("s"),
    )
    # One point per vertex: the nearest wins, ties by the point's (x, y).
    w = Window.partitionBy(*ring_keys, F.col("v.pos")).orderBy(F.col("v.d"), "px", "py")
    ranked = per_point.withColumn("_win", F.col("v").isNotNull() & (F.row_number().over(w) == 1))
    edits = ranked.select(
        *ring_keys,
        F.when(F.col("_win"), 0).otherwise(1).alias("kind"),
        F.when(F.col("_win"), F.col("v.pos")).otherwise(F.col("s.seq")).alias("k"),
        F.when(F.col("_win"), F.lit(0.0)).otherwise(F.col("s.t")).alias("t"),
        F.col("px").alias("x"), F.col("py").alias("y"), F.col("pz").alias("z"),
    )
    return edits.groupBy("_k").agg(
        F.collect_list(F.struct("_row", "part", "ring", "kind", "k", "t", "x", "y", "z")).alias("_edits")
    )


def _apply_ring(r: Column, ed: Column, closed: Column) -> Column:
    """Apply one ring's edits. Arrays are only passed as higher-order function
    arguments (evaluated once), never looked up inside a lambda, so the cost
    stays O(n log n) per ring."""
    body = F.when(closed, F.slice(r, 1, F.size(r) - 1)).otherwise(r)
    orig = F.transform(
        body, lambda v, i: F.struct(i.alias("k"), F.lit(0).alias("o"), F.lit(0.0).alias("t"),
                                    v["x"].alias("x"), v["y"].alias("y"), v["z"].alias("z"))
    )
    add = F.transform(
        ed, lambda e: F.struct(e["k"].alias("k"), (e["kind"] + 1).alias("o"), e["t"].alias("t"),
                               e["x"].alias("x"), e["y"].alias("y"), e["z"].alias("z"))
    )
    merged = F.array_sort(F.concat(orig, add))
    # An original vertex directly followed by its replacement is dropped.
    flagged = F.zip_with(
        merged, F.slice(merged, 2, 1 << 30),
        lambda e, f: F.struct(
            e["x"].alias("x"), e["y"].alias("y"), e["z"].alias("z"),
            ((e["o"] == 0) & f.isNotNull() & (f["o"] == 1) & (f["k"] == e["k"])).alias("drop"),
        ),
    )
    verts = F.transform(
        F.filter(flagged, lambda s: ~s["drop"]),
        lambda s: F.struct(s["x"].alias("x"), s["y"].alias("y"), s["z"].alias("z")),
    )
    return F.when(F.size(ed) == 0, r).when(closed, F.concat(verts, F.slice(verts, 1, 1))).otherwise(verts)


def apply_edits_col(geom: Column, row_hash: Column, edits: Column) -> Column:
    """The geometry with its row's edits applied (unchanged when there are none)."""
    mine = F.filter(edits, lambda e: e["_row"] == row_hash)

    def ring_closed(r):
        n = F.size(r)
        return (
            (geom["kind"] == "polygon") & (n >= 2)
            & (F.get(r, 0)["x"] == F.get(r, n - 1)["x"]) & (F.get(r, 0)["y"] == F.get(r, n - 1)["y"])
        )

    parts = F.transform(
        geom["parts"],
        lambda p, pi: F.transform(
            p,
            lambda r, ri: _apply_ring(
                r, F.filter(mine, lambda e: (e["part"] == pi) & (e["ring"] == ri)), ring_closed(r)
            ),
        ),
    )
    rebuilt = F.struct(geom["kind"].alias("kind"), geom["srid"].alias("srid"), parts.alias("parts"))
    return F.when(geom.isNull() | edits.isNull() | (F.size(mine) == 0), geom).otherwise(rebuilt)


def snap_layer_to_points(layer: DataFrame, points: DataFrame, key: str = "id", point_key: str = "feature_id",
                         tolerance: float = DEFAULT_TOLERANCE, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """The layer with every row snapped to the points whose ``point_key`` equals its ``key``.

    Keeps every input row (repeats included) and column; only ``geom`` changes.
    """
    edits = snap_edits(layer, points, key, point_key, tolerance, cell_size)
    cols = layer.columns
    hashed = layer.withColumn("_rowh", F.xxhash64(F.col("geom")))
    joined = hashed.join(edits, hashed[key] == edits["_k"], "left")
    snapped = apply_edits_col(F.col("geom"), F.col("_rowh"), F.col("_edits"))
    return joined.select(*[snapped.alias("geom") if c == "geom" else F.col(c) for c in cols])
