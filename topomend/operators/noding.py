"""Merging linework and noding it into arcs.

Linework is the bag union of connector lines, road centrelines and road
edges, reduced to 2D on a 0.001 grid. Noding then works on integer grid
units, where orientation tests are exact in ``long`` arithmetic:

1. **Segments** of every distinct line part, each with its line id.
2. **Split points**: a grid self-join of segments finds proper crossings
   (computed once per pair and rounded to a finer node grid, 1/1000 of a
   grid unit, so both segments get the same node), touches and the ends of
   collinear overlaps (exact, on the grid).
3. **Chains**: each line stays one row, with its split points put in among
   its vertices.
4. **Nodes** are part end points and every point whose number of distinct
   neighbours on all chains is not 2.
5. **Arcs** are the stretches of a chain between nodes. Those of different
   lines that coincide are merged on (from node, to node, first vertex),
   keeping the set of source lines.

All node coordinates are longs on the fine grid; ``to_xy`` converts back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topomend.functions.geometry import grid_units_col, last_item_col, usable_col
from topomend.operators.spatial_join import box_join
from topomend.schema import DEFAULT_SRID

DEFAULT_GRID = 0.001
# Node grid is this many times finer than the line grid.
NODE_REFINE = 1000
# Grid join cell, in line-grid units (50 m on a 0.001 grid).
NODING_CELL_UNITS = 50_000.0

SOURCES = ("connectors", "road_segments", "road_edges")


def line_parts(layers: dict[str, DataFrame], grid: float = DEFAULT_GRID, srid: int = DEFAULT_SRID,
               id_cols: dict[str, str] | None = None) -> DataFrame:
    """Bag union of the line parts of several layers on the grid, without Z.

    Output: source, source_id, part (index in the source geometry), and ``u``,
    the part's vertices as grid units array<struct<X: long, Y: long>> with
    consecutive repeats removed. Parts left with fewer than 2 vertices
    (zero length) are dropped, as are null geometries and other SRIDs.
    """
    id_cols = id_cols or {"connectors": "gid"}
    frames = []
    for source, df in layers.items():
        idc = id_cols.get(source, "id")
        rows = df.filter(usable_col("geom", srid)).select(F.col(idc).alias("source_id"), "geom")
        parts = rows.select("source_id", F.posexplode("geom.parts").alias("part", "_p"))
        units = F.transform(
            F.flatten("_p"),
            lambda v: F.struct(grid_units_col(v["x"], grid).alias("X"), grid_units_col(v["y"], grid).alias("Y")),
        )
        frames.append(parts.select(F.lit(source).alias("source"), "source_id", F.col("part").cast("int"),
                                   units.alias("_u")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    dedup = F.filter(
        "_u", lambda v, i: (i == 0) | (v["X"] != F.get(F.col("_u"), i - 1)["X"]) | (v["Y"] != F.get(F.col("_u"), i - 1)["Y"])
    )
    return out.select("source", "source_id", "part", dedup.alias("u")).filter(F.size("u") >= 2)


def part_length_col(u: Column, grid: float = DEFAULT_GRID) -> Column:
    """2D length in map units of a part given in grid units."""
    n = F.size(u)
    segs = F.zip_with(F.slice(u, 1, n - 1), F.slice(u, 2, n - 1),
                      lambda a, b: F.hypot((b["X"] - a["X"]).cast("double"), (b["Y"] - a["Y"]).cast("double")))
    return F.aggregate(segs, F.lit(0.0), lambda acc, d: acc + d) * grid


def part_segments(parts: DataFrame) -> DataFrame:
    """One row per consecutive vertex pair of each part (grid units)."""
    n = F.size("u")
    segs = F.zip_with(F.slice("u", 1, n - 1), F.slice("u", 2, n - 1),
                      lambda a, b: F.struct(a["X"].alias("X0"), a["Y"].alias("Y0"), b["X"].alias("X1"), b["Y"].alias("Y1")))
    keep = [c for c in parts.columns if c != "u"]
    return parts.select(*keep, F.posexplode(segs).alias("seq", "s")).select(*keep, F.col("seq").cast("int"), "s.*")


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _sign(c: Column) -> Column:
    return F.signum(c.cast("double"))


def split_points(segs: DataFrame, cell_units: float = NODING_CELL_UNITS) -> DataFrame:
    """Points inside each segment where it must be cut: (line_id, seq, t, FX, FY, on) on the node grid.

    ``segs`` holds line_id, seq, X0, Y0, X1, Y1 in grid units. ``t`` grows along the segment, and ``on`` tells whether
    the point lies exactly on it. A point may come several times.
    """
    def box(p):
        x, y = (F.col(f"{p}X0"), F.col(f"{p}X1")), (F.col(f"{p}Y0"), F.col(f"{p}Y1"))
        return F.least(*x), F.least(*y), F.greatest(*x), F.greatest(*y)

    cols = ["line_id", "seq", "X0", "Y0", "X1", "Y1"]
    a = segs.select(*[F.col(c).alias(f"a_{c}") for c in cols])
    b = segs.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    pairs = box_join(a, b, box("a_"), box("b_"), cell_units)
    pairs = pairs.filter(F.struct("a_line_id", "a_seq") < F.struct("b_line_id", "b_seq"))
    A0x, A0y, A1x, A1y = (F.col(f"a_{c}") for c in ("X0", "Y0", "X1", "Y1"))
    B0x, B0y, B1x, B1y = (F.col(f"b_{c}") for c in ("X0", "Y0", "X1", "Y1"))
    d1 = _orient(B0x, B0y, B1x, B1y, A0x, A0y)
    d2 = _orient(B0x, B0y, B1x, B1y, A1x, A1y)
    d3 = _orient(A0x, A0y, A1x, A1y, B0x, B0y)
    d4 = _orient(A0x, A0y, A1x, A1y, B1x, B1y)
    proper = (_sign(d1) * _sign(d2) < 0) & (_sign(d3) * _sign(d4) < 0)
    t = d1.cast("double") / (d1 - d2).cast("double")
    cx = F.rint((A0x.cast("double") + t * (A1x - A0x).cast("double")) * NODE_REFINE).cast("long")
    cy = F.rint((A0y.cast("double") + t * (A1y - A0y).cast("double")) * NODE_REFINE).cast("long")

    def inside(px, py, p):
        minx, miny, maxx, maxy = box(p)
        return (px >= minx) & (px <= maxx) & (py >= miny) & (py <= maxy)

    def pt(target, x, y, fine=False):
        k = 1 if fine else NODE_REFINE
        return F.struct(F.lit(target).alias("side"), (x * k).alias("FX"), (y * k).alias("FY"))

    cands = F.array(
        F.when(proper, pt("a", cx, cy, True)),
        F.when(proper, pt("b", cx, cy, True)),
        F.when((d1 == 0) & inside(A0x, A0y, "b_"), pt("b", A0x, A0y)),
        F.when((d2 == 0) & inside(A1x, A1y, "b_"), pt("b", A1x, A1y)),
        F.when((d3 == 0) & inside(B0x, B0y, "a_"), pt("a", B0x, B0y)),
        F.when((d4 == 0) & inside(B1x, B1y, "a_"), pt("a", B1x, B1y)),
    )
    hits = pairs.select("*", F.explode(F.filter(cands, lambda c: c.isNotNull())).alias("c")).select(
        *[F.when(F.col("c.side") == "a", F.col(f"a_{c}")).otherwise(F.col(f"b_{c}")).alias(c) for c in cols], "c.FX", "c.FY")
    at_end = [(F.col("FX") == F.col(f"X{i}") * NODE_REFINE) & (F.col("FY") == F.col(f"Y{i}") * NODE_REFINE) for i in (0, 1)]
    dx, dy = F.col("X1") - F.col("X0"), F.col("Y1") - F.col("Y0")
    rx, ry = F.col("FX") - F.col("X0") * NODE_REFINE, F.col("FY") - F.col("Y0") * NODE_REFINE
    # Rounding may put a crossing just before the segment's first vertex; it still comes after it.
    return hits.filter(~(at_end[0] | at_end[1])).select(
        "line_id", "seq", F.greatest(rx * dx + ry * dy, F.lit(0)).alias("t"), "FX", "FY", (rx * dy - ry * dx == 0).alias("on"))


def cut_chains(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """(line_id, source, source_id, w): each line's vertices and split points in order, as array<struct<FX, FY, on>>."""
    at = splits.select("line_id", F.struct("seq", "t", F.lit(1).alias("k"), "FX", "FY", "on").alias("s")) \
        .repartition("line_id").groupBy("line_id").agg(F.collect_set("s").alias("_s"))
    vertices = F.transform("u", lambda v, i: F.struct(
        i.alias("seq"), F.lit(0).cast("long").alias("t"), F.lit(0).alias("k"), (v["X"] * NODE_REFINE).alias("FX"),
        (v["Y"] * NODE_REFINE).alias("FY"), F.lit(True).alias("on")))
    placed = lines.join(at, "line_id", "left").select(
        "line_id", "source", "source_id",
        F.when(F.col("_s").isNull(), vertices).otherwise(F.array_sort(F.concat(vertices, "_s"))).alias("_w"))
    point = F.transform("_w", lambda p: F.struct(p["FX"].alias("FX"), p["FY"].alias("FY"), p["on"].alias("on")))
    new = F.filter("_w", lambda p, i: (i == 0) | (p["FX"] != F.get(F.col("_w"), i - 1)["FX"]) | (p["FY"] != F.get(F.col("_w"), i - 1)["FY"]))
    return placed.select("line_id", "source", "source_id", new.alias("_w")).select("line_id", "source", "source_id", point.alias("w"))


def node_places(chains: DataFrame) -> DataFrame:
    """(line_id, at): the places of the nodes on each chain, in order."""
    def way(p, q):
        return F.when(q.isNotNull(), F.struct((q["FX"] - p["FX"]).alias("x"), (q["FY"] - p["FY"]).alias("y")))

    around = F.transform("w", lambda p, i: F.struct(
        p["FX"].alias("FX"), p["FY"].alias("FY"), way(p, F.get(F.col("w"), i - 1)).alias("back"), way(p, F.get(F.col("w"), i + 1)).alias("on")))
    points = chains.select("line_id", F.posexplode(around).alias("i", "p")).select("line_id", "i", "p.*")
    nodes = points.repartition("FX", "FY").groupBy("FX", "FY").agg(
        F.size(F.array_union(F.collect_set("back"), F.collect_set("on"))).alias("ways"),
        F.max(F.col("back").isNull() | F.col("on").isNull()).alias("end"), F.collect_list(F.struct("line_id", "i")).alias("p"))
    return nodes.filter("end OR ways <> 2").select(F.explode("p").alias("p")).select("p.*") \
        .repartition("line_id").groupBy("line_id").agg(F.array_sort(F.collect_list("i")).alias("at"))


def arcs_from_chains(chains: DataFrame, places: DataFrame) -> DataFrame:
    """Cut chains at their nodes and merge the stretches that coincide.

    Returns key (F, T, S2), ``verts`` array<struct<FX, FY>> from F to T, and ``sources`` array<struct<source, source_id,
    exact>>; exact: some piece lies exactly on that source's gridded line.
    """
    stretches = F.transform(F.sequence(F.lit(0), F.size("at") - 2), lambda k: F.slice(
        F.col("w"), F.get("at", k) + 1, F.get("at", k + 1) - F.get("at", k) + 1))
    inst = chains.join(places, "line_id").select("source", "source_id", F.explode(stretches).alias("_w"))
    n = F.size("_w")
    exact = F.array_contains(F.zip_with(F.slice("_w", 1, n - 1), F.slice("_w", 2, n - 1), lambda p, q: p["on"] & q["on"]), True)
    inst = inst.select("source", "source_id", exact.alias("exact"),
                       F.transform("_w", lambda p: F.struct(p["FX"].alias("FX"), p["FY"].alias("FY"))).alias("_v"))
    n = F.size("_v")
    first, last = F.get("_v", 0), F.get("_v", n - 1)
    second, before_last = F.get("_v", 1), F.get("_v", n - 2)
    forward = (first < last) | ((first == last) & (second <= before_last))
    inst = inst.select(F.struct("source", "source_id", "exact").alias("s"),
                       F.when(forward, F.col("_v")).otherwise(F.reverse("_v")).alias("verts"))
    inst = inst.select(
        F.struct(F.get("verts", 0).alias("F"), last_item_col("verts").alias("T"), F.get("verts", 1).alias("S2")).alias("key"), "verts", "s")
    merged = inst.repartition("key").groupBy("key").agg(F.min("verts").alias("verts"), F.collect_set("s").alias("_s"))
    # A source that has an exact piece needs no second entry.
    best = F.filter("_s", lambda s: s["exact"] | ~F.array_contains(F.col("_s"), s.withField("exact", F.lit(True))))
    return merged.select("key", "verts", best.alias("sources"))


def to_xy(fine: Column, grid: float = DEFAULT_GRID) -> Column:
    """Map coordinate of a node-grid long."""
    return fine.cast("double") / float(NODE_REFINE * round(1 / grid))
