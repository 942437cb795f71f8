"""Column expressions over the nested geometry type.

Everything here is built from ``pyspark.sql.functions`` so that it runs inside
the JVM. Functions ending in ``_col`` return a Column; ``explode_*`` return a
new DataFrame with one row per ring, segment or vertex.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topomend.schema import DEFAULT_SRID, VERTEX


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once_col(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once for each row.

    A column that a lambda function names is worked out again for every item of the array, also if another select made
    it, since Spark merges the two.
    """
    return F.get(F.transform(F.array(value), use), 0)


def n_vertices_col(geom="geom") -> Column:
    """Vertex count over all parts and rings; 0 for a null geometry."""
    g = _c(geom)
    return F.coalesce(
        F.aggregate(
            g["parts"], F.lit(0),
            lambda acc, p: acc + F.aggregate(p, F.lit(0), lambda a, r: a + F.size(r)),
        ),
        F.lit(0),
    )


def all_vertices_col(geom="geom") -> Column:
    """All vertices of a geometry as one flat array."""
    return F.flatten(F.flatten(_c(geom)["parts"]))


def bbox_cols(geom="geom", prefix="") -> list[Column]:
    """min_x, min_y, max_x, max_y of all vertices (null for an empty geometry)."""
    vs = all_vertices_col(geom)
    xs = F.transform(vs, lambda v: v["x"])
    ys = F.transform(vs, lambda v: v["y"])
    return [
        F.array_min(xs).alias(f"{prefix}min_x"),
        F.array_min(ys).alias(f"{prefix}min_y"),
        F.array_max(xs).alias(f"{prefix}max_x"),
        F.array_max(ys).alias(f"{prefix}max_y"),
    ]


def last_item_col(arr) -> Column:
    """Last element of an array (null when empty); ``get`` does not count from the end."""
    return F.try_element_at(_c(arr), F.lit(-1))


def first_vertex_col(geom="geom") -> Column:
    """First vertex of part 0, ring 0 (null when absent)."""
    return F.get(F.get(F.get(_c(geom)["parts"], 0), 0), 0)


def usable_col(geom="geom", srid: int = DEFAULT_SRID) -> Column:
    """True for a non-null geometry in the working reference system."""
    g = _c(geom)
    return g.isNotNull() & (g["srid"] == F.lit(srid)) & g["srid"].isNotNull()


def ring_segments_col(ring) -> Column:
    """Consecutive vertex pairs of one ring as structs (x0, y0, z0, x1, y1, z1)."""
    r = _c(ring)
    n = F.greatest(F.size(r) - 1, F.lit(0))
    return F.zip_with(
        F.slice(r, 1, n), F.slice(r, 2, n),
        lambda a, b: F.struct(
            a["x"].alias("x0"), a["y"].alias("y0"), a["z"].alias("z0"),
            b["x"].alias("x1"), b["y"].alias("y1"), b["z"].alias("z1"),
        ),
    )


def geom_segments_col(geom="geom") -> Column:
    """All segments of every ring of every part, flattened into one array."""
    return F.flatten(
        F.flatten(
            F.transform(_c(geom)["parts"], lambda p: F.transform(p, lambda r: ring_segments_col(r)))
        )
    )


def outline_segments_col(geom="geom") -> Column:
    """As ``geom_segments_col``, with every polygon ring closed.

    A ring that is closed already gets a segment of no length, which changes no point or crossing test.
    """
    g = _c(geom)
    ends = F.transform(F.flatten(g["parts"]), lambda r: ring_segments_col(
        F.concat(F.slice(r, F.greatest(F.size(r), F.lit(1)), 1), F.slice(r, 1, 1))))
    segments = geom_segments_col(g)
    return F.when(g["kind"] == "polygon", F.concat(segments, F.flatten(ends))).otherwise(segments)


def ring_length_col(ring) -> Column:
    """2D length along the stored vertices of a ring or line part."""
    return F.aggregate(
        ring_segments_col(ring), F.lit(0.0),
        lambda acc, s: acc + F.hypot(s["x1"] - s["x0"], s["y1"] - s["y0"]),
    )


def ring_signed_area_col(ring) -> Column:
    """Shoelace area of a ring, closing it; positive when counter-clockwise.

    Coordinates are taken relative to the ring's first vertex so that large
    projected coordinates do not cancel away the precision.
    """
    r = _c(ring)
    x0 = F.get(r, 0)["x"]
    y0 = F.get(r, 0)["y"]
    closed = F.concat(r, F.array(F.get(r, 0)))
    return F.coalesce(
        F.aggregate(
            ring_segments_col(closed), F.lit(0.0),
            lambda acc, s: acc + ((s["x0"] - x0) * (s["y1"] - y0) - (s["x1"] - x0) * (s["y0"] - y0)),
        ) / 2.0,
        F.lit(0.0),
    )


def explode_rings(df: DataFrame, keep: list, geom="geom") -> DataFrame:
    """One row per ring of each part: ``keep`` columns, part, ring, and the vertex array ``r``."""
    return (
        df.select(*keep, F.posexplode(_c(geom)["parts"]).alias("part", "_p"))
        .select(*keep, "part", F.posexplode("_p").alias("ring", "r"))
    )


def explode_segments(df: DataFrame, keep: list, geom="geom") -> DataFrame:
    """One row per consecutive vertex pair: part, ring, seq and x0..z1."""
    rings = explode_rings(df, keep, geom)
    names = [k if isinstance(k, str) else None for k in keep]
    keep_cols = [F.col(n) for n in names if n is not None]
    return (
        rings.select(*keep_cols, "part", "ring", F.posexplode(ring_segments_col("r")).alias("seq", "s"))
        .select(*keep_cols, "part", "ring", "seq", "s.*")
    )


def explode_vertices(df: DataFrame, keep: list, geom="geom") -> DataFrame:
    """One row per vertex: part, ring, pos, x, y, z."""
    rings = explode_rings(df, keep, geom)
    names = [k for k in keep if isinstance(k, str)]
    return (
        rings.select(*names, "part", "ring", F.posexplode("r").alias("pos", "v"))
        .select(*names, "part", "ring", "pos", "v.x", "v.y", "v.z")
    )


def grid_round_col(c, size: float) -> Column:
    """Round to the nearest multiple of ``size``, halves to even.

    When 1/size is a whole number the value is computed as rint(c * n) / n,
    which yields the double nearest to the decimal grid value.
    """
    inv = round(1.0 / size)
    if inv > 0 and abs(inv * size - 1.0) < 1e-12:
        return F.rint(_c(c) * float(inv)) / float(inv)
    return F.rint(_c(c) / size) * size


def grid_units_col(c, size: float) -> Column:
    """The grid index of a coordinate as a long (halves to even)."""
    inv = round(1.0 / size)
    if inv > 0 and abs(inv * size - 1.0) < 1e-12:
        return F.rint(_c(c) * float(inv)).cast("long")
    return F.rint(_c(c) / size).cast("long")


def snap_ring_to_grid_col(ring, size: float, keep_z: bool = True) -> Column:
    """Round a ring's XY to the grid and drop consecutive repeats of one XY."""
    rounded = F.transform(
        _c(ring),
        lambda v: F.struct(
            grid_round_col(v["x"], size).alias("x"),
            grid_round_col(v["y"], size).alias("y"),
            (v["z"] if keep_z else F.lit(None).cast("double")).alias("z"),
        ),
    )
    before = F.concat(F.array(F.lit(None).cast(VERTEX)), rounded)
    pairs = F.zip_with(rounded, before, lambda v, p: F.struct(v.alias("v"), p.alias("p")))
    new = F.filter(pairs, lambda e: e["v"].isNotNull() & (
        e["p"].isNull() | (e["v"]["x"] != e["p"]["x"]) | (e["v"]["y"] != e["p"]["y"])))
    return F.transform(new, lambda e: e["v"])


def orient(ax, ay, bx, by, cx, cy) -> Column:
    """Twice the signed area of triangle a, b, c (positive when counter-clockwise)."""
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
