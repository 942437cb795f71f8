"""Contours with one elevation each, joined to whole lines.

Snapping gives the Z of a contour's first vertex to everything the contour touches, so a wrong first vertex spoils all
of them. And a contour cut at map sheet borders is many features where it should be one.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topomend.functions.geometry import all_vertices_col, explode_vertices, last_item_col, once_col, ring_length_col, usable_col
from topomend.operators.polygonize import label_cycles
from topomend.plans.profiles import most_frequent_col
from topomend.schema import DEFAULT_SRID
from topomend.session import new_work_dir
from topomend.sources import store
from topomend.sources.layers import read_layers, table_path

LAYERS = ("contours", "sheet_contours")


def elevation_col(geom="geom") -> Column:
    """The elevation of a contour: the most frequent Z after the first vertex, ties to the least, else the first vertex's."""
    z = F.transform(all_vertices_col(geom), lambda v: v["z"])
    return F.coalesce(most_frequent_col(F.slice(z, 2, F.greatest(F.size(z), F.lit(1)))), F.get(z, 0))


def level_contours(contours: DataFrame) -> DataFrame:
    """``contours`` with every vertex at the contour's elevation; all rows and other columns stay as they are."""
    level = once_col(elevation_col(), lambda z: F.transform("geom.parts", lambda part: F.transform(
        part, lambda ring: F.transform(ring, lambda v: v.withField("z", z)))))
    return contours.withColumn("geom", F.when(F.col("geom").isNotNull(), F.col("geom").withField("parts", level)))


def run_level_job(spark: SparkSession, layers: dict[str, DataFrame], out_root: str) -> str:
    """Publish levelled copies of contour layers in the store ``out_root``, all together; returns their version.

    The table ``level_changes`` lists the contours that changed, with the Z of the first vertex before and the
    elevation since. The given layers are only read.
    """
    version = f"v{uuid.uuid4().hex[:12]}"
    for name, rows in layers.items():
        store.write_version_layer(level_contours(rows), out_root, version, name, cluster_cell=1000.0)
    uneven = once_col(elevation_col(), lambda z: F.exists(all_vertices_col("geom"), lambda v: ~v["z"].eqNullSafe(z)))
    changes = [rows.filter(uneven).withColumn("elevation", elevation_col())
               .select(F.lit(name).alias("layer"), "id", "valid_from", F.get(all_vertices_col("geom"), 0)["z"].alias("old_z"), "elevation")
               for name, rows in layers.items()]
    store.write_version_layer(reduce(DataFrame.unionByName, changes).distinct(), out_root, version, "level_changes")
    store.publish_version(spark, out_root, version, [*layers, "level_changes"])
    return version


def repair_contour_elevations(spark: SparkSession, root: str) -> DataFrame:
    """Level the contours of both surveys; one row per vertex of each distinct contour, with its Z before and after."""
    layers = read_layers(spark, root, *LAYERS)
    run_level_job(spark, layers, new_work_dir(spark, "repair_contour_elevations"))
    rows = reduce(DataFrame.unionByName, layers.values()).select("id", "valid_from", "geom").dropDuplicates()
    v = explode_vertices(rows.withColumn("elevation", elevation_col()), ["id", "valid_from", "elevation"], "geom")
    return v.select("id", "valid_from", *[F.col(c).cast("int") for c in ("part", "ring", "pos")], "x", "y",
                    F.col("elevation").alias("z"), F.col("z").alias("old_z"))


def contour_pieces(contours: DataFrame, srid: int = DEFAULT_SRID) -> DataFrame:
    """One numbered row per line part of each distinct contour: piece, elevation, vertices ``r``, and the contour's columns."""
    kept = [c for c in contours.columns if c != "geom"]
    rows = contours.filter(usable_col("geom", srid)).dropDuplicates().withColumn("elevation", elevation_col())
    parts = rows.select(*kept, "elevation", F.explode(F.transform("geom.parts", F.flatten)).alias("r")).filter(F.size("r") > 0)
    return parts.withColumn("piece", F.monotonically_increasing_id())


def successors(pieces: DataFrame) -> DataFrame:
    """(h, nxt): where a walk along the lines goes on.

    Every piece can be walked in two directions: ``2 * piece`` from its first vertex to its last, ``2 * piece + 1`` back.
    Where exactly two ends agree in place and elevation, the walk goes on with the other piece. At all other ends it
    turns round. So every walk is closed, and an open line is walked there and back.
    """
    at = lambda end, v: F.struct(F.lit(end).cast("long").alias("end"), v["x"].alias("x"), v["y"].alias("y"))
    ends = pieces.select("piece", "elevation", F.explode(F.array(at(0, F.get("r", 0)), at(1, last_item_col("r")))).alias("e")) \
        .select("elevation", "e.x", "e.y", F.struct("piece", "e.end").alias("e")).dropna(subset=["elevation", "x", "y"])
    joints = ends.groupBy("elevation", "x", "y").agg(F.count("*").alias("n"), F.min("e").alias("a"), F.max("e").alias("b")).filter("n = 2")
    onward = joints.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("j")) \
        .selectExpr("2 * j.a.piece + 1 - j.a.end AS h", "2 * j.b.piece + j.b.end AS onward")
    walks = pieces.select(F.explode(F.array(F.col("piece") * 2, F.col("piece") * 2 + 1)).alias("h"))
    return walks.join(onward, "h", "left").select("h", F.coalesce("onward", F.col("h").bitwiseXOR(F.lit(1))).alias("nxt"))


def order_pieces(pieces: DataFrame) -> DataFrame:
    """(piece, line, closed, place, backward): the line of each piece, its place there and whether it is drawn against it.

    An open line begins at its free end with the smaller x, then y.
    """
    walks = label_cycles(successors(pieces))
    side = lambda c, d: F.max(F.when(F.col("h") % 2 == d, F.col(c)))
    both = walks.groupBy(F.shiftright("h", 1).alias("piece")).agg(
        *[side(c, d).alias(f"{c}{d}") for c in ("lab", "pos", "nxt") for d in (0, 1)], F.max("n").alias("n")) \
        .withColumn("line", F.least("lab0", "lab1")).withColumn("closed", F.col("lab0") != F.col("lab1"))
    # A walk that turns round at the last vertex begins again there, backward, and the other way round.
    ends = pieces.select("piece", F.get("r", 0).alias("first"), last_item_col("r").alias("last"))
    start = lambda v, pos: F.struct(F.col(v)["x"].alias("x"), F.col(v)["y"].alias("y"), F.col(pos).alias("pos"))
    starts = both.filter("NOT closed AND (nxt0 = 2 * piece + 1 OR nxt1 = 2 * piece)").join(ends, "piece").select(
        "line", F.explode(F.array_compact(F.array(F.when(F.expr("nxt0 = 2 * piece + 1"), start("last", "pos1")),
                                                  F.when(F.expr("nxt1 = 2 * piece"), start("first", "pos0"))))).alias("s")) \
        .groupBy("line").agg(F.min("s").alias("start"))
    onward = F.pmod(F.col("pos0") - F.col("start.pos"), F.col("n"))
    return both.join(starts, "line", "left").select(
        "piece", "line", "closed",
        F.when(F.col("closed"), F.when(F.col("lab0") == F.col("line"), F.col("pos0")).otherwise(F.col("pos1")))
        .otherwise(F.least(onward, F.pmod(F.col("pos1") - F.col("start.pos"), F.col("n")))).alias("place"),
        F.when(F.col("closed"), F.col("lab0") != F.col("line")).otherwise(onward * 2 >= F.col("n")).alias("backward"))


def join_contours(contours: DataFrame, srid: int = DEFAULT_SRID) -> DataFrame:
    """Whole contour lines, with the columns of the contour layer and elevation, closed and n_pieces.

    ``id`` is the smallest id of a line's pieces; the other attributes are those of that piece. A whole line is one
    feature, and so one row.
    """
    spark, work = contours.sparkSession, new_work_dir(contours.sparkSession, "contour-pieces")
    contour_pieces(contours, srid).write.parquet(work)
    pieces = spark.read.parquet(work)
    kept = [c for c in contours.columns if c != "geom"]
    drawn = F.when(F.col("backward"), F.reverse("r")).otherwise(F.col("r"))
    lines = pieces.join(order_pieces(pieces), "piece").groupBy("line").agg(
        F.min(F.struct("id", "piece", *[F.col(c).alias(f"_{c}") for c in kept if c != "id"])).alias("_a"),
        F.first("elevation").alias("elevation"), F.first("closed").alias("closed"), F.count("*").alias("n_pieces"),
        F.array_sort(F.collect_list(F.struct("place", drawn.alias("r")))).alias("_r"))
    ring = F.flatten(F.transform("_r", lambda p, i: F.when(i == 0, p["r"]).otherwise(F.slice(p["r"], 2, F.size(p["r"])))))
    level = F.transform(ring, lambda v: v.withField("z", F.col("elevation")))
    geom = F.struct(F.lit("line").alias("kind"), F.lit(srid).alias("srid"), F.array(F.array(level)).alias("parts"))
    return lines.select(*[F.col("_a.id" if c == "id" else f"_a._{c}").alias(c) if c != "geom" else geom.alias("geom")
                          for c in contours.columns],
                        "elevation", "closed", "n_pieces")


def join_contour_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Join the contours of both surveys to whole lines, write them as a contour layer, and describe each line."""
    out = new_work_dir(spark, "join_contour_pieces")
    path = table_path(out, "contours")
    join_contours(reduce(DataFrame.unionByName, read_layers(spark, root, *LAYERS).values())).write.parquet(path)
    r = F.col("geom.parts")[0][0]
    # A closed line is stored with its first vertex repeated at the end.
    ends = F.array_sort(F.array(*[F.struct(v["x"].alias("x"), v["y"].alias("y")) for v in (r[0], last_item_col(r))]))
    free = lambda i, c: F.when(~F.col("closed"), ends[i][c])
    return spark.read.parquet(path).select(
        F.col("id").alias("line_id"), "elevation", F.col("n_pieces").cast("int"),
        (F.size(r) - F.col("closed").cast("int")).cast("long").alias("n_vertices"), ring_length_col(r).alias("length"), "closed",
        free(0, "x").alias("from_x"), free(0, "y").alias("from_y"), free(1, "x").alias("to_x"), free(1, "y").alias("to_y"))
