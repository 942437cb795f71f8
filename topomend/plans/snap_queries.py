"""Named queries of the contour snap jobs, each a function of (spark, root).

``root`` is a folder holding one Parquet table per layer. Every query reads
whole tables; jobs that write get a fresh folder below the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topomend.functions.geometry import n_vertices_col
from topomend.operators.filters import ground_level, ground_level_edges
from topomend.operators.snap import DEFAULT_TOLERANCE, snap_edits
from topomend.operators.spatial_join import DEFAULT_CELL_SIZE
from topomend.plans import contacts as C
from topomend.plans.snapping import (
    SNAP_ORDER, JobStopped, job_points, run_snap_job, snap_all_layers, snap_job_layers, vertex_rows,
)
from topomend.session import cut_lineage, new_work_dir
from topomend.sources import store
from topomend.sources.layers import read_layer, read_layers
from topomend.sources.merge import init_table, merge_geometry

JOB_TABLES = {
    "road_segments": ("road_segments", "contours"),
    "road_edges": ("road_edges", "road_links", "road_segments", "contours"),
    "breaklines": ("breaklines", "contours"),
    "stream_axes": ("stream_axes", "contours"),
    "water_areas": ("water_areas", "contours", "structures"),
}
CONTACT_QUANTILES = (0.5, 0.9, 0.99)


def _job_layers(spark: SparkSession, root: str, job: str) -> dict[str, DataFrame]:
    return read_layers(spark, root, *JOB_TABLES[job])


def _points(spark: SparkSession, root: str, job: str) -> DataFrame:
    layers = _job_layers(spark, root, job)
    return job_points(job, layers, layers["contours"])


# -- contact points ---------------------------------------------------------

def road_segment_contour_points(spark: SparkSession, root: str) -> DataFrame:
    """Contacts of ground-level road centrelines with contours."""
    return _points(spark, root, "road_segments")


def road_edge_contour_points(spark: SparkSession, root: str) -> DataFrame:
    """Contacts of the road edges the edge job may move with contours."""
    return _points(spark, root, "road_edges")


def breakline_contour_points(spark: SparkSession, root: str) -> DataFrame:
    """Contacts of every terrain breakline with contours."""
    return _points(spark, root, "breaklines")


def stream_axis_contour_points(spark: SparkSession, root: str) -> DataFrame:
    """Contacts of ground-level stream centrelines with contours."""
    return _points(spark, root, "stream_axes")


def water_area_contour_points(spark: SparkSession, root: str) -> DataFrame:
    """Contacts of water outlines (holes included) with contours, less culvert points."""
    return _points(spark, root, "water_areas")


def water_area_points_on_culverts(spark: SparkSession, root: str) -> DataFrame:
    """Water-outline contacts a culvert removes, with the covering culvert."""
    L = _job_layers(spark, root, "water_areas")
    return C.water_area_culvert_points(L["water_areas"], L["contours"], L["structures"])


def snap_points_per_feature(spark: SparkSession, root: str) -> DataFrame:
    """Distinct contact points of each breakline, sorted, with the number of contours met."""
    pts = breakline_contour_points(spark, root)
    return pts.groupBy("feature_id").agg(
        F.array_sort(F.collect_set(F.struct("x", "y", "z"))).alias("points"),
        F.countDistinct("contour_id").cast("int").alias("n_contours"),
    ).select("feature_id", "points", F.size("points").cast("int").alias("n_points"), "n_contours")


def snap_points_per_contour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct breakline contact points each contour receives, sorted."""
    pts = breakline_contour_points(spark, root)
    return pts.groupBy("contour_id").agg(
        F.array_sort(F.collect_set(F.struct("x", "y", "z"))).alias("points"),
        F.countDistinct("feature_id").cast("int").alias("n_features"),
    ).select("contour_id", "points", F.size("points").cast("int").alias("n_points"), "n_features")


def _all_job_points(spark: SparkSession, root: str, before_culverts: bool = False) -> DataFrame:
    """Points of all five jobs with a ``layer`` column (water before culvert removal on request)."""
    L = read_layers(spark, root, "contours", "road_segments", "road_edges", "road_links", "breaklines",
                    "stream_axes", "water_areas", "structures")
    parts = []
    for job in SNAP_ORDER:
        if job == "water_areas" and before_culverts:
            pts = C.water_area_all_points(L["water_areas"], L["contours"])
        else:
            pts = job_points(job, L, L["contours"])
        parts.append(pts.withColumn("layer", F.lit(job)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def contact_counts_by_parish(spark: SparkSession, root: str) -> DataFrame:
    """Contact points per layer and feature parish (as stored)."""
    pts = _all_job_points(spark, root)
    parishes = None
    for job in SNAP_ORDER:
        p = read_layer(spark, root, job, ["id", "parish"]).distinct().withColumn("layer", F.lit(job))
        parishes = p if parishes is None else parishes.unionByName(p)
    joined = pts.join(parishes, (pts["layer"] == parishes["layer"]) & (pts["feature_id"] == parishes["id"]))
    return joined.groupBy(pts["layer"], parishes["parish"]).agg(
        F.countDistinct("feature_id", "contour_id", "x", "y").alias("n_points"),
        F.countDistinct("feature_id").alias("n_features"),
        F.countDistinct("contour_id").alias("n_contours"),
    ).select(F.col("layer"), F.col("parish"), "n_points", "n_features", "n_contours")


def features_without_contact(spark: SparkSession, root: str) -> DataFrame:
    """Selected, usable features of each snap job that meet no contour."""
    L = read_layers(spark, root, "contours", "road_segments", "road_edges", "road_links", "breaklines",
                    "stream_axes", "water_areas")
    selected = {
        "road_segments": ground_level(L["road_segments"]),
        "road_edges": ground_level_edges(L["road_edges"], L["road_links"], L["road_segments"]),
        "breaklines": L["breaklines"],
        "stream_axes": ground_level(L["stream_axes"]),
        "water_areas": L["water_areas"],
    }
    out = None
    for job, feats in selected.items():
        if job == "water_areas":
            pts = C.water_area_all_points(L["water_areas"], L["contours"])
        else:
            pts = job_points(job, L, L["contours"])
        ids = feats.filter(F.col("geom").isNotNull() & (F.col("geom.srid") == 5016)).select("id").distinct()
        missing = ids.join(pts.select(F.col("feature_id").alias("id")).distinct(), "id", "left_anti")
        part = missing.select(F.lit(job).alias("layer"), "id")
        out = part if out is None else out.unionByName(part)
    return out


def contact_count_quantiles_per_feature(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of contact counts per feature, per layer."""
    pts = _all_job_points(spark, root)
    per = pts.groupBy("layer", "feature_id").agg(F.count("*").alias("n"))
    agg = per.groupBy("layer").agg(
        F.percentile_approx("n", list(CONTACT_QUANTILES), 10000).alias("qs"),
        F.max("n").alias("max_points"), F.count("*").alias("n_features"),
    )
    qs = F.array(*[F.lit(q) for q in CONTACT_QUANTILES])
    return agg.select(
        "layer", F.posexplode(qs).alias("i", "q"), "qs", "max_points", "n_features"
    ).select("layer", "q", F.get("qs", F.col("i")).cast("long").alias("value"), "max_points", "n_features")


# -- snapped layers -----------------------------------------------------------

def _contours_snapped(spark: SparkSession, root: str, job: str) -> DataFrame:
    res = snap_job_layers(job, _job_layers(spark, root, job))
    return vertex_rows(res.contours)


def contours_snapped_to_road_segments(spark: SparkSession, root: str) -> DataFrame:
    """Contour vertices after the road-centreline snap job."""
    return _contours_snapped(spark, root, "road_segments")


def contours_snapped_to_road_edges(spark: SparkSession, root: str) -> DataFrame:
    """Contour vertices after the road-edge snap job."""
    return _contours_snapped(spark, root, "road_edges")


def contours_snapped_to_breaklines(spark: SparkSession, root: str) -> DataFrame:
    """Contour vertices after the breakline snap job."""
    return _contours_snapped(spark, root, "breaklines")


def contours_snapped_to_stream_axes(spark: SparkSession, root: str) -> DataFrame:
    """Contour vertices after the stream snap job."""
    return _contours_snapped(spark, root, "stream_axes")


def contours_snapped_to_water_areas(spark: SparkSession, root: str) -> DataFrame:
    """Contour vertices after the water-area snap job (culvert points excluded)."""
    return _contours_snapped(spark, root, "water_areas")


def _snap_job_query(spark: SparkSession, root: str, job: str) -> DataFrame:
    out = new_work_dir(spark, f"snap_{job}")
    res = run_snap_job(spark, job, _job_layers(spark, root, job), out)
    return vertex_rows(res.features)


def snap_road_segments(spark: SparkSession, root: str) -> DataFrame:
    """Run the road-centreline snap job; vertices of the snapped centrelines."""
    return _snap_job_query(spark, root, "road_segments")


def snap_road_edges(spark: SparkSession, root: str) -> DataFrame:
    """Run the road-edge snap job; vertices of the snapped edges."""
    return _snap_job_query(spark, root, "road_edges")


def snap_breaklines(spark: SparkSession, root: str) -> DataFrame:
    """Run the breakline snap job; vertices of the snapped breaklines."""
    return _snap_job_query(spark, root, "breaklines")


def snap_stream_axes(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream snap job; vertices of the snapped stream centrelines."""
    return _snap_job_query(spark, root, "stream_axes")


def snap_water_areas(spark: SparkSession, root: str) -> DataFrame:
    """Run the water-area snap job; vertices of the snapped water polygons."""
    return _snap_job_query(spark, root, "water_areas")


def contours_after_all_snaps(spark: SparkSession, root: str) -> DataFrame:
    """The contour layer after all five snap jobs ran one after another on it."""
    L = read_layers(spark, root, "contours", "road_segments", "road_edges", "road_links", "breaklines",
                    "stream_axes", "water_areas", "structures")
    out = snap_all_layers(L, materialise=cut_lineage)
    return vertex_rows(out["contours"])


# -- checks and reports ---------------------------------------------------------

def snap_displacement_report(spark: SparkSession, root: str,
                             tolerance: float = DEFAULT_TOLERANCE,
                             cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Per changed breakline row: vertices moved and inserted, largest XY shift and Z change."""
    L = _job_layers(spark, root, "breaklines")
    pts = cut_lineage(job_points("breaklines", L, L["contours"], cell_size))
    rows = L["breaklines"].filter(F.col("geom").isNotNull()).select("id", "valid_from", "geom").dropDuplicates()
    edits = snap_edits(rows, pts, "id", "feature_id", tolerance, cell_size)
    joined = rows.join(edits, rows["id"] == edits["_k"], "inner")
    mine = F.filter("_edits", lambda e: e["_row"] == F.xxhash64(F.col("geom")))
    moved = F.transform(
        F.filter(mine, lambda e: e["kind"] == 0),
        lambda e: F.struct(
            F.hypot(e["x"] - F.get(F.get(F.get(F.col("geom.parts"), e["part"]), e["ring"]), e["k"])["x"],
                    e["y"] - F.get(F.get(F.get(F.col("geom.parts"), e["part"]), e["ring"]), e["k"])["y"]).alias("shift"),
            F.abs(e["z"] - F.get(F.get(F.get(F.col("geom.parts"), e["part"]), e["ring"]), e["k"])["z"]).alias("dz"),
            F.get(F.get(F.get(F.col("geom.parts"), e["part"]), e["ring"]), e["k"])["z"].isNull().alias("znull"),
        ),
    )
    changed = F.filter(moved, lambda m: (m["shift"] > 0) | m["znull"] | (m["dz"] != 0))
    rep = joined.select(
        "id",
        F.size(changed).alias("n_moved"),
        F.size(F.filter(mine, lambda e: e["kind"] == 1)).alias("n_inserted"),
        F.coalesce(F.array_max(F.transform(changed, lambda m: m["shift"])), F.lit(0.0)).alias("max_shift"),
        F.when(F.exists(changed, lambda m: m["znull"] | m["dz"].isNull()), F.lit(None).cast("double"))
        .otherwise(F.array_max(F.transform(changed, lambda m: m["dz"]))).alias("max_dz"),
    ).filter((F.col("n_moved") > 0) | (F.col("n_inserted") > 0))
    return rep.groupBy("id").agg(
        F.max("n_moved").cast("int").alias("n_moved"), F.max("n_inserted").cast("int").alias("n_inserted"),
        F.max("max_shift").alias("max_shift"), F.max("max_dz").alias("max_dz"),
    )


def unsnapped_contact_points(spark: SparkSession, root: str) -> DataFrame:
    """Breakline contact points that did not become a vertex of both snapped layers."""
    L = _job_layers(spark, root, "breaklines")
    res = snap_job_layers("breaklines", L)
    pts = res.points
    fv = vertex_rows(res.features).select(F.col("id").alias("feature_id"), "x", "y", "z").distinct() \
        .withColumn("in_feature", F.lit(True))
    cv = vertex_rows(res.contours).select(F.col("id").alias("contour_id"), "x", "y", "z").distinct() \
        .withColumn("in_contour", F.lit(True))
    checked = (
        pts.join(fv, ["feature_id", "x", "y", "z"], "left")
        .join(cv, ["contour_id", "x", "y", "z"], "left")
        .select("feature_id", "contour_id", "x", "y", "z",
                F.coalesce("in_feature", F.lit(False)).alias("in_feature"),
                F.coalesce("in_contour", F.lit(False)).alias("in_contour"))
    )
    return checked.filter(~F.col("in_feature") | ~F.col("in_contour"))


# -- writing jobs -------------------------------------------------------------

def backup_layers(spark: SparkSession, root: str, replace: bool = False) -> DataFrame:
    """Back up the breakline job's two inputs and report what was copied."""
    L = read_layers(spark, root, "breaklines", "contours")
    out = new_work_dir(spark, "backup_layers")
    done = store.backup_tables(spark, L, out, replace=replace)
    rows = []
    for d in done:
        copy = spark.read.parquet(d["path"])
        first = copy.columns[0]
        rows.append(copy.agg(F.count("*").alias("n_rows"), F.countDistinct(first).alias("n_ids"))
                    .select(F.lit(d["table_name"]).alias("table_name"), "n_rows", "n_ids",
                            F.lit(d["replaced"]).alias("replaced")))
    res = rows[0]
    for r in rows[1:]:
        res = res.unionByName(r)
    return res


def written_layer_report(layer_name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """n_rows, rows whose geometry differs from its input row, and vertices of a written layer.

    Rows are matched on (id, valid_from, geometry hash): a written row whose
    geometry no input row of the same key holds is a changed row.
    """
    b = before.select(
        F.col("id").alias("_bid"), F.col("valid_from").alias("_bvf"), F.xxhash64("geom").alias("_bh"),
    ).distinct()
    a = after.select("id", "valid_from", F.xxhash64("geom").alias("_h"), n_vertices_col("geom").alias("_nv"))
    j = a.join(b, (a["id"] == b["_bid"]) & a["valid_from"].eqNullSafe(b["_bvf"]) & (a["_h"] == b["_bh"]), "left")
    return j.agg(
        F.count("*").alias("n_rows"),
        F.sum(F.when(F.col("_bid").isNull(), 1).otherwise(0)).cast("long").alias("n_changed"),
        F.coalesce(F.sum("_nv"), F.lit(0)).cast("long").alias("n_vertices"),
    ).select(F.lit(layer_name).alias("layer"), "n_rows", "n_changed", "n_vertices")


def restore_layers(spark: SparkSession, root: str) -> DataFrame:
    """Undo the breakline job: publish both layers again as its backups hold them, and count the rows that this changed."""
    out, names = new_work_dir(spark, "restore_layers"), ["breaklines", "contours"]
    run_snap_job(spark, "breaklines", _job_layers(spark, root, "breaklines"), out)
    snapped = {name: store.read_published(spark, out, name) for name in names}
    store.restore_backups(spark, out, names)
    row = ["id", F.coalesce(F.col("valid_from").cast("string"), F.lit("")).alias("since"), F.xxhash64("geom").alias("shape")]
    reports = []
    for name in names:
        restored = store.read_published(spark, out, name).select(*row)
        same = snapped[name].select(*row).distinct().withColumn("same", F.lit(1))
        reports.append(restored.join(same, ["id", "since", "shape"], "left").agg(
            F.count("*").alias("n_rows"), F.count_if(F.col("same").isNull()).alias("n_restored"))
            .select(F.lit(name).alias("table_name"), "n_rows", "n_restored"))
    return reports[0].unionByName(reports[1])


def publish_snapped_layers(spark: SparkSession, root: str) -> DataFrame:
    """Run the breakline job into a new store version and report each written layer."""
    L = _job_layers(spark, root, "breaklines")
    out = new_work_dir(spark, "publish_snapped_layers")
    run_snap_job(spark, "breaklines", L, out)
    reports = [
        written_layer_report(name, L[name], store.read_published(spark, out, name))
        for name in ("breaklines", "contours")
    ]
    return reports[0].unionByName(reports[1])


def resume_snap_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Stop the breakline job after it began writing, restart it, return the published breaklines."""
    L = _job_layers(spark, root, "breaklines")
    out = new_work_dir(spark, "resume_snap_after_stop")
    try:
        run_snap_job(spark, "breaklines", L, out, stop_after="features")
    except JobStopped:
        pass
    run_snap_job(spark, "breaklines", L, out)
    return vertex_rows(store.read_published(spark, out, "breaklines"))


def merge_snapped_road_segments(spark: SparkSession, root: str) -> DataFrame:
    """Upsert snapped centrelines into a stored copy of the segment table by (id, valid_from)."""
    L = _job_layers(spark, root, "road_segments")
    out = new_work_dir(spark, "merge_snapped_road_segments")
    init_table(spark, L["road_segments"], out, "road_segments")
    snapped = snap_job_layers("road_segments", L).features
    report = merge_geometry(spark, out, "road_segments", snapped, ["id", "valid_from"])
    return report.select("id", "valid_from", "n_vertices", "changed").dropDuplicates()
