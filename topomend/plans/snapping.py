"""The five contour snap jobs.

Each job computes the contact points of one feature layer with the contour
layer once, from the original layers, and snaps *both* layers to them: the
features to the points keyed by feature id, the contours to the points keyed
by contour id. Features the job does not select stay in the output
unchanged, and rows that share an id share points.

``snap_layers`` is the lazy core. ``run_snap_job`` is the production run:
it checks contour elevations, backs up both inputs (refusing to overwrite an
earlier backup unless told to), writes the points, the snapped features and
the snapped contours into a new version of a store and publishes the version
only when all three are complete. A stopped run is resumed by calling it
again with the same store; finished steps are skipped and the input tables
are never modified.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topomend.functions.geometry import explode_vertices
from topomend.operators.contacts import require_contour_z
from topomend.operators.snap import DEFAULT_TOLERANCE, snap_layer_to_points
from topomend.operators.spatial_join import DEFAULT_CELL_SIZE
from topomend.plans import contacts as C
from topomend.session import cut_lineage
from topomend.sources import store

# Order in which a full repair runs the snap jobs on one contour layer.
SNAP_ORDER = ("road_segments", "road_edges", "breaklines", "stream_axes", "water_areas")


@dataclass
class SnapResult:
    features: DataFrame
    contours: DataFrame
    points: DataFrame


class JobStopped(RuntimeError):
    """Raised on purpose to stop a job after a given step."""


def job_points(job: str, layers: dict[str, DataFrame], contours: DataFrame,
               cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Contact points of one job, from the layers it reads."""
    if job == "road_segments":
        return C.road_segment_points(layers["road_segments"], contours, cell_size)
    if job == "road_edges":
        return C.road_edge_points(layers["road_edges"], layers["road_links"], layers["road_segments"],
                                  contours, cell_size)
    if job == "breaklines":
        return C.breakline_points(layers["breaklines"], contours, cell_size)
    if job == "stream_axes":
        return C.stream_axis_points(layers["stream_axes"], contours, cell_size)
    if job == "water_areas":
        return C.water_area_points(layers["water_areas"], contours, layers["structures"], cell_size)
    raise ValueError(f"unknown snap job {job!r}")


def snap_layers(features: DataFrame, contours: DataFrame, points: DataFrame,
                tolerance: float = DEFAULT_TOLERANCE, cell_size: float = DEFAULT_CELL_SIZE) -> SnapResult:
    """Snap both layers to the shared points (lazy)."""
    return SnapResult(
        features=snap_layer_to_points(features, points, "id", "feature_id", tolerance, cell_size),
        contours=snap_layer_to_points(contours, points, "id", "contour_id", tolerance, cell_size),
        points=points,
    )


def snap_job_layers(job: str, layers: dict[str, DataFrame], tolerance: float = DEFAULT_TOLERANCE,
                    cell_size: float = DEFAULT_CELL_SIZE) -> SnapResult:
    """Result of one snap job over ``layers`` (which must hold 'contours').

    The points are materialised once (checkpoint) because both layers and
    the edit search read them; the snapped layers stay lazy.
    """
    contours = layers["contours"]
    pts = cut_lineage(job_points(job, layers, contours, cell_size))
    return snap_layers(layers[job], contours, pts, tolerance, cell_size)


def vertex_rows(layer: DataFrame) -> DataFrame:
    """One row per vertex of each distinct (id, valid_from, geometry) with non-null geometry."""
    rows = layer.filter(F.col("geom").isNotNull()).select("id", "valid_from", "geom").dropDuplicates()
    v = explode_vertices(rows, ["id", "valid_from"], "geom")
    return v.select(
        "id", "valid_from", F.col("part").cast("int"), F.col("ring").cast("int"), F.col("pos").cast("int"),
        "x", "y", "z",
    )


def run_snap_job(spark: SparkSession, job: str, layers: dict[str, DataFrame], out_root: str,
                 replace: bool = False, stop_after: str | None = None,
                 tolerance: float = DEFAULT_TOLERANCE, cell_size: float = DEFAULT_CELL_SIZE) -> SnapResult:
    """Run one snap job into a versioned store and return the published layers.

    Steps: check contour Z, record the start, back up both inputs, write points, write
    snapped features, write snapped contours, publish. ``stop_after`` names
    a step after which the run raises ``JobStopped`` (used to prove that a
    restart resumes cleanly).
    """
    contours = layers["contours"]
    features = layers[job]
    require_contour_z(contours)

    resumed = store.unfinished_run(spark, out_root, job)
    if resumed is not None:
        run_id, version, done = resumed
    else:
        run_id, version, done = f"{job}-{uuid.uuid4().hex[:12]}", f"v{uuid.uuid4().hex[:12]}", set()

    def finish(step: str) -> None:
        store.record_step(spark, out_root, run_id, version, step)
        if stop_after == step:
            raise JobStopped(f"stopped after {step}")

    if "backup" not in done:
        # The run is on record before its first write, and only once no earlier backup is in the way. A restart writes
        # its own unfinished backup again; it fails if another run has made one in the meantime.
        if "started" not in done:
            if not replace:
                store.require_no_backup(spark, [job, "contours"], out_root)
            finish("started")
        store.backup_tables(spark, {job: features, "contours": contours}, out_root, replace=replace, run_id=run_id)
        finish("backup")

    if "points" not in done:
        pts = job_points(job, layers, contours, cell_size)
        pts.write.mode("overwrite").parquet(store.version_path(out_root, version, "points"))
        finish("points")
    points = spark.read.parquet(store.version_path(out_root, version, "points"))

    if "features" not in done:
        snapped = snap_layer_to_points(features, points, "id", "feature_id", tolerance, cell_size)
        store.write_version_layer(snapped, out_root, version, job, cluster_cell=1000.0)
        finish("features")

    if "contours" not in done:
        snapped = snap_layer_to_points(contours, points, "id", "contour_id", tolerance, cell_size)
        store.write_version_layer(snapped, out_root, version, "contours", cluster_cell=1000.0)
        finish("contours")

    if "published" not in done:
        store.publish_version(spark, out_root, version, [job, "contours", "points"])
        finish("published")

    return SnapResult(
        features=spark.read.parquet(store.version_path(out_root, version, job)),
        contours=spark.read.parquet(store.version_path(out_root, version, "contours")),
        points=points,
    )


def snap_all_layers(layers: dict[str, DataFrame], tolerance: float = DEFAULT_TOLERANCE,
                    cell_size: float = DEFAULT_CELL_SIZE, materialise=None) -> dict[str, DataFrame]:
    """Run the five snap jobs one after another on one contour layer.

    Each job reads the contours the previous job left. ``materialise`` (for
    example a checkpoint or a table write) is applied to every intermediate
    contour layer so the plan does not grow with each job.
    """
    contours = layers["contours"]
    out: dict[str, DataFrame] = {}
    for job in SNAP_ORDER:
        current = dict(layers, contours=contours)
        res = snap_job_layers(job, current, tolerance, cell_size)
        out[job] = res.features
        contours = res.contours if materialise is None else materialise(res.contours)
    out["contours"] = contours
    return out
