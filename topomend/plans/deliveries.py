"""Takes new deliveries of features and contours into layers that are already snapped.

The published layers always equal one snap of all deliveries together, but only what a delivery changes is computed:
contacts of new lines with all others, and the rows that get a new point. Contacts come from the lines as delivered,
which every version keeps, never from snapped ones. A delivery is on record in the version it makes, so both become
visible in one step, and taking it in again changes nothing. A run that stops before leaves no trace in the published
layers and can be repeated.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topomend.functions.geometry import explode_vertices
from topomend.operators.contacts import require_contour_z
from topomend.operators.snap import DEFAULT_TOLERANCE, snap_layer_to_points
from topomend.operators.spatial_join import DEFAULT_CELL_SIZE
from topomend.plans.snapping import job_points
from topomend.session import new_work_dir
from topomend.sources import store
from topomend.sources.layers import read_layers

CONTACT = ["feature_id", "contour_id", "x", "y"]


def taken_deliveries(spark: SparkSession, root: str) -> dict[str, str]:
    """Name and version of every delivery in the published layers."""
    if store.latest_version(spark, root, "deliveries") is None:
        return {}
    return {r["name"]: r["version"] for r in store.read_published(spark, root, "deliveries").collect()}


def take_delivery(spark: SparkSession, root: str, name: str, job: str, features: DataFrame, contours: DataFrame,
                  others: dict[str, DataFrame] | None = None, tolerance: float = DEFAULT_TOLERANCE,
                  cell_size: float = DEFAULT_CELL_SIZE) -> str:
    """Take new rows of both layers of a snap job into the store ``root``; returns the version that holds them.

    ``others`` are further layers that the job reads, such as structures; they have to stay the same from one delivery
    to the next.
    """
    taken = taken_deliveries(spark, root)
    if name in taken:
        return taken[name]
    require_contour_z(contours)
    version, keys = f"v{uuid.uuid4().hex[:12]}", {job: "feature_id", "contours": "contour_id"}
    new, old = {}, {}
    for layer, rows in ((job, features), ("contours", contours)):
        path = store.version_path(root, version, f"delivered_{layer}")
        rows.write.parquet(path)
        new[layer] = spark.read.parquet(path)
        old[layer] = [spark.read.parquet(store.version_path(root, v, f"delivered_{layer}")) for v in taken.values()]
    rows = {layer: reduce(DataFrame.unionByName, old[layer], new[layer]) for layer in keys}

    def contacts(features: DataFrame, contours: DataFrame) -> DataFrame:
        return job_points(job, {**(others or {}), job: features}, contours, cell_size)

    found = contacts(new[job], rows["contours"])
    if taken:
        before = store.read_published(spark, root, "points")
        found = found.unionByName(contacts(reduce(DataFrame.unionByName, old[job]), new["contours"])).unionByName(before)
    store.write_version_layer(found.groupBy(CONTACT).agg(F.min("z").alias("z")), root, version, "points")
    points = spark.read.parquet(store.version_path(root, version, "points"))
    changed = points.join(before, [*CONTACT, "z"], "left_anti") if taken else points

    for layer, key in keys.items():
        ids = changed.select(F.col(key).alias("id")).unionByName(new[layer].select("id")).distinct()
        snapped = snap_layer_to_points(rows[layer].join(ids, "id", "left_semi"), points, "id", key, tolerance, cell_size)
        if taken:
            snapped = snapped.unionByName(store.read_published(spark, root, layer).join(ids, "id", "left_anti"))
        store.write_version_layer(snapped.select(rows[layer].columns), root, version, layer, cluster_cell=1000.0)
    store.write_version_layer(spark.createDataFrame([*taken.items(), (name, version)], "name string, version string"), root, version,
                              "deliveries")
    store.publish_version(spark, root, version, [*keys, "points", "deliveries"])
    return version


def update_snapped_breaklines(spark: SparkSession, root: str) -> DataFrame:
    """Snap all breaklines and contours from before 2026, then take in the later ones.

    Returns the published breaklines by vertex; ``run`` is 1 for rows that are as the first delivery left them, else 2.
    """
    L, out = read_layers(spark, root, "breaklines", "contours"), new_work_dir(spark, "update_snapped_breaklines")
    early = F.coalesce(F.col("valid_from") < F.to_timestamp(F.lit("2026-01-01T00:00:00Z")), F.lit(False))
    first = take_delivery(spark, out, "until 2025", "breaklines", L["breaklines"].filter(early), L["contours"].filter(early))
    take_delivery(spark, out, "since 2026", "breaklines", L["breaklines"].filter(~early), L["contours"].filter(~early))
    row = ["id", "valid_from", "geom"]
    before = spark.read.parquet(store.version_path(out, first, "breaklines")).select(
        F.col("id").alias("_id"), F.col("valid_from").alias("_since"), F.xxhash64("geom").alias("_shape")).distinct()
    now = store.read_published(spark, out, "breaklines").filter("geom IS NOT NULL").select(row).dropDuplicates()
    same = (F.col("id") == F.col("_id")) & F.col("valid_from").eqNullSafe(F.col("_since")) & (F.xxhash64("geom") == F.col("_shape"))
    marked = now.join(before, same, "left").select(*row, F.when(F.col("_id").isNull(), 2).otherwise(1).alias("run"))
    v = explode_vertices(marked, ["id", "valid_from", "run"], "geom")
    return v.select("id", "valid_from", *[F.col(c).cast("int") for c in ("part", "ring", "pos")], "x", "y", "z", "run")
