"""Streaming versions of the quality jobs.

Each job reads one layer as a file stream (files in arrival order), joins
it with whole static tables and writes to a table that readers can query
while it grows. Progress lives in a checkpoint below the job's folder, so a
stopped job restarted with the same folder resumes without losing or
repeating rows:

* stateless jobs use ``foreachBatch`` and write each micro-batch into its
  own ``batch=<id>`` folder with ``overwrite``; a replayed batch rewrites the
  same folder, and rows already written by earlier batches are not written
  again, so the table never holds a repeat;
* stateful jobs (counts, current versions) use Structured Streaming
  aggregation in ``update`` mode, whose state store is checkpointed too, and
  merge the updated keys into the target table.

``availableNow`` triggers process everything that has arrived and stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topomend.operators.contacts import contour_crossings
from topomend.operators.filters import ground_level
from topomend.plans.profiles import current_version_key, validation_rows
from topomend.schema import GEOMETRY_LAYERS, LAYER_SCHEMAS
from topomend.session import new_work_dir, path_exists
from topomend.sources.connectors import connector_vertex_rows, parse_connectors
from topomend.sources.layers import read_layer, read_layers


def stream_layer(spark: SparkSession, root: str, table: str, max_files: int | None = None) -> DataFrame:
    """A layer read as a file stream with its declared schema, oldest files first.

    A micro-batch takes all files that have arrived since the last one, or ``max_files``. Every batch costs a pass over
    the static tables and over what is written already, so small batches of a large backlog take far longer.
    """
    path = f"{root.rstrip('/')}/{table}.[p]arquet"
    rows = spark.readStream.schema(LAYER_SCHEMAS[table]).option("latestFirst", "false")
    return (rows if max_files is None else rows.option("maxFilesPerTrigger", max_files)).parquet(path)


def _append_new_rows(spark: SparkSession, sink: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: rows not already in earlier batches go to ``sink/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(keys)
        if path_exists(spark, sink):
            earlier = spark.read.parquet(sink).filter(F.col("batch") < batch_id).select(*keys)
            rows = rows.join(earlier, keys, "left_anti")
        rows.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return write


def run_stream(spark: SparkSession, df: DataFrame, work: str, name: str,
               writer: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Run a streaming query to the end of its input with a checkpoint in ``work``."""
    q = (df.writeStream.outputMode(mode).foreachBatch(writer)
         .option("checkpointLocation", f"{work}/_checkpoints/{name}").trigger(availableNow=True).start())
    q.awaitTermination()


def read_sink(spark: SparkSession, sink: str, schema_of: DataFrame | None = None) -> DataFrame:
    if not path_exists(spark, sink):
        if schema_of is None:
            raise FileNotFoundError(sink)
        return schema_of.limit(0)
    return spark.read.parquet(sink).drop("batch")


def stream_contact_points(spark: SparkSession, root: str, layer: str, work: str,
                          select: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Contact points of a streamed feature layer with the static contour layer."""
    contours = read_layer(spark, root, "contours")
    sink = f"{work}/points"
    keys = ["feature_id", "contour_id", "x", "y"]
    append = _append_new_rows(spark, sink, keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        append(contour_crossings(select(batch), contours), batch_id)

    run_stream(spark, stream_layer(spark, root, layer), work, f"{layer}_points", write)
    return read_sink(spark, sink)


def stream_road_segment_contact_points(spark: SparkSession, root: str) -> DataFrame:
    """Road-contour contact points computed as centreline rows arrive."""
    return stream_contact_points(spark, root, "road_segments", new_work_dir(spark, "stream_road_points"), ground_level)


def stream_breakline_contact_points(spark: SparkSession, root: str) -> DataFrame:
    """Breakline-contour contact points computed as breakline rows arrive."""
    return stream_contact_points(spark, root, "breaklines", new_work_dir(spark, "stream_breakline_points"))


def stream_connector_import(spark: SparkSession, root: str) -> DataFrame:
    """Connector lines imported as GeoJSON rows arrive; bad rows go to a quarantine table."""
    work = new_work_dir(spark, "stream_connector_import")
    lines_sink, quarantine = f"{work}/connector_vertices", f"{work}/connector_quarantine"
    add_lines = _append_new_rows(spark, lines_sink, ["gid", "part", "pos"])
    add_rejected = _append_new_rows(spark, quarantine, ["gid"])

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_connectors(batch)
        add_lines(connector_vertex_rows(parsed.lines), batch_id)
        add_rejected(parsed.rejected, batch_id)

    run_stream(spark, stream_layer(spark, root, "connectors"), work, "connectors", write)
    return read_sink(spark, lines_sink)


def stream_geometry_validation(spark: SparkSession, root: str) -> DataFrame:
    """A growing report of unusable geometries, fed by every geometry layer's stream."""
    work = new_work_dir(spark, "stream_geometry_validation")
    sink = f"{work}/report"
    for table in GEOMETRY_LAYERS:
        append = _append_new_rows(spark, f"{sink}/table_name={table}", ["id", "problem"])

        def write(batch: DataFrame, batch_id: int, table=table, append=append) -> None:
            append(validation_rows(table, batch).drop("table_name"), batch_id)

        run_stream(spark, stream_layer(spark, root, table), work, table, write)
    return spark.read.parquet(sink).select("table_name", "id", "problem")


def _merge_updates(spark: SparkSession, target_root: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer for update-mode aggregations: replace updated keys in the target.

    Version ``batch=<id>`` holds the whole table after that batch; a replayed
    batch rewrites its own version from the one before it.
    """

    def write(updates: DataFrame, batch_id: int) -> None:
        out = f"{target_root}/batch={batch_id}"
        prev_id = batch_id - 1
        prev = f"{target_root}/batch={prev_id}"
        merged = updates
        if prev_id >= 0 and path_exists(spark, prev):
            old = spark.read.parquet(prev).join(updates.select(*keys), keys, "left_anti")
            merged = old.unionByName(updates)
        merged.write.mode("overwrite").parquet(out)

    return write


def latest_batch(spark: SparkSession, target_root: str) -> DataFrame:
    """The newest complete version written by ``_merge_updates``."""
    versions = spark.read.parquet(target_root).select("batch").distinct().agg(F.max("batch")).collect()[0][0]
    return spark.read.parquet(f"{target_root}/batch={versions}")


def stream_dangling_road_links(spark: SparkSession, root: str) -> DataFrame:
    """Link rows pointing to missing segments or edges, counted as they arrive."""
    work = new_work_dir(spark, "stream_dangling_road_links")
    L = read_layers(spark, root, "road_segments", "road_edges")
    seg = L["road_segments"].select(F.col("id").alias("segment_id")).distinct().withColumn("_seg", F.lit(True))
    edg = L["road_edges"].select(F.col("id").alias("edge_id")).distinct().withColumn("_edge", F.lit(True))
    links = stream_layer(spark, root, "road_links")
    counts = links.groupBy("segment_id", "edge_id").agg(F.count("*").alias("n_rows"))
    target = f"{work}/pair_counts"
    run_stream(spark, counts, work, "link_counts", _merge_updates(spark, target, ["segment_id", "edge_id"]), "update")
    pairs = latest_batch(spark, target)
    j = pairs.join(seg, "segment_id", "left").join(edg, "edge_id", "left")
    missing = (F.when(F.col("_seg").isNull() & F.col("_edge").isNull(), "both")
               .when(F.col("_seg").isNull(), "segment").when(F.col("_edge").isNull(), "edge"))
    return j.select("segment_id", "edge_id", missing.alias("missing"), "n_rows").filter(F.col("missing").isNotNull())


def stream_upsert_current_road_segments(spark: SparkSession, root: str) -> DataFrame:
    """Current-version centreline table kept up to date as rows arrive; late rows never win."""
    work = new_work_dir(spark, "stream_upsert_current_road_segments")
    rows = stream_layer(spark, root, "road_segments")
    row = F.struct("valid_from", "valid_to", "vertical_position", "segment_type")
    current = rows.groupBy("id").agg(
        F.min_by(row, current_version_key()).alias("r"),
        F.collect_set("valid_from").alias("_versions"),
    )
    target = f"{work}/current_road_segments"
    run_stream(spark, current, work, "current", _merge_updates(spark, target, ["id"]), "update")
    t = latest_batch(spark, target)
    return t.select("id", "r.valid_from", "r.valid_to", "r.vertical_position", "r.segment_type",
                    F.size("_versions").cast("int").alias("n_versions"))
