"""Proposes the connector lines that close roads, where a user has not drawn them yet.

The linking job only sees faces that are closed. Where a road ends, somebody has to join the ends of its two edges by a
line. Ends that are each other's nearest open end are such a pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topomend.operators.nearest import nearest_others
from topomend.operators.noding import NODE_REFINE, to_xy
from topomend.operators.numbering import number_rows
from topomend.plans.linking import NodedLinework, node_linework
from topomend.session import new_work_dir
from topomend.sources.connectors import parse_connectors
from topomend.sources.layers import read_layers, table_path

#: Usual width of a road in metres, where the search for a partner begins.
ROAD_WIDTH = 8.0


def open_edge_ends(linework: NodedLinework) -> DataFrame:
    """(id, owner, x, y, edge_id) of nodes where one arc ends alone, if it lies on a road edge; x and y on the node grid."""
    ends = linework.arcs.select("arc_id", "key", F.explode(F.array("key.F", "key.T")).alias("node"))
    alone = ends.groupBy("node").agg(F.count("*").alias("n"), F.min("arc_id").alias("owner"), F.min("key").alias("key")) \
        .filter("n = 1")
    edges = linework.arc_sources.filter("source = 'road_edges'").groupBy("key").agg(F.min("source_id").alias("edge_id"))
    return alone.join(edges, "key").select(F.xxhash64("node").alias("id"), "owner", F.col("node.FX").alias("x"),
                                           F.col("node.FY").alias("y"), "edge_id")


def connector_proposals(linework: NodedLinework) -> DataFrame:
    """Pairs of open edge ends that are nearest to each other, with their distance and the edges they belong to."""
    unit = linework.grid / NODE_REFINE
    ends = open_edge_ends(linework)
    near = nearest_others(ends, ROAD_WIDTH / unit)
    mutual = near.join(near.select(F.col("id").alias("near_id"), F.col("near_id").alias("id")), ["id", "near_id"])
    end = lambda side, key: ends.select(F.col("id").alias(key), *[F.col(c).alias(f"{side}_{c}") for c in ("x", "y", "edge_id")])
    pairs = mutual.join(end("from", "id"), "id").join(end("to", "near_id"), "near_id") \
        .filter(F.struct("from_x", "from_y") < F.struct("to_x", "to_y"))
    return pairs.select(*[to_xy(F.col(c), linework.grid).alias(c) for c in ("from_x", "from_y", "to_x", "to_y")],
                        (F.col("distance") * unit).alias("length"), "from_edge_id", "to_edge_id")


def write_connectors(proposals: DataFrame, root: str) -> None:
    """Store proposals as a connector table below ``root``, as the linking job reads it."""
    line = F.to_json(F.struct(F.lit("LineString").alias("type"), F.array(
        F.array("from_x", "from_y"), F.array("to_x", "to_y")).alias("coordinates")))
    number_rows(proposals, ["from_x", "from_y"], "gid").select(
        "gid", line.alias("geojson"), F.format_string("edges %d and %d", "from_edge_id", "to_edge_id").alias("label"),
        F.current_timestamp().alias("created_at")).write.parquet(table_path(root, "connectors"))


def propose_connectors(spark: SparkSession, root: str) -> DataFrame:
    """Propose connectors for all roads that are still open, store them as a connector table and list them."""
    L = read_layers(spark, root, "connectors", "road_segments", "road_edges")
    lines = {"connectors": parse_connectors(L["connectors"]).lines, "road_segments": L["road_segments"], "road_edges": L["road_edges"]}
    out = f"{new_work_dir(spark, 'propose_connectors')}"
    connector_proposals(node_linework(lines)).write.parquet(f"{out}/proposals")
    found = spark.read.parquet(f"{out}/proposals")
    write_connectors(found, out)
    return found
