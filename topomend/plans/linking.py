"""The road linking job: faces of the road linework link centrelines to edges.

Connector lines, road centrelines and road edges are gridded to 0.001 (on
copies; stored layers never change), merged, noded and polygonized. A
centreline segment is linked to every road edge that bounds one of the same
faces, one link row per (segment, face, edge). Edges left without a link are
listed for a person to inspect. Segments of types '6', '7' or null never
link but still cut faces, and linking ignores vertical position.

Two ways to decide that a line bounds a face:

* ``lineage`` (default): some arc on the face boundary was cut from the line;
* ``geometric``: some piece of the face boundary lies exactly on the line's
  gridded segments, a literal test that misses lines whose only shared
  pieces end at rounded crossing nodes. It always gives a subset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topomend.functions.geometry import n_vertices_col, ring_length_col, usable_col
from topomend.operators.filters import UNLINKED_SEGMENT_TYPES, linkable_segments
from topomend.operators.noding import (
    DEFAULT_GRID, NODE_REFINE, arcs_from_chains, cut_chains, line_parts, node_places, part_length_col, part_segments,
    split_points, to_xy,
)
from topomend.operators.numbering import number_rows
from topomend.operators.polygonize import faces_from_arcs
from topomend.schema import DEFAULT_SRID
from topomend.session import cut_lineage, new_work_dir
from topomend.sources.connectors import ConnectorImport, import_connectors, import_line_layer, parse_connectors
from topomend.sources.layers import read_layer, read_layers, table_path


@dataclass
class NodedLinework:
    lines: DataFrame        # distinct line parts with line_id
    arcs: DataFrame         # arc_id, key, verts
    arc_sources: DataFrame  # arc_id, key, source, source_id, exact
    grid: float


@dataclass
class RoadTopology:
    lines: DataFrame        # distinct line parts with line_id
    arcs: DataFrame         # arc_id, key, verts
    arc_sources: DataFrame  # arc_id, key, source, source_id, exact
    faces: DataFrame        # face, area, perimeter, n_holes, bbox
    rings: DataFrame
    face_arcs: DataFrame    # face, arc_id, h, lab, pos
    hedges: DataFrame
    bridges: DataFrame      # arc_id
    touches: DataFrame      # face, is_hole, origin, n_passes
    grid: float


def node_linework(layers: dict[str, DataFrame], grid: float = DEFAULT_GRID, srid: int = DEFAULT_SRID) -> NodedLinework:
    """Merge the lines of several layers and cut them into arcs that meet only at their ends."""
    parts = line_parts(layers, grid, srid)
    lines = cut_lineage(
        parts.dropDuplicates(["source", "source_id", "part", "u"]).withColumn("line_id", F.monotonically_increasing_id())
    )
    segs = cut_lineage(part_segments(lines.select("line_id", "u")))
    chains = cut_lineage(cut_chains(lines, split_points(segs)))
    arcs = cut_lineage(arcs_from_chains(chains, node_places(chains)).withColumn("arc_id", F.monotonically_increasing_id()))
    sources = arcs.select("arc_id", "key", F.explode("sources").alias("s")).select("arc_id", "key", "s.*")
    return NodedLinework(lines, arcs.drop("sources"), sources, grid)


def road_topology(connector_lines: DataFrame, road_segments: DataFrame, road_edges: DataFrame,
                  grid: float = DEFAULT_GRID, srid: int = DEFAULT_SRID,
                  others: dict[str, DataFrame] | None = None) -> RoadTopology:
    """Node and polygonize the merged road linework; ``others`` are further layers of lines that cut it."""
    noded = node_linework({"connectors": connector_lines, "road_segments": road_segments, "road_edges": road_edges, **(others or {})},
                          grid, srid)
    unit = grid / NODE_REFINE
    poly = faces_from_arcs(noded.arcs.select("arc_id", "verts"), unit)
    return RoadTopology(lines=noded.lines, arcs=noded.arcs, arc_sources=noded.arc_sources, faces=poly["faces"], rings=poly["rings"],
                        face_arcs=poly["face_arcs"], hedges=poly["hedges"], bridges=poly["bridges"],
                        touches=poly["touches"], grid=grid)


def face_lines(topo: RoadTopology) -> DataFrame:
    """(face, source, source_id, exact) for every line with an arc on the face boundary."""
    j = topo.face_arcs.select("face", "arc_id").join(topo.arc_sources.drop("key"), "arc_id")
    return j.groupBy("face", "source", "source_id").agg(F.max(F.col("exact").cast("int")).alias("_x")) \
        .select("face", "source", "source_id", (F.col("_x") == 1).alias("exact"))


def link_pairs(topo: RoadTopology, road_segments: DataFrame, match: str = "lineage",
               exclude_types=UNLINKED_SEGMENT_TYPES) -> DataFrame:
    """(segment_id, edge_id, face, face_area, face_min_x, face_min_y), one row per shared face."""
    fl = cut_lineage(face_lines(topo))
    if match == "geometric":
        fl = fl.filter("exact")
    elif match != "lineage":
        raise ValueError("match must be 'lineage' or 'geometric'")
    ok = linkable_segments(road_segments, exclude_types).select(F.col("id").alias("segment_id")).distinct()
    seg = fl.filter(F.col("source") == "road_segments").select("face", F.col("source_id").alias("segment_id")) \
        .join(ok, "segment_id", "left_semi")
    edg = fl.filter(F.col("source") == "road_edges").select("face", F.col("source_id").alias("edge_id"))
    pairs = seg.join(edg, "face")  # each once, since a face has a line once
    faces = topo.faces.select("face", F.col("area").alias("face_area"), F.col("min_x").alias("face_min_x"),
                              F.col("min_y").alias("face_min_y"))
    return pairs.join(faces, "face")


def number_links(pairs: DataFrame) -> DataFrame:
    """Number link rows 1..n by segment, edge and face (min_x, min_y, area)."""
    return number_rows(pairs, ["segment_id", "edge_id", "face_min_x", "face_min_y", "face_area"], "id")


def face_polygons(topo: RoadTopology, srid: int = DEFAULT_SRID) -> DataFrame:
    """(face, geom): each face as a polygon, shell first, then its holes.

    Rings are assembled from the half-edges in cycle order (their ``pos``);
    a face is one row, as large as its own boundary.
    """
    drawn = F.when(F.col("h") % 2 == 0, F.col("verts")).otherwise(F.reverse("verts")).alias("verts")
    hl = topo.face_arcs.join(topo.arcs.select("arc_id", "verts"), "arc_id").select("face", "lab", "pos", drawn)
    rings = hl.groupBy("face", "lab").agg(F.array_sort(F.collect_list(F.struct("pos", "verts"))).alias("_e"))
    body = F.flatten(F.transform("_e", lambda e: F.slice(e["verts"], 1, F.size(e["verts"]) - 1)))
    unit = topo.grid / NODE_REFINE
    ring = F.transform(F.concat(body, F.slice(body, 1, 1)), lambda p: F.struct(
        (p["FX"].cast("double") * unit).alias("x"), (p["FY"].cast("double") * unit).alias("y"),
        F.lit(None).cast("double").alias("z")))
    rr = rings.join(topo.rings.select("lab", "is_hole"), "lab").select("face", "is_hole", "lab", ring.alias("ring"))
    per_face = rr.groupBy("face").agg(F.array_sort(F.collect_list(F.struct("is_hole", "lab", "ring"))).alias("_r"))
    geom = F.struct(F.lit("polygon").alias("kind"), F.lit(srid).alias("srid"),
                    F.array(F.transform("_r", lambda r: r["ring"])).alias("parts"))
    sound = (F.col("area") > 0) & F.forall("_r", lambda r: (F.size(r["ring"]) >= 4)
                                           & (F.get(r["ring"], 0) == F.try_element_at(r["ring"], F.lit(-1))))
    checked = F.when(sound, geom).otherwise(F.raise_error(F.concat(
        F.lit("not a polygon with closed rings and a positive area: face "), F.col("face").cast("string"))))
    return per_face.join(topo.faces.select("face", "area"), "face").select("face", checked.alias("geom"))


@dataclass
class LinkResult:
    links: DataFrame
    unlinked: DataFrame
    rejected_connectors: DataFrame
    other_srid: DataFrame
    topology: RoadTopology


def other_srid_rows(road_segments: DataFrame, road_edges: DataFrame, srid: int = DEFAULT_SRID) -> DataFrame:
    """Rows left out of linking because their geometry is in another reference system."""
    def pick(df, name):
        return df.filter(F.col("geom").isNotNull() & ~usable_col("geom", srid)).select(
            F.lit(name).alias("table_name"), "id", F.col("geom.srid").alias("srid"))
    return pick(road_segments, "road_segments").unionByName(pick(road_edges, "road_edges"))


def run_link_job(spark: SparkSession, root: str, out_root: str, grid: float = DEFAULT_GRID,
                 srid: int = DEFAULT_SRID, match: str = "lineage",
                 layers: dict[str, DataFrame] | None = None,
                 exclude_types=UNLINKED_SEGMENT_TYPES, connector_layer: DataFrame | None = None) -> LinkResult:
    """Import connectors, link road edges and write links, unlinked edges and reports under ``out_root``.

    ``layers`` may supply the road_segments and road_edges to link (for
    example freshly snapped ones); by default they are read from ``root``.
    ``exclude_types`` are the segment types that never get edges. ``connector_layer`` is any layer of lines
    to take as connectors, in place of the table under ``root``.
    """
    if connector_layer is None:
        imp = import_connectors(spark, table_path(root, "connectors"), f"{out_root}/connectors", srid)
    else:
        lines = import_line_layer(connector_layer, f"{out_root}/connectors", srid)
        imp = ConnectorImport(lines, spark.createDataFrame([], "gid long, reason string, geojson string"))
    L = layers or read_layers(spark, root, "road_segments", "road_edges")
    topo = road_topology(imp.lines, L["road_segments"], L["road_edges"], grid, srid)
    links = number_links(link_pairs(topo, L["road_segments"], match, exclude_types))
    polys = face_polygons(topo, srid)
    links_out = f"{out_root}/links"
    links.join(polys, "face").select("id", "segment_id", "edge_id", "geom", "face_area", "face_min_x",
                                     "face_min_y").write.mode("overwrite").parquet(links_out)
    written = spark.read.parquet(links_out)
    unlinked = L["road_edges"].join(written.select(F.col("edge_id").alias("id")).distinct(), "id", "left_anti")
    unlinked.write.mode("overwrite").parquet(f"{out_root}/unlinked_edges")
    other_srid_rows(L["road_segments"], L["road_edges"], srid).write.mode("overwrite").parquet(f"{out_root}/other_srid")
    return LinkResult(
        links=written, unlinked=spark.read.parquet(f"{out_root}/unlinked_edges"),
        rejected_connectors=imp.rejected, other_srid=spark.read.parquet(f"{out_root}/other_srid"), topology=topo,
    )


# -- queries --------------------------------------------------------------------

def _topology(spark: SparkSession, root: str) -> tuple[RoadTopology, dict[str, DataFrame]]:
    L = read_layers(spark, root, "connectors", "road_segments", "road_edges")
    conn = parse_connectors(L["connectors"]).lines
    return road_topology(conn, L["road_segments"], L["road_edges"]), L


def import_connectors_query(spark: SparkSession, root: str) -> DataFrame:
    """Import the connector lines into a fresh folder; one row per accepted vertex."""
    from topomend.sources.connectors import connector_vertex_rows

    imp = import_connectors(spark, table_path(root, "connectors"), new_work_dir(spark, "import_connectors"))
    return connector_vertex_rows(imp.lines)


def import_line_layer_query(spark: SparkSession, root: str) -> DataFrame:
    """Import the connector lines as a layer of unknown columns without a key; one row per line with its size."""
    drawn = parse_connectors(read_layer(spark, root, "connectors")).lines
    layer = drawn.select(F.col("label").alias("LABEL"), F.col("created_at").alias("Created_At"), F.col("geom").alias("Shape"))
    lines = import_line_layer(layer, new_work_dir(spark, "import_line_layer"))
    length = F.aggregate(F.flatten("geom.parts"), F.lit(0.0), lambda total, part: total + ring_length_col(part))
    return lines.select("gid", "label", "created_at", F.size("geom.parts").alias("n_parts"), n_vertices_col("geom").cast("int").alias("n_vertices"),
                        length.alias("length"))


def rejected_connectors(spark: SparkSession, root: str) -> DataFrame:
    """Connector rows that cannot be used as lines, with the reason."""
    return parse_connectors(read_layer(spark, root, "connectors")).rejected


def grid_snapped_road_edges(spark: SparkSession, root: str, grid: float = DEFAULT_GRID) -> DataFrame:
    """Road edge vertices on the 0.001 grid (Z kept), as the linking job sees them."""
    from topomend.functions.geometry import snap_ring_to_grid_col

    e = read_layer(spark, root, "road_edges", ["id", "geom"]).filter(F.col("geom").isNotNull())
    parts = F.filter(F.transform("geom.parts", lambda p: snap_ring_to_grid_col(F.flatten(p), grid)),
                     lambda r: F.size(r) >= 2)
    rows = e.select("id", F.posexplode(parts).alias("part", "r"))
    v = rows.select("id", "part", F.posexplode("r").alias("pos", "v"))
    return v.select("id", F.col("part").cast("int"), F.col("pos").cast("int"), "v.x", "v.y", "v.z")


def _linework_parts(spark: SparkSession, root: str) -> DataFrame:
    L = read_layers(spark, root, "connectors", "road_segments", "road_edges")
    conn = parse_connectors(L["connectors"]).lines
    return line_parts({"connectors": conn, "road_segments": L["road_segments"], "road_edges": L["road_edges"]})


def linework_parts(spark: SparkSession, root: str) -> DataFrame:
    """Merged 2D road linework, one row per line part (repeats kept)."""
    p = _linework_parts(spark, root)
    return p.select("source", "source_id", "part", F.size("u").cast("int").alias("n_vertices"),
                    part_length_col(F.col("u")).alias("length"))


def linework_segments(spark: SparkSession, root: str, grid: float = DEFAULT_GRID) -> DataFrame:
    """Merged 2D road linework, one row per straight segment (repeats kept)."""
    s = part_segments(_linework_parts(spark, root))
    k = float(round(1 / grid))
    return s.select("source", "source_id", "part", "seq",
                    *[(F.col(c).cast("double") / k).alias(c.lower()) for c in ("X0", "Y0", "X1", "Y1")])


def noded_road_linework(spark: SparkSession, root: str) -> DataFrame:
    """Arcs of the noded road linework with their number of source lines."""
    topo, _ = _topology(spark, root)
    n_src = topo.arc_sources.groupBy("arc_id").agg(F.count("*").alias("n_sources"))
    a = topo.arcs.join(n_src, "arc_id")
    unit = topo.grid / NODE_REFINE
    n = F.size("verts")
    seglen = F.aggregate(
        F.zip_with(F.slice("verts", 1, n - 1), F.slice("verts", 2, n - 1),
                   lambda p, q: F.hypot((q["FX"] - p["FX"]).cast("double"), (q["FY"] - p["FY"]).cast("double"))),
        F.lit(0.0), lambda acc, d: acc + d) * unit
    return a.select(
        to_xy(F.col("key.F.FX"), topo.grid).alias("from_x"), to_xy(F.col("key.F.FY"), topo.grid).alias("from_y"),
        to_xy(F.col("key.T.FX"), topo.grid).alias("to_x"), to_xy(F.col("key.T.FY"), topo.grid).alias("to_y"),
        n.cast("int").alias("n_vertices"), seglen.alias("length"), F.col("n_sources").cast("int"),
    )


def road_faces(spark: SparkSession, root: str) -> DataFrame:
    """Closed faces of the road linework with area, perimeter, holes and box."""
    topo, _ = _topology(spark, root)
    return topo.faces.select("area", "perimeter", "n_holes", "min_x", "min_y", "max_x", "max_y")


def road_face_rings(spark: SparkSession, root: str) -> DataFrame:
    """Shells and holes of the road faces with size and box."""
    topo, _ = _topology(spark, root)
    return topo.rings.select("is_hole", F.col("n_arcs").cast("int"), "length", "abs_area",
                             "min_x", "min_y", "max_x", "max_y")


def self_touching_face_rings(spark: SparkSession, root: str) -> DataFrame:
    """Places where the boundary of a road face meets itself, with the traffic islands among the linework.

    A boundary stored as one ring isn't simple there. One row for each face and node.
    """
    L = read_layers(spark, root, "connectors", "road_segments", "road_edges", "traffic_islands")
    topo = road_topology(parse_connectors(L["connectors"]).lines, L["road_segments"], L["road_edges"],
                         others={"traffic_islands": L["traffic_islands"]})
    box = topo.faces.select("face", *[F.col(c).alias(f"face_{c}") for c in ("min_x", "min_y", "max_x", "max_y")])
    return topo.touches.join(box, "face").select(
        to_xy(F.col("origin.FX"), topo.grid).alias("x"), to_xy(F.col("origin.FY"), topo.grid).alias("y"), "is_hole",
        F.col("n_passes").cast("int"), "face_min_x", "face_min_y", "face_max_x", "face_max_y")


def link_road_edges(spark: SparkSession, root: str) -> DataFrame:
    """Run the linking job; one numbered row per (segment, face, edge)."""
    res = run_link_job(spark, root, new_work_dir(spark, "link_road_edges"))
    return res.links.select("id", "segment_id", "edge_id", "face_area", "face_min_x", "face_min_y")


def link_road_edges_geometric(spark: SparkSession, root: str) -> DataFrame:
    """Links found by the literal boundary test on the gridded lines."""
    topo, L = _topology(spark, root)
    return link_pairs(topo, L["road_segments"], "geometric").select(
        "segment_id", "edge_id", "face_area", "face_min_x", "face_min_y")


def _lineage_links(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, DataFrame], RoadTopology]:
    topo, L = _topology(spark, root)
    return link_pairs(topo, L["road_segments"]), L, topo


def unlinked_road_edges(spark: SparkSession, root: str) -> DataFrame:
    """Stored road edge rows with no link."""
    links, L, _ = _lineage_links(spark, root)
    ids = links.select(F.col("edge_id").alias("id")).distinct()
    return L["road_edges"].join(ids, "id", "left_anti").select(
        "id", "parish", "valid_from", n_vertices_col("geom").cast("int").alias("n_vertices"))


def road_segment_edge_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct linked (segment, edge) pairs with the number and area of faces they share."""
    links, _, _ = _lineage_links(spark, root)
    return links.groupBy("segment_id", "edge_id").agg(
        F.count("*").cast("int").alias("n_faces"), F.sum("face_area").alias("total_area"))


def face_edge_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Every (face, edge) where the edge runs along the face boundary, with the shared length."""
    topo, _ = _topology(spark, root)
    fa = topo.face_arcs.select("face", "arc_id").distinct()
    he = topo.hedges.filter(F.col("h") % 2 == 0).select("arc_id", "length")
    j = fa.join(he, "arc_id").join(topo.arc_sources.filter(F.col("source") == "road_edges"), "arc_id")
    per = j.groupBy("face", F.col("source_id").alias("edge_id")).agg(F.sum("length").alias("shared_length"))
    faces = topo.faces.select("face", F.col("area").alias("face_area"), F.col("min_x").alias("face_min_x"),
                              F.col("min_y").alias("face_min_y"))
    return per.join(faces, "face").select("edge_id", "face_area", "face_min_x", "face_min_y", "shared_length")


def dangling_road_linework(spark: SparkSession, root: str) -> DataFrame:
    """Arcs that bound no face (dangles, overshoots, bridges), one row per source line."""
    topo, _ = _topology(spark, root)
    on_face = topo.face_arcs.select("arc_id").distinct()
    free = topo.arcs.join(on_face, "arc_id", "left_anti")
    unit = topo.grid / NODE_REFINE
    n = F.size("verts")
    seglen = F.aggregate(
        F.zip_with(F.slice("verts", 1, n - 1), F.slice("verts", 2, n - 1),
                   lambda p, q: F.hypot((q["FX"] - p["FX"]).cast("double"), (q["FY"] - p["FY"]).cast("double"))),
        F.lit(0.0), lambda acc, d: acc + d) * unit
    j = free.join(topo.arc_sources.drop("key"), "arc_id")
    return j.select(
        to_xy(F.col("key.F.FX"), topo.grid).alias("from_x"), to_xy(F.col("key.F.FY"), topo.grid).alias("from_y"),
        to_xy(F.col("key.T.FX"), topo.grid).alias("to_x"), to_xy(F.col("key.T.FY"), topo.grid).alias("to_y"),
        seglen.alias("length"), "source", "source_id",
    )


def derived_vs_stored_links(spark: SparkSession, root: str) -> DataFrame:
    """Pairs found only by the face linking or only in the stored link table."""
    links, _, _ = _lineage_links(spark, root)
    stored = read_layer(spark, root, "road_links", ["segment_id", "edge_id"]).distinct()
    derived = links.select("segment_id", "edge_id").distinct()
    d = derived.join(stored, ["segment_id", "edge_id"], "left_anti").withColumn("found", F.lit("derived_only"))
    s = stored.join(derived, ["segment_id", "edge_id"], "left_anti").withColumn("found", F.lit("stored_only"))
    return d.unionByName(s)


def link_coverage_by_parish(spark: SparkSession, root: str) -> DataFrame:
    """Share of road edge ids linked to a centreline, per parish as stored."""
    links, L, _ = _lineage_links(spark, root)
    linked = links.select(F.col("edge_id").alias("id")).distinct().withColumn("_linked", F.lit(1))
    e = L["road_edges"].select("id", "parish").distinct().join(linked, "id", "left")
    agg = e.groupBy("parish").agg(
        F.countDistinct("id").alias("n_edges"),
        F.countDistinct(F.when(F.col("_linked") == 1, F.col("id"))).alias("n_linked"),
    )
    return agg.select("parish", "n_edges", "n_linked", (F.col("n_linked") / F.col("n_edges")).alias("linked_share"))
