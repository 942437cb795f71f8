"""Connectors from any line layer, and proposals for missing ones."""

import random

import pytest
from pyspark.sql import types as T

from helpers import line
from topomend.operators.nearest import nearest_others
from topomend.plans import linking, proposals
from topomend.schema import GEOM
from topomend.session import new_work_dir
from topomend.sources.connectors import import_line_layer, parse_connectors
from topomend.sources.layers import read_layer, read_layers

LINES = T.StructType([T.StructField("id", T.LongType()), T.StructField("geom", GEOM)])


def plain_nearest(points):
    out = {}
    for i, owner, x, y in points:
        near = min((((x - a) ** 2 + (y - b) ** 2, a, b, j) for j, o, a, b in points if o != owner), default=None)
        if near:
            out[i] = (near[3], near[0] ** 0.5)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_nearest_points_however_far(spark, seed):
    rng = random.Random(seed)
    spots = [(rng.randrange(100_000), rng.randrange(100_000)) for _ in range(6)]
    points = {(x + rng.randrange(30), y + rng.randrange(30)) for x, y in rng.choices(spots, k=150)} | {(9_000_000, -5_000_000), (0, 0)}
    points = [(i, i // 2, x, y) for i, (x, y) in enumerate(sorted(points))]
    table = spark.createDataFrame(points, "id long, owner long, x long, y long")
    found = {r.id: (r.near_id, pytest.approx(r.distance)) for r in nearest_others(table, 2.0).collect()}
    assert found == plain_nearest(points)
    assert nearest_others(table.filter("owner = 3"), 2.0).count() == nearest_others(table.limit(0), 2.0).count() == 0


def test_a_proposal_closes_the_road(spark):
    edges = spark.createDataFrame([(7, line((0, 2), (10, 2))), (8, line((0, -2), (10, -2))), (9, line((500, 0), (600, 0)))], LINES)
    road = spark.createDataFrame([(1, line((0, 0), (10, 0)))], LINES)
    drawn = spark.createDataFrame([(1, line((0, -2), (0, 2)))], LINES).withColumnRenamed("id", "gid")
    noded = linking.node_linework({"connectors": drawn, "road_segments": road, "road_edges": edges})
    found = proposals.connector_proposals(noded)
    assert list(map(tuple, found.collect())) == [(10, -2, 10, 2, 4, 8, 7)]
    assert linking.road_topology(drawn, road, edges).faces.count() == 0
    root = new_work_dir(spark, "proposed")
    proposals.write_connectors(found, root)
    proposed = parse_connectors(read_layer(spark, root, "connectors")).lines.select("gid", "geom")
    assert linking.road_topology(drawn.unionByName(proposed), road, edges).faces.count() == 2


def test_proposals_over_given_roads(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    L = read_layers(spark, root, "connectors", "road_segments", "road_edges")
    noded = linking.node_linework({"connectors": parse_connectors(L["connectors"]).lines, "road_segments": L["road_segments"],
                                   "road_edges": L["road_edges"]})
    ends = {r.id: r for r in proposals.open_edge_ends(noded).collect()}
    near = plain_nearest([(r.id, r.owner, r.x, r.y) for r in ends.values()])
    xy = lambda i: (ends[i].x / 1e6, ends[i].y / 1e6)
    expected = sorted((*xy(i), *xy(j), ends[i].edge_id, ends[j].edge_id) for i, (j, _) in near.items() if near[j][0] == i and xy(i) < xy(j))
    found = proposals.propose_connectors(spark, root).collect()
    assert sorted((r.from_x, r.from_y, r.to_x, r.to_y, r.from_edge_id, r.to_edge_id) for r in found) == expected != []


def test_any_line_layer_links_the_same_edges(spark):
    edges = spark.createDataFrame([(7, line((0, 2), (10, 2))), (8, line((0, -2), (10, -2)))], LINES)
    road = spark.createDataFrame([(1, line((0, 0), (10, 0)), "1")], T.StructType([*LINES.fields, T.StructField("segment_type", T.StringType())]))
    both = {"kind": "line", "srid": 5016, "parts": line((0, -2), (0, 2))["parts"] + line((10, -2), (10, 2))["parts"]}
    layer = spark.createDataFrame([(5, both, "a"), (5, both, "a"), (6, line((3, 9), (4, 9)), None)],
                                  T.StructType([T.StructField("GID", T.LongType()), T.StructField("Shape", GEOM), T.StructField("Note", T.StringType())]))
    out = new_work_dir(spark, "any_layer")
    found = linking.run_link_job(spark, "", out, layers={"road_segments": road, "road_edges": edges}, connector_layer=layer)
    assert sorted((r.segment_id, r.edge_id, r.face_area) for r in found.links.collect()) == [(1, 7, 20), (1, 8, 20)]
    stored = import_line_layer(layer.filter("Note = 'a'"), f"{out}/connectors")
    assert stored.columns == ["gid", "layer_gid", "geom", "note"]
    assert sorted((r.gid, r.layer_gid, len(r.geom.parts), r.note) for r in stored.collect()) == [(1, 5, 2, "a"), (2, 5, 2, "a")]
    with pytest.raises(ValueError, match="clash"):
        import_line_layer(layer.withColumn("layer_gid", layer["GID"]), out)
    with pytest.raises(ValueError, match="one geometry"):
        import_line_layer(layer.drop("Shape"), out)
    with pytest.raises(Exception, match="is not line"):
        import_line_layer(spark.createDataFrame([(1, {**both, "kind": "polygon"})], LINES), f"{out}/connectors")
    assert spark.read.parquet(f"{out}/connectors/connector_lines").count() == 2  # the earlier import is still there


def test_lines_made_by_expressions_are_a_layer(spark):
    rows = spark.createDataFrame([(1, '{"type": "LineString", "coordinates": [[0, 1], [2, 3]]}')], "gid long, geojson string")
    drawn = parse_connectors(rows).lines.select("geom")
    assert drawn.schema["geom"].dataType != GEOM  # its kind is never null
    stored = import_line_layer(drawn, new_work_dir(spark, "drawn"))
    assert [(r.gid, r.geom.kind, len(r.geom.parts[0][0])) for r in stored.collect()] == [(1, "line", 2)]
