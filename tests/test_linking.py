"""Faces and links of small road layouts."""

import pytest
from pyspark.sql import types as T

from helpers import line
from topomend.plans.linking import link_pairs, road_topology
from topomend.schema import GEOM

CS = T.StructType([T.StructField("gid", T.LongType()), T.StructField("geom", GEOM)])
SS = T.StructType([T.StructField("id", T.LongType()), T.StructField("geom", GEOM),
                   T.StructField("segment_type", T.StringType())])
ES = T.StructType([T.StructField("id", T.LongType()), T.StructField("geom", GEOM)])

BASE_S = [(1, [(0, 0), (10, 0)], "1")]
BASE_E = [(1, [(0, 2), (10, 2)]), (2, [(0, -2), (10, -2)])]
BASE_C = [[(0, -2), (0, 2)], [(10, -2), (10, 2)]]
ISLAND = BASE_E + [(3, [(4, 0.5), (6, 0.5), (6, 1.5), (4, 1.5), (4, 0.5)])]


def run(spark, segs, edges, conns):
    c = spark.createDataFrame([(i, line(*g)) for i, g in enumerate(conns)], CS)
    s = spark.createDataFrame([(i, line(*g), ty) for i, g, ty in segs], SS)
    e = spark.createDataFrame([(i, line(*g)) for i, g in edges], ES)
    topo = road_topology(c, s, e)
    faces = sorted((round(r.area, 4), r.n_holes) for r in topo.faces.collect())
    links = sorted((r.segment_id, r.edge_id, round(r.face_area, 4)) for r in link_pairs(topo, s).collect())
    geo = sorted((r.segment_id, r.edge_id) for r in link_pairs(topo, s, "geometric").collect())
    return faces, links, geo


@pytest.mark.parametrize("case,segs,edges,conns,faces,links", [
    ("closed", BASE_S, BASE_E, BASE_C, [(20.0, 0), (20.0, 0)], [(1, 1, 20.0), (1, 2, 20.0)]),
    ("open", BASE_S, BASE_E, BASE_C[:1], [], []),
    ("split", BASE_S, BASE_E, BASE_C + [[(5, -2), (5, 2)]], [(10.0, 0)] * 4,
     [(1, 1, 10.0), (1, 1, 10.0), (1, 2, 10.0), (1, 2, 10.0)]),
    ("point touch", BASE_S, BASE_E + [(3, [(10, 2), (12, 4)])], BASE_C, [(20.0, 0), (20.0, 0)],
     [(1, 1, 20.0), (1, 2, 20.0)]),
    ("two segments", [(1, [(0, 0), (5, 0)], "1"), (2, [(5, 0), (10, 0)], "1")], BASE_E, BASE_C,
     [(20.0, 0), (20.0, 0)], [(1, 1, 20.0), (1, 2, 20.0), (2, 1, 20.0), (2, 2, 20.0)]),
    ("island", BASE_S, ISLAND, BASE_C, [(2.0, 0), (18.0, 1), (20.0, 0)],
     [(1, 1, 18.0), (1, 2, 20.0), (1, 3, 18.0)]),
    ("bridge", BASE_S, ISLAND + [(4, [(5, 1.5), (5, 2)])], BASE_C, [(2.0, 0), (18.0, 1), (20.0, 0)],
     [(1, 1, 18.0), (1, 2, 20.0), (1, 3, 18.0)]),
    ("excluded divider", BASE_S + [(2, [(0, 1), (10, 1)], "6")], BASE_E, BASE_C,
     [(10.0, 0), (10.0, 0), (20.0, 0)], [(1, 2, 20.0)]),
])
def test_link_cases(spark, case, segs, edges, conns, faces, links):
    got_faces, got_links, geo = run(spark, segs, edges, conns)
    assert got_faces == faces, case
    assert got_links == links, case
    assert set(geo) <= {(s, e) for s, e, _ in got_links}


def test_oblique_lineage_finds_more_than_literal(spark):
    faces, links, geo = run(spark, [(1, [(0, 0), (10, 1)], "1")], [(1, [(0, 3), (10, 4)])],
                            [[(1, -1), (2, 5)], [(8, -1), (9, 5)]])
    assert faces == [(21.3559, 0)]
    assert links == [(1, 1, 21.3559)]
    assert geo == []


def test_faces_euler(spark):
    """Bounded faces = arcs - nodes + components for a connected grid of roads."""
    conns = [[(x, 0), (x, 30)] for x in (0, 10, 20, 30)] + [[(0, y), (30, y)] for y in (0, 10, 20, 30)]
    c = spark.createDataFrame([(i, line(*g)) for i, g in enumerate(conns)], CS)
    s = spark.createDataFrame([], SS)
    e = spark.createDataFrame([], ES)
    topo = road_topology(c, s, e)
    arcs = topo.arcs.count()
    nodes = topo.arcs.selectExpr("explode(array(key.F, key.T)) AS n").distinct().count()
    assert topo.faces.count() == arcs - nodes + 1 == 9
    assert round(sum(r.area for r in topo.faces.collect()), 6) == 900.0


def test_slanted_blocks_have_no_hole_of_their_own(spark):
    """Four equal blocks on slanted streets: the outer boundary of them all is a hole of none."""
    at = lambda i, j: (8 * i - 3 * j, 3 * i + 8 * j)
    streets = [[at(0, j), at(2, j)] for j in range(3)] + [[at(i, 0), at(i, 2)] for i in range(3)]
    faces, _, _ = run(spark, BASE_S[:0] + [(1, [(500, 0), (510, 0)], "1")], [(1, [(500, 2), (510, 2)])], streets)
    assert faces == [(73.0, 0)] * 4
