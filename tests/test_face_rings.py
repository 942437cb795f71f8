"""Boundaries of faces that meet themselves at a node."""

import pytest
from pyspark.sql import types as T

from helpers import line
from topomend.plans import linking
from topomend.schema import GEOM

LINES = T.StructType([T.StructField("id", T.LongType()), T.StructField("geom", GEOM)])
BLOCK = [(0, 0), (20, 0), (20, 20), (0, 20), (0, 0)]


def topology(spark, *lines):
    rows = spark.createDataFrame([(i, line(*pts)) for i, pts in enumerate(lines)], LINES)
    none = rows.limit(0)
    return linking.road_topology(none.withColumnRenamed("id", "gid"), none, rows)


def is_sound(spark, geom):
    """Whether the standard geometry library that Spark ships takes the polygon as valid: simple rings, holes inside."""
    rings = ["(" + ", ".join(f"{v['x']} {v['y']}" for v in ring) + ")" for ring in geom["parts"][0]]
    return spark._jvm.org.locationtech.jts.io.WKTReader().read("POLYGON (" + ", ".join(rings) + ")").isValid()


@pytest.mark.parametrize("case,lines,holes,touches", [
    ("island on the outer boundary", [BLOCK, [(0, 0), (5, 3), (3, 5), (0, 0)]], 1, [(0, 0, False, 2)]),
    ("two islands that touch", [BLOCK, [(4, 4), (8, 4), (8, 8), (4, 4)], [(8, 8), (12, 8), (12, 12), (8, 8)]], 2, [(8, 8, True, 2)]),
    ("three islands at one node, one with another on its tip",
     [BLOCK, [(10, 10), (12, 11), (11, 12), (10, 10)], [(10, 10), (8, 11), (9, 12), (10, 10)], [(10, 10), (9, 8), (11, 8), (10, 10)],
      [(11, 8), (12, 5), (13, 6), (11, 8)]], 4, [(10, 10, True, 3), (11, 8, True, 2)]),
    ("a chain from the outer boundary, and an island apart",
     [BLOCK, [(20, 0), (16, 2), (18, 4), (20, 0)], [(16, 2), (12, 3), (13, 5), (16, 2)], [(5, 15), (6, 15), (6, 16), (5, 15)]],
     3, [(16, 2, False, 2), (20, 0, False, 2)]),
    ("no contact", [BLOCK, [(4, 4), (8, 4), (8, 8), (4, 4)]], 1, []),
])
def test_boundaries_fall_into_simple_rings(spark, case, lines, holes, touches):
    topo = topology(spark, *lines)
    around = topo.faces.orderBy("area", ascending=False).first()
    islands = topo.faces.filter("n_holes = 0")
    assert around.n_holes == holes and (around.min_x, around.max_y) == (0, 20)
    assert round(around.area + islands.agg({"area": "sum"}).first()[0], 6) == 400
    found = topo.touches.collect()
    assert sorted((r.origin.FX / 1e6, r.origin.FY / 1e6, r.is_hole, r.n_passes) for r in found) == touches
    assert {r.face for r in found} <= {around.face}
    polygons = linking.face_polygons(topo).collect()
    assert len(polygons) == holes + 1 and all(is_sound(spark, r.geom) for r in polygons)


def test_islands_in_the_given_tables_touch_boundaries(spark, data_dir):
    rows = linking.self_touching_face_rings(spark, f"{data_dir}/sf0.001").collect()
    assert rows and all(r.n_passes >= 2 and r.face_min_x <= r.x <= r.face_max_x and r.face_min_y <= r.y <= r.face_max_y for r in rows)
    assert len({(r.x, r.y, r.face_min_x, r.face_min_y, r.face_max_x, r.face_max_y) for r in rows}) == len(rows)
