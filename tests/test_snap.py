"""Contour contacts and snapping on small hand-made layers."""

import pytest
from pyspark.sql import functions as F

from helpers import layer, line, polygon
from topomend.operators.contacts import contour_crossings, require_contour_z
from topomend.operators.snap import snap_layer_to_points

CONTOUR = line((5, -5, 100), (5, 5, 100))
FEATURE = line((0, 0, 10), (10, 0, 20))


def run(spark, feature, contours):
    f = layer(spark, [(1, feature, "kept")], ["note"])
    c = layer(spark, [(100 + i, g, "c") for i, g in enumerate(contours)], ["note"])
    pts = contour_crossings(f, c)
    sf = snap_layer_to_points(f, pts, "id", "feature_id").collect()
    sc = snap_layer_to_points(c, pts, "id", "contour_id").orderBy("id").collect()
    verts = [(p.x, p.y, p.z) for p in sf[0].geom.parts[0][0]]
    cverts = [[(p.x, p.y, p.z) for p in r.geom.parts[0][0]] for r in sc]
    return verts, cverts, sorted(tuple(r) for r in pts.collect()), sf


def test_crossing_gives_shared_vertex(spark):
    verts, cverts, pts, rows = run(spark, FEATURE, [CONTOUR])
    assert pts == [(1, 100, 5.0, 0.0, 100.0)]
    assert verts == [(0.0, 0.0, 10.0), (5.0, 0.0, 100.0), (10.0, 0.0, 20.0)]
    assert cverts == [[(5.0, -5.0, 100.0), (5.0, 0.0, 100.0), (5.0, 5.0, 100.0)]]
    assert rows[0].note == "kept"


@pytest.mark.parametrize("feature,expected", [
    (line((0, 0, 10), (5.005, 0, 15), (10, 0, 20)), [(0, 0, 10), (5, 0, 100), (10, 0, 20)]),
    (line((0, 0, 10), (5.02, 0, 15), (10, 0, 20)), [(0, 0, 10), (5, 0, 100), (5.02, 0, 15), (10, 0, 20)]),
    (line((0, 0, 10), (5, 0, 15), (10, 0, 20)), [(0, 0, 10), (5, 0, 100), (10, 0, 20)]),
    (line((0, 0, 10), (4.995, 0, 20)), [(0, 0, 10), (4.995, 0, 20)]),
])
def test_vertex_rules(spark, feature, expected):
    verts, _, _, _ = run(spark, feature, [CONTOUR])
    assert verts == [tuple(float(c) for c in p) for p in expected]


def test_elevation_from_first_vertex(spark):
    verts, _, _, _ = run(spark, FEATURE, [line((5, -5, 100), (5, 5, 200))])
    assert verts[1] == (5.0, 0.0, 100.0)


def test_two_contours_ordered_along_segment(spark):
    verts, _, _, _ = run(spark, FEATURE, [line((7, -5, 110), (7, 5, 110)), line((3, -5, 100), (3, 5, 100))])
    assert verts == [(0.0, 0.0, 10.0), (3.0, 0.0, 100.0), (7.0, 0.0, 110.0), (10.0, 0.0, 20.0)]


def test_collinear_overlap_gives_stretch_ends(spark):
    verts, _, pts, _ = run(spark, FEATURE, [line((2, -5, 100), (2, 0, 100), (8, 0, 100), (8, 5, 100))])
    assert [p[2:4] for p in pts] == [(2.0, 0.0), (8.0, 0.0)]
    assert verts == [(0.0, 0.0, 10.0), (2.0, 0.0, 100.0), (8.0, 0.0, 100.0), (10.0, 0.0, 20.0)]


def test_polygon_with_hole_keeps_rings_closed(spark):
    sq = polygon([(0, 0, 0), (10, 0, 0), (10, 10, 0), (0, 10, 0), (0, 0, 0)],
                 [(4, 4, 0), (4, 6, 0), (6, 6, 0), (6, 4, 0), (4, 4, 0)])
    _, _, pts, rows = run(spark, sq, [line((5, -5, 100), (5, 15, 100))])
    assert sorted(p[3] for p in pts) == [0.0, 4.0, 6.0, 10.0]
    rings = rows[0].geom.parts[0]
    for r in rings:
        assert (r[0].x, r[0].y) == (r[-1].x, r[-1].y)
    assert sum(1 for p in rings[0] if p.z == 100.0) == 2
    assert sum(1 for p in rings[1] if p.z == 100.0) == 2


def test_snap_on_closing_vertex_moves_both_ends(spark):
    sq = polygon([(5, 0, 1), (10, 0, 1), (10, 10, 1), (0, 10, 1), (0, 0, 1), (5, 0, 1)])
    _, _, _, rows = run(spark, sq, [line((5, -5, 100), (5, 5, 100))])
    ring = rows[0].geom.parts[0][0]
    assert ring[0].z == 100.0 and ring[-1].z == 100.0 and len(ring) == 6


def test_contour_inside_polygon_gives_nothing(spark):
    sq = polygon([(0, 0, 0), (10, 0, 0), (10, 10, 0), (0, 10, 0), (0, 0, 0)])
    _, _, pts, _ = run(spark, sq, [line((1, 1, 100), (2, 2, 100))])
    assert pts == []


def test_odd_rows_give_no_contacts(spark):
    f = layer(spark, [(1, None, "null"), (2, line((0, 0, 1), (10, 0, 1), srid=3763), "srid"),
                      (3, FEATURE, "a"), (3, FEATURE, "a")], ["note"])
    c = layer(spark, [(100, CONTOUR, "c"), (100, CONTOUR, "c")], ["note"])
    pts = contour_crossings(f, c).collect()
    assert [(r.feature_id, r.contour_id) for r in pts] == [(3, 100)]
    snapped = snap_layer_to_points(f, contour_crossings(f, c), "id", "feature_id")
    assert snapped.count() == 4
    assert snapped.filter(F.col("geom").isNull()).count() == 1


def test_contour_without_z_fails_naming_it(spark):
    c = layer(spark, [(777, line((5, -5), (5, 5)), "c")], ["note"])
    with pytest.raises(ValueError, match="777"):
        require_contour_z(c)
    f = layer(spark, [(1, FEATURE, "a")], ["note"])
    with pytest.raises(Exception, match="777"):
        contour_crossings(f, c).collect()


def test_each_point_becomes_a_vertex_of_both_layers(spark):
    f = layer(spark, [(i, line((0, i, 1), (3.3, i + 0.7, 2), (10, i + 0.2, 3)), "f") for i in range(6)], ["note"])
    c = layer(spark, [(100 + j, line((1.7 * j, -1, 50 + j), (1.7 * j + 0.3, 9, 50 + j)), "c") for j in range(6)], ["note"])
    pts = contour_crossings(f, c)
    want = {(r.feature_id, r.contour_id, r.x, r.y, r.z) for r in pts.collect()}
    assert want
    fv = {(r.id, p.x, p.y, p.z) for r in snap_layer_to_points(f, pts).collect() for p in r.geom.parts[0][0]}
    cv = {(r.id, p.x, p.y, p.z) for r in snap_layer_to_points(c, pts, "id", "contour_id").collect()
          for p in r.geom.parts[0][0]}
    for fid, cid, x, y, z in want:
        assert (fid, x, y, z) in fv and (cid, x, y, z) in cv


def test_cell_size_does_not_change_contacts(spark):
    f = layer(spark, [(i, line((0, i, 1), (30, i + 7, 2), (95, i + 2, 3)), "f") for i in range(8)], ["note"])
    c = layer(spark, [(100 + j, line((11 * j, -5, 50), (11 * j + 3, 40, 50)), "c") for j in range(8)], ["note"])
    a = sorted(tuple(r) for r in contour_crossings(f, c, cell_size=250.0).collect())
    b = sorted(tuple(r) for r in contour_crossings(f, c, cell_size=3.0).collect())
    assert a == b and a
