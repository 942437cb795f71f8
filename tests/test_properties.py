"""Property checks on generated layers and on the stored tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import layer, line
from topomend.operators.contacts import contour_crossings
from topomend.operators.snap import snap_layer_to_points
from topomend.plans import linking

coord = st.integers(min_value=0, max_value=400).map(lambda v: v / 8.0)
polyline = st.lists(st.tuples(coord, coord), min_size=2, max_size=5)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(features=st.lists(polyline, min_size=1, max_size=4), contours=st.lists(polyline, min_size=1, max_size=3))
def test_snapping_keeps_rows_and_shares_every_point(spark, features, contours):
    f = layer(spark, [(i, line(*[(x, y, 1.0) for x, y in pts]), f"n{i}") for i, pts in enumerate(features)], ["note"])
    c = layer(spark, [(100 + j, line(*[(x, y, 10.0 * j) for x, y in pts]), "c") for j, pts in enumerate(contours)],
              ["note"])
    pts = contour_crossings(f, c)
    small = sorted(map(tuple, contour_crossings(f, c, cell_size=2.0).collect()))
    assert sorted(map(tuple, pts.collect())) == small
    sf = snap_layer_to_points(f, pts)
    assert sorted((r.id, r.note) for r in sf.collect()) == sorted((r.id, r.note) for r in f.collect())
    fv = {(r.id, p.x, p.y, p.z) for r in sf.collect() for p in r.geom.parts[0][0]}
    cv = {(r.id, p.x, p.y, p.z) for r in snap_layer_to_points(c, pts, "id", "contour_id").collect()
          for p in r.geom.parts[0][0]}
    for r in pts.collect():
        # Points closer than the tolerance to each other may merge into one vertex.
        near_f = any(i == r.feature_id and abs(x - r.x) < 0.02 and abs(y - r.y) < 0.02 for i, x, y, _ in fv)
        near_c = any(i == r.contour_id and abs(x - r.x) < 0.02 and abs(y - r.y) < 0.02 for i, x, y, _ in cv)
        assert near_f and near_c


def test_linked_and_unlinked_edges_partition_the_edges(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    links, L, _ = linking._lineage_links(spark, root)
    linked = links.select(F.col("edge_id").alias("id")).distinct()
    unlinked = linking.unlinked_road_edges(spark, root).select("id").distinct()
    edges = L["road_edges"].select("id").distinct()
    assert linked.join(unlinked, "id").count() == 0
    assert linked.unionByName(unlinked).distinct().count() == edges.count()
    assert linked.join(edges, "id", "left_anti").count() == 0


def test_noded_arcs_meet_only_at_their_ends(spark, data_dir):
    """No two arcs cross or overlap; they may only share end nodes (exact, on the node grid)."""
    from topomend.operators.spatial_join import box_join

    topo, _ = linking._topology(spark, f"{data_dir}/sf0.001")
    n = F.size("verts")
    segs = topo.arcs.select("arc_id", F.explode(F.zip_with(
        F.slice("verts", 1, n - 1), F.slice("verts", 2, n - 1),
        lambda p, q: F.struct(p["FX"].alias("x0"), p["FY"].alias("y0"), q["FX"].alias("x1"), q["FY"].alias("y1")),
    )).alias("s"))

    def side(p):
        return segs.select(F.col("arc_id").alias(f"{p}arc"), *[F.col(f"s.{c}").alias(f"{p}{c}")
                                                                for c in ("x0", "y0", "x1", "y1")]).select(
            "*", F.least(f"{p}x0", f"{p}x1").alias(f"{p}minx"), F.least(f"{p}y0", f"{p}y1").alias(f"{p}miny"),
            F.greatest(f"{p}x0", f"{p}x1").alias(f"{p}maxx"), F.greatest(f"{p}y0", f"{p}y1").alias(f"{p}maxy"))

    pairs = box_join(side("a_"), side("b_"), ("a_minx", "a_miny", "a_maxx", "a_maxy"),
                     ("b_minx", "b_miny", "b_maxx", "b_maxy"), 50_000_000.0).filter(F.col("a_arc") < F.col("b_arc"))

    def orient(p, q):
        dec = "decimal(38,0)"
        return ((F.col(f"{q}x1") - F.col(f"{q}x0")).cast(dec) * (F.col(f"{p}y") - F.col(f"{q}y0")).cast(dec)
                - (F.col(f"{q}y1") - F.col(f"{q}y0")).cast(dec) * (F.col(f"{p}x") - F.col(f"{q}x0")).cast(dec))

    pts = pairs.select("*", *[F.col(f"{s}{c}{i}").alias(f"{s}p{i}{c}") for s in ("a_", "b_") for i in (0, 1)
                              for c in ("x", "y")])
    d1, d2 = orient("a_p0", "b_"), orient("a_p1", "b_")
    d3, d4 = orient("b_p0", "a_"), orient("b_p1", "a_")
    crossing = (F.signum(d1) * F.signum(d2) < 0) & (F.signum(d3) * F.signum(d4) < 0)
    overlap = (d1 == 0) & (d2 == 0) & (
        (F.greatest("a_minx", "b_minx") < F.least("a_maxx", "b_maxx"))
        | (F.greatest("a_miny", "b_miny") < F.least("a_maxy", "b_maxy")))
    assert topo.arcs.count() > 0
    assert pts.filter(crossing | overlap).count() == 0


def test_arc_ends_are_filled_and_ordered(spark, data_dir):
    arcs = linking.noded_road_linework(spark, f"{data_dir}/sf0.001")
    bad = arcs.filter(
        F.col("to_x").isNull() | F.col("to_y").isNull()
        | (F.col("from_x") > F.col("to_x"))
        | ((F.col("from_x") == F.col("to_x")) & (F.col("from_y") > F.col("to_y")))
        | (F.col("n_vertices") < 2) | (F.col("length") <= 0) | (F.col("n_sources") < 1)
    )
    assert arcs.count() > 0 and bad.count() == 0
