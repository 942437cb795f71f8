"""Contours at one elevation, and whole lines from their pieces."""

import os
import time
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from helpers import layer, line
from topomend.plans import contour_lines
from topomend.sources import store


def _elevation(zs):
    counts = Counter(z for z in zs[1:] if z is not None)
    return min(counts, key=lambda z: (-counts[z], z)) if counts else zs[0]


def test_contours_are_levelled_to_their_most_frequent_elevation(spark, tmp_path):
    rows = [(1, line((0, 0, 0), (1, 0, 20), (2, 0, 20))), (2, line((0, 1), (1, 1, 30), (2, 1, 10))),
            (3, line((0, 2, 50), (1, 2))), (4, line((0, 3), (1, 3))), (5, None)]
    c = layer(spark, rows).withColumn("valid_from", F.lit(None).cast("timestamp")).withColumn("note", F.lit("kept"))
    contour_lines.run_level_job(spark, {"contours": c}, str(tmp_path))
    done = store.read_published(spark, str(tmp_path), "contours")
    assert done.columns == c.columns and done.count() == 5
    z = {r.id: r.geom and [v.z for v in r.geom.parts[0][0]] for r in done.collect()}
    assert z == {1: [20, 20, 20], 2: [10, 10, 10], 3: [50, 50], 4: [None, None], 5: None}
    changes = {(r.id, r.old_z, r.elevation) for r in store.read_published(spark, str(tmp_path), "level_changes").collect()}
    assert changes == {(1, 0, 20), (2, None, 10), (3, 50, 50)}


def test_long_contours_are_levelled_in_linear_time(spark, tmp_path):
    rows = [(i, line((0, i, 5), *((x, i, 20) for x in range(1, 8000)))) for i in range(8)]
    c = layer(spark, rows).withColumn("valid_from", F.lit(None).cast("timestamp"))
    begin = time.monotonic()
    contour_lines.run_level_job(spark, {"contours": c}, str(tmp_path))
    assert time.monotonic() - begin < 60  # working the elevation out for every vertex takes many minutes
    assert {tuple(r)[3:] for r in store.read_published(spark, str(tmp_path), "level_changes").collect()} == {(5, 20)}


def _whole_lines(rows):
    """The lines that pieces (id, elevation, vertices) make up, by walking from piece to piece."""
    ends = defaultdict(list)
    for i, (_, z, r) in enumerate(rows):
        if z is not None:
            ends[z, r[0]].append((i, 0))
            ends[z, r[-1]].append((i, 1))
    other = {}
    for e in ends.values():
        if len(e) == 2:
            other[e[0]], other[e[1]] = e[1], e[0]
    out, seen = [], set()
    for i in range(len(rows)):
        if i in seen:
            continue
        group, todo = set(), [i]
        while todo:
            j = todo.pop()
            if j not in group:
                group.add(j)
                todo += [other[j, e][0] for e in (0, 1) if (j, e) in other]
        seen |= group
        free = sorted(rows[j][2][-e] for j in group for e in (0, 1) if (j, e) not in other)
        joints = len(group) - (1 if free else 0)
        length = sum(((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2) ** 0.5 for j in group for a, b in zip(rows[j][2], rows[j][2][1:]))
        out.append((min(rows[j][0] for j in group), rows[i][1], len(group), sum(len(rows[j][2]) for j in group) - joints,
                    round(length, 4), not free, *(free[0] + free[1] if free else [None] * 4)))
    return sorted(out, key=str)


def _rows(lines):
    return sorted(((r.line_id, r.elevation, r.n_pieces, r.n_vertices, round(r.length, 4), r.closed, r.from_x, r.from_y, r.to_x, r.to_y)
                   for r in lines.collect()), key=str)


def _pieces(*tables):
    found = {str(r): r for t in tables for r in t.filter("geom.srid = 5016").collect()}
    return [(r.id, _elevation([v.z for p in r.geom.parts for g in p for v in g]), [(v.x, v.y) for g in p for v in g])
            for r in found.values() for p in r.geom.parts]


def test_pieces_of_the_tables_join_as_by_walking(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    tables = [spark.read.parquet(f"{root}/{t}.parquet") for t in contour_lines.LAYERS]
    assert _rows(contour_lines.join_contour_pieces(spark, root)) == _whole_lines(_pieces(*tables))


def test_pieces_join_whatever_their_direction(spark, tmp_path):
    rows = [
        (9, line((2, 0, 10), (1, 0, 10))), (4, line((2, 0, 10), (3, 0, 10))), (5, line((4, 0, 10), (3, 0, 10))),  # an open line
        (6, line((0, 5, 10), (1, 5, 10), (1, 6, 10))), (7, line((0, 5, 10), (0, 6, 10), (1, 6, 10))),  # a ring of two
        (8, line((7, 7, 20), (8, 7, 20), (8, 8, 20), (7, 7, 20))),  # a ring of one
        (10, line((0, 9, 30), (1, 9, 30))), (11, line((1, 9, 30), (2, 9, 30))), (12, line((1, 9, 30), (1, 10, 30))),  # three meet
        (13, line((2, 9, 40), (3, 9, 40))), (14, line((5, 5), (6, 5))), (15, line((6, 5), (7, 5)))]  # no or another elevation
    c = layer(spark, rows + rows[:2])
    whole = contour_lines.join_contours(c)
    found = {r.id: [(v.x, v.y) for v in r.geom.parts[0][0]] for r in whole.collect()}
    assert len(found) == whole.count() == 9
    assert found[4] == [(1, 0), (2, 0), (3, 0), (4, 0)]
    assert found[6][0] == found[6][-1] and len(found[6]) == 5 and set(found[6]) == {(0, 5), (1, 5), (1, 6), (0, 6)}
    assert found[8] == [(7, 7), (8, 7), (8, 8), (7, 7)]
    assert contour_lines.join_contours(c.limit(0)).count() == 0
