"""Cycles of successors, and the chains that road lines are cut into."""

import numpy as np
import pytest

from topomend.operators import polygonize
from topomend.operators.noding import split_points


def brute_cycles(nxt):
    """(h, nxt, lab, pos, n) of every member."""
    out, seen = [], set()
    for lab in sorted(nxt):
        ring = []
        while lab not in seen:
            seen.add(lab)
            ring.append(lab)
            lab = nxt[lab]
        out += [(h, nxt[h], ring[0], pos, len(ring)) for pos, h in enumerate(ring)]
    return sorted(out)


@pytest.mark.parametrize("tasks,followed", [(1, 1 << 20), (4, 1 << 20), (3, 1)])
def test_cycles_equal_a_walk(spark, monkeypatch, tasks, followed):
    monkeypatch.setattr(polygonize, "FOLLOWED", followed)
    rounds = []
    cut = polygonize.cut_lineage
    monkeypatch.setattr(polygonize, "cut_lineage", lambda df: rounds.append(1) or cut(df))
    rng = np.random.default_rng(tasks)
    ids = rng.choice(10_000, 600, replace=False)
    nxt = {}
    for ring in np.split(ids, [1, 2, 4, 7, 20, 60, 61, 200]):
        nxt |= {int(h): int(n) for h, n in zip(ring, np.roll(ring, -1))}
    rows = spark.createDataFrame(list(nxt.items()), "h long, nxt long").repartition(tasks)
    found = polygonize.label_cycles(rows).select("h", "nxt", "lab", "pos", "n").collect()
    assert sorted(map(tuple, found)) == brute_cycles(nxt)
    assert (len(rounds) == 1) == (tasks == 1)  # cycles that lie in one task need no rounds


def test_segments_are_cut_inside_only(spark):
    """Two segments that go on from each other, and one that crosses the first."""
    rows = [(1, 0, 0, 0, 10, 0), (1, 1, 10, 0, 20, 0), (2, 0, 5, -5, 5, 5)]
    segs = spark.createDataFrame(rows, "line_id long, seq int, X0 long, Y0 long, X1 long, Y1 long")
    found = split_points(segs).select("line_id", "seq", "FX", "FY", "on").collect()
    assert sorted(map(tuple, found)) == [(1, 0, 5000, 0, True), (2, 0, 5000, 0, True)]
