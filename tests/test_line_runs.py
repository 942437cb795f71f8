"""Lines are dealt as short runs: few rows, every segment once in each cell, copies collapsed."""

from pyspark.sql import functions as F

from topomend.operators.line_runs import dealt_runs, run_segments_col


def test_a_line_is_dealt_in_few_rows_that_hold_all_its_segments(spark):
    vertices = [(10.0 * i, float(i % 3)) for i in range(301)]
    point = "struct<x:double,y:double,z:double>"
    rows = spark.createDataFrame(
        [(1, ("line", 3794, [[[(x, y, None) for x, y in vertices]]]))] * 3,
        f"id long, geom struct<kind:string,srid:int,parts:array<array<array<{point}>>>>")
    runs = dealt_runs(rows, ["id"], 50.0, ["id"]).cache()
    assert runs.count() < 150
    found = runs.select("_cx", "_cy", "start", F.explode(run_segments_col()).alias("s")).select(
        "_cx", "_cy", (F.col("start") + F.col("s.i")).alias("seq"), "s.x0", "s.y0", "s.x1", "s.y1").collect()
    assert len(found) == len({(r["_cx"], r["_cy"], r["seq"]) for r in found})
    assert {tuple(r)[2:] for r in found} == {(i, *vertices[i], *vertices[i + 1]) for i in range(300)}
