"""Streaming jobs end with the same table as their batch counterparts."""

import pytest

from helpers import assert_same_rows, frame_rows
from topomend.plans import snap_queries
from topomend.schema import LAYER_SCHEMAS
from topomend.streaming import jobs


def same(a, b):
    pa, pb = a.toPandas(), b.toPandas()
    cols = list(pb.columns)
    assert list(pa.columns) == cols
    assert_same_rows(frame_rows(pa, cols), frame_rows(pb, cols))


def test_stream_contacts_equal_batch(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    same(jobs.stream_breakline_contact_points(spark, root), snap_queries.breakline_contour_points(spark, root))
    same(jobs.stream_road_segment_contact_points(spark, root), snap_queries.road_segment_contour_points(spark, root))


def test_restarted_stream_neither_loses_nor_repeats(spark, data_dir):
    from topomend.session import new_work_dir

    root = f"{data_dir}/sf0.001"
    work = new_work_dir(spark, "test_stream_restart")
    first = jobs.stream_contact_points(spark, root, "breaklines", work)
    n_first = first.count()
    again = jobs.stream_contact_points(spark, root, "breaklines", work)
    keys = ["feature_id", "contour_id", "x", "y"]
    assert again.count() == n_first == again.select(*keys).distinct().count()
    same(again, snap_queries.breakline_contour_points(spark, root))


@pytest.mark.parametrize("name", [
    "stream_breakline_contact_points",
    "stream_road_segment_contact_points",
    "stream_connector_import",
    "stream_dangling_road_links",
    "stream_upsert_current_road_segments",
    "stream_geometry_validation",
])
def test_files_that_wait_are_read_in_one_batch(spark, tmp_path, monkeypatch, name):
    for table, schema in LAYER_SCHEMAS.items():
        rows = spark.createDataFrame([(i, *[None] * (len(schema) - 1)) for i in range(3)], schema)
        rows.repartition(3, schema[0].name).write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/{table}.parquet")
    monkeypatch.setattr(jobs, "new_work_dir", lambda spark, name: f"{tmp_path}/work")
    getattr(jobs, name)(spark, str(tmp_path)).collect()
    streams = list((tmp_path / "work/_checkpoints").iterdir())
    assert streams and all([f.name for f in s.glob("commits/[0-9]*")] == ["0"] for s in streams)
