"""Connector import, backups, versioned publication, resume and merge."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topomend.plans.snapping import JobStopped, job_points, run_snap_job, vertex_rows
from topomend.session import new_work_dir
from topomend.sources import store
from topomend.sources.connectors import connector_vertex_rows, parse_connectors
from topomend.sources.layers import SchemaMismatch, as_layer, check_schema, read_layers

CONN = T.StructType([T.StructField("GID", T.LongType()), T.StructField("GeoJSON", T.StringType())])


def test_connector_parsing_accepts_and_rejects(spark):
    # Made-up connector rows, several deliberately malformed, for the test.
    rows = [
        (1, '{"type":"LineString","coordinates":[[1,2],[3,4]]}'),
        (2, '{"type":"MultiLineString","coordinates":[[[1,2],[3,4]],[[5,6,7],[8,9,10]]]}'),
        (3, '{"type":"LineString","coordinates":[[1,2],[3,4'),
        (4, '{"type" : "linestring","coordinates":[[1,2],[3,4]]}'),
        (5, '{"type":"Point","coordinates":[1,2]}'),
        (6, '{"type":"LineString","coordinates":[]}'),
        (7, '{"type":"LineString","coordinates":[[1,2]]}'),
        (8, '{"type":"LineString","coordinates":[[1,2,3,4],[5,6]]}'),
        (9, '{"type":"LineString","coordinates":[["1","2"],["3","4"]]}'),
        (10, '{"type":"LineString","coordinates":[[true,2],[3,4]]}'),
        (11, '{"type":"LineString","coordinates":[[1,2.5],[3e2,4]]}'),
    ]
    parsed = parse_connectors(spark.createDataFrame(rows, CONN))
    reasons = {r.gid: r.reason for r in parsed.rejected.collect()}
    assert reasons == {3: "invalid_json", 4: "bad_type", 5: "bad_type", 6: "bad_coordinates",
                       7: "bad_coordinates", 8: "bad_coordinates", 9: "bad_coordinates", 10: "bad_coordinates"}
    verts = sorted(tuple(r) for r in connector_vertex_rows(parsed.lines).collect())
    assert verts == [(1, 0, 0, 1.0, 2.0), (1, 0, 1, 3.0, 4.0), (2, 0, 0, 1.0, 2.0), (2, 0, 1, 3.0, 4.0),
                     (2, 1, 0, 5.0, 6.0), (2, 1, 1, 8.0, 9.0), (11, 0, 0, 1.0, 2.5), (11, 0, 1, 300.0, 4.0)]


def test_schema_check_fails_on_mistyped_column():
    stored = T.StructType([T.StructField("id", T.StringType())])
    with pytest.raises(SchemaMismatch):
        check_schema(stored, T.StructType([T.StructField("id", T.LongType())]), "t")
    with pytest.raises(SchemaMismatch):
        check_schema(stored, T.StructType([T.StructField("other", T.LongType())]), "t")


def test_snap_points_of_tables_with_other_column_names(spark, data_dir):
    L = read_layers(spark, f"{data_dir}/sf0.001", "breaklines", "contours")
    names = {"id": "feature key", "geom": "shape"}
    other = {t: df.withColumnsRenamed(names).withColumn("more", F.lit(1)) for t, df in L.items()}
    mapped = {t: as_layer(df, t, names) for t, df in other.items()}
    assert all(mapped[t].columns == L[t].columns for t in L)
    points = lambda layers: sorted(map(tuple, job_points("breaklines", layers, layers["contours"]).collect()))
    assert points(mapped) == points(L) != []
    with pytest.raises(SchemaMismatch, match="geom"):
        as_layer(other["contours"], "contours", {"id": "feature key"})


def test_backup_guard_refuses_then_replaces(spark):
    root = new_work_dir(spark, "test_backup")
    a = spark.range(3).withColumnRenamed("id", "x")
    b = spark.range(5).withColumnRenamed("id", "y")
    store.backup_tables(spark, {"a": a}, root)
    with pytest.raises(store.BackupExists):
        store.backup_tables(spark, {"b": b, "a": a}, root)
    assert not store.path_exists(spark, store.backup_path(root, "b"))
    done = store.backup_tables(spark, {"b": b, "a": a}, root, replace=True)
    assert {d["table_name"]: d["replaced"] for d in done} == {"b": False, "a": True}


def test_resumed_run_equals_uninterrupted_run(spark, data_dir):
    L = read_layers(spark, f"{data_dir}/sf0.001", "breaklines", "contours")
    once = new_work_dir(spark, "test_once")
    full = vertex_rows(run_snap_job(spark, "breaklines", L, once).features)
    again = new_work_dir(spark, "test_again")
    with pytest.raises(JobStopped):
        run_snap_job(spark, "breaklines", L, again, stop_after="features")
    with pytest.raises(FileNotFoundError):
        store.read_published(spark, again, "breaklines")
    backup_before = spark.read.parquet(store.backup_path(again, "breaklines")).count()
    run_snap_job(spark, "breaklines", L, again)
    resumed = vertex_rows(store.read_published(spark, again, "breaklines"))
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, full.collect()))
    assert resumed.count() == resumed.distinct().count()
    assert spark.read.parquet(store.backup_path(again, "breaklines")).count() == backup_before
    with pytest.raises(store.BackupExists):
        run_snap_job(spark, "breaklines", L, again)


def test_snap_job_restarts_after_an_unfinished_backup(spark, data_dir):
    L = read_layers(spark, f"{data_dir}/sf0.001", "breaklines", "contours")
    out = new_work_dir(spark, "restart")
    with pytest.raises(JobStopped):
        run_snap_job(spark, "breaklines", L, out, stop_after="started")
    run_id, _, _ = store.unfinished_run(spark, out, "breaklines")
    store.backup_tables(spark, {"breaklines": L["breaklines"].limit(3)}, out, run_id=run_id)  # what the stop left half done
    result = run_snap_job(spark, "breaklines", L, out)
    assert spark.read.parquet(store.backup_path(out, "breaklines")).count() == L["breaklines"].count()
    assert result.features.count() == L["breaklines"].count()
    with pytest.raises(store.BackupExists):
        run_snap_job(spark, "breaklines", L, out)


def test_a_restart_keeps_the_backup_of_a_finished_run(spark, data_dir):
    L = read_layers(spark, f"{data_dir}/sf0.001", "breaklines", "stream_axes", "contours")
    out = new_work_dir(spark, "two_runs")
    with pytest.raises(JobStopped):
        run_snap_job(spark, "breaklines", dict(L, contours=L["contours"].limit(5)), out, stop_after="started")
    run_snap_job(spark, "stream_axes", L, out)
    with pytest.raises(store.BackupExists):
        run_snap_job(spark, "breaklines", dict(L, contours=L["contours"].limit(5)), out)
    assert spark.read.parquet(store.backup_path(out, "contours")).count() == L["contours"].count()


def test_restore_needs_both_backups_whole(spark):
    root, names = new_work_dir(spark, "restore"), ["a", "b"]
    old = {n: spark.createDataFrame([(1, None), (1, None), (2, n)], "id long, name string") for n in names}
    contents = lambda n: sorted(map(str, store.read_published(spark, root, n).collect()))
    store.backup_tables(spark, old, root, run_id="r1")
    for name in names:
        store.write_version_layer(old[name].filter("id = 2"), root, "v1", name)
    store.publish_version(spark, root, "v1", names)
    changed = {n: contents(n) for n in names}

    store.backup_tables(spark, {"b": old["b"]}, root, replace=True, run_id="r2")
    with pytest.raises(store.BackupIncomplete, match="different runs"):
        store.restore_backups(spark, root, names)
    store.backup_tables(spark, old, root, replace=True, run_id="r3")
    old["b"].limit(2).write.mode("overwrite").parquet(store.backup_path(root, "b"))  # a copy that has lost a row
    with pytest.raises(store.BackupIncomplete, match="b doesn't hold"):
        store.restore_backups(spark, root, names)
    with pytest.raises(store.BackupIncomplete, match="no finished backup of c"):
        store.restore_backups(spark, root, ["a", "c"])
    assert {n: contents(n) for n in names} == changed

    store.backup_tables(spark, old, root, replace=True)
    for _ in range(2):
        store.restore_backups(spark, root, names)
        assert {n: contents(n) for n in names} == {n: sorted(map(str, old[n].collect())) for n in names}
    assert store.path_exists(spark, store.backup_path(root, "a"))


def test_undoing_a_snap_run(spark, data_dir):
    from topomend.plans.snap_queries import restore_layers, written_layer_report

    root = f"{data_dir}/sf0.001"
    L = read_layers(spark, root, "breaklines", "contours")
    out = new_work_dir(spark, "undone")
    run_snap_job(spark, "breaklines", L, out)
    changed = {n: written_layer_report(n, L[n], store.read_published(spark, out, n)).first() for n in L}
    found = {r.table_name: (r.n_rows, r.n_restored) for r in restore_layers(spark, root).collect()}
    assert found == {n: (L[n].count(), r.n_changed) for n, r in changed.items()} and found["contours"][1] > 0
