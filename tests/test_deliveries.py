"""Taking deliveries into snapped layers, one after another."""

from pyspark.sql import functions as F

from topomend.plans import deliveries
from topomend.plans.snapping import snap_job_layers, vertex_rows
from topomend.session import new_work_dir
from topomend.sources import store
from topomend.sources.layers import read_layers


def rows(df):
    return sorted(map(str, df.collect()))


def test_deliveries_equal_one_snap_of_them_all(spark, data_dir):
    L, root = read_layers(spark, f"{data_dir}/sf0.001", "breaklines", "contours"), new_work_dir(spark, "deliveries")
    whole = snap_job_layers("breaklines", L)
    part = lambda df, i: df.filter(F.pmod(F.xxhash64("id"), F.lit(3)) == i)
    versions = []
    for i in range(3):  # the last one brings contours only
        features = part(L["breaklines"], i) if i < 1 else L["breaklines"].filter(F.pmod(F.xxhash64("id"), F.lit(3)) > 0) if i == 1 \
            else L["breaklines"].limit(0)
        versions.append(deliveries.take_delivery(spark, root, f"d{i}", "breaklines", features, part(L["contours"], i)))
    for layer, expected in (("breaklines", whole.features), ("contours", whole.contours)):
        published = store.read_published(spark, root, layer)
        assert published.count() == L[layer].count() and published.columns == L[layer].columns
        assert rows(vertex_rows(published)) == rows(vertex_rows(expected))
        assert spark.read.parquet(store.version_path(root, versions[0], layer)).count() == (part(L[layer], 0).count())
    assert rows(store.read_published(spark, root, "points")) == rows(whole.points)
    again = deliveries.take_delivery(spark, root, "d1", "breaklines", L["breaklines"], L["contours"])
    assert again == versions[1] and store.latest_version(spark, root, "breaklines") == versions[2]
    assert sorted(deliveries.taken_deliveries(spark, root)) == ["d0", "d1", "d2"]


def test_update_says_which_rows_the_second_delivery_changed(spark, data_dir):
    found = deliveries.update_snapped_breaklines(spark, f"{data_dir}/sf0.001").toPandas()
    L = read_layers(spark, f"{data_dir}/sf0.001", "breaklines", "contours")
    expected = vertex_rows(snap_job_layers("breaklines", L).features).toPandas()
    assert sorted(map(str, found.drop(columns="run").itertuples(index=False, name=None))) == \
        sorted(map(str, expected.itertuples(index=False, name=None)))
    early = found["valid_from"] < "2026-01-01"
    assert set(found["run"][~early]) == {2} and set(found["run"][early]) == {1}  # no later contour meets these
    assert found.groupby(["id", "valid_from"])["run"].nunique().max() == 1
