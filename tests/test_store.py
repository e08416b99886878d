"""Stored tables: all-or-nothing batches, insert-if-absent, new versions."""

from pyspark.sql import functions as F

from starforge.plans import load
from starforge.sources.store import TableStore


def test_uncommitted_batch_is_never_read(spark, work_dir):
    store = TableStore(spark, work_dir)
    store.append("t", spark.range(5).withColumnRenamed("id", "k"))
    broken = spark.range(10).select(F.raise_error(F.lit("stop")).cast("long").alias("k"))
    try:
        store.append("t", broken)
    except Exception:
        pass
    assert store.count("t") == 5
    assert len(store.batches("t")) == 1


def test_insert_if_absent_keeps_stored_rows(spark, work_dir):
    store = TableStore(spark, work_dir)
    store.append("t", spark.createDataFrame([(1, "stored"), (2, "stored")], "k long, v string"))
    batch = spark.createDataFrame([(2, "new"), (3, "new"), (3, "new"), (4, "new")], "k long, v string")
    assert store.append_new_keys("t", batch, ["k"]) == 2
    assert store.append_new_keys("t", batch, ["k"]) == 0
    got = sorted(tuple(r) for r in store.read("t").collect())
    assert got == [(1, "stored"), (2, "stored"), (3, "new"), (4, "new")]


def test_replace_switches_version_on_commit(spark, work_dir):
    store = TableStore(spark, work_dir)
    store.append("t", spark.createDataFrame([(1,)], "k long"))
    store.append("t", spark.createDataFrame([(2,)], "k long"))
    store.replace("t", spark.createDataFrame([(7, "x")], "k long, extra string"))
    assert [tuple(r) for r in store.read("t").collect()] == [(7, "x")]
    store.append("t", spark.createDataFrame([(8, "y")], "k long, extra string"))
    assert store.count("t") == 2


def test_exports_to_one_folder_can_be_repeated(spark, work_dir):
    store = TableStore(spark, f"{work_dir}/wh")
    store.append("snapshot", spark.createDataFrame([(1, "a"), (2, None)], "diary_entry_id bigint, name string"))
    paths = [load.export_snapshot(store, f"{work_dir}/export") for _ in range(2)]
    first, second = [sorted(spark.read.csv(p, header=True).collect()) for p in paths]
    assert paths[0] != paths[1] and first == second and len(first) == 2
