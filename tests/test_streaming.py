"""Streams in several batches, with late copies and a restart, equal the batch results."""

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.plans import load, staging
from starforge.plans.warehouse import REPORT_DATE, build_star
from starforge.sources.catalog import read_sources
from starforge.sources.schemas import SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS
from starforge.sources.store import TableStore
from starforge.streaming import diary as streams


def _deliver(diary, folder, parts, start, stop):
    """Write parts start..stop-1 of the diary as files; copies land in later parts."""
    for i in range(start, stop):
        diary.where(F.pmod(F.col("diary_entry_id") * 7 + F.col("_r"), parts) == i).drop(
            "_r"
        ).coalesce(1).write.parquet(f"{folder}/part{i}")


def _split_diary(spark, data_dir):
    diary = read_sources(spark, str(data_dir / "odd"), ["diary_entries"])["diary_entries"]
    # A copy gets a different residue than its original, so it arrives in another batch.
    return diary.withColumn(
        "_r", F.row_number().over(Window.partitionBy("diary_entry_id").orderBy(F.lit(1)))
    )


def test_fact_stream_with_restart_equals_batch_fact(spark, data_dir, work_dir):
    src = read_sources(spark, str(data_dir / "odd"))
    store = TableStore(spark, f"{work_dir}/wh")
    store.append("stage_member", staging.stage_member(
        src["members"], src["subscriptions"], src["subscription_plans"]))
    load.extend_dates(store, "dim_date", staging.observed_dates(src["watch_log"]))
    diary = _split_diary(spark, data_dir)
    inbox = f"{work_dir}/inbox"
    _deliver(diary, inbox, 4, 0, 2)
    progress = f"{work_dir}/progress"

    def run():
        stream = spark.readStream.schema(SOURCE_SCHEMAS["diary_entries"]).option(
            "maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(inbox)
        streams.append_fact_stream(stream, store, progress)

    run()
    _deliver(diary, inbox, 4, 2, 4)
    run()
    run()
    expected = build_star(src, REPORT_DATE).tables["fact_diary"]
    got = store.read("fact_diary", WAREHOUSE_SCHEMAS["fact_diary"])
    assert got.count() == got.select("diary_entry_id").distinct().count()
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_dedupe_stream_keeps_each_entry_once(spark, data_dir, work_dir):
    diary = _split_diary(spark, data_dir)
    inbox = f"{work_dir}/inbox"
    _deliver(diary, inbox, 3, 0, 3)
    stream = spark.readStream.schema(SOURCE_SCHEMAS["diary_entries"]).option(
        "maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(inbox)
    streams.dedupe_diary(stream, f"{work_dir}/table", f"{work_dir}/progress")
    got = spark.read.parquet(f"{work_dir}/table")
    expected = diary.drop("_r").distinct()
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_date_stream_numbers_without_gaps(spark, data_dir, work_dir):
    watch = read_sources(spark, str(data_dir / "odd"), ["watch_log"])["watch_log"]
    inbox = f"{work_dir}/inbox"
    for i in range(3):
        watch.where(F.pmod("watched_id", 3) == i).coalesce(1).write.parquet(f"{inbox}/p{i}")
    store = TableStore(spark, f"{work_dir}/wh")
    stream = spark.readStream.schema(SOURCE_SCHEMAS["watch_log"]).option(
        "maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(inbox)
    streams.grow_date_dimension(stream, store, f"{work_dir}/progress")
    dim = store.read("dim_date")
    n = watch.where("watch_date IS NOT NULL").select("watch_date").distinct().count()
    ids = sorted(r.date_id for r in dim.collect())
    assert ids == list(range(1, n + 1))
    assert dim.select("date").distinct().count() == n


def test_a_table_of_part_files_is_read_like_a_single_file(spark, data_dir, work_dir):
    diary = read_sources(spark, str(data_dir / "odd"), ["diary_entries"])["diary_entries"]
    diary.repartition(3).write.parquet(f"{work_dir}/many/diary_entries.parquet")
    counts = []
    for folder in (str(data_dir / "odd"), f"{work_dir}/many"):
        out = f"{work_dir}/out{len(counts)}"
        streams.dedupe_diary(streams.read_stream(spark, folder, "diary_entries"), out, f"{out}-progress")
        counts.append(spark.read.parquet(out).count())
    assert counts == [diary.select("diary_entry_id").distinct().count()] * 2


def test_a_stream_over_a_loaded_fact_adds_nothing_twice(spark, data_dir, work_dir):
    src = read_sources(spark, str(data_dir / "odd"))
    store = TableStore(spark, f"{work_dir}/wh")
    load.write_staging(store, src)
    for name in load.DIMENSIONS:
        load.load_dimension(store, name, REPORT_DATE)
    load.load_fact(store, src["diary_entries"])
    before = store.count("fact_diary"), store.count("fact_quarantine")
    streams.append_fact_stream(
        streams.read_stream(spark, str(data_dir / "odd"), "diary_entries"), store, f"{work_dir}/progress"
    )
    assert (store.count("fact_diary"), store.count("fact_quarantine")) == before


def test_streamed_snapshot_rows_are_joined_once(spark, data_dir, monkeypatch):
    """Frequent members and films are found on the fact rows, not by running the joins beforehand."""
    from starforge import jobs
    from starforge.operators import skew

    counted, find = [], skew.hot_keys
    monkeypatch.setattr(skew, "hot_keys", lambda df, *args: counted.append(df.columns) or find(df, *args))
    assert jobs.diary_stream_snapshot_append(spark, str(data_dir / "sf0.001")).count()
    assert not any("rewatch" in columns and "date_id" in columns for columns in counted), counted
