"""Plan shape: filters and projections reach the scan; no row-at-a-time Python."""

import pytest

from starforge.plans.warehouse import build_star
from starforge.sources.catalog import read_sources
from starforge.plans import staging
from tests.hand_data import hand_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_role_filter_and_columns_are_pushed_to_the_scan(spark, data_dir):
    src = read_sources(spark, str(data_dir / "sf0.001"), ["credits", "people"])
    plan = _plan(staging.stage_cast(src["credits"], src["people"]))
    scan = [line for line in plan.splitlines() if "credits.parquet" in line or "PushedFilters" in line]
    assert any("In(role" in line for line in scan)
    assert "character_name" not in plan
    # The top-2 limit runs before the shuffle as well as after it.
    assert "Partial" in plan and "WindowGroupLimit" in plan


def test_snapshot_plan_has_no_python_and_prunes_columns(spark, data_dir):
    star = build_star(read_sources(spark, str(data_dir / "sf0.001")))
    plan = _plan(star.tables["snapshot"])
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "overview" not in plan and "bio" not in plan


def test_per_film_report_shuffles_each_input_once(spark, data_dir):
    from starforge.plans.reports import film_rating_vs_popularity

    src = read_sources(spark, str(data_dir / "sf0.001"), ["films", "diary_entries", "watch_log"])
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # plan as if the film table were too large to broadcast
    try:
        df = film_rating_vs_popularity(src["films"], src["diary_entries"], src["watch_log"])
        plan = _plan(df)
    finally:
        spark.conf.set(key, before)
    # Films by id, diary by entry id then by film id, watch log by film id; the second
    # join reuses the film-id partitioning of the first.
    assert plan.count("Exchange hashpartitioning") == 4, plan
    diary_scan = [line for line in plan.splitlines() if "diary_entries" in line and "PushedFilters" in line]
    assert diary_scan and all("IsNotNull(film_id)" in line for line in diary_scan), plan
    assert "overview" not in plan and "review_id" not in plan


def test_snapshot_joins_the_viewing_flags_before_the_wide_dimensions(spark, data_dir):
    star = build_star(read_sources(spark, str(data_dir / "sf0.001")))
    plan = star.tables["snapshot"]._jdf.queryExecution().optimizedPlan().toString()
    # The tree lists the last join first. The flags come with the entries, so no join by entry is left.
    keys = [key for line in plan.splitlines() if "Join Inner" in line
            for key in ("(diary_entry_id", "(user_id", "(film_id") if key in line]
    assert keys.index("(film_id") < keys.index("(user_id") and "(diary_entry_id" not in keys, plan


@pytest.fixture()
def no_broadcasts(spark):
    """Plans as if every table were too large to broadcast."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_report_moves_entries_once_for_copies_members_and_flags(spark, no_broadcasts):
    plan = _plan(build_star(hand_sources(spark)).tables["snapshot"].groupBy("date").agg({"liked": "count"}))
    assert plan.count("Exchange hashpartitioning(user_id") == 2, plan  # the entries and the members
    assert "Exchange hashpartitioning(diary_entry_id" not in plan, plan


def test_first_fact_load_moves_entries_once(spark, work_dir, no_broadcasts):
    from starforge.plans import load
    from starforge.sources.store import TableStore

    src, store = hand_sources(spark), TableStore(spark, work_dir)
    load.write_staging(store, src)
    load.load_dimension(store, "dim_date", None)
    plan = _plan(load.fact_tables(store, src["diary_entries"], only_new=True)["fact_diary"])
    assert "Exchange hashpartitioning(diary_entry_id" not in plan, plan


def test_entries_are_deduplicated_by_more_tasks_the_more_there_are(spark, work_dir, monkeypatch):
    monkeypatch.setattr("starforge.operators.keys.ROWS_PER_TASK", 10)
    ids = spark.range(400).selectExpr("id % 390 AS diary_entry_id", "true AS rewatch", "false AS liked")
    ids.write.parquet(f"{work_dir}/diary")
    entries = staging.stage_watched(spark.read.parquet(f"{work_dir}/diary"))
    assert entries.count() == 390 and entries.rdd.getNumPartitions() == 40


def test_entries_are_dealt_to_no_more_tasks_than_can_be_written_unsorted(spark, work_dir, monkeypatch):
    monkeypatch.setattr("starforge.operators.keys.ROWS_PER_TASK", 1)
    ids = spark.range(400).selectExpr("id % 390 AS diary_entry_id", "true AS rewatch", "false AS liked")
    ids.write.parquet(f"{work_dir}/diary")
    entries = staging.stage_watched(spark.read.parquet(f"{work_dir}/diary"))
    assert entries.count() == 390 and entries.rdd.getNumPartitions() == 200


def test_ingest_shuffles_whole_rows_once(spark, data_dir, work_dir):
    from starforge.sources.ingest import classify_rows, conflicting_keys

    diary = read_sources(spark, str(data_dir / "sf0.001"), ["diary_entries"])["diary_entries"]
    keys = conflicting_keys(diary, ["diary_entry_id"])
    keys.write.parquet(f"{work_dir}/keys")
    stored = spark.read.schema(keys.schema).parquet(f"{work_dir}/keys")
    plan = _plan(classify_rows(diary, ["diary_entry_id"], conflicts=stored))
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_reports_move_no_member_columns_that_they_do_not_read(spark, data_dir):
    star = build_star(read_sources(spark, str(data_dir / "sf0.001")))
    assert star.hot_members and star.hot_films
    plan = star.tables["snapshot"].groupBy("plan_name").count()._jdf.queryExecution().optimizedPlan().toString()
    moved = [line for line in plan.splitlines() if "Relation [" not in line and "LogicalRDD [" not in line]
    assert not any("rating" in line or "email" in line for line in moved), plan


def test_snapshot_looks_members_up_once(spark, data_dir):
    star = build_star(read_sources(spark, str(data_dir / "sf0.001")))
    plan = star.tables["snapshot"]._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Join" in line and "(user_id" in line for line in plan.splitlines()) == 1, plan


def test_fact_load_moves_no_columns_of_the_quarantine(spark, data_dir, work_dir):
    from starforge.plans import load
    from starforge.sources.store import TableStore

    src, store = read_sources(spark, str(data_dir / "sf0.001")), TableStore(spark, work_dir)
    load.write_staging(store, src)
    load.load_dimension(store, "dim_date", None)
    plan = _plan(load.fact_tables(store, src["diary_entries"], only_new=True)["fact_diary"])
    assert "review_id" not in plan and "logged_date" not in plan, plan
