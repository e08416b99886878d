"""The hand-sized delivery: expected dimensions, fact, snapshot and repeated loads."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starforge.plans import load
from starforge.plans.refresh import refresh_derived
from starforge.plans.warehouse import build_star
from starforge.sources.store import TableStore
from tests.hand_data import D, hand_sources

AS_OF = dt.date(2024, 6, 15)


def rows(df, order):
    return [tuple(r) for r in df.orderBy(order).collect()]


@pytest.fixture(scope="module")
def star(spark):
    return build_star(hand_sources(spark), AS_OF)


def test_member_dimension(star):
    assert rows(star.tables["dim_member"], "user_id") == [
        (1, "a@example.com", D(2006, 12, 31), "Female", "US", "CA", D(2020, 1, 1), True, "Pro", "18-24"),
        (2, "Unknown", D(1979, 9, 26), "Female", "US", "NY", D(2014, 6, 4), False, "", "35-49"),
        (3, "c@example.com", D(1974, 1, 1), "Male", "US", "CA", D(2015, 5, 5), True, "", "50+"),
        (4, "d@example.com", D(2007, 1, 1), "Other", "Canada", "ON", D(2022, 2, 2), True, "", "Under 18"),
    ]


def test_film_dimension(star):
    got = rows(star.tables["dim_film"], "film_id")
    assert got == [
        (10, "Alpha", "en", "Dee", 59, "Short", 1999, 5, Decimal("1.500000"), "North", ["Drama", "Comedy"]),
        (11, "Unknown", "en", "Unknown", 59, "Short", 1999, 0, Decimal("1.750000"), "Unknown", ['Sci"Fi']),
        (12, "Gamma", "fr", "Eve", 60, "Feature", 2005, 0, Decimal("2.000000"), "North", ["Comedy", None]),
    ]


def test_cast_dimension(star):
    assert rows(star.tables["dim_cast"], "cast_id") == [
        (10, "Cal", "Male", "Ann", "Female", False),
        (11, "Dev", "Male", "Unknown", "Female", False),
        (12, "Ann", "Female", "Bea", "Female", True),
        (13, "Eli", "Male", "Dev", "Male", False),
    ]


def test_viewing_and_date_dimensions(star):
    assert rows(star.tables["dim_watched"], "diary_entry_id") == [
        (100, False, True), (101, False, True), (102, True, True),
        (103, False, False), (104, True, True), (105, False, False),
    ]
    assert rows(star.tables["dim_date"], "date_id") == [
        (1, 1, "January  ", 2021, 53, 1, D(2021, 1, 1)),
        (2, 7, "May      ", 2023, 18, 2, D(2023, 5, 7)),
        (3, 30, "September", 2023, 39, 3, D(2023, 9, 30)),
    ]


def test_fact_and_snapshot(star):
    assert rows(star.tables["fact_diary"], "diary_entry_id") == [
        (100, 1, 10, 10, 1, Decimal("4.500000")), (101, 2, 11, 11, 2, None),
        (102, 3, 12, 12, 3, Decimal("3.000000")), (103, 4, 13, 13, 2, Decimal("2.500000")),
    ]
    snap = star.tables["snapshot"].select("diary_entry_id", "age", "age_group", "women_led")
    assert rows(snap, "diary_entry_id") == [
        (100, 17, "18-24", False), (101, 44, "35-49", False), (102, 50, "50+", True),
    ]
    assert len(star.tables["snapshot"].columns) == 39


def _store(spark, work_dir):
    store = TableStore(spark, work_dir)
    load.full_load(store, hand_sources(spark), AS_OF)
    return store


def test_second_load_adds_nothing(spark, work_dir):
    store = _store(spark, work_dir)
    before = load.table_counts(store)
    added = load.full_load(store, hand_sources(spark), AS_OF)
    assert load.table_counts(store) == before
    assert all(v == 0 for v in added.values())


def test_new_watch_date_is_numbered_after_stored_ones(spark, work_dir):
    store = _store(spark, work_dir)
    later = hand_sources(spark, {"watch_log": [(5, D(2022, 2, 2)), (6, None)]})
    load.full_load(store, later, AS_OF)
    dates = rows(store.read("dim_date").select("date_id", "date"), "date_id")
    assert dates == [(1, D(2021, 1, 1)), (2, D(2023, 5, 7)), (3, D(2023, 9, 30)), (4, D(2022, 2, 2))]
    assert store.count("fact_diary") == 5
    assert store.count("snapshot") == 4


def test_new_genre_row_cleans_only_the_new_film(spark, work_dir):
    store = _store(spark, work_dir)
    load.full_load(store, hand_sources(spark, {"film_genres": [(14, 2)]}), AS_OF)
    films = {r.film_id: r for r in store.read("dim_film").collect()}
    assert films[14].runtime_category == "Feature"
    assert films[11].runtime == 59


def test_stored_rows_win_over_source_changes(spark, work_dir):
    store = _store(spark, work_dir)
    moved = hand_sources(spark)
    moved["members"] = moved["members"].withColumn(
        "country", F.when(F.col("user_id") == 1, F.lit("France")).otherwise(F.col("country"))
    )
    load.full_load(store, moved, AS_OF)
    assert store.read("dim_member").where("user_id = 1").first().country == "US"


def test_refresh_for_a_later_date_leaves_snapshot_frozen(spark, work_dir):
    store = _store(spark, work_dir)
    snap_before = rows(store.read("snapshot"), "diary_entry_id")
    refresh_derived(store, dt.date(2025, 6, 15))
    assert store.read("dim_member").where("user_id = 4").first().age_group == "18-24"
    assert rows(store.read("snapshot"), "diary_entry_id") == snap_before
    load.load_snapshot(store, dt.date(2025, 6, 15))
    assert rows(store.read("snapshot"), "diary_entry_id") == snap_before
