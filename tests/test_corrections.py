"""Member history and corrected deliveries over made-up rows."""

import datetime as dt

import pytest

from starforge.plans import load
from starforge.plans.history import extend_member_history, member_versions, viewings_by_version
from starforge.plans.sync import rows_that_may_differ, synchronise
from starforge.sources.store import TableStore
from tests.hand_data import D, frame, hand_sources

DAYS = [dt.date(2020, 1, 1), dt.date(2021, 1, 1), dt.date(2022, 1, 1)]


def _members(spark, countries):
    return frame(spark, "members", ["user_id", "country"], list(countries.items()))


def test_a_value_that_returns_starts_a_new_version(spark, work_dir):
    store = TableStore(spark, work_dir)
    added = [
        extend_member_history(store, _members(spark, countries), day)
        for countries, day in zip([{1: "Peru", 2: None}, {1: None, 2: None}, {1: "Peru", 3: "Chad"}], DAYS)
    ]
    assert added == [2, 1, 2]
    assert extend_member_history(store, _members(spark, {1: "Peru", 3: "Chad"}), DAYS[2]) == 0
    with pytest.raises(ValueError):
        extend_member_history(store, _members(spark, {1: "Mali"}), DAYS[1])
    entries = [
        (1, 1, D(2019, 5, 5)), (1, 1, D(2019, 5, 5)), (2, 1, D(2021, 1, 1)), (3, 1, D(2020, 12, 31)), (4, 1, None),
        (5, 2, D(2030, 1, 1)), (6, 9, D(2020, 1, 1)), (7, None, D(2020, 1, 1)),
    ]
    diary = frame(spark, "diary_entries", ["diary_entry_id", "user_id", "watched_date"], entries)
    got = viewings_by_version(member_versions(store), diary).collect()
    assert {(r.user_id, r.valid_from): (r.valid_to, r.country, r.viewings) for r in got} == {
        (1, DAYS[0]): (DAYS[1], "Peru", 2), (1, DAYS[1]): (DAYS[2], None, 1), (1, DAYS[2]): (None, "Peru", 0),
        (2, DAYS[0]): (None, None, 1), (3, DAYS[2]): (None, "Chad", 0),
    }


def test_a_corrected_delivery_replaces_what_was_stored(spark, work_dir, monkeypatch):
    store, src = TableStore(spark, f"{work_dir}/wh"), hand_sources(spark)
    exports = f"{work_dir}/exports"
    load.full_load(store, src, DAYS[2], exports)
    entries = sorted(r.diary_entry_id for r in store.read("snapshot").collect())
    gone, rated = entries[0], entries[1]
    diary = src["diary_entries"].where(f"diary_entry_id != {gone}").selectExpr(
        "* except (rating)", f"if(diary_entry_id = {rated}, 0.5, rating) as rating"
    )
    corrected = src | {"diary_entries": diary.select(*src["diary_entries"].columns)}

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(load, "stored_snapshot_rows", stop)
        with pytest.raises(RuntimeError):
            synchronise(store, corrected, DAYS[2], exports)
    changes = {r.diary_entry_id: (r.change, r.changed_columns) for r in synchronise(store, corrected, DAYS[2], exports).collect()}
    assert changes[gone] == ("removed", []) and changes[rated][0] == "changed" and "rating" in changes[rated][1]
    for name in ("stage_watched", "dim_watched", "fact_diary", "snapshot"):
        assert store.read(name).where(f"diary_entry_id = {gone}").count() == 0
        assert len(store.folders(store.table_path(name))) == 1
    assert len(store.folders(exports)) == 1
    assert synchronise(store, corrected, DAYS[2]).count() == 0


def test_only_rows_that_may_differ_are_compared_whole(spark):
    before = spark.range(2000).selectExpr("id", "if(id % 7 = 0, NULL, id) AS a", "'x' AS b")
    after = before.where("id != 5").selectExpr("id", "if(id = 7, 7, a) AS a", "if(id = 9, '', b) AS b")
    old, new = rows_that_may_differ(before, after, "id", ["a", "b"])
    assert {r.id for r in old.collect()} == {5, 7, 9} and {r.id for r in new.collect()} == {7, 9}
