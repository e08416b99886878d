"""Numbered loads into one lasting warehouse, and erasing members from it."""

import datetime as dt
import gzip
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starforge.plans import load
from starforge.plans.erasure import erase_members
from starforge.plans.schedule import scheduled_load, with_run
from starforge.sources import store as stores
from starforge.sources.store import TableStore
from tests.hand_data import D, hand_sources

AS_OF = dt.date(2024, 6, 15)


def test_viewings_enter_with_the_load_that_completes_them(spark, work_dir):
    """Member 3 arrives late, film 12 with its cast too, and the date of entry 104 last of all."""
    store, exports = TableStore(spark, f"{work_dir}/wh"), f"{work_dir}/exports"
    full = hand_sources(spark, {"watch_log": [(5, D(2022, 2, 2))]})
    first = hand_sources(spark)
    first["members"] = full["members"].where("user_id != 3")
    first["films"] = full["films"].where("film_id != 12")
    first["credits"] = full["credits"].where("film_id != 12")
    second = full | {"watch_log": first["watch_log"]}
    for delivery in (first, second, full):
        scheduled_load(store, delivery, AS_OF, exports)
    entries = {r.diary_entry_id: r.loaded_run for r in with_run(store, "snapshot").collect()}
    assert entries == {100: 1, 101: 1, 102: 2, 104: 3}
    assert set(scheduled_load(store, full, AS_OF, exports).values()) == {0}
    assert len(list(Path(exports).iterdir())) == 1
    assert {r.run for r in store.read("loads").collect()} == {1, 2, 3, 4}


def test_a_stopped_load_goes_on_under_its_number(spark, work_dir, monkeypatch):
    store = TableStore(spark, work_dir)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(load, "load_snapshot", stop)
        with pytest.raises(RuntimeError):
            scheduled_load(store, hand_sources(spark), AS_OF)
    scheduled_load(store, hand_sources(spark), AS_OF)
    assert {r.loaded_run for r in with_run(store, "snapshot").collect()} == {1}


# An id that can't turn up by chance, so that text files can be searched for it.
MEMBER, ENTRIES = 918273645, [827364591, 827364592]


def _warehouse(spark, work_dir):
    src = hand_sources(spark, {
        "members": [(MEMBER, f"{MEMBER}@example.com", D(1990, 1, 1), "Male", "US", "CA", D(2020, 1, 1), False)],
        "diary_entries": [
            (ENTRIES[0], MEMBER, 10, D(2021, 1, 1), None, True, True),
            (ENTRIES[1], MEMBER, None, D(2021, 1, 1), None, True, True),
        ],
    })
    store = TableStore(spark, f"{work_dir}/{uuid.uuid4().hex}")
    load.full_load(store, src, AS_OF, f"{store.root}/export")
    return store, src


def _files_with_erased_rows(root: str) -> list[str]:
    found = []
    for path in Path(root).rglob("*"):
        if path.suffix == ".parquet":
            values = {v for c in pq.read_table(path).columns for v in c.to_pylist() if isinstance(v, int)}
            if values & {MEMBER, *ENTRIES}:
                found.append(str(path))
        elif path.name.endswith(".csv.gz") and any(str(n) in gzip.open(path, "rt").read() for n in (MEMBER, *ENTRIES)):
            found.append(str(path))
    return found


def _rest(store):
    names = [*load.STAGING, *load.WAREHOUSE, load.QUARANTINE]
    return {n: sorted(map(str, store.read(n).collect())) for n in names}


def test_no_file_holds_an_erased_member_and_all_else_stays(spark, work_dir):
    store, src = _warehouse(spark, work_dir)
    assert len(_files_with_erased_rows(store.root)) >= 7
    gone = [str(n) for n in (MEMBER, *ENTRIES)]
    before = {n: [r for r in rows if not any(g in r for g in gone)] for n, rows in _rest(store).items()}
    requested = spark.createDataFrame([(MEMBER,), (MEMBER,), (None,), (555,)], "user_id long")
    done = erase_members(store, requested, src["diary_entries"], f"{store.root}/export")
    assert done.left == [] and _files_with_erased_rows(store.root) == []
    assert _rest(store) == before
    assert done.rows["dim_watched"] == (8, 6) and done.rows[load.QUARANTINE] == (1, 0)
    versions = store.batches("snapshot")
    again = erase_members(store, requested, src["diary_entries"], f"{store.root}/export")
    assert all(a == b for a, b in again.rows.values()) and store.batches("snapshot") == versions


def test_a_stopped_erasure_can_be_finished_after_the_source_forgot_the_member(spark, work_dir, monkeypatch):
    store, src = _warehouse(spark, work_dir)
    requested = spark.createDataFrame([(MEMBER,)], "user_id long")
    replace = store.replace

    def stop_at_snapshot(name, df):
        if name == "snapshot":
            raise RuntimeError("stopped")
        return replace(name, df)

    monkeypatch.setattr(store, "replace", stop_at_snapshot)
    with pytest.raises(RuntimeError):
        erase_members(store, requested, src["diary_entries"], f"{store.root}/export")
    monkeypatch.setattr(store, "replace", replace)
    erase_members(store, requested, src["diary_entries"].where(f"user_id != {MEMBER}"), f"{store.root}/export")
    assert _files_with_erased_rows(store.root) == []


def test_folders_of_other_runs_are_named_but_not_removed(spark, work_dir, monkeypatch):
    store, src = _warehouse(spark, work_dir)
    monkeypatch.setattr(stores, "_written", set())
    done = erase_members(store, spark.createDataFrame([(MEMBER,)], "user_id long"), src["diary_entries"])
    assert done.left and all(Path(p).exists() for p in done.left)
