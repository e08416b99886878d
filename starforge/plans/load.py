"""Repeatable warehouse loads into a ``TableStore``.

Every step is insert-if-absent on the table's key, and the steps run in dependency order
(staging, dimensions, fact, snapshot, export). A first run builds everything; a run over
unchanged sources adds nothing; a run over a later delivery appends only new keys; and a
run restarted after a stop at any point completes the warehouse exactly as an
uninterrupted run would, because a half-written batch is never committed and every
committed step is skipped by key the second time.

Dimensions are cleaned from all stored staging rows, so the statistics of a later run
cover every delivery so far, while stored dimension rows keep their first-seen values.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.skew import hot_keys, hot_keys_by_column
from starforge.plans import dimensions as dims
from starforge.plans import fact as facts
from starforge.plans import staging
from starforge.plans.snapshot import build_snapshot
from starforge.plans.warehouse import REPORT_DATE, staging_tables
from starforge.sources.csv import write_csv
from starforge.sources.schemas import WAREHOUSE_KEYS, WAREHOUSE_SCHEMAS
from starforge.sources.store import TableStore

STAGING = ["stage_member", "stage_film", "stage_cast", "stage_watched", "stage_date"]
DIMENSIONS = ["dim_member", "dim_film", "dim_cast", "dim_watched", "dim_date"]
WAREHOUSE = DIMENSIONS + ["fact_diary", "snapshot"]
QUARANTINE = "fact_quarantine"

DATE_SCHEMA = WAREHOUSE_SCHEMAS["dim_date"]


def extend_dates(store: TableStore, name: str, dates: DataFrame, tag: str | None = None) -> int:
    """Append dates not yet stored, numbered after the stored maximum in date order.

    Stored ids never change, so facts keyed to them stay valid. ``dates`` is a one-column
    frame named ``date``; NULLs and repeats are ignored.
    """
    fresh = dates.select("date").where(F.col("date").isNotNull()).distinct()
    top = 0
    if store.exists(name):
        stored = store.read(name, DATE_SCHEMA)
        top = stored.agg(F.max("date_id")).first()[0] or 0
        fresh = fresh.join(stored.select("date"), "date", "left_anti")
    store.append(name, staging.date_rows(fresh, start=top + 1), tag)
    return store.count_last(name)


def write_staging(store: TableStore, src: dict[str, DataFrame], tag: str | None = None) -> dict[str, int]:
    """Store the five uncleaned staging dimensions; later runs append only new keys."""
    stage = staging_tables(src)
    added = {}
    for name in STAGING[:-1]:
        added[name] = store.append_new_keys(
            name, stage[name], [WAREHOUSE_KEYS[name]], tag, unique=name == "stage_watched"
        )
    added["stage_date"] = extend_dates(
        store, "stage_date", staging.observed_dates(src["watch_log"]), tag
    )
    return added


# Cleans the first rows with statistics over the second ones.
Cleaner = Callable[[DataFrame, DataFrame], DataFrame]


def cleaners(as_of: dt.date | str | None) -> dict[str, tuple[str, Cleaner]]:
    return {
        "dim_member": ("stage_member", lambda s, all_rows: dims.clean_member(s, as_of, all_rows)[0]),
        "dim_film": ("stage_film", lambda s, all_rows: dims.clean_film(s, all_rows)[0]),
        # A name's gender comes from its first occurrence, which may be in a stored film's cast.
        "dim_cast": ("stage_cast", lambda s, all_rows: dims.clean_cast(all_rows)[0]),
        "dim_watched": ("stage_watched", lambda s, all_rows: dims.clean_watched(s, all_rows)[0]),
        "dim_date": ("stage_date", lambda s, all_rows: s),
    }


def load_dimension(
    store: TableStore, name: str, as_of: dt.date | str | None, tag: str | None = None
) -> int:
    """Clean the staging rows whose key is not stored, with statistics over all, and append them."""
    stage_name, clean = cleaners(as_of)[name]
    key, stage = WAREHOUSE_KEYS[name], store.read(stage_name)
    if name == "dim_cast" or not store.exists(name):
        return store.append_new_keys(name, clean(stage, stage), [key], tag, unique=True)
    stored = store.read(name).select(key)
    fresh = stage.join(stored, key, "left_anti").select(*stage.columns)
    store.append(name, clean(fresh, stage), tag)
    return store.count_last(name)


def fact_tables(store: TableStore, diary_entries: DataFrame, only_new: bool) -> dict[str, DataFrame]:
    """Rows for the fact and for its quarantine; with ``only_new`` those whose entry isn't stored there.

    Copies of an entry are exact, so entries with and without a film are parted first: each table's
    shuffles then move only the columns it holds. Stored entries are left out before their members
    are looked up.
    """
    members, dates = store.read("stage_member").select("user_id"), store.read("dim_date")
    hot = hot_keys(diary_entries, "user_id")
    film = F.col("film_id")
    out = {}
    for name, part, rows in [
        ("fact_diary", film.isNotNull(), facts.fact_rows), (QUARANTINE, film.isNull(), facts.quarantine_rows)
    ]:
        entries = diary_entries.where(part)
        if only_new and store.exists(name):
            stored = store.read(name).select("diary_entry_id")
            entries = facts.distinct_entries(entries).join(stored, "diary_entry_id", "left_anti")
        else:
            entries = facts.entries_by_member(entries, hot)
        out[name] = rows(facts.classify_entries(entries, members, dates, hot))
    return out


def load_fact(
    store: TableStore, diary_entries: DataFrame, tag: str | None = None
) -> dict[str, int]:
    """Append new qualifying entries to the fact and entries without a film to quarantine."""
    added = {}
    for name, rows in fact_tables(store, diary_entries, only_new=True).items():
        store.append(name, rows, tag)
        added[name] = store.count_last(name)
    return added


def replace_fact(store: TableStore, diary_entries: DataFrame) -> None:
    """Replace the fact and its quarantine by what ``diary_entries`` alone give."""
    for name, rows in fact_tables(store, diary_entries, only_new=False).items():
        store.replace(name, rows)


def stored_snapshot_rows(store: TableStore, fact: DataFrame, as_of) -> DataFrame:
    """Snapshot rows for ``fact`` from the stored dimensions.

    Hot keys are found on the stored fact (a two-column Parquet scan).
    """
    hot = hot_keys_by_column(store.read("fact_diary"), ["user_id", "film_id"])
    return build_snapshot(
        fact,
        store.read("dim_member"), store.read("dim_film"), store.read("dim_cast"),
        store.read("dim_watched"), store.read("dim_date"), as_of,
        hot["user_id"], hot["film_id"],
    )


def load_snapshot(store: TableStore, as_of: dt.date | str | None, tag: str | None = None) -> int:
    """Append snapshot rows for stored fact rows the snapshot lacks.

    Only the missing fact rows enter the star join; stored snapshot rows keep the ages and
    groups of the run that wrote them.
    """
    fact = store.read("fact_diary")
    if store.exists("snapshot"):
        fact = fact.join(store.read("snapshot").select("diary_entry_id"), "diary_entry_id",
                         "left_anti")
    store.append("snapshot", stored_snapshot_rows(store, fact, as_of), tag)
    return store.count_last("snapshot")


def export_snapshot(store: TableStore, folder: str, single_file: bool = False) -> str:
    """Write the snapshot as CSV to a new folder inside ``folder`` and return its path.

    Earlier exports stay as they are, so a load can be repeated, or restarted after a stop
    during its export, with the same ``folder``. Names sort by time; a finished export holds
    the marker ``_SUCCESS``.
    """
    name = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    path = store.wrote(f"{folder.rstrip('/')}/{name}")
    return write_csv(store.read("snapshot"), path, single_file)


def replace_export(store: TableStore, folder: str) -> tuple[str, list[str]]:
    """Export the snapshot, then remove the earlier exports in ``folder`` that this run has written.

    Returns the new export and those of other runs, which their owner may remove. Until the new one
    is whole, the old ones stay.
    """
    earlier = store.folders(folder)
    return export_snapshot(store, folder), store.remove(earlier)


def load_star(
    store: TableStore,
    src: dict[str, DataFrame],
    as_of: dt.date | str | None = REPORT_DATE,
    after_step: Callable[[str], None] | None = None,
    tag: str | None = None,
) -> dict[str, int]:
    """The steps of a load that come before the snapshot: staging, dimensions and fact."""
    done = after_step or (lambda step: None)
    added = write_staging(store, src, tag)
    done("staging")
    for name in DIMENSIONS:
        added[name] = load_dimension(store, name, as_of, tag)
        done(name)
    added.update(load_fact(store, src["diary_entries"], tag))
    done("fact_diary")
    return added


def full_load(
    store: TableStore,
    src: dict[str, DataFrame],
    as_of: dt.date | str | None = REPORT_DATE,
    export_folder: str | None = None,
    after_step: Callable[[str], None] | None = None,
    tag: str | None = None,
) -> dict[str, int]:
    """Run every step in order; returns rows added per table.

    ``tag`` marks the batches that this load adds.

    ``after_step`` is called with each finished step's name (progress reporting, or a
    drill that stops the load part way).
    """
    done = after_step or (lambda step: None)
    added = load_star(store, src, as_of, after_step, tag)
    added["snapshot"] = load_snapshot(store, as_of, tag)
    done("snapshot")
    if export_folder is not None:
        export_snapshot(store, export_folder)
        done("export")
    return added


def table_counts(store: TableStore, names: list[str] | None = None) -> dict[str, int]:
    return {name: store.count(name) for name in (names or WAREHOUSE)}
