"""Bringing a loaded warehouse in line with a corrected delivery.

Ordinary loads keep stored rows for ever. Here every table gets a new version that holds what the
delivery alone gives, fill values and date ids included, so corrections arrive and withdrawn rows go.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans import load
from starforge.plans.warehouse import staging_tables
from starforge.sources.schemas import SNAPSHOT_COLUMNS
from starforge.sources.store import TableStore

# Bits of the filter that picks the entries to compare. It takes 8 MB, whatever the tables' size.
FILTER_BITS = 1 << 26

CHANGES = "snapshot_changes"
NEXT_SNAPSHOT = "next_snapshot"


def rows_that_may_differ(before: DataFrame, after: DataFrame, key: str, names: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both tables without most of the rows that are equal in them.

    Digests of the rows are compared, and each key whose digests differ sets one bit of a filter. Rows
    whose key meets a set bit stay, in both tables alike, so every row that differs does.
    """
    digest = F.unhex(F.md5(F.to_json(F.struct(*names))))
    pair = before.select(key, digest.alias("old")).join(after.select(key, digest.alias("new")), key, "full")
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    word, bit = F.floor(place / 64).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64({key}), 64) as int))")
    marks = pair.where(~F.col("old").eqNullSafe(F.col("new"))).groupBy(word).agg(F.bit_or(bit).alias("bits"))

    def marked(rows: DataFrame) -> DataFrame:
        found = rows.withColumn("word", word).join(F.broadcast(marks), "word")
        return found.where(F.col("bits").bitwiseAND(bit) != 0).select(*rows.columns)

    return marked(before), marked(after)


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per entry whose snapshot rows differ: added, removed, or changed in which columns.

    NULL equals only NULL, and a value replaced by an equal one is no change. Only rows that may differ
    are moved whole.
    """
    key = "diary_entry_id"
    names = [c for c, _ in SNAPSHOT_COLUMNS if c != key]
    before, after = rows_that_may_differ(before, after, key, names)
    pair = before.select(key, F.struct(*names).alias("old")).join(after.select(key, F.struct(*names).alias("new")), key, "full")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in names]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    columns = F.when(change == "changed", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    rows = pair.select(key, change.alias("change"), columns.alias("changed_columns"))
    return rows.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def synchronise(
    store: TableStore, src: dict[str, DataFrame], as_of: dt.date | str | None, export_folder: str | None = None
) -> DataFrame:
    """Replace every stored table by what ``src`` gives and return the changes of the snapshot.

    Readers see a table's old version until the new one is whole. The snapshot comes last, after its
    changes are stored: a run that stopped before can be repeated and reports the same ones. Old
    versions and exports that this run has written are removed; those of earlier runs stay for their
    owner to remove.
    """
    for name, rows in staging_tables(src).items():
        store.replace(name, rows)
    for name, (stage_name, clean) in load.cleaners(as_of).items():
        stage = store.read(stage_name)
        store.replace(name, clean(stage, stage))
    load.replace_fact(store, src["diary_entries"])
    store.replace(NEXT_SNAPSHOT, load.stored_snapshot_rows(store, store.read("fact_diary"), as_of))
    after = store.read(NEXT_SNAPSHOT)
    before = store.read("snapshot", after.schema)
    store.replace(CHANGES, snapshot_changes(before, after))
    store.replace("snapshot", after)
    store.remove(store.folders(store.table_path(NEXT_SNAPSHOT)))
    for name in [*load.STAGING, *load.WAREHOUSE, load.QUARANTINE, CHANGES]:
        store.drop_superseded(name)
    if export_folder is not None:
        load.replace_export(store, export_folder)
    return store.read(CHANGES)
