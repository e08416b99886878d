"""Erasing members who asked to be forgotten from a loaded warehouse.

Loads only ever add rows; this is the one job that takes some away. All rows of the members and of
their diary entries go, from staging, dimensions, fact, snapshot, quarantine and text export. Every
table is written once more without them, as a new version, and the old version is removed.

The steps can be repeated after a stop at any point. Tables that name no member come first: the fact,
the quarantine and the snapshot still tell whose entries theirs were until the end, even where the
source has forgotten them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.skew import hot_keys, split_join
from starforge.plans import load
from starforge.sources.store import TableStore

# Tables with rows of single members or diary entries, and the key by which these are found.
BY_ENTRY = {"stage_watched": "diary_entry_id", "dim_watched": "diary_entry_id"}
BY_MEMBER = {
    "stage_member": "user_id", "dim_member": "user_id",
    load.QUARANTINE: "user_id", "snapshot": "user_id", "fact_diary": "user_id",
}
# Hold the requested members and their entries while they are erased: small tables whose size Spark
# knows, so that the large ones needn't be shuffled.
ASKED, THEIRS = "erased_members", "erased_entries"


@dataclass
class Erasure:
    """Rows before and after, per table, and folders of earlier runs that still hold erased rows."""

    rows: dict[str, tuple[int, int]] = field(default_factory=dict)
    left: list[str] = field(default_factory=list)


def entries_of(store: TableStore, members: DataFrame, diary_entries: DataFrame, hot: list | None = None) -> DataFrame:
    """The ids of all diary entries of ``members``, in the source or in a stored table.

    ``hot`` lists the most active members, if they are known.
    """
    known = [diary_entries] + [store.read(n) for n in (load.QUARANTINE, "snapshot", "fact_diary") if store.exists(n)]
    found = known[0].select("diary_entry_id", "user_id")
    for more in known[1:]:
        found = found.unionByName(more.select("diary_entry_id", "user_id"))
    return split_join(found, members, "user_id", "left_semi", hot=hot).select("diary_entry_id").distinct()


def erase_members(
    store: TableStore, requested: DataFrame, diary_entries: DataFrame, export_folder: str | None = None
) -> Erasure:
    """Erase the members whose ``user_id`` is in ``requested``, and all that they logged.

    Other rows keep their values, fills included. A NULL id asks for nothing. A table without such
    rows isn't written again, so a second erasure changes nothing. Only folders that this run has
    written are removed; ``left`` names those of earlier runs, which the warehouse's owner must remove
    to finish the erasure. Members who stay in the source come back with the next load.
    """
    members = requested.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    members = store.read_paths([store.replace(ASKED, members)])
    # Few rows share an entry id, so only members can be hot.
    hot = {"user_id": hot_keys(diary_entries, "user_id"), "diary_entry_id": []}
    entries = store.read_paths([store.replace(THEIRS, entries_of(store, members, diary_entries, hot["user_id"]))])
    done = Erasure()
    for name, key in {**BY_ENTRY, **BY_MEMBER}.items():
        if not store.exists(name):
            continue
        stored, gone = store.read(name), entries if key == "diary_entry_id" else members
        before = after = stored.count()
        if split_join(stored.select(key), gone, key, "left_semi", hot=hot[key]).head(1):
            kept = split_join(stored, gone, key, "left_anti", hot=hot[key]).select(*stored.columns)
            store.replace(name, kept)
            after = store.count(name)
        done.rows[name] = before, after
        done.left += store.drop_superseded(name)
    # What a load that stopped part way has left.
    for name in (ASKED, THEIRS):
        done.left += store.remove(store.folders(store.table_path(name)))
    if export_folder is not None:
        done.left += load.replace_export(store, export_folder)[1]
    return done
