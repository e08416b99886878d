"""Recomputing derived columns of stored dimensions as new table versions."""

from __future__ import annotations

import datetime as dt

from starforge.plans.dimensions import with_age_group, with_runtime_category, with_women_led
from starforge.sources.store import TableStore

DERIVED = {
    "dim_member": ("age_group", lambda df, as_of: with_age_group(df, as_of)),
    "dim_film": ("runtime_category", lambda df, as_of: with_runtime_category(df)),
    "dim_cast": ("women_led", lambda df, as_of: with_women_led(df)),
}


def refresh_derived(
    store: TableStore, as_of: dt.date | str | None, tables: list[str] | None = None
) -> dict[str, bool]:
    """Add each derived column if absent and recompute it in every stored row.

    The table is rewritten as a new version (Parquet files are immutable); readers switch
    when that version commits, and no other column changes. Returns, per table, whether
    the column had to be added. The snapshot is not touched: its values stay frozen.
    """
    added = {}
    for name in tables or list(DERIVED):
        if not store.exists(name):
            continue
        column, derive = DERIVED[name]
        current = store.read(name)
        added[name] = column not in current.columns
        store.replace(name, derive(current, as_of))
    return added
