"""Loads that run again and again into one warehouse, each as a numbered run.

A viewing enters the warehouse with the first run that has all it must match: its member, its film
with cast, and its date. Every batch a run adds carries the run's number, so each stored row tells
when it came. The table ``loads`` records finished runs with the rows they added; a run that stopped
part way isn't in it, and the next one goes on under the same number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans import load
from starforge.sources.store import TableStore

LOADS = "loads"
LOADS_SCHEMA = "run int, table_name string, rows_added bigint"


def next_run(store: TableStore) -> int:
    """One more than the last finished run."""
    if not store.exists(LOADS):
        return 1
    return store.read(LOADS).agg(F.max("run")).first()[0] + 1


def scheduled_load(
    store: TableStore, src: dict[str, DataFrame], as_of: dt.date | str | None, export_folder: str | None = None
) -> dict[str, int]:
    """Load a delivery as the next run; returns the rows added per table.

    Staging, dimensions, fact and snapshot keep their stored rows and get those that are new. The
    text export is replaced by one of the whole snapshot.
    """
    run = next_run(store)
    added = load.full_load(store, src, as_of, tag=f"run{run}")
    if export_folder is not None:
        load.replace_export(store, export_folder)
    record = [(run, name, rows) for name, rows in added.items()]
    store.append(LOADS, store.spark.createDataFrame(record, LOADS_SCHEMA))
    return added


def with_run(store: TableStore, name: str) -> DataFrame:
    """A stored table with ``loaded_run``, the number of the run that added each row.

    Rows of a batch without a number have NULL; so have all rows of a table that was replaced since.
    """
    run = F.regexp_extract("_metadata.file_path", r"/v\d{6}-b\d{6}-run(\d+)-[^/]*/[^/]*$", 1)
    return store.read(name).select("*", F.when(run != "", run.cast("int")).alias("loaded_run"))
