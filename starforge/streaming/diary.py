"""Streamed diary and watch-log deliveries.

Progress is saved in a checkpoint folder, so a restarted query resumes where it stopped.
Re-delivered copies are dropped by streaming de-duplication on the entry id, whose state
lives in the state store (RocksDB-backed when the session says so) partitioned across
shuffle partitions, so it scales with the number of distinct entries, not with one task.
Writes into the ``TableStore`` happen in ``foreachBatch`` and only append keys that aren't
stored: a batch replayed after a failure adds no row twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.operators.skew import hot_keys_by_column
from starforge.plans import fact as facts
from starforge.plans import staging
from starforge.plans.snapshot import build_snapshot
from starforge.sources.schemas import SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS
from starforge.sources.store import TableStore


def read_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``<folder>/<table>.parquet`` as a stream with the table's declared schema.

    The table may be one file or a folder in which part files arrive.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern the path may name a file; a plain path would have to be a folder.
    return reader.parquet(f"{folder}/{table}.parque[t]")


def _run(query: StreamingQuery, until_done: bool) -> StreamingQuery:
    if until_done:
        query.awaitTermination()
    return query


def dedupe_diary(
    stream: DataFrame, output: str, checkpoint: str, until_done: bool = True
) -> StreamingQuery:
    """Land each diary entry once, however late a copy arrives (file sink, exactly-once)."""
    query = (
        stream.dropDuplicates(["diary_entry_id"])
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, until_done)


def _classified(batch: DataFrame, store: TableStore) -> DataFrame:
    """A micro-batch's entries with their date id and reason, against stored tables."""
    return facts.classify_entries(
        batch, store.read("stage_member").select("user_id"), store.read("dim_date")
    )


def append_fact_stream(
    stream: DataFrame, store: TableStore, checkpoint: str, until_done: bool = True
) -> StreamingQuery:
    """Append new fact rows (and NULL-film entries to quarantine) per micro-batch.

    The member and date tables must already be stored; they are read as static sides.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        classified = _classified(batch, store)
        # A restart may repeat a batch after a stop between the writes, and a batch load may
        # have stored some entries before; each table takes only the keys it lacks.
        store.append_new_keys("fact_quarantine", facts.quarantine_rows(classified), ["diary_entry_id"], unique=True)
        store.append_new_keys("fact_diary", facts.fact_rows(classified), ["diary_entry_id"], unique=True)
        batch.unpersist()

    query = (
        stream.dropDuplicates(["diary_entry_id"]).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, until_done)


def append_snapshot_stream(
    stream: DataFrame,
    store: TableStore,
    checkpoint: str,
    as_of: dt.date | str | None,
    until_done: bool = True,
) -> StreamingQuery:
    """Join each micro-batch's new fact rows to the stored dimensions and append them."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        fact = facts.fact_rows(_classified(batch, store)).persist()
        hot = hot_keys_by_column(fact, ["user_id", "film_id"])
        rows = build_snapshot(
            fact,
            store.read("dim_member"), store.read("dim_film"), store.read("dim_cast"),
            store.read("dim_watched"), store.read("dim_date"), as_of, hot["user_id"], hot["film_id"],
        )
        # The stream holds each entry once, and every dimension has one row per key.
        store.append_new_keys("snapshot", rows, ["diary_entry_id"], unique=True)
        fact.unpersist()
        batch.unpersist()

    query = (
        stream.dropDuplicates(["diary_entry_id"]).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, until_done)


def grow_date_dimension(
    stream: DataFrame, store: TableStore, checkpoint: str, until_done: bool = True,
    name: str = "dim_date",
) -> StreamingQuery:
    """Append each micro-batch's new watch dates, numbered after the stored maximum.

    The stored dimension is the state: it has one row per calendar day, so reading its
    dates and maximum id per batch is cheap, and stored ids never change.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = store.read(name, WAREHOUSE_SCHEMAS["dim_date"])
        top = stored.agg(F.max("date_id")).first()[0] or 0
        fresh = (
            staging.observed_dates(batch)
            .join(stored.select("date"), "date", "left_anti")
        )
        store.append(name, staging.date_rows(fresh, start=top + 1))

    query = (
        stream.select("watch_date").writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, until_done)
