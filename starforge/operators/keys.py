"""Surrogate keys, identity keys and insert-if-absent."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(
    df: DataFrame, order: str, name: str, start: int | Column = 1
) -> DataFrame:
    """Number rows 0, 1, 2, ... plus ``start`` in ``order`` without gaps.

    A global order runs in one task, so this is meant for dimensions with a natural size
    bound such as one row per calendar day.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    w = Window.orderBy(order)
    return df.withColumn(name, (F.row_number().over(w) - 1 + start_col).cast("long"))


# Rows that one task de-duplicates in memory, and those it may get before rows are dealt to more than MANY_PARTS.
ROWS_PER_TASK = 500_000
MOST_ROWS_PER_TASK = 2_000_000

# Up to this many parts, a task that deals out rows writes each to its part's file at once. For more, it
# first sorts all rows of its file split in memory, or spills them.
MANY_PARTS = 200


def parts_for(rows: int, session_parts: int) -> int:
    """How many parts ``rows`` are dealt to, so that neither dealing nor de-duplicating fills a task's memory."""
    parts = max(session_parts, math.ceil(rows / ROWS_PER_TASK))
    return min(parts, max(MANY_PARTS, math.ceil(rows / MOST_ROWS_PER_TASK)))


def one_per_key(table: DataFrame, key: str, dealt_by: list[str] | None = None) -> DataFrame:
    """One row per ``key`` (any one of equal keys) of a stored table in which few keys repeat.

    Combining rows before the shuffle would hold nearly all rows of a file in memory and save
    nothing, so they are dealt out first, to more tasks the more rows the table has. If rows of equal
    keys are copies, they can be dealt out by other columns, which a later join then needs not do.
    """
    by = dealt_by or [key]
    session_parts = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    dealt = table.repartition(parts_for(table.count(), session_parts), *by)
    return dealt.dropDuplicates(list(dict.fromkeys([*by, key])))


def new_keys_only(
    batch: DataFrame, stored_keys: DataFrame, key: list[str], unique: bool = False
) -> DataFrame:
    """Rows of ``batch`` whose key is not stored, one row per key (any one of equal keys).

    This is insert-if-absent: stored rows always win, and among new rows that share a key
    one is kept. The de-duplication is a map-side-combined aggregation, left out if the batch is
    ``unique`` by its key; the anti join reads only the key columns of the stored table.
    """
    fresh = batch if unique else batch.dropDuplicates(key)
    return fresh.join(stored_keys.select(*key), on=key, how="left_anti")


# Identity keys: rows that arrived without one get m+1..m+k. The null-keyed rows are
# first collapsed into distinct rows with a multiplicity, so a group of identical copies
# is one row; distinct rows are spread over hash buckets and numbered inside their bucket.
# Only the per-bucket totals (one row per bucket) are put in a global order.
IDENTITY_CHUNK = 100_000


def assign_identity(df: DataFrame, key: str, buckets: int | None = None) -> DataFrame:
    """Give rows with a NULL ``key`` unique new keys above the largest existing one.

    Rows that have a key keep it. The assignment is deterministic for the same input, so a
    task that is recomputed after an executor loss hands out the same ids. ``buckets``
    defaults to the session's shuffle partition count.
    """
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    other = [c for c in df.columns if c != key]
    top = df.agg(F.max(key)).first()[0] or 0
    missing = df.where(F.col(key).isNull())
    distinct = (
        missing.groupBy(*other)
        .agg(F.count(F.lit(1)).alias("_mult"))
        .withColumn("_h", F.xxhash64(*[F.col(c) for c in other]))
        .withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    )
    inner = Window.partitionBy("_b").orderBy("_h", *other)
    distinct = distinct.withColumn(
        "_in_bucket",
        F.sum("_mult").over(inner.rowsBetween(Window.unboundedPreceding, -1)),
    ).fillna({"_in_bucket": 0})
    totals = distinct.groupBy("_b").agg(F.sum("_mult").alias("_tot"))
    offsets = totals.withColumn(
        "_base",
        F.coalesce(
            F.sum("_tot").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_b", "_base")
    numbered = (
        distinct.join(F.broadcast(offsets), "_b")
        .withColumn("_first", F.lit(top) + F.col("_base") + F.col("_in_bucket") + 1)
    )
    # Split a large multiplicity into chunks so that no single task expands a hot group.
    chunks = numbered.withColumn(
        "_c", F.explode(F.sequence(F.lit(0), F.floor((F.col("_mult") - 1) / IDENTITY_CHUNK)))
    ).withColumn("_start", F.col("_first") + F.col("_c") * IDENTITY_CHUNK).withColumn(
        "_len", F.least(F.lit(IDENTITY_CHUNK), F.col("_mult") - F.col("_c") * IDENTITY_CHUNK)
    )
    spread = chunks.repartition("_h", "_c")
    filled = spread.select(
        F.explode(
            F.sequence(F.col("_start"), F.col("_start") + F.col("_len") - 1)
        ).alias(key),
        *other,
    )
    return df.where(F.col(key).isNotNull()).unionByName(filled.select(*df.columns))
