"""Random shards of a table by a two-pass external shuffle.

Pass one stores every record once with a seeded hash of its row number. Pass two scatters the
records by that hash into buckets that fit in memory, puts each bucket into a random order
with a Fisher-Yates shuffle, and deals the whole sequence out to the shards in turn. The hash
is of the row, not of a key, so a third of all rows may share one key or one text and the
buckets still come out even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.frames import shuffle_partitions, stored, without

# Text bytes that one bucket may hold; a task keeps a few buckets in memory at a time.
BUCKET_BYTES = 16 << 20


def shuffle_into_shards(
    records: DataFrame,
    shards: int,
    seed: int = 17,
    size_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Every record with its ``shard`` (0 to ``shards`` - 1) and its ``slot`` there.

    Shards differ by at most one row, and slots count from 0 without gaps. ``size_column`` is
    the text or binary column that dominates a record's size. NULLs, repeated rows and empty
    texts are records like any other; an empty table gives an empty result. Input columns
    named ``shard`` or ``slot`` are replaced.
    """
    records = without(records, ["shard", "slot"])
    scattered = stored(
        records.select(
            F.struct(*[records[c] for c in records.columns]).alias("record"),
            F.xxhash64(F.lit(seed), F.monotonically_increasing_id()).alias("draw"),
        ),
        "scattered",
    )
    size = F.coalesce(F.octet_length(F.col("record").getField(size_column)), F.lit(0))
    total = scattered.agg(F.sum(size.cast("long"))).first()[0] or 0
    buckets = max(-(-total // bucket_bytes), shuffle_partitions(records))
    dealt = scattered.withColumn("bucket", F.pmod("draw", F.lit(buckets)))

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")).select(
        "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")
    )
    shuffled = (
        dealt.repartition(buckets, "bucket")
        .sortWithinPartitions("bucket", "draw")
        .groupBy("bucket")
        .agg(F.shuffle(F.collect_list("record"), seed).alias("records"))
    )
    place = F.col("start") + F.col("at")
    return (
        shuffled.join(starts, "bucket")
        .select("start", F.posexplode("records").alias("at", "record"))
        .select(
            "record.*",
            F.pmod(place, F.lit(shards)).cast("int").alias("shard"),
            F.floor(place / shards).alias("slot"),
        )
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the records as Parquet, one sub-folder ``shard=N`` per shard."""
    sharded.write.partitionBy("shard").parquet(folder)
