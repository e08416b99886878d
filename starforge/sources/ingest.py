"""Validated ingest: declared schemas, exact copies collapsed, bad keys quarantined.

Per table: rows are read with the declared schema (a type change fails before any data is
read), each row with a missing key part or a key shared with a different row is set aside with
a reason, and exact copies are collapsed into one row with a multiplicity (a map-side-combined
aggregation over all columns). Kept rows and quarantined rows are written as tables, whose sizes
give the counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.catalog import read_table
from starforge.sources.schemas import PRIMARY_KEYS

# Tables whose key may arrive empty, to be assigned later as an identity.
IDENTITY_KEYED = {"subscriptions"}

NULL_KEY = "null_key"
CONFLICTING_KEY = "conflicting_key"


def conflicting_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """The keys that different rows share.

    Rows are compared by a 64-bit hash, which also covers where they hold NULL, so that only keys
    and hashes are shuffled, combined per task.
    """
    gaps = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    digest = F.xxhash64(gaps, *df.columns)
    per_key = df.dropna(subset=key).select(*key, digest.alias("_d")).groupBy(*key)
    return per_key.agg(F.min("_d").alias("_a"), F.max("_d").alias("_b")).where("_a <> _b").select(*key)


def classify_rows(
    df: DataFrame, key: list[str], key_may_be_null: bool = False, conflicts: DataFrame | None = None
) -> DataFrame:
    """Distinct rows with ``_copies`` (multiplicity) and ``_reason`` (NULL when kept).

    The reason is found before copies are collapsed, so a reader of one kind of rows shuffles no
    others. ``conflicts`` are the table's ``conflicting_keys``, if they are stored.
    """
    shared = (conflicting_keys(df, key) if conflicts is None else conflicts).withColumn("_shared", F.lit(True))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    reason = F.when(F.col("_shared"), F.lit(CONFLICTING_KEY))
    if not key_may_be_null:
        reason = F.when(any_null, F.lit(NULL_KEY)).otherwise(reason)
    checked = df.join(shared, key, "left").select(*df.columns, reason.alias("_reason"))
    return checked.groupBy(*df.columns, "_reason").agg(F.count(F.lit(1)).alias("_copies"))


def ingest_table(
    spark: SparkSession, source_dir: str, table: str, out_dir: str
) -> DataFrame:
    """Write ``<out_dir>/validated/<table>`` and ``<out_dir>/quarantine/<table>``.

    Returns a one-row DataFrame of counts (read, copies dropped, quarantined, kept). The keys shared
    by different rows are few and stored first, in ``<out_dir>/conflicts/<table>``: Spark then knows
    their size and doesn't shuffle the table to find their rows.
    """
    df, key = read_table(spark, source_dir, table, validate=True), list(PRIMARY_KEYS[table])
    validated, quarantine, shared = (f"{out_dir}/{part}/{table}" for part in ("validated", "quarantine", "conflicts"))
    conflicts = conflicting_keys(df, key)
    conflicts.write.mode("errorifexists").parquet(shared)
    rows = classify_rows(df, key, table in IDENTITY_KEYED, spark.read.schema(conflicts.schema).parquet(shared))
    rows.where(F.col("_reason").isNull()).select(*df.columns).write.mode("errorifexists").parquet(validated)
    rows.where(F.col("_reason").isNotNull()).select(
        F.lit(table).alias("table_name"),
        F.col("_reason").alias("reason"),
        F.col("_copies").alias("copies"),
        F.to_json(F.struct(*df.columns)).alias("row"),
    ).write.mode("errorifexists").parquet(quarantine)
    # Counts of plain files come from their footers.
    read, kept, bad = df.count(), *(spark.read.parquet(path).count() for path in (validated, quarantine))
    return spark.createDataFrame(
        [(table, read, read - kept - bad, bad, kept)],
        "table_name string, rows_read long, copies_dropped long, rows_quarantined long, rows_kept long",
    )


def ingest_sources(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    counts = [ingest_table(spark, source_dir, t, out_dir) for t in PRIMARY_KEYS]
    return reduce(lambda a, b: a.unionByName(b), counts)
