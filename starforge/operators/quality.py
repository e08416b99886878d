"""Constraint checks as Spark jobs: keys, uniqueness, references, required values, defaults.

Parquet tables do not enforce keys, so each declared constraint becomes a query that
returns the violating values. Every check pre-aggregates (``groupBy(key).count()``) before
it shuffles or joins, so a value held by a third of all rows costs one partial-aggregate
row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import key_text


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Rows with a NULL key part (one summary row) and keys held by two or more rows."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    nulls = df.agg(F.count_if(any_null).alias("rows")).where(F.col("rows") > 0).select(
        F.lit(table).alias("table_name"), F.lit("null_key").alias("problem"),
        F.lit(None).cast("string").alias("key_value"), "rows",
    )
    dups = (
        df.where(~any_null).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(
            F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("problem"),
            key_text([F.col(k) for k in key]).alias("key_value"), "rows",
        )
    )
    return nulls.unionByName(dups)


def unique_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values held by two or more rows; NULLs never clash."""
    return (
        df.where(F.col(column).isNotNull()).groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        .select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"), "rows",
        )
    )


def foreign_key_orphans(
    child: DataFrame, child_table: str, column: str,
    parent: DataFrame, parent_table: str, parent_key: str,
) -> DataFrame:
    """Non-NULL child values with no parent row, with how many child rows hold each.

    The child column is aggregated to distinct values first, so the anti join moves one row
    per value however skewed the references are.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    keys = parent.select(F.col(parent_key).alias("value")).where(F.col("value").isNotNull())
    return values.join(keys.distinct(), "value", "left_anti").select(
        F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"),
        F.lit(parent_table).alias("parent_table"),
        F.col("value").cast("long").alias("value"), "rows",
    )


def with_defaults(df: DataFrame, defaults: dict[str, object], schema) -> DataFrame:
    """Add omitted columns with their declared default; columns present keep their NULLs.

    ``schema`` is the declared table schema; the result has its columns in its order.
    """
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def union_with_defaults(batches: list[DataFrame], defaults: dict[str, object], schema) -> DataFrame:
    return _union([with_defaults(b, defaults, schema) for b in batches])
