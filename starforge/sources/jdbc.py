"""Parallel extracts of database tables by key range, written unchanged as Parquet.

The key range [min, max] is cut into ``partitions`` strides; each stride is one predicate
and one task (one connection). The first predicate also takes rows whose key is NULL, so
the union of the ranges is the whole table, each row exactly once, whatever the split.
The same predicates apply to any DataFrame, which is how the split is tested without a
database server.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """SQL predicates covering every value of ``column`` once, NULLs in the first."""
    if lower is None or upper is None:
        return [f"{column} IS NULL OR {column} IS NOT NULL"]
    partitions = max(1, min(partitions, upper - lower + 1))
    stride = (upper - lower + 1) / partitions
    bounds = [lower + round(i * stride) for i in range(1, partitions)]
    preds = []
    for i in range(partitions):
        lo = bounds[i - 1] if i > 0 else None
        hi = bounds[i] if i < partitions - 1 else None
        parts = []
        if lo is not None:
            parts.append(f"{column} >= {lo}")
        if hi is not None:
            parts.append(f"{column} < {hi}")
        cond = " AND ".join(parts) if parts else "1 = 1"
        preds.append(f"({cond}) OR {column} IS NULL" if i == 0 else cond)
    return preds


def key_bounds_jdbc(spark: SparkSession, url: str, table: str, column: str, props: dict) -> tuple:
    row = (
        spark.read.format("jdbc").options(url=url, **props)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .load().first()
    )
    return row[0], row[1]


def read_jdbc_ranges(
    spark: SparkSession, url: str, table: str, column: str, partitions: int, props: dict
) -> DataFrame:
    """One task per key range; ``props`` holds user, password, driver, fetchsize, ..."""
    lo, hi = key_bounds_jdbc(spark, url, table, column, props)
    preds = range_predicates(column, lo, hi, partitions)
    return spark.read.jdbc(url, table, predicates=preds, properties=props)


def extract_jdbc_tables(
    spark: SparkSession, url: str, tables: dict[str, str], out_dir: str,
    partitions: int, props: dict,
) -> dict[str, str]:
    """Copy each table (name -> split column) into ``<out_dir>/<name>`` as Parquet."""
    written = {}
    for name, column in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        read_jdbc_ranges(spark, url, name, column, partitions, props).write.mode(
            "errorifexists"
        ).parquet(path)
        written[name] = path
    return written


def read_ranges(df: DataFrame, column: str, partitions: int) -> DataFrame:
    """The same range split over an existing DataFrame: the union of the range reads."""
    bounds = df.agg(F.min(column), F.max(column)).first()
    preds = range_predicates(column, bounds[0], bounds[1], partitions)
    return reduce(lambda a, b: a.unionByName(b), [df.where(p) for p in preds])
