"""Reading the source tables of a delivery folder with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starforge.sources.schemas import SOURCE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise when a stored column is missing or has another type than declared."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"{field.name} missing")
        elif have[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{name}: schema mismatch: " + "; ".join(problems))


def read_table(
    spark: SparkSession, folder: str, name: str, validate: bool = False
) -> DataFrame:
    """One source table with its declared schema.

    With ``validate`` the file footers are compared with the declaration first (a metadata
    read, no data scan), so a delivery with a changed type fails before any job runs.
    """
    path = table_path(folder, name)
    declared = SOURCE_SCHEMAS[name]
    if validate:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_sources(
    spark: SparkSession,
    folder: str,
    names: Iterable[str] | None = None,
    validate: bool = False,
) -> dict[str, DataFrame]:
    """Lazy DataFrames for the named source tables (all twelve by default)."""
    wanted = list(names) if names is not None else list(SOURCE_SCHEMAS)
    return {name: read_table(spark, folder, name, validate) for name in wanted}
