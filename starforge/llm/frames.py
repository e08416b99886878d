"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starforge.session import new_work_dir


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` without columns of these names in any case, which an operator is about to add."""
    taken = {n.lower() for n in names}
    return df.select(*[df[c] for c in df.columns if c.lower() not in taken])


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the session's checkpoint folder and read back.

    Row numbers, random numbers and costly Python results are then the same for every later
    reader, also after executors were lost. The files stay until that folder is cleaned.
    """
    folder = new_work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def from_text(
    df: DataFrame, column: str, fields: str, make: Callable[[Iterator[str]], Iterable[tuple]]
) -> DataFrame:
    """``df`` with the text ``column`` replaced by new columns made in Arrow batches.

    ``fields`` declares the new columns; ``make`` turns whole texts (NULL: empty) into one
    tuple of values each, in order. Columns of ``df`` with the new names are replaced.
    """
    added = StructType.fromDDL(fields)
    texts = F.coalesce(df[column], F.lit("")).alias("_text")
    kept = without(df, [column, *added.names])
    names = kept.columns
    types = [to_arrow_type(f.dataType) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(make(value.as_py() for value in batch.column(len(names))))
            new = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], *new], [*names, *added.names])

    return df.select(*[df[c] for c in names], texts).mapInArrow(run, StructType([*kept.schema, *added]))


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with new columns that are evaluated once per row, however often they are used.

    Spark copies a column's expression into each later filter and expression that uses it.
    Values that leave a generator stay as they are.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
