"""Importing a table from delimited text into its declared types.

Every field is read as text and converted strictly. A row with a field that has no value of its type,
such as 2/30/1990 for a date, is set aside with all fields as they were written; nothing becomes NULL
or another day on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.sources.csv import read_csv_text

# Month, day and year without leading zeros: 9/26/1979. The pattern keeps out all that isn't
# written so; whether the day exists is for the calendar to tell.
MONTH_DAY_YEAR = "M/d/yyyy"
_WRITTEN = r"^[1-9]\d?/[1-9]\d?/\d{4}$"


def typed(text: Column, kind: T.DataType) -> Column:
    """The value that ``text`` stands for, or NULL if it stands for none."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.DateType):
        return F.when(text.rlike(_WRITTEN), F.try_to_date(text, MONTH_DAY_YEAR))
    if isinstance(kind, T.BooleanType):
        return F.when(text == "true", True).when(text == "false", False)
    return text.try_cast(kind)


def import_text(spark: SparkSession, path: str, schema: T.StructType, quarantine: str) -> DataFrame:
    """The rows under ``path`` in the types of ``schema``; unusable ones are written to ``quarantine``.

    An empty field is NULL and two quotes are an empty text. The quarantine holds the fields as text
    and, in ``unusable``, the names of those that couldn't be converted. Quoted line breaks keep a
    file from being split, so large tables should come in many files.
    """
    text = read_csv_text(spark, path, schema.names)
    values = {f.name: typed(F.col(f.name), f.dataType) for f in schema}
    wrong = F.filter(
        F.array(*[F.when(F.col(n).isNotNull() & v.isNull(), F.lit(n)) for n, v in values.items()]), F.isnotnull
    )
    text.withColumn("unusable", wrong).where(F.size("unusable") > 0).write.parquet(quarantine)
    return text.where(F.size(wrong) == 0).select(*[v.alias(n) for n, v in values.items()])
