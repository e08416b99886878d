"""Delimited-text export of a table and its lossless read-back.

Spark's CSV writer rejects arrays and trims surrounding blanks by default; the options
below keep blanks (padded month names), quote and double embedded quotes, write NULL as an
empty unquoted field and '' as ``""``, and arrays as JSON text. Reading back sets
``nullValue`` to a character that never occurs in text, so only an unquoted empty field is
NULL and a quoted empty one stays ''.

Quoted line breaks keep a reader from splitting a file, so no file holds more than 250,000 rows, and
each is compressed (``.csv.gz``), since repeated names make the text many times longer than the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": '""',
    "compression": "gzip",
    "maxRecordsPerFile": "250000",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def text_ready(df: DataFrame) -> DataFrame:
    """Arrays become JSON text (NULL elements as null); other columns are left as they are."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header line; in part files unless ``single_file``.

    ``single_file`` funnels all rows through one task and is meant for small extracts only.
    """
    out, options = text_ready(df), dict(WRITE_OPTIONS)
    if single_file:
        out = out.coalesce(1)
        del options["maxRecordsPerFile"]
    out.write.mode("errorifexists").options(**options).csv(path)
    return path


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The written fields as text, one string column per header name."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parse an export back with the original types (JSON text back to arrays)."""
    text = read_csv_text(spark, path, [f.name for f in schema.fields])
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.from_json(c, f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.to_date(c, "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return text.select(*cols)
