"""How the fill values of the cleaning move from one delivery to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.impute import FillValue, value_text

# Columns whose fills are numbers, for which the distance is of interest.
NUMERIC = ["release_year", "runtime", "popularity"]


def fill_audit(spark, fills: dict[str, list[FillValue]]) -> DataFrame:
    """One row per filled column: the rule, the value used and the gaps it filled."""
    rows = [
        (table, v.column, v.rule, value_text(v.value), int(v.gaps) if v.value is not None else 0)
        for table, values in fills.items()
        for v in values
    ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, rule string, fill_value string, gaps_filled bigint"
    )


def fill_drift(first: DataFrame, second: DataFrame) -> DataFrame:
    """Two fill audits side by side, flagging columns whose fill has another value now.

    NULL, the fill of a column without any value, differs from every value and equals NULL.
    """
    key = ["table_name", "column_name"]
    side = lambda audit, name: audit.select(
        *key, F.col("fill_value").alias(f"fill_{name}"), F.col("gaps_filled").alias(f"gaps_{name}")
    )
    number = lambda c: F.when(F.col("column_name").isin(NUMERIC), F.col(c).try_cast("decimal(18,6)"))
    return side(first, "first").join(side(second, "second"), key, "full").select(
        *key, "fill_first", "fill_second", "gaps_first", "gaps_second",
        (~F.col("fill_first").eqNullSafe(F.col("fill_second"))).alias("moved"),
        (number("fill_second") - number("fill_first")).cast("decimal(18,6)").alias("shift"),
    )
