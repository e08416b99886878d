"""Filling missing values: the statistic, the fill, and an audit of what was filled.

A fill plan is a list of ``Fill`` rules. ``fill_values`` computes every statistic the plan
needs in as few passes as possible (all modes and gap counts in one aggregation, plus the
median passes), ``apply_fills`` replaces only missing values in one projection, and the
returned ``FillValue`` list is the audit: rule, value used and gaps filled per column.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.skew import split_join
from starforge.operators.stats import median_bracket_aggs, median_from_bracket, mode_column

MEDIAN_ACCURACY = 100_000

MODE, MEDIAN, LABEL, DEFAULT, ZERO = "mode", "median", "label", "default", "zero"


@dataclass(frozen=True)
class Fill:
    """How to fill one column.

    ``marker`` names a stored value that also counts as missing (for example 'Unknown'):
    it is excluded from the statistic and replaced like a NULL.
    """

    column: str
    rule: str
    value: object = None
    marker: str | None = None


@dataclass(frozen=True)
class FillValue:
    column: str
    rule: str
    value: object
    gaps: int
    marker: str | None = None


def _missing(c: Column, marker: str | None) -> Column:
    return c.isNull() if marker is None else (c.isNull() | (c == F.lit(marker)))


def _statistic_input(c: Column, marker: str | None) -> Column:
    return c if marker is None else F.nullif(c, F.lit(marker))


def fill_values(df: DataFrame, plan: list[Fill]) -> list[FillValue]:
    """Compute the value and the number of gaps for every rule of ``plan``.

    Statistics use the non-missing values of all rows of ``df``. A column without any
    value gets ``None``, and its gaps stay unfilled.
    """
    aggs = []
    for i, f in enumerate(plan):
        c = F.col(f.column)
        aggs.append(F.count_if(_missing(c, f.marker)).alias(f"g{i}"))
        if f.rule == MODE:
            aggs.append(mode_column(_statistic_input(c, f.marker)).alias(f"s{i}"))
        elif f.rule == MEDIAN:
            if f.marker is not None:
                raise ValueError("a marker value is supported for modes only")
            aggs.extend(median_bracket_aggs(f.column, MEDIAN_ACCURACY, f"m{i}_"))
    row = df.agg(*aggs).first()
    out = []
    for i, f in enumerate(plan):
        if f.rule == MODE:
            value = row[f"s{i}"]
        elif f.rule == MEDIAN:
            value = median_from_bracket(df, f.column, row, f"m{i}_")
        elif f.rule == ZERO:
            value = 0
        else:
            value = f.value
        out.append(FillValue(f.column, f.rule, value, int(row[f"g{i}"]), f.marker))
    return out


def literal_of(value: object, data_type: T.DataType) -> Column:
    """A literal of exactly ``data_type`` (arrays of strings included)."""
    if isinstance(data_type, T.ArrayType):
        items = value if isinstance(value, (list, tuple)) else [value]
        return F.array(*[F.lit(v).cast(data_type.elementType) for v in items])
    return F.lit(value).cast(data_type)


def apply_fills(df: DataFrame, values: list[FillValue]) -> DataFrame:
    """Replace missing values by the computed ones; present values never change."""
    by_column = {v.column: v for v in values if v.value is not None}
    cols = []
    for field in df.schema.fields:
        v = by_column.get(field.name)
        c = F.col(field.name)
        if v is None:
            cols.append(c)
            continue
        lit = literal_of(v.value, field.dataType)
        if v.marker is None:
            cols.append(F.coalesce(c, lit).alias(field.name))
        else:
            cols.append(F.when(_missing(c, v.marker), lit).otherwise(c).alias(field.name))
    return df.select(*cols)


def impute(df: DataFrame, plan: list[Fill]) -> tuple[DataFrame, list[FillValue]]:
    values = fill_values(df, plan)
    return apply_fills(df, values), values


def value_text(value: object) -> str | None:
    """Fill values as audit text: ISO dates, true/false, plain integers, decimals as stored."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    if isinstance(value, Decimal):
        return format(value, "f")
    if isinstance(value, (list, tuple)):
        return ",".join(str(v) for v in value)
    return str(value)


def marker_mode_impute(
    df: DataFrame, column: str, marker: str, flag: str = "imputed"
) -> DataFrame:
    """Replace NULL and ``marker`` by the mode of the other values, flagging replaced rows.

    If no other value exists the column is left as stored and nothing is flagged.
    """
    (v,) = fill_values(df, [Fill(column, MODE, marker=marker)])
    c = F.col(column)
    if v.value is None:
        return df.withColumn(flag, F.lit(False))
    hit = _missing(c, marker)
    return df.withColumn(flag, hit).withColumn(
        column, F.when(hit, F.lit(v.value).cast(df.schema[column].dataType)).otherwise(c)
    )


def harmonise_by_first(
    df: DataFrame,
    key: str,
    value: str,
    order: list[str],
    exempt: list[str] | None = None,
    changed: str | None = None,
) -> DataFrame:
    """Give every ``key`` the ``value`` of its first row in ``order`` (NULL values count).

    Rows whose key is NULL or listed in ``exempt`` keep their value and bypass the
    shuffle, which matters because a marker such as 'Unknown' is the one hot key. The
    first value per key is an aggregation (map-side combined), joined back with hot keys
    handled by broadcast, so a key shared by a large share of rows stays balanced.
    """
    k = F.col(key)
    skip = k.isNull()
    for e in exempt or []:
        skip = skip | (k == F.lit(e))
    kept = df.where(skip)
    moved = df.where(~skip)
    first = moved.groupBy(key).agg(
        F.min_by(F.col(value), F.struct(*[F.col(o) for o in order])).alias("_h")
    )
    moved = split_join(moved, first, key, "inner")
    if changed is not None:
        kept = kept.withColumn(changed, F.lit(False))
        moved = moved.withColumn(changed, ~F.col("_h").eqNullSafe(F.col(value)))
    moved = moved.withColumn(value, F.col("_h")).drop("_h")
    return moved.select(*kept.columns).unionByName(kept)
