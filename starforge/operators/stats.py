"""Exact and grouped statistics that stay distributed.

``F.mode`` and ``F.median`` keep a map of distinct values in one task. That is right for
low-cardinality columns (languages, genders, flags) and wrong for near-unique ones at scale,
so this module also offers forms built on a value histogram (``groupBy(value).count()``),
which Spark pre-aggregates map-side before the shuffle and which therefore also absorbs a
key that holds a large share of all rows.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Histogram rows that a median may read back.
READ_BACK = 10_000
# Accuracy of the quantiles that narrow a median's bracket.
ACCURACY = 100_000


def mode_column(c: Column) -> Column:
    """Most frequent non-NULL value; the smallest value wins a tie (false before true)."""
    return F.mode(c, deterministic=True)


def mode_by_count(df: DataFrame, column: str) -> object:
    """The same statistic for a high-cardinality column, as a histogram and a min."""
    c = F.col(column)
    hist = df.where(c.isNotNull()).groupBy(c.alias("v")).count()
    row = hist.agg(F.min_by("v", F.struct((-F.col("count")).alias("n"), F.col("v"))).alias("m")).first()
    return row["m"] if row else None


def middle_value(low: object, high: object, data_type: T.DataType) -> object:
    """Mean of the two middle values in the column's own type.

    Integers truncate toward zero (59.5 gives 59); decimals round half up to their scale.
    """
    if low is None or high is None:
        return None
    if isinstance(data_type, T.DecimalType):
        mean = (Decimal(low) + Decimal(high)) / 2
        return mean.quantize(Decimal(1).scaleb(-data_type.scale), rounding=ROUND_HALF_UP)
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return int(Fraction(int(low) + int(high), 2))
    return (float(low) + float(high)) / 2


def median_bracket_aggs(column: str, accuracy: int, prefix: str) -> list[Column]:
    """Aggregates for the first pass of ``exact_median``; they can share a larger ``agg``."""
    v = F.col(column)
    q_lo = max(0.0, 0.5 - 3.0 / accuracy)
    q_hi = min(1.0, 0.5 + 3.0 / accuracy)
    return [
        F.count(v).alias(f"{prefix}n"),
        F.percentile_approx(v, [q_lo, q_hi], accuracy).alias(f"{prefix}b"),
        F.min(v).alias(f"{prefix}lo"),
        F.max(v).alias(f"{prefix}hi"),
    ]


def median_from_bracket(df: DataFrame, column: str, head, prefix: str) -> object:
    """Second pass of ``exact_median`` given the first pass's row ``head``."""
    n = head[f"{prefix}n"]
    if not n:
        return None
    data_type = df.schema[column].dataType
    k1, k2 = (n - 1) // 2, n // 2
    lo, hi = head[f"{prefix}b"]
    picked = _pick_ranks(df, column, lo, hi, k1, k2)
    if picked is None:
        picked = _pick_ranks(df, column, head[f"{prefix}lo"], head[f"{prefix}hi"], k1, k2)
    return middle_value(picked[0], picked[1], data_type)


def _pick_ranks(df: DataFrame, column: str, lo, hi, k1: int, k2: int):
    """Values at 0-based ranks k1 and k2 if both lie in [lo, hi], else None.

    Values below ``lo`` fold into one NULL histogram row whose count offsets the ranks, so
    one aggregation yields everything. At most ``READ_BACK`` histogram rows are read back; a
    bracket with more distinct values is first narrowed around the wanted ranks.
    """
    v = F.col(column)
    hist = (
        df.where(v.isNotNull() & (v <= F.lit(hi)))
        .select(F.when(v >= F.lit(lo), v).alias("v"))
        .groupBy("v")
        .count()
        .limit(READ_BACK + 1)
        .collect()
    )
    if len(hist) > READ_BACK:
        narrower = _narrow(df.where(v <= F.lit(hi)), column, lo, k1, k2)
        return narrower and _pick_ranks(df, column, *narrower, k1, k2)
    below = sum(r["count"] for r in hist if r["v"] is None)
    if below > k1:
        return None
    cum, a, b = below, None, None
    for r in sorted((r for r in hist if r["v"] is not None), key=lambda r: r["v"]):
        cum += r["count"]
        if a is None and cum > k1:
            a = r["v"]
        if cum > k2:
            b = r["v"]
            break
    return (a, b) if b is not None else None


def _narrow(df: DataFrame, column: str, lo, k1: int, k2: int):
    """Values closer around ranks k1 and k2 than ``lo`` and the largest one of ``df``.

    None if the ranks lie outside. A bracket keeps about 8/``ACCURACY`` of its rows.
    """
    v = F.col(column)
    below, inside = df.agg(F.count_if(v < F.lit(lo)), F.count_if(v >= F.lit(lo))).first()
    if not below <= k1 <= k2 < below + inside:
        return None
    ends = [
        max(0.0, (k1 - below) / inside - 3.0 / ACCURACY),
        min(1.0, (k2 + 1 - below) / inside + 3.0 / ACCURACY),
    ]
    return df.where(v >= F.lit(lo)).agg(F.percentile_approx(v, ends, ACCURACY)).first()[0]


def exact_median(df: DataFrame, column: str, accuracy: int = ACCURACY) -> object:
    """Exact median of a column (mean of the two middle values), without one big task.

    1. ``percentile_approx`` brackets the middle ranks: with relative error 1/accuracy the
       values at quantiles 0.5 -/+ 3/accuracy lie below and above both middle ranks.
    2. One aggregation builds the histogram of the bracket, about 6/accuracy of the
       distinct values, plus one row counting everything below it; only that histogram
       is read back and put in value order. It also proves that the bracket holds both
       middle ranks; if it did not, the whole range is used instead.
    Returns a Python value in the column's type, or None when the column has no values.
    """
    head = df.agg(*median_bracket_aggs(column, accuracy, "m_")).first()
    return median_from_bracket(df, column, head, "m_")


def grouped_mode(
    df: DataFrame, keys: list[str], value: str, count_name: str = "count"
) -> DataFrame:
    """Per group, the most frequent non-NULL ``value`` (smallest on a tie) and its count.

    Uses a (keys, value) histogram, so a hot group collapses to one row per distinct value
    before anything is shuffled to a single task.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("_n")
    )
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col(value).alias("v")))
    return hist.groupBy(*keys).agg(best.alias("_b")).select(
        *keys, F.col("_b.v").alias(value), (-F.col("_b.neg")).alias(count_name)
    )


def grouped_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group, the exact median of non-NULL ``value`` as a double, and the value count.

    The group's values become a histogram first; the window then orders only the distinct
    values of each group, so a group with a tenth of all rows stays cheap.
    """
    v = F.col(value)
    hist = df.where(v.isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(value)
    cum = F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("_n").over(Window.partitionBy(*keys))
    ranked = hist.withColumn("_cum", cum).withColumn("_tot", total)
    k1 = F.floor((F.col("_tot") - 1) / 2)
    k2 = F.floor(F.col("_tot") / 2)
    return ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("_cum") > k1, v)).alias("_a"),
        F.min(F.when(F.col("_cum") > k2, v)).alias("_b"),
        F.max("_tot").alias("_t"),
    ).select(
        *keys,
        ((F.col("_a").cast("double") + F.col("_b").cast("double")) / 2).alias("median"),
        F.col("_t").cast("long").alias("count"),
    )
