"""Ranking, top-k pivots and ordered array aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group: list[str], order: list[str], name: str = "rank") -> DataFrame:
    """``row_number`` within each group in ``order``; ties must be broken by ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_k_pivot(
    df: DataFrame,
    group: list[str],
    order: list[str],
    values: list[str],
    k: int = 2,
    prefix: str = "item",
) -> DataFrame:
    """One row per group holding the first ``k`` rows side by side; smaller groups drop out.

    ``rank <= k`` right above the window lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so each task sends at most ``k`` rows per group: a group with
    millions of rows costs no more to shuffle than one with two. The pivot aggregates on
    the window's partitioning and adds no shuffle. Output columns are
    ``{prefix}{i}_{value}`` for i in 1..k.
    """
    ranked = rank_within(df, group, order, "_rank").where(F.col("_rank") <= k)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i in range(1, k + 1):
        for v in values:
            pick = F.struct(F.col(v).alias("v"))
            aggs.append(
                F.max(F.when(F.col("_rank") == i, pick)).getField("v").alias(f"{prefix}{i}_{v}")
            )
    return ranked.groupBy(*group).agg(*aggs).where(F.col("_n") == k).drop("_n")


def ordered_array(
    df: DataFrame, group: list[str], order: str, element: Column, name: str
) -> DataFrame:
    """Per group, the elements as an array sorted by ``order``; NULL elements are kept.

    ``collect_list`` drops NULLs, so each element travels inside a struct with its sort key;
    sorting the structs fixes the order independently of the shuffle.
    """
    pair = F.struct(F.col(order).alias("o"), element.alias("e"))
    return df.groupBy(*group).agg(
        F.transform(F.array_sort(F.collect_list(pair)), lambda s: s.getField("e")).alias(name)
    )
