"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits a skewed sort-merge join only when both inputs come straight
from a shuffle; a join that reuses an earlier partitioning, or runs with adaptive skew
handling off, would put a key with a third of all rows into one task. ``split_join``
handles those keys explicitly by salting: keys holding at least ``min_share`` of the rows
(at most ``1/min_share`` of them, found with one map-side-combined count) are spread over
many salted partitions, and only their rows of the small side are repeated per salt.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this share of the big side's rows.
HOT_SHARE = 0.01


def hot_keys_by_column(
    df: DataFrame, columns: list[str], min_share: float = HOT_SHARE
) -> dict[str, list]:
    """For each column (all of one type), the non-NULL keys with >= ``min_share`` of rows.

    One aggregation serves all columns; at most ``1/min_share`` keys per column can pass
    the threshold, so the result read back is bounded. On a plain table scan the row
    count comes from file metadata.
    """
    total = df.count()
    if not total:
        return {c: [] for c in columns}
    threshold = max(1, int(math.ceil(min_share * total)))
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("k")) for c in columns])
    )
    rows = (
        df.select(pairs.alias("p"))
        .select("p.c", "p.k")
        .where(F.col("k").isNotNull())
        .groupBy("c", "k")
        .count()
        .where(F.col("count") >= threshold)
        .collect()
    )
    out: dict[str, list] = {c: [] for c in columns}
    for r in rows:
        out[r["c"]].append(r["k"])
    return out


def hot_keys(df: DataFrame, key: str, min_share: float = HOT_SHARE) -> list:
    """Non-NULL keys holding at least ``min_share`` of the rows of ``df``."""
    return hot_keys_by_column(df, [key], min_share)[key]


# Upper bound on salts per hot key; the default follows the session's shuffle partitions.
MAX_SALTS = 1024
SALT = "_salt"


def default_salts(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(2, min(parts, MAX_SALTS))


def with_salt(
    big: DataFrame, key: str, how: str, hot: list, salts: int | None = None, salt_by: list[str] | None = None
) -> DataFrame:
    """``big`` with the salts that ``split_join`` gives its rows; unchanged if that join needs none."""
    if not hot and how in ("inner", "left_semi"):
        return big
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    basis = [F.col(c) for c in (salt_by or big.columns)]
    spread = F.pmod(F.xxhash64(*basis), F.lit(salts or default_salts(big)))
    return big.withColumn(SALT, F.when(F.col(key).isNull() | is_hot, spread).otherwise(F.lit(0)).cast("int"))


def split_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    hot: list | None = None,
    min_share: float = HOT_SHARE,
    salts: int | None = None,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """``big.join(small, key, how)`` with the rows of hot keys spread over many tasks.

    Rows of ``big`` whose key is hot get a salt in [0, salts) from a hash of ``salt_by``
    (all columns by default), so a recomputed task assigns the same salts; other rows get
    salt 0. ``small`` repeats each hot key's rows once per salt (hot keys times salts rows
    at most) and keeps one copy of every other row. One join on (key, salt) then handles
    everything: no branch of the plan is computed twice. ``how`` is inner, left,
    left_semi or left_anti. Joins that keep unmatched rows spread those with a NULL key, too.
    A ``big`` that has its salts already (``with_salt`` with the same ``how``, ``hot`` and ``salts``) keeps them.
    """
    if hot is None:
        hot = hot_keys(big, key, min_share)
    if not hot and how in ("inner", "left_semi"):
        return big.join(small, key, how)
    salts = salts or default_salts(big)
    salted_big = big if SALT in big.columns else with_salt(big, key, how, hot, salts, salt_by)
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    spread = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(
        F.array(F.lit(0))
    )
    salted_small = small.withColumn(SALT, F.explode(spread))
    return salted_big.join(salted_small, [key, SALT], how).drop(SALT)
