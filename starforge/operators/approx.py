"""Approximate statistics with stated error bounds, for columns too large for exact ones.

All are mergeable sketches (HyperLogLog and Greenwald-Khanna) that Spark builds per task
and merges, so memory per group is fixed however many rows the group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of the distinct-count sketch (2 to this power): small groups are counted all but exactly,
# large ones with a relative standard deviation under 1%.
DISTINCT_LOG_SIZE = 14
# Greenwald-Khanna accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(
    df: DataFrame, group: str, value: str, name: str, log_size: int = DISTINCT_LOG_SIZE
) -> DataFrame:
    return df.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, log_size)).cast("double").alias(name)
    )


def approx_quantiles(
    df: DataFrame, column: str, probabilities: list[float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row per probability with a value that occurs in the data."""
    sketch = df.agg(F.percentile_approx(column, probabilities, accuracy).alias("q"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return sketch.select(F.posexplode("q").alias("i", column), probs.alias("p")).select(
        F.col("p")[F.col("i")].alias("quantile"), F.col(column)
    )


def approx_median(df: DataFrame, column: str, accuracy: int = QUANTILE_ACCURACY) -> object:
    """A stored value with rank error at most 1/accuracy of the median; None if no value."""
    return df.agg(F.percentile_approx(column, 0.5, accuracy)).first()[0]


def approx_median_fill(df: DataFrame, column: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    value = approx_median(df, column, accuracy)
    if value is None:
        return df
    dtype = df.schema[column].dataType
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(dtype)))
