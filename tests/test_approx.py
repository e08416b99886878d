"""Approximate statistics stay within their stated bounds of the exact ones."""

from pyspark.sql import functions as F

from starforge.operators import approx


def test_distinct_counts_are_within_five_percent(spark):
    rows = spark.range(60_000).select(
        (F.col("id") % 40).alias("film"), F.pmod(F.xxhash64("id"), F.col("id") % 40 * 50 + 1).alias("member")
    )
    exact = {r.film: r.n for r in rows.groupBy("film").agg(F.countDistinct("member").alias("n")).collect()}
    found = approx.approx_distinct_per_group(rows, "film", "member", "n").collect()
    assert {r.film for r in found} == set(exact)
    assert all(abs(r.n - exact[r.film]) <= 0.05 * exact[r.film] for r in found)


def test_quantiles_are_values_near_the_wanted_rank(spark):
    rows = spark.range(20_001).select((F.col("id") * 7 % 20_001).alias("v"))
    found = approx.approx_quantiles(rows, "v", [0.1, 0.5, 0.9]).collect()
    assert [r.quantile for r in found] == [0.1, 0.5, 0.9]
    assert all(abs(r.v - r.quantile * 20_000) <= 4 for r in found)


def test_median_fill_changes_only_gaps(spark):
    rows = spark.createDataFrame([(i, None if i % 4 == 0 else float(i)) for i in range(1, 100)], "id long, v double")
    got = {r.id: r.v for r in approx.approx_median_fill(rows, "v").collect()}
    fills = {v for i, v in got.items() if i % 4 == 0}
    assert all(v == i for i, v in got.items() if i % 4)
    assert len(fills) == 1 and 48 <= fills.pop() <= 52
    gaps = rows.where("v is null")
    assert approx.approx_median_fill(gaps, "v").where("v is not null").count() == 0
