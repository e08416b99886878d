"""Statistics against brute force on small made-up columns, ties and NULLs included."""

import random
import statistics
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starforge.operators.impute import Fill, MODE, fill_values, harmonise_by_first, marker_mode_impute
from starforge.operators import stats
from starforge.operators.stats import exact_median, grouped_median, grouped_mode, mode_by_count


def _brute_median(values):
    vals = sorted(v for v in values if v is not None)
    return statistics.median(vals) if vals else None


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_exact_median_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    n = rng.randint(1, 3000)
    vals = [rng.choice([None, rng.randint(-50, 400)]) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    got = exact_median(df, "v", accuracy=100)
    want = _brute_median(vals)
    assert got == (None if want is None else int(want))


def test_exact_median_narrows_a_bracket_too_large_to_read_back(spark, monkeypatch):
    monkeypatch.setattr(stats, "READ_BACK", 20)
    df = spark.range(5_000).select((F.col("id") * 7 % 5_000).cast("double").alias("v"))
    assert exact_median(df, "v", accuracy=50) == 2499.5


def test_exact_median_decimal_rounds_half_up(spark):
    rows = [(Decimal("1.000001"),), (Decimal("1.000002"),), (None,)]
    df = spark.createDataFrame(rows, "v decimal(18,6)")
    assert exact_median(df, "v") == Decimal("1.000002")


def test_exact_median_truncates_toward_zero(spark):
    df = spark.createDataFrame([(59,), (60,)], "v int")
    assert exact_median(df, "v") == 59


def test_mode_tie_rules(spark):
    df = spark.createDataFrame(
        [("b", True, ""), ("a", False, ""), (None, None, "x"), (None, None, None)],
        "s string, b boolean, e string",
    )
    vals = {v.column: v.value for v in fill_values(df, [Fill("s", MODE), Fill("b", MODE), Fill("e", MODE)])}
    assert vals == {"s": "a", "b": False, "e": ""}
    assert mode_by_count(df, "s") == "a"


def test_grouped_mode_and_median_match_pandas(spark):
    rng = random.Random(7)
    rows = [(rng.randint(1, 5), rng.choice([None, rng.randint(1, 10)])) for _ in range(800)]
    rows += [(99, 3)] * 500  # a hot group
    df = spark.createDataFrame(rows, "k int, v int")
    pdf = pd.DataFrame(rows, columns=["k", "v"]).dropna()
    med = {r.k: (r.median, r["count"]) for r in grouped_median(df, ["k"], "v").collect()}
    for k, g in pdf.groupby("k"):
        assert med[k] == (float(g.v.median()), len(g))
    mode = {r.k: (r.v, r.n) for r in grouped_mode(df, ["k"], "v", "n").collect()}
    for k, g in pdf.groupby("k"):
        counts = Counter(g.v.astype(int))
        top = max(counts.values())
        assert mode[k] == (min(v for v, c in counts.items() if c == top), top)


def test_marker_mode_keeps_other_values(spark):
    df = spark.createDataFrame(
        [(1, None), (2, "Unknown"), (3, "male"), (4, "Female"), (5, "Female"), (6, "Unknown ")],
        "id int, g string",
    )
    out = {r.id: (r.g, r.imputed) for r in marker_mode_impute(df, "g", "Unknown").collect()}
    assert out == {
        1: ("Female", True), 2: ("Female", True), 3: ("male", False),
        4: ("Female", False), 5: ("Female", False), 6: ("Unknown ", False),
    }


def test_harmonise_takes_lowest_id_null_included(spark):
    df = spark.createDataFrame(
        [(1, "Ann", None), (2, "Ann", "Female"), (3, "Unknown", "Male"), (4, "Unknown", "Female"),
         (5, None, "Male"), (6, "Ann ", "Male")],
        "id int, name string, g string",
    )
    out = harmonise_by_first(df, "name", "g", ["id"], exempt=["Unknown"], changed="c")
    got = {r.id: (r.g, r.c) for r in out.collect()}
    assert got == {
        1: (None, False), 2: (None, True), 3: ("Male", False), 4: ("Female", False),
        5: ("Male", False), 6: ("Male", False),
    }
