"""Salted joins return exactly the rows of the plain join, hot keys and NULLs included."""

from collections import Counter

import pytest

from starforge.operators.skew import hot_keys, hot_keys_by_column, split_join
from starforge.plans.fact import entries_by_member


@pytest.fixture(scope="module")
def frames(spark):
    big_rows = [(i, 7 if i % 3 else (i % 11), i % 5) for i in range(3000)]
    big_rows += [(5000 + i, None, 1) for i in range(40)]
    big = spark.createDataFrame(big_rows, "id long, k long, f long")
    small = spark.createDataFrame([(k, f"name{k}") for k in range(0, 10)], "k long, name string")
    return big, small


def test_hot_keys_finds_the_key_with_two_thirds_of_rows(frames):
    big, _ = frames
    assert hot_keys(big, "k", 0.25) == [7]
    found = hot_keys_by_column(big, ["k", "f"], 0.15)
    assert {c: sorted(v) for c, v in found.items()} == {"k": [7], "f": [0, 1, 2, 3, 4]}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(frames, how):
    big, small = frames
    plain = Counter(map(tuple, big.join(small, "k", how).collect()))
    salted = split_join(big, small, "k", how, min_share=0.25, salts=16)
    assert Counter(map(tuple, salted.select(*big.join(small, "k", how).columns).collect())) == plain


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_rows_without_a_key_are_kept_when_no_key_is_hot(frames, how):
    big, small = frames
    plain = Counter(map(tuple, big.join(small, "k", how).select("id", "k").collect()))
    salted = split_join(big, small, "k", how, hot=[], salts=16).select("id", "k")
    assert Counter(map(tuple, salted.collect())) == plain


@pytest.mark.parametrize("hot", [[], [7]])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_copies_of_entries_meet_where_members_are_looked_up(frames, how, hot):
    big, small = frames
    entries = big.select(big.id.alias("diary_entry_id"), big.k.alias("user_id"))
    members = small.withColumnRenamed("k", "user_id")
    plain = Counter(map(tuple, entries.join(members, "user_id", how).collect()))
    dealt = entries_by_member(entries.unionByName(entries), hot, how)
    found = split_join(dealt, members, "user_id", how, hot=hot).select("user_id", "diary_entry_id", "name")
    assert Counter(map(tuple, found.collect())) == plain
