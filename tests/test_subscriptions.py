"""Subscription periods and text import against plain loops over made-up rows."""

import datetime as dt
import random
from collections import Counter

from starforge.plans.subscriptions import subscription_overlaps, viewing_plan_in_force
from starforge.sources.schemas import SOURCE_SCHEMAS
from starforge.sources.text_import import import_text
from tests.hand_data import frame

DAY = dt.date(2020, 1, 1)


def _day(n):
    return DAY + dt.timedelta(days=n)


def _periods(seed):
    """Open, touching, repeated, reversed and incomplete periods of a few members."""
    rng = random.Random(seed)
    rows = []
    for i in range(60):
        start = rng.randrange(40)
        end = rng.choice([None, start - 1, start, start + rng.randrange(12), start + 5])
        rows.append((
            i if i % 10 else None, rng.choice([1, 2, 3, 4, 99, None]), rng.choice([1, 2, 9, None]),
            _day(start) if i % 13 else None, None if end is None or (end > 30 and i % 2) else _day(end),
        ))
    return rows + rows[5:9]


SUBSCRIPTION = ["subscription_id", "user_id", "plan_id", "start_date", "end_date"]


def test_overlaps_equal_a_count_of_every_day(spark):
    rows, members = _periods(1), [1, 2, 3, 4, 5]
    expected = []
    horizon = 80
    for user in members:
        days = Counter()
        for _, u, _, start, end in set(rows):
            if u == user and start and (end is None or end >= start):
                days.update(range((start - DAY).days, (end - DAY).days + 1 if end else horizon))
        shared = sorted(d for d, n in days.items() if n >= 2)
        while shared:
            run = [shared.pop(0)]
            while shared and shared[0] == run[-1] + 1:
                run.append(shared.pop(0))
            ends = run[-1] < horizon - 1
            expected.append((user, _day(run[0]), _day(run[-1]) if ends else None, len(run) if ends else None, max(days[d] for d in run)))
    got = subscription_overlaps(
        frame(spark, "subscriptions", SUBSCRIPTION, rows), frame(spark, "members", ["user_id"], [(m,) for m in members])
    )
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
    assert any(e[2] is None for e in expected) and any(e[2] for e in expected)


def test_plan_in_force_equals_a_loop_over_all_periods(spark):
    rows = _periods(2)
    names = {1: "Pro", 2: None}
    rng = random.Random(3)
    entries = [(i, rng.choice([1, 2, 3, 4, 99, None]), _day(rng.randrange(60)) if i % 7 else None) for i in range(80)]
    expected = []
    for entry, user, day in entries:
        found = [
            (s, p) for s, u, p, start, end in rows
            if None not in (s, user, start, day) and u == user and start <= day and (end is None or end >= day)
        ]
        s, p = min(found, key=lambda x: x[0], default=(None, None))
        expected.append((entry, day, s, p, names.get(p)))
    got = viewing_plan_in_force(
        frame(spark, "diary_entries", ["diary_entry_id", "user_id", "watched_date"], entries + entries[:9]),
        frame(spark, "subscriptions", SUBSCRIPTION, rows),
        frame(spark, "subscription_plans", ["plan_id", "plan_name"], list(names.items())),
    )
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_text_import_keeps_every_field_and_sets_impossible_dates_aside(spark, work_dir):
    lines = [
        "user_id,username,name,email,avatar_url,dob,bio,gender,country,state,joined_date,is_subscribed",
        '1,"","a, ""b""", É ,,9/26/1979,"two\nlines",,,,1/1/2020,true',
        '2,x,,,,2/30/1990,"kept, as it is",,,,,false',
        "3,x,,,,02/03/1990,,,,,,",
        "4,x,,,,2/29/2000,,,,,13/1/2000,",
        "five,x,,,,,,,,,,",
        "6,,,,,2/29/2000,,,,,,",
        "7,,,,,,,,,,,yes",
    ]
    with open(f"{work_dir}/members.csv", "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    got = import_text(spark, f"{work_dir}/members.csv", SOURCE_SCHEMAS["members"], f"{work_dir}/aside")
    assert [tuple(r) for r in got.orderBy("user_id").collect()] == [
        (1, "", 'a, "b"', " É ", None, dt.date(1979, 9, 26), "two\nlines", None, None, None, dt.date(2020, 1, 1), True),
        (6, None, None, None, None, dt.date(2000, 2, 29), None, None, None, None, None, None),
    ]
    aside = {r.user_id: (r.unusable, r.dob, r.bio) for r in spark.read.parquet(f"{work_dir}/aside").collect()}
    assert aside["2"] == (["dob"], "2/30/1990", "kept, as it is")
    assert {k: v[0] for k, v in aside.items()} == {
        "2": ["dob"], "3": ["dob"], "4": ["joined_date"], "five": ["user_id"], "7": ["is_subscribed"],
    }
