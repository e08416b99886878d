"""A hand-sized film-diary delivery with one row for each rule worth checking.

Names, emails and dates are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starforge.sources.schemas import SOURCE_SCHEMAS

D = dt.date


def frame(spark, table: str, columns: list[str], rows: list[tuple]):
    """Rows given for ``columns``; the table's other declared columns are NULL."""
    schema = SOURCE_SCHEMAS[table]
    pos = {c: i for i, c in enumerate(columns)}
    full = [tuple(r[pos[f.name]] if f.name in pos else None for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def dec(x):
    return None if x is None else Decimal(str(x))


def hand_sources(spark, extra: dict[str, list[tuple]] | None = None) -> dict:
    extra = extra or {}
    spec = {
        "members": (
            ["user_id", "email", "dob", "gender", "country", "state", "joined_date", "is_subscribed"],
            [
                (1, "a@example.com", D(2006, 12, 31), "Female", "US", "CA", D(2020, 1, 1), True),
                (2, None, None, None, "US", "NY", None, False),
                (3, "c@example.com", D(1974, 1, 1), "Male", None, None, D(2015, 5, 5), True),
                (4, "d@example.com", D(2007, 1, 1), "Other", "Canada", "ON", D(2022, 2, 2), None),
            ],
        ),
        "subscriptions": (
            ["subscription_id", "user_id", "plan_id"],
            [(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 4, 2)],
        ),
        "subscription_plans": (["plan_id", "plan_name"], [(1, "Pro"), (2, "Patron")]),
        "films": (
            ["film_id", "name", "original_language", "director", "runtime", "studio_id",
             "release_date", "top250pos", "popularity"],
            [
                (10, "Alpha", "en", "Dee", 59, 1, D(1999, 3, 1), 5, dec(1.5)),
                (11, None, None, None, None, 2, None, None, None),
                (12, "Gamma", "fr", "Eve", 60, 1, D(2005, 7, 1), None, dec(2.0)),
                (13, "Delta", "fr", "Fay", 120, None, D(2005, 1, 1), None, dec(9.0)),
                (14, "Epsilon", "fr", "Gus", 119, 1, D(2005, 2, 1), None, dec(9.0)),
            ],
        ),
        "studios": (["studio_id", "name"], [(1, "North"), (2, None)]),
        "genres": (
            ["genre_id", "genre_name"],
            [(1, '"Drama"'), (2, "Comedy"), (3, '""Sci"Fi"'), (4, None)],
        ),
        "film_genres": (
            ["film_id", "genre_id"], [(10, 1), (10, 2), (11, 3), (12, 2), (12, 4), (13, 1)]
        ),
        "people": (
            ["person_id", "name", "gender"],
            [(1, "Ann", "Female"), (2, "Bea", "Female"), (3, "Cal", "Male"), (4, "Dev", None),
             (5, None, None), (6, "Eli", "Male")],
        ),
        "credits": (
            ["film_id", "person_id", "role"],
            [(10, 3, "Lead Actor"), (10, 1, "Lead Actress"), (10, 2, "Supporting Actress"),
             (10, 6, "Director"), (11, 4, "Lead Actor"), (11, 5, "Supporting Actor"),
             (12, 1, "Lead Actress"), (12, 2, "Lead Actress"), (13, 6, "Lead Actor"),
             (13, 4, "Supporting Actor"), (14, 3, "Lead Actor")],
        ),
        "watch_log": (
            ["watched_id", "watch_date"],
            [(1, D(2021, 1, 1)), (2, D(2021, 1, 1)), (3, D(2023, 5, 7)), (4, D(2023, 9, 30))],
        ),
        "diary_entries": (
            ["diary_entry_id", "user_id", "film_id", "watched_date", "rating", "rewatch", "liked"],
            [
                (100, 1, 10, D(2021, 1, 1), dec(4.5), False, True),
                (101, 2, 11, D(2023, 5, 7), None, None, None),
                (102, 3, 12, D(2023, 9, 30), dec(3.0), True, True),
                (103, 4, 13, D(2023, 5, 7), dec(2.5), False, False),
                (104, 1, 10, D(2022, 2, 2), dec(5.0), True, True),
                (105, None, 10, D(2021, 1, 1), dec(1.0), None, False),
            ],
        ),
        "reviews": (["review_id"], []),
    }
    out = {}
    for table, (cols, rows) in spec.items():
        out[table] = frame(spark, table, cols, rows + extra.get(table, []))
    return out
