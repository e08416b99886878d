"""Per-film report on a hand-sized catalogue with copies, gaps and unlogged films."""

import datetime as dt
from decimal import Decimal

from starforge.plans.reports import film_rating_vs_popularity

FILM_COLS = "film_id long, name string, rating decimal(18,6), popularity decimal(18,6), top250pos int"
DIARY_COLS = "diary_entry_id long, user_id long, film_id long, rating decimal(18,6)"
MARK_COLS = "watched_id long, film_id long, user_id long, watch_date date"


def test_film_rating_vs_popularity_counts_each_entry_once(spark):
    films = spark.createDataFrame(
        [
            (1, "Often logged", Decimal("3.0"), Decimal("50.5"), 7),
            (2, "Never logged", Decimal("4.5"), None, None),
            (3, None, None, Decimal("1.0"), None),
        ],
        FILM_COLS,
    )
    diary = spark.createDataFrame(
        [
            (10, 1, 1, Decimal("4.0")),
            (10, 1, 1, Decimal("4.0")),  # exact copy of entry 10
            (11, 2, 1, Decimal("5.0")),
            (12, 3, 1, None),
            (13, 3, 3, Decimal("2.5")),
            (14, 4, None, Decimal("1.0")),  # no film: left out
            (15, 4, 99, Decimal("1.0")),  # film not in the catalogue: left out
        ],
        DIARY_COLS,
    )
    day = dt.date(2020, 1, 1)
    marks = spark.createDataFrame(
        [(1, 1, 1, day), (2, 1, 2, day), (3, 3, 1, None), (4, None, 1, day), (5, 99, 1, day)],
        MARK_COLS,
    )
    rows = {r.film_id: r for r in film_rating_vs_popularity(films, diary, marks).collect()}
    assert sorted(rows) == [1, 2, 3]
    often, never, unnamed = rows[1], rows[2], rows[3]
    assert (often.entries, often.rated, often.watch_marks) == (3, 2, 2)
    assert often.diary_avg_rating == 4.5 and often.rating_gap == 1.5
    assert (often.stored_rating, often.popularity, often.top250pos) == (3.0, 50.5, 7)
    assert (never.entries, never.rated, never.watch_marks) == (0, 0, 0)
    assert never.diary_avg_rating is None and never.rating_gap is None
    assert (unnamed.entries, unnamed.watch_marks, unnamed.diary_avg_rating) == (1, 1, 2.5)
    assert unnamed.film_name is None and unnamed.rating_gap is None


def test_recap_counts_small_parts(spark):
    from starforge.plans.reports import member_year_in_review

    rows = spark.sql(
        "SELECT 1L AS user_id, 2020 AS year, DATE'2020-01-01' AS date, 90 AS runtime, 'Ann' AS director, array('Drama') AS genre_name"
    )
    recap = member_year_in_review(rows)
    assert "kind#" in (plan := recap._jdf.queryExecution().analyzed().toString()) and "as tinyint" in plan
    assert [tuple(r) for r in recap.collect()] == [(1, 2020, 90, "Drama", "Ann", 1)]
