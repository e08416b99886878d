"""The diary fact: qualification of entries, the fact rows, the quarantine and the reasons.

All three outputs come from one classification, so the fact and its reconciliation can
never disagree: every distinct entry is either a fact row or has exactly one reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import one_per_key
from starforge.operators.skew import SALT, hot_keys, split_join, with_salt

FACT_COLUMNS = ["diary_entry_id", "user_id", "film_id", "cast_id", "date_id", "rating"]


def distinct_entries(diary_entries: DataFrame) -> DataFrame:
    """One row per diary entry id (deliveries repeat entries as exact copies)."""
    return one_per_key(diary_entries, "diary_entry_id")


def entries_by_member(diary_entries: DataFrame, hot_members: list, how: str = "left") -> DataFrame:
    """One row per diary entry id, dealt out as the member lookup needs them.

    Copies of an entry name the same member, so they meet there, too, and entries are moved once for
    both steps. ``how`` is the kind of the lookup's join.
    """
    salted = with_salt(diary_entries, "user_id", how, hot_members, salt_by=["diary_entry_id"])
    return one_per_key(salted, "diary_entry_id", [c for c in ("user_id", SALT) if c in salted.columns])


def classify_entries(
    entries: DataFrame,
    member_keys: DataFrame,
    dates: DataFrame,
    hot_members: list | None = None,
) -> DataFrame:
    """Entries with their ``date_id`` and the first reason they miss the fact (or NULL).

    Reasons in order: null_member, unknown_member, null_date, unknown_date, null_film.
    The member lookup is a shuffle join on ``user_id`` in which the entries of very active
    members, and those without a member, are spread over many tasks (``split_join``); the
    date dimension has one row per calendar day, a proven small size, and is broadcast.
    """
    members = member_keys.select("user_id").distinct().withColumn("_known", F.lit(True))
    day = dates.select(F.col("date").alias("watched_date"), "date_id")
    lookup = split_join(entries, members, "user_id", "left", hot=hot_members, salt_by=["diary_entry_id"])
    joined = lookup.join(F.broadcast(day), "watched_date", "left")
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("null_member"))
        .when(F.col("_known").isNull(), F.lit("unknown_member"))
        .when(F.col("watched_date").isNull(), F.lit("null_date"))
        .when(F.col("date_id").isNull(), F.lit("unknown_date"))
        .when(F.col("film_id").isNull(), F.lit("null_film"))
    )
    return joined.withColumn("reason", reason).drop("_known")


def fact_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "diary_entry_id", "user_id", "film_id",
        F.col("film_id").alias("cast_id"), "date_id", "rating",
    )


def qualified_rows(classified: DataFrame) -> DataFrame:
    """Entries with a known member and date, before NULL films are set aside."""
    return classified.where(
        F.col("reason").isNull() | (F.col("reason") == F.lit("null_film"))
    ).select(
        "diary_entry_id", "user_id", "film_id",
        F.col("film_id").alias("cast_id"), "date_id", "rating",
    )


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Qualifying entries that cannot be fact rows because their film is missing."""
    return classified.where(F.col("reason") == F.lit("null_film")).select(
        "diary_entry_id", "user_id", "film_id", "review_id", "logged_date",
        "watched_date", "rating", "rewatch", "liked", "reason",
    )


def build_fact(
    diary_entries: DataFrame,
    member_keys: DataFrame,
    dates: DataFrame,
    hot_members: list | None = None,
) -> DataFrame:
    hot = hot_keys(diary_entries, "user_id") if hot_members is None else hot_members
    return fact_rows(classify_entries(entries_by_member(diary_entries, hot), member_keys, dates, hot))


def dated_entries(diary_entries: DataFrame, dates: DataFrame, hot_members: list) -> DataFrame:
    """Distinct entries with a film and a known date, with their viewing flags; members weren't looked up.

    An inner ``split_join`` with the member dimension leaves the fact's entries and finds them where
    they are.
    """
    day = dates.select(F.col("date").alias("watched_date"), "date_id")
    known = diary_entries.where(F.col("film_id").isNotNull() & F.col("user_id").isNotNull())
    entries = entries_by_member(known, hot_members, "inner")
    dated = entries.join(F.broadcast(day), "watched_date").withColumn("cast_id", F.col("film_id"))
    return dated.drop("watched_date", "logged_date", "review_id")


def fact_reconciliation(
    diary_entries: DataFrame, member_keys: DataFrame, dates: DataFrame
) -> DataFrame:
    """Every distinct entry that is not a fact row, with its one reason."""
    hot = hot_keys(diary_entries, "user_id")
    classified = classify_entries(entries_by_member(diary_entries, hot), member_keys, dates, hot)
    return classified.where(F.col("reason").isNotNull()).select("diary_entry_id", "reason")
