"""Uncleaned staging dimensions built from the raw source tables.

Each function is a lazy DataFrame -> DataFrame plan; nothing is collected or written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.calendar import calendar_columns
from starforge.functions.text import trim_char
from starforge.operators.keys import number_in_order, one_per_key
from starforge.operators.reshape import ordered_array, rank_within, top_k_pivot

# The four acting roles, matched exactly (case and blanks matter).
ACTING_ROLES = ["Lead Actor", "Lead Actress", "Supporting Actor", "Supporting Actress"]


def member_plan_pick(
    members: DataFrame, subscriptions: DataFrame, plans: DataFrame
) -> DataFrame:
    """Per member, the subscription with the lowest id, its plan and the subscription count.

    Subscriptions are aggregated to one row per member before the join (map-side combined,
    so a member with very many subscriptions is cheap); rows without an id are counted but
    never picked.
    """
    first = F.min(
        F.when(
            F.col("subscription_id").isNotNull(),
            F.struct("subscription_id", "plan_id"),
        )
    )
    per_member = subscriptions.groupBy("user_id").agg(
        first.alias("_p"), F.count(F.lit(1)).alias("subscriptions_count")
    )
    picked = members.select("user_id").join(per_member, "user_id", "left")
    return picked.join(
        plans.select("plan_id", "plan_name"),
        picked["_p.plan_id"] == plans["plan_id"],
        "left",
    ).select(
        "user_id",
        F.col("_p.subscription_id").alias("subscription_id"),
        F.col("_p.plan_id").alias("plan_id"),
        "plan_name",
        F.coalesce("subscriptions_count", F.lit(0)).cast("long").alias("subscriptions_count"),
    )


def stage_member(members: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Every member once; subscribers get the plan of their first subscription, others ''."""
    pick = member_plan_pick(members, subscriptions, plans).select("user_id", "plan_name")
    joined = members.join(pick, "user_id", "left")
    return joined.select(
        "user_id", "email", "dob", "gender", "country", "state", "joined_date",
        "is_subscribed",
        F.when(F.col("is_subscribed"), F.col("plan_name")).otherwise(F.lit("")).alias(
            "plan_name"
        ),
    )


def film_genre_array(film_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Per film, the trimmed genre names ordered by genre id; bridge copies count once."""
    pairs = film_genres.select("film_id", "genre_id").dropDuplicates()
    named = pairs.join(genres.select("genre_id", "genre_name"), "genre_id", "inner")
    arrays = ordered_array(
        named, ["film_id"], "genre_id", trim_char(F.col("genre_name")), "genre_name"
    )
    return arrays.withColumn("genre_count", F.size("genre_name"))


def stage_film(
    films: DataFrame, studios: DataFrame, film_genres: DataFrame, genres: DataFrame
) -> DataFrame:
    """Films with a known studio and a known genre, with release year and studio name."""
    arrays = film_genre_array(film_genres, genres).select("film_id", "genre_name")
    studio = studios.select("studio_id", F.col("name").alias("studio_name"))
    return (
        films.join(studio, "studio_id", "inner")
        .join(arrays, "film_id", "inner")
        .select(
            "film_id", "name", "original_language", "director", "runtime",
            F.year("release_date").alias("release_year"),
            "top250pos", "popularity", "studio_name", "genre_name",
        )
    )


def acting_credits(credits: DataFrame, people: DataFrame) -> DataFrame:
    """Acting credits of known people with the person's name and gender."""
    acting = credits.where(F.col("role").isin(ACTING_ROLES)).select(
        "film_id", "person_id", "role"
    )
    return acting.join(people.select("person_id", "name", "gender"), "person_id", "inner")


def rank_acting_credits(credits: DataFrame, people: DataFrame) -> DataFrame:
    """Acting credits numbered within each film by role text, then person id."""
    ranked = rank_within(
        acting_credits(credits, people), ["film_id"], ["role", "person_id"], "credit_rank"
    )
    return ranked.select(
        "film_id", "person_id", "role", "name", "gender",
        F.col("credit_rank").cast("int").alias("credit_rank"),
    )


def stage_cast(credits: DataFrame, people: DataFrame) -> DataFrame:
    """Films with at least two acting credits and their first two actors by role."""
    pivot = top_k_pivot(
        acting_credits(credits, people),
        group=["film_id"],
        order=["role", "person_id"],
        values=["name", "gender"],
        k=2,
        prefix="actor",
    )
    return pivot.select(
        F.col("film_id").alias("cast_id"),
        "actor1_name", "actor1_gender", "actor2_name", "actor2_gender",
    )


def stage_watched(diary_entries: DataFrame) -> DataFrame:
    """The rewatch and liked flags of every distinct diary entry."""
    return one_per_key(diary_entries.select("diary_entry_id", "rewatch", "liked"), "diary_entry_id")


def date_rows(dates: DataFrame, start: int = 1) -> DataFrame:
    """Date-dimension rows for a one-column frame of distinct dates named ``date``.

    The dates are numbered in ascending order; the frame holds at most one row per calendar
    day, so the single ordered task is bounded by the length of the calendar.
    """
    numbered = number_in_order(dates, "date", "date_id", start)
    cal = calendar_columns(F.col("date"))
    return numbered.select(
        "date_id", *[v.alias(k) for k, v in cal.items()], "date"
    )


def observed_dates(watch_log: DataFrame) -> DataFrame:
    return (
        watch_log.select(F.col("watch_date").alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
    )


def stage_date(watch_log: DataFrame) -> DataFrame:
    """One row per distinct watch-log date, numbered from 1, with calendar attributes."""
    return date_rows(observed_dates(watch_log))
