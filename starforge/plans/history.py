"""The history of members' attributes: a version for every run of deliveries with equal values.

The stored table only grows. A version is a row with the day of its first delivery, and it holds
until the member's next one, so a delivery adds rows for new and changed members alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.plans.fact import distinct_entries
from starforge.sources.store import TableStore

HISTORY = "member_history"
TRACKED = ["gender", "country", "state", "is_subscribed"]


def extend_member_history(store: TableStore, members: DataFrame, day: dt.date) -> int:
    """Store the versions that begin with the delivery of ``day``; returns how many.

    Deliveries come in the order of their days. The same one again adds nothing, so a load that
    stopped can be repeated. Members that a delivery lacks keep their version.
    """
    rows = members.select("user_id", F.lit(day).alias("valid_from"), *TRACKED)
    if store.exists(HISTORY):
        stored = store.read(HISTORY)
        last = stored.agg(F.max("valid_from")).first()[0]
        if last is not None and last > day:
            raise ValueError(f"the history already holds versions of {last}, after {day}")
        latest = stored.groupBy("user_id").agg(F.max_by(F.struct(*TRACKED), "valid_from").alias("latest"))
        same = F.col("latest").eqNullSafe(F.struct(*TRACKED))
        rows = rows.join(latest, "user_id", "left").where(F.col("latest").isNull() | ~same).drop("latest")
    store.append(HISTORY, rows)
    return store.count_last(HISTORY)


def member_versions(store: TableStore) -> DataFrame:
    """All versions with the day from which each holds and the day from which the next one does."""
    until = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from"))
    return store.read(HISTORY).select("user_id", "valid_from", until.alias("valid_to"), *TRACKED)


def viewings_by_version(versions: DataFrame, diary_entries: DataFrame) -> DataFrame:
    """Versions with the number of viewings under each; a member's first also has all earlier ones.

    Viewings are counted by member and day before they meet the versions, so a member has no more
    rows there than the calendar has days.
    """
    days = distinct_entries(diary_entries).groupBy("user_id", "watched_date").agg(F.count(F.lit(1)).alias("entries"))
    first = F.min("valid_from").over(Window.partitionBy("user_id")) == F.col("valid_from")
    periods = versions.select("user_id", "valid_from", "valid_to", first.alias("first"))
    within = (F.col("first") | (F.col("watched_date") >= F.col("valid_from"))) & (
        F.col("valid_to").isNull() | (F.col("watched_date") < F.col("valid_to"))
    )
    counts = (
        days.where(F.col("watched_date").isNotNull()).join(periods, "user_id").where(within)
        .groupBy("user_id", "valid_from").agg(F.sum("entries").alias("viewings"))
    )
    return versions.join(counts, ["user_id", "valid_from"], "left").select(
        "user_id", "valid_from", "valid_to", *TRACKED, F.coalesce("viewings", F.lit(0)).alias("viewings")
    )
