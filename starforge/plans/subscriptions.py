"""Subscription periods: the plan in force on a day, overlaps of one member, and monthly revenue.

A period holds its first and last day; without an end it goes on for ever.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.plans.fact import distinct_entries


def viewing_plan_in_force(diary_entries: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Every diary entry with the subscription in force on the day of viewing, and its plan.

    Of several the one with the lowest id counts, even if it names no plan. Plans are found once per
    member and day, of which there are no more than calendar days, however many entries a member has.
    Entries then meet them by member and day together, which spreads an active member's over tasks.
    """
    entries = distinct_entries(diary_entries).select("diary_entry_id", "user_id", "watched_date")
    days = diary_entries.select("user_id", "watched_date").dropna().distinct()
    periods = subscriptions.dropna(subset=["subscription_id", "user_id", "start_date"]).groupBy(
        "user_id", "start_date", "end_date"
    ).agg(F.min(F.struct("subscription_id", "plan_id")).alias("one"))
    in_force = (F.col("start_date") <= F.col("watched_date")) & (
        F.col("end_date").isNull() | (F.col("end_date") >= F.col("watched_date"))
    )
    picked = (
        days.join(periods, "user_id").where(in_force)
        .groupBy("user_id", "watched_date").agg(F.min("one").alias("one"))
        .select("user_id", "watched_date", "one.*")
    )
    named = picked.join(plans.select("plan_id", "plan_name"), "plan_id", "left")
    return entries.join(named, ["user_id", "watched_date"], "left").select(
        "diary_entry_id", "watched_date", "subscription_id", "plan_id", "plan_name"
    )


def subscription_overlaps(subscriptions: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's unbroken runs of days that two or more of their periods include.

    Starts and ends are summed per member and day first. Their running total is the number of open
    periods from that day until the next start or end.
    """
    valid = F.col("start_date").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    periods = subscriptions.where(valid).distinct().join(members.select("user_id").distinct(), "user_id", "left_semi")
    turns = F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("change")),
    )
    changes = (
        periods.select("user_id", F.inline(turns)).where(F.col("day").isNotNull())
        .groupBy("user_id", "day").agg(F.sum("change").alias("change"))
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    open_periods = changes.select(
        "user_id", "day", F.sum("change").over(by_day).alias("periods"), F.lead("day").over(by_day).alias("until")
    )
    begins = (F.col("periods") >= 2) & (F.coalesce(F.lag("periods").over(by_day), F.lit(0)) < 2)
    runs = open_periods.withColumn("run", F.sum(begins.cast("int")).over(by_day)).where(F.col("periods") >= 2)
    last = F.when(F.count_if(F.col("until").isNull()) == 0, F.date_sub(F.max("until"), 1))
    return (
        runs.groupBy("user_id", "run")
        .agg(F.min("day").alias("overlap_start"), last.alias("overlap_end"), F.max("periods").alias("most_periods"))
        .select(
            "user_id", "overlap_start", "overlap_end",
            (F.date_diff("overlap_end", "overlap_start") + 1).cast("long").alias("days"), "most_periods",
        )
    )


def monthly_revenue(subscriptions: DataFrame, plans: DataFrame, until: dt.date) -> DataFrame:
    """Per plan and month, the subscribers and revenue on its first day, with gains and losses.

    Months run without gaps from the first with a subscriber to that of ``until``. A period counts
    as two changes, whatever its length: one more subscription in the first month that it reaches,
    one less in the first after its end. Running totals of a member's changes tell when they join
    and leave the plan, and those of a plan's what holds in each month.
    """
    next_month = lambda day: F.add_months(F.trunc(day, "month"), 1)
    valid = F.col("user_id").isNotNull() & F.col("start_date").isNotNull() & (
        F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))
    )
    turns = F.array(
        F.struct(next_month(F.date_sub("start_date", 1)).alias("month"), F.lit(1).alias("change")),
        F.struct(next_month(F.col("end_date")).alias("month"), F.lit(-1).alias("change")),
    )
    last = F.trunc(F.lit(until), "month")
    changes = (
        subscriptions.where(valid).distinct().select("plan_id", "user_id", F.inline(turns))
        .where(F.col("month") <= last)
        .groupBy("plan_id", "user_id", "month").agg(F.sum("change").alias("change"))
    )
    held = F.sum("change").over(Window.partitionBy("plan_id", "user_id").orderBy("month"))
    before = F.col("held") - F.col("change")
    by_month = changes.withColumn("held", held).groupBy("plan_id", "month").agg(
        F.sum("change").alias("change"),
        F.count_if((F.col("held") > 0) & (before == 0)).alias("gained"),
        F.count_if((F.col("held") == 0) & (before > 0)).alias("lost"),
    )
    first = by_month.where(F.col("gained") > 0).groupBy("plan_id").agg(F.min("month").alias("first"))
    months = first.select("plan_id", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("plan_id").orderBy("month")
    filled = months.join(by_month, ["plan_id", "month"], "left").fillna(0, ["change", "gained", "lost"])
    totals = filled.select(
        "plan_id", "month", "gained", "lost",
        F.sum(F.col("gained") - F.col("lost")).over(so_far).alias("subscribers"),
        F.sum("change").over(so_far).alias("subscriptions"),
    )
    revenue = (F.col("price") * F.col("subscriptions").cast("decimal(17,0)")).cast("decimal(20,2)")
    return totals.join(plans.select("plan_id", "plan_name", "price"), "plan_id").select(
        "plan_id", "month", "plan_name", "subscribers", revenue.alias("revenue"), "gained", "lost"
    )
