"""Analytic reports over the snapshot and the raw diary.

All are grouped aggregations: Spark combines them map-side before the shuffle, so the
blockbuster film or the most active member adds rows to a partial aggregate, not to one
task. Distinct counts are exact (``count(DISTINCT)``); the approximate forms live in
``starforge.operators.approx``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.stats import grouped_median, grouped_mode
from starforge.plans.fact import distinct_entries


def _avg_rating() -> Column:
    return F.avg(F.col("rating").cast("double")).alias("avg_rating")


def _share(flag: str) -> Column:
    return F.count_if(F.col(flag)) / F.count(F.lit(1))


def diary_volume_by_month(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy(
        F.year("date").alias("year"), F.month("date").alias("month_number")
    ).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("rating").alias("rated"),
        _avg_rating(),
        _share("liked").alias("liked_share"),
    )


def rating_by_runtime_category(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("runtime_category").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("film_id").alias("films"),
        F.count("rating").alias("rated"),
        _avg_rating(),
    )


def rating_by_age_group(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("user_id").alias("members"),
        _avg_rating(),
        _share("rewatch").alias("rewatch_share"),
    )


def women_led_share_by_year(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("year").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("women_led")).alias("women_led_entries"),
        _share("women_led").alias("women_led_share"),
        F.count_distinct(F.when(F.col("women_led"), F.col("film_id"))).alias("women_led_films"),
    )


def top_films_by_entries(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most logged films; ties go to the lower film id.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its best ``k``),
    and only those ``k`` rows are numbered in one task.
    """
    per_film = snapshot.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.max("film_name").alias("film_name"),
        _avg_rating(),
    )
    top = per_film.orderBy(F.desc("entries"), F.asc("film_id")).limit(k)
    w = Window.orderBy(F.desc("entries"), F.asc("film_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("film_rank"),
        "film_id", "film_name", "entries", "avg_rating",
    )


def genre_popularity(snapshot: DataFrame) -> DataFrame:
    """Each row counts once under each distinct non-NULL genre of its film."""
    exploded = snapshot.select(
        F.explode(F.array_compact(F.array_distinct("genre_name"))).alias("genre"),
        "film_id", "rating",
    )
    return exploded.groupBy("genre").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("film_id").alias("films"),
        _avg_rating(),
    )


def studio_leaderboard(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("studio_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("film_id").alias("films"),
        F.count_distinct("user_id").alias("members"),
        _avg_rating(),
    )


def member_activity_summary(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("film_id").alias("films"),
        _avg_rating(),
        _share("rewatch").alias("rewatch_share"),
        _share("liked").alias("liked_share"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def plan_engagement(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("plan_name").agg(
        F.count_distinct("user_id").alias("members"),
        F.count(F.lit(1)).alias("entries"),
        (F.count(F.lit(1)) / F.count_distinct("user_id")).alias("entries_per_member"),
        _share("liked").alias("liked_share"),
    )


def monthly_active_members(diary_entries: DataFrame) -> DataFrame:
    """Distinct members and entries per month of logging, over distinct raw entries."""
    entries = diary_entries.dropDuplicates(["diary_entry_id"]).where(
        F.col("logged_date").isNotNull()
    )
    return entries.groupBy(
        F.year("logged_date").alias("year"), F.month("logged_date").alias("month_number")
    ).agg(
        F.count_distinct("user_id").alias("active_members"),
        F.count(F.lit(1)).alias("entries"),
    )


def member_favourite_film(diary_entries: DataFrame) -> DataFrame:
    """Each member's most logged film (smallest id on a tie) and the member's total."""
    entries = diary_entries.dropDuplicates(["diary_entry_id"]).where(
        F.col("user_id").isNotNull() & F.col("film_id").isNotNull()
    )
    fav = grouped_mode(entries, ["user_id"], "film_id", "entries")
    totals = entries.groupBy("user_id").agg(F.count(F.lit(1)).alias("member_entries"))
    return fav.join(totals, "user_id").select(
        "user_id", "film_id", F.col("entries").cast("long"), "member_entries"
    )


def film_median_rating(diary_entries: DataFrame) -> DataFrame:
    entries = diary_entries.dropDuplicates(["diary_entry_id"]).where(
        F.col("film_id").isNotNull()
    )
    return grouped_median(entries, ["film_id"], "rating").select(
        "film_id", F.col("median").alias("median_rating"), F.col("count").alias("ratings")
    )


# Days after viewing from which a diary entry counts as logged late.
LATE_LOGGING_DAYS = 30


def logging_delay_by_year(diary_entries: DataFrame) -> DataFrame:
    """How promptly viewings are logged, per viewing year, over distinct raw entries.

    Entries need both dates. ``late_entries`` are logged 30 or more days after viewing,
    ``early_entries`` before it (a data-quality signal); the median delay is exact.
    """
    entries = diary_entries.dropDuplicates(["diary_entry_id"]).where(
        F.col("watched_date").isNotNull() & F.col("logged_date").isNotNull()
    ).select(
        F.year("watched_date").alias("year"),
        F.datediff("logged_date", "watched_date").alias("delay"),
    )
    counts = entries.groupBy("year").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("delay") >= LATE_LOGGING_DAYS).alias("late_entries"),
        F.count_if(F.col("delay") < 0).alias("early_entries"),
        F.max("delay").alias("max_delay_days"),
    )
    medians = grouped_median(entries, ["year"], "delay").select(
        "year", F.col("median").alias("median_delay_days")
    )
    return counts.join(medians, "year").select(
        "year", "entries", "late_entries",
        (F.col("late_entries") / F.col("entries")).alias("late_share"),
        "early_entries", "median_delay_days", "max_delay_days",
    )


def film_rating_vs_popularity(
    films: DataFrame, diary_entries: DataFrame, watch_log: DataFrame
) -> DataFrame:
    """Per film, how members rate and log it against the catalogue's own figures.

    The catalogue's stored ``rating`` and the diary's mean rating share the 0.5-5 scale, so
    ``rating_gap`` (diary minus stored) flags films whose audience disagrees with the
    listing. ``entries`` counts distinct diary entries and ``watch_marks`` the quick
    "watched" marks, next to the stored ``popularity`` and top-250 position. Every film is
    listed, with zero counts when nobody logged it. Both counts are grouped by film id and
    combined map-side, so the most logged film stays a partial aggregate per task; the
    two aggregates and the film table meet in one join on the same key.
    """
    # Copies of an entry are exact, so dropping NULL films first gives the same rows and
    # lets the filter reach the scan ahead of the entry-id shuffle.
    diary = diary_entries.where(F.col("film_id").isNotNull()).dropDuplicates(["diary_entry_id"])
    logged = diary.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("rating").alias("rated"),
        F.avg(F.col("rating").cast("double")).alias("diary_avg_rating"),
    )
    marked = watch_log.where(F.col("film_id").isNotNull()).groupBy("film_id").agg(
        F.count(F.lit(1)).alias("watch_marks")
    )
    stored_rating = F.col("rating").cast("double")
    return (
        films.join(logged, "film_id", "left")
        .join(marked, "film_id", "left")
        .select(
            "film_id",
            F.col("name").alias("film_name"),
            stored_rating.alias("stored_rating"),
            F.col("popularity").cast("double").alias("popularity"),
            "top250pos",
            F.coalesce("entries", F.lit(0)).alias("entries"),
            F.coalesce("rated", F.lit(0)).alias("rated"),
            "diary_avg_rating",
            (F.col("diary_avg_rating") - stored_rating).alias("rating_gap"),
            F.coalesce("watch_marks", F.lit(0)).alias("watch_marks"),
        )
    )


def member_film_history(diary_entries: DataFrame, watch_log: DataFrame) -> DataFrame:
    """Per member and film, all viewings from the diary and the quick watch marks together.

    Both sources are stacked and summed in one map-side combined aggregation, so neither a film nor
    a member that most rows belong to fills a task.
    """
    none = F.lit(None)
    entries = distinct_entries(diary_entries).select(
        "user_id", "film_id", F.lit(1).alias("entry"), F.lit(0).alias("mark"), F.col("watched_date").alias("day"),
        "diary_entry_id", "rating",
    )
    marks = watch_log.select(
        "user_id", "film_id", F.lit(0).alias("entry"), F.lit(1).alias("mark"), F.col("watch_date").alias("day"),
        none.cast("long").alias("diary_entry_id"), none.cast("decimal(18,6)").alias("rating"),
    )
    rated = F.when(F.col("rating").isNotNull(), F.struct("day", "diary_entry_id"))
    return (
        entries.unionByName(marks)
        .dropna(subset=["user_id", "film_id"])
        .groupBy("user_id", "film_id")
        .agg(
            F.sum("entry").alias("diary_entries"), F.sum("mark").alias("watch_marks"),
            F.min("day").alias("first_date"), F.max("day").alias("last_date"),
            F.max_by("rating", rated).alias("last_rating"),
        )
    )


def member_retention_cohorts(diary_entries: DataFrame) -> DataFrame:
    """Members who log again, by the month of their first entry and the months since.

    A member's months are a set no longer than the calendar, gathered in one aggregation.
    """
    month = F.trunc("logged_date", "month").cast("date")
    members = diary_entries.select("user_id", month.alias("month")).dropna().groupBy("user_id").agg(
        F.min("month").alias("cohort_month"), F.collect_set("month").alias("months")
    )
    active = members.select("cohort_month", F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_members"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_members"))).over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "months_since", size.alias("cohort_size"), "active_members",
        (F.col("active_members") / size).alias("retained_share"),
    )


def _longest_run(days: Column) -> Column:
    """Length of the longest run of consecutive numbers in an array of distinct ones."""
    start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0).alias("run"), F.lit(0).alias("longest"))

    def step(seen: Column, day: Column) -> Column:
        run = F.when(day == seen["last"] + 1, seen["run"] + 1).otherwise(F.lit(1))
        return F.struct(day.alias("last"), run.alias("run"), F.greatest(seen["longest"], run).alias("longest"))

    return F.aggregate(F.array_sort(days), start, step, lambda seen: seen["longest"])


def member_year_in_review(snapshot: DataFrame) -> DataFrame:
    """Per member and year: minutes watched, favourite genre and director, longest daily streak.

    Every row counts under its day, its director and each distinct genre of its film. These counts
    are combined before they are shuffled, and a member's year has few different ones, however many
    viewings it holds. Of equal favourites the smallest text wins; an unknown director, like a
    genre without a name, is none.
    """
    # A viewing has several parts, so they are kept small: kinds are numbers, and only days have minutes.
    day, director, genre = range(3)

    def part(kind: int, value: Column, minutes: Column = F.lit(None)) -> Column:
        return F.struct(
            F.lit(kind).cast("byte").alias("kind"), value.cast("string").alias("value"), minutes.cast("long").alias("minutes")
        )

    genres = F.transform(F.coalesce(F.array_distinct("genre_name"), F.array()), lambda g: part(genre, g))
    parts = F.concat(F.array(part(day, F.unix_date("date"), F.col("runtime")), part(director, F.col("director"))), genres)
    counts = snapshot.select("user_id", "year", F.inline(parts)).groupBy("user_id", "year", "kind", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("minutes").alias("minutes")
    )

    def favourite(kind: int, nobody: str) -> Column:
        competes = (F.col("kind") == kind) & F.col("value").isNotNull() & (F.col("value") != nobody)
        return F.min_by("value", F.when(competes, F.struct(-F.col("rows"), F.col("value"))))

    return counts.groupBy("user_id", "year").agg(
        F.sum("minutes").alias("minutes"),
        favourite(genre, "").alias("top_genre"),
        favourite(director, "Unknown").alias("top_director"),
        _longest_run(F.collect_list(F.when(F.col("kind") == day, F.col("value").cast("int")))).alias("longest_streak"),
    )
