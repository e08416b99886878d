"""The film catalogue as nested documents, one per film, for the site's film pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.plans.staging import film_genre_array

# Reviews shown on a film's page.
TOP_REVIEWS = 3


def liked_reviews(diary_entries: DataFrame, reviews: DataFrame, count: int = TOP_REVIEWS) -> DataFrame:
    """Each film's most liked reviews without spoilers, most likes first, as ``top_reviews``.

    A review belongs to every film that an entry names beside it. Without a like count it ranks as
    if it had none; ties go to the lowest id. Each task keeps a film's best few before the rows are
    shuffled by film, so a film with very many reviews doesn't fill a task.
    """
    shown = reviews.where(F.col("review").isNotNull() & ~F.col("spoiler"))
    pairs = diary_entries.select("film_id", "review_id").dropna().distinct()
    likes = F.coalesce("like_count", F.lit(0))
    best = Window.partitionBy("film_id").orderBy(likes.desc(), "review_id")
    ranked = pairs.join(shown, "review_id").withColumn("place", F.row_number().over(best)).where(F.col("place") <= count)
    return ranked.groupBy("film_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "review_id", "review", "like_count"))).alias("found")
    ).select(
        "film_id",
        F.transform("found", lambda r: F.struct(r["review_id"].alias("review_id"), r["review"].alias("review"), r["like_count"].alias("like_count"))).alias("top_reviews"),
    )


def film_documents(src: dict[str, DataFrame]) -> DataFrame:
    """Every film with its studio, genres, cast and crew, and most liked reviews.

    Texts stay as stored and no gap is filled. A film without genres, credits or reviews has empty
    lists; a studio or person that isn't known has no name.
    """
    studios = src["studios"].select("studio_id", F.col("name").alias("studio_name"))
    people = src["people"].select("person_id", F.col("name").alias("person_name"))
    credits = src["credits"].join(people, "person_id", "left").groupBy("film_id").agg(
        F.array_sort(F.collect_list(F.struct("role", "person_id", "person_name", "character_name"))).alias("credits")
    )
    genres = film_genre_array(src["film_genres"], src["genres"]).select("film_id", F.col("genre_name").alias("genres"))
    films = src["films"].select("film_id", "name", "release_date", "runtime", "studio_id").join(studios, "studio_id", "left")
    joined = films
    for part in (genres, credits, liked_reviews(src["diary_entries"], src["reviews"])):
        joined = joined.join(part, "film_id", "left")
    lists = [F.coalesce(c, F.array()).alias(c) for c in ("genres", "credits", "top_reviews")]
    return joined.select("film_id", "name", "release_date", "runtime", "studio_name", *lists)
