"""The flat snapshot: the fact joined to all five cleaned dimensions, plus the age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.ages import as_of_column, completed_years
from starforge.operators.skew import split_join
from starforge.sources.schemas import FACT_REQUIRED, SNAPSHOT_COLUMNS, SNAPSHOT_REQUIRED


def build_snapshot(
    fact: DataFrame,
    dim_member: DataFrame,
    dim_film: DataFrame,
    dim_cast: DataFrame,
    dim_watched: DataFrame | None,
    dim_date: DataFrame,
    as_of: dt.date | str | None,
    hot_members: list | None = None,
    hot_films: list | None = None,
) -> DataFrame:
    """Inner star join of the fact with the dimensions, in the snapshot's column order.

    Every join moves the rows joined so far, so the one that adds least comes first: the viewing
    dimension (as large as the fact, with two flags), then member, then film. The member
    and film joins use ``split_join``, so the most active member and the blockbuster film
    are spread over many tasks; pass the hot key lists when they are known (for example from the
    raw diary) to skip finding them on the fact. Without ``dim_watched`` the fact rows bring its flags
    themselves, which saves a join as large as the fact. A fact row's cast id is its film id (the cast dimension
    is keyed by film), so the film and cast dimensions are joined to each other first and
    meet the fact in one join: the fact is shuffled once for both, and that join stays free
    to be split where the blockbuster makes a partition skewed. The date dimension (one
    row per day) is broadcast; adaptive execution broadcasts any other small dimension.
    """
    film_cast = (
        dim_film.withColumnRenamed("name", "film_name")
        .join(dim_cast, F.col("film_id") == F.col("cast_id"), "inner")
        .drop("cast_id")
    )
    with_watched = fact if dim_watched is None else fact.join(dim_watched, "diary_entry_id", "inner")
    # Salted by the id alone, so that a report's joins move no column that it doesn't read.
    salt_by = ["diary_entry_id"]
    with_member = split_join(with_watched, dim_member, "user_id", hot=hot_members, salt_by=salt_by)
    joined = split_join(with_member, film_cast, "film_id", hot=hot_films, salt_by=salt_by).join(
        F.broadcast(dim_date), "date_id", "inner"
    )
    age = completed_years(F.col("dob"), as_of_column(as_of)).alias("age")
    cols = [age if name == "age" else F.col(name) for name, _ in SNAPSHOT_COLUMNS]
    return joined.select(*cols)


def snapshot_reconciliation(
    fact: DataFrame,
    dim_member: DataFrame,
    dim_film: DataFrame,
    dim_cast: DataFrame,
    dim_watched: DataFrame,
    dim_date: DataFrame,
    hot_members: list | None = None,
    hot_films: list | None = None,
) -> DataFrame:
    """Fact rows missing from the snapshot, naming the dimensions they fail to match.

    The hot key lists serve as in ``build_snapshot``; a cast id is a film id.
    """
    hot = {"user_id": hot_members, "film_id": hot_films, "cast_id": hot_films}
    lookups = [
        ("member", "user_id", dim_member.select("user_id")),
        ("film", "film_id", dim_film.select("film_id")),
        ("cast", "cast_id", dim_cast.select("cast_id")),
        ("watched", "diary_entry_id", dim_watched.select("diary_entry_id")),
        ("date", "date_id", dim_date.select("date_id")),
    ]
    rows = fact.select("diary_entry_id", "user_id", "film_id", "cast_id", "date_id")
    for name, key, keys in lookups:
        flag = keys.distinct().withColumn(f"_has_{name}", F.lit(True))
        if key in hot:
            rows = split_join(rows, flag, key, "left", hot=hot[key])
        else:
            rows = rows.join(F.broadcast(flag) if name == "date" else flag, key, "left")
    missing = F.concat_ws(
        ",", *[F.when(F.col(f"_has_{n}").isNull(), F.lit(n)) for n, _, _ in lookups]
    )
    return rows.select("diary_entry_id", missing.alias("missing")).where(
        F.col("missing") != F.lit("")
    )


def null_violations(rows: DataFrame, table_name: str, required: list[str]) -> DataFrame:
    """One row per (row, required column) holding NULL, in one pass over ``rows``."""
    hits = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
        lambda x: x.isNotNull(),
    )
    return rows.select(
        F.lit(table_name).alias("table_name"),
        "diary_entry_id",
        F.explode(hits).alias("column_name"),
    )


def not_null_violations(qualified_fact: DataFrame, snapshot: DataFrame) -> DataFrame:
    return null_violations(qualified_fact, "fact_diary", FACT_REQUIRED).unionByName(
        null_violations(snapshot, "snapshot", SNAPSHOT_REQUIRED)
    )
