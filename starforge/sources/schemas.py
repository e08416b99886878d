"""Declared schemas of the film-diary source tables and of the warehouse tables.

Keys are 64-bit. Money and scores are ``decimal(18,6)``; the plan price keeps its declared
``decimal(10,2)``. Reading with these schemas (rather than inferring) makes a type change in
a delivery fail loudly instead of silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(18, 6)


_SIMPLE = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "decimal(18,6)": T.DecimalType(18, 6),
    "decimal(10,2)": T.DecimalType(10, 2),
    "array<string>": T.ArrayType(T.StringType(), True),
}


def _schema(ddl: str) -> T.StructType:
    """``"name type, name type"`` with the types above (no session needed at import)."""
    fields = []
    for part in ddl.replace("decimal(18, 6)", "decimal(18,6)").split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _SIMPLE[type_name.strip()], True))
    return T.StructType(fields)


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "members": _schema(
        "user_id bigint, username string, name string, email string, avatar_url string, "
        "dob date, bio string, gender string, country string, state string, "
        "joined_date date, is_subscribed boolean"
    ),
    "subscriptions": _schema(
        "subscription_id bigint, user_id bigint, plan_id bigint, start_date date, end_date date"
    ),
    "subscription_plans": _schema(
        "plan_id bigint, plan_name string, description string, price decimal(10,2)"
    ),
    "studios": _schema(
        "studio_id bigint, name string, location string, founded_year int, website_url string"
    ),
    "genres": _schema("genre_id bigint, genre_name string"),
    "films": _schema(
        "film_id bigint, name string, poster string, overview string, "
        "original_language string, director string, runtime int, studio_id bigint, "
        "release_date date, rating decimal(18,6), top250pos int, popularity decimal(18,6)"
    ),
    "film_genres": _schema("film_id bigint, genre_id bigint"),
    "people": _schema(
        "person_id bigint, name string, bio string, image_url string, gender string"
    ),
    "credits": _schema("film_id bigint, person_id bigint, role string, character_name string"),
    "reviews": _schema("review_id bigint, review string, spoiler boolean, like_count int"),
    "diary_entries": _schema(
        "diary_entry_id bigint, user_id bigint, film_id bigint, review_id bigint, "
        "logged_date date, watched_date date, rating decimal(18,6), rewatch boolean, "
        "liked boolean"
    ),
    "watch_log": _schema("watched_id bigint, film_id bigint, user_id bigint, watch_date date"),
}

# Declared primary keys of the source tables, in key order.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "members": ("user_id",),
    "subscriptions": ("subscription_id",),
    "subscription_plans": ("plan_id",),
    "studios": ("studio_id",),
    "genres": ("genre_id",),
    "films": ("film_id",),
    "film_genres": ("film_id", "genre_id"),
    "people": ("person_id",),
    "credits": ("film_id", "person_id", "role"),
    "reviews": ("review_id",),
    "diary_entries": ("diary_entry_id",),
    "watch_log": ("watched_id",),
}

# Columns declared unique besides the primary key.
UNIQUE_COLUMNS: list[tuple[str, str]] = [
    ("members", "username"),
    ("members", "email"),
    ("genres", "genre_name"),
    ("people", "name"),
]

# Declared relationships: (child table, child column, parent table, parent key).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("subscriptions", "user_id", "members", "user_id"),
    ("subscriptions", "plan_id", "subscription_plans", "plan_id"),
    ("films", "studio_id", "studios", "studio_id"),
    ("film_genres", "film_id", "films", "film_id"),
    ("film_genres", "genre_id", "genres", "genre_id"),
    ("credits", "film_id", "films", "film_id"),
    ("credits", "person_id", "people", "person_id"),
    ("diary_entries", "user_id", "members", "user_id"),
    ("diary_entries", "film_id", "films", "film_id"),
    ("diary_entries", "review_id", "reviews", "review_id"),
    ("watch_log", "film_id", "films", "film_id"),
    ("watch_log", "user_id", "members", "user_id"),
]

# Declared column defaults, applied when a delivery omits the column.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "diary_entries": {"rewatch": False, "liked": False},
    "reviews": {"spoiler": False},
}

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_member": _schema(
        "user_id bigint, email string, dob date, gender string, country string, "
        "state string, joined_date date, is_subscribed boolean, plan_name string, "
        "age_group string"
    ),
    "dim_film": _schema(
        "film_id bigint, name string, original_language string, director string, "
        "runtime int, runtime_category string, release_year int, top250pos int, "
        "popularity decimal(18,6), studio_name string, genre_name array<string>"
    ),
    "dim_cast": _schema(
        "cast_id bigint, actor1_name string, actor1_gender string, actor2_name string, "
        "actor2_gender string, women_led boolean"
    ),
    "dim_watched": _schema("diary_entry_id bigint, rewatch boolean, liked boolean"),
    "dim_date": _schema(
        "date_id bigint, day int, month string, year int, week int, quarter int, date date"
    ),
    "fact_diary": _schema(
        "diary_entry_id bigint, user_id bigint, film_id bigint, cast_id bigint, "
        "date_id bigint, rating decimal(18,6)"
    ),
}

WAREHOUSE_KEYS: dict[str, str] = {
    "stage_member": "user_id",
    "stage_film": "film_id",
    "stage_cast": "cast_id",
    "stage_watched": "diary_entry_id",
    "stage_date": "date",
    "dim_member": "user_id",
    "dim_film": "film_id",
    "dim_cast": "cast_id",
    "dim_watched": "diary_entry_id",
    "dim_date": "date",
    "fact_diary": "diary_entry_id",
    "snapshot": "diary_entry_id",
}

# The snapshot's columns in order, with the table each one comes from.
SNAPSHOT_COLUMNS: list[tuple[str, str]] = [
    ("user_id", "fact"),
    ("email", "member"), ("dob", "member"), ("gender", "member"), ("country", "member"),
    ("state", "member"), ("joined_date", "member"), ("is_subscribed", "member"),
    ("plan_name", "member"), ("age_group", "member"),
    ("film_id", "fact"),
    ("film_name", "film"), ("original_language", "film"), ("director", "film"),
    ("runtime", "film"), ("runtime_category", "film"), ("release_year", "film"),
    ("top250pos", "film"), ("popularity", "film"), ("studio_name", "film"),
    ("genre_name", "film"),
    ("cast_id", "fact"),
    ("actor1_name", "cast"), ("actor1_gender", "cast"), ("actor2_name", "cast"),
    ("actor2_gender", "cast"), ("women_led", "cast"),
    ("diary_entry_id", "fact"),
    ("rewatch", "watched"), ("liked", "watched"),
    ("date_id", "fact"),
    ("day", "date"), ("month", "date"), ("year", "date"), ("week", "date"),
    ("quarter", "date"), ("date", "date"),
    ("age", "derived"),
    ("rating", "fact"),
]

# Columns the fact and the snapshot require to be present.
FACT_REQUIRED = ["user_id", "film_id", "cast_id", "date_id"]
SNAPSHOT_REQUIRED = [
    "user_id", "runtime_category", "popularity", "studio_name", "cast_id", "actor1_name",
    "actor1_gender", "actor2_name", "actor2_gender", "women_led", "rewatch", "liked",
    "date_id", "day", "month", "year", "week", "quarter", "date", "age",
]
