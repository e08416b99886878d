"""Cleaned warehouse dimensions: fill plans, derived attributes and the cast rules.

Statistics are global per column over the staging dimension handed in (on later loads, all
stored staging rows). They are computed once into a handful of scalars; the fills and
derivations are then a single projection over the staging rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.ages import as_of_column
from starforge.functions.buckets import age_group, runtime_category, women_led
from starforge.operators.impute import (
    DEFAULT, LABEL, MEDIAN, MODE, ZERO, Fill, FillValue, apply_fills, fill_values,
    harmonise_by_first,
)

UNKNOWN = "Unknown"
# Default dates for members without a birth date or a joining date.
DEFAULT_DOB = dt.date(1979, 9, 26)
DEFAULT_JOINED = dt.date(2014, 6, 4)

MEMBER_FILLS = [
    Fill("gender", MODE),
    Fill("country", MODE),
    Fill("state", MODE),
    Fill("is_subscribed", MODE),
    Fill("plan_name", MODE),
    Fill("email", LABEL, UNKNOWN),
    Fill("dob", DEFAULT, DEFAULT_DOB),
    Fill("joined_date", DEFAULT, DEFAULT_JOINED),
]

FILM_FILLS = [
    Fill("original_language", MODE),
    Fill("release_year", MODE),
    Fill("runtime", MEDIAN),
    Fill("popularity", MEDIAN),
    Fill("name", LABEL, UNKNOWN),
    Fill("director", LABEL, UNKNOWN),
    Fill("studio_name", LABEL, UNKNOWN),
    Fill("genre_name", LABEL, [UNKNOWN]),
    Fill("top250pos", ZERO),
]

CAST_NAME_FILLS = [Fill("actor1_name", LABEL, UNKNOWN), Fill("actor2_name", LABEL, UNKNOWN)]
CAST_GENDER_FILLS = [
    Fill("actor1_gender", MODE, marker=UNKNOWN),
    Fill("actor2_gender", MODE, marker=UNKNOWN),
]

WATCHED_FILLS = [Fill("rewatch", MODE), Fill("liked", MODE)]


def _insert_after(df: DataFrame, after: str, name: str, expr: Column) -> DataFrame:
    cols = []
    for c in df.columns:
        if c == name:
            continue
        cols.append(F.col(c))
        if c == after:
            cols.append(expr.alias(name))
    return df.select(*cols)


def with_age_group(members: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    return _insert_after(
        members, "plan_name", "age_group", age_group(F.col("dob"), as_of_column(as_of))
    )


def with_runtime_category(films: DataFrame) -> DataFrame:
    return _insert_after(films, "runtime", "runtime_category", runtime_category(F.col("runtime")))


def with_women_led(cast: DataFrame) -> DataFrame:
    return _insert_after(
        cast, "actor2_gender", "women_led",
        women_led(F.col("actor1_gender"), F.col("actor2_gender")),
    )


def clean_member(
    stage: DataFrame, as_of: dt.date | str | None, stats_from: DataFrame | None = None
) -> tuple[DataFrame, list[FillValue]]:
    """Mode, label and default-date fills, then the age group on ``as_of``."""
    values = fill_values(stats_from if stats_from is not None else stage, MEMBER_FILLS)
    return with_age_group(apply_fills(stage, values), as_of), values


def clean_film(
    stage: DataFrame, stats_from: DataFrame | None = None
) -> tuple[DataFrame, list[FillValue]]:
    """Mode, exact median, label and zero fills, then the runtime category."""
    values = fill_values(stats_from if stats_from is not None else stage, FILM_FILLS)
    return with_runtime_category(apply_fills(stage, values)), values


def label_cast_names(stage: DataFrame) -> DataFrame:
    return stage.fillna({"actor1_name": UNKNOWN, "actor2_name": UNKNOWN})


def impute_cast_genders(
    labelled: DataFrame, stats_from: DataFrame | None = None
) -> tuple[DataFrame, list[FillValue]]:
    """Per slot, NULL or 'Unknown' genders take the mode of that slot's other genders."""
    values = fill_values(stats_from if stats_from is not None else labelled, CAST_GENDER_FILLS)
    return apply_fills(labelled, values), values


def cast_occurrences(cast: DataFrame) -> DataFrame:
    """The two billed slots stacked as (cast_id, slot, name, gender) rows."""
    return cast.select(
        "cast_id", F.lit(1).alias("slot"),
        F.col("actor1_name").alias("name"), F.col("actor1_gender").alias("gender"),
    ).unionByName(
        cast.select(
            "cast_id", F.lit(2).alias("slot"),
            F.col("actor2_name").alias("name"), F.col("actor2_gender").alias("gender"),
        )
    )


def harmonise_cast_genders(cast: DataFrame) -> DataFrame:
    """Every name except 'Unknown' takes the gender of its first occurrence.

    Occurrences are read slot 1 by ascending cast id, then slot 2 the same way. The slots
    are stacked, harmonised with one window partitioned by name, and pivoted back.
    """
    occ = harmonise_by_first(
        cast_occurrences(cast), "name", "gender", ["slot", "cast_id"], exempt=[UNKNOWN]
    )
    pick = {
        i: F.max(F.when(F.col("slot") == i, F.struct("name", "gender"))) for i in (1, 2)
    }
    return occ.groupBy("cast_id").agg(
        pick[1].getField("name").alias("actor1_name"),
        pick[1].getField("gender").alias("actor1_gender"),
        pick[2].getField("name").alias("actor2_name"),
        pick[2].getField("gender").alias("actor2_gender"),
    )


def clean_cast(
    stage: DataFrame, stats_from: DataFrame | None = None
) -> tuple[DataFrame, list[FillValue]]:
    """Label names, impute genders per slot, harmonise genders by name, flag women-led."""
    values = fill_values(
        stats_from if stats_from is not None else stage, CAST_NAME_FILLS + CAST_GENDER_FILLS
    )
    imputed = apply_fills(stage, values)
    return with_women_led(harmonise_cast_genders(imputed)), values


def name_gender_conflicts(stage: DataFrame) -> DataFrame:
    """Names other than 'Unknown' with two or more genders before harmonisation."""
    imputed, _ = impute_cast_genders(label_cast_names(stage))
    occ = cast_occurrences(imputed).where(F.col("name") != F.lit(UNKNOWN))
    grouped = occ.groupBy("name").agg(
        F.array_sort(F.collect_set("gender")).alias("_g"),
        F.count(F.lit(1)).alias("occurrences"),
    )
    return grouped.where(F.size("_g") >= 2).select(
        "name", F.array_join("_g", "|").alias("genders"), "occurrences"
    )


def clean_watched(
    stage: DataFrame, stats_from: DataFrame | None = None
) -> tuple[DataFrame, list[FillValue]]:
    values = fill_values(stats_from if stats_from is not None else stage, WATCHED_FILLS)
    return apply_fills(stage, values), values
