"""Range bucketing and flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.ages import year_difference


def bucket(
    value: Column,
    upper_bounds: Sequence[tuple[object, str]],
    otherwise: str,
    null_label: str | None = None,
) -> Column:
    """First matching bucket: ``value < bound`` for each (bound, label) in order.

    A NULL value gets ``null_label`` when given, else falls through to ``otherwise``.
    """
    expr = None
    if null_label is not None:
        expr = F.when(value.isNull(), F.lit(null_label))
    for bound, label in upper_bounds:
        cond = value < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


# Runtime buckets in minutes: below 60 Short, 60 to 119 Feature, 120 and above Long.
RUNTIME_BUCKETS = [(60, "Short"), (120, "Feature")]


def runtime_category(runtime: Column) -> Column:
    return bucket(runtime, RUNTIME_BUCKETS, "Long", null_label="Unknown")


# Age bands on the calendar-year difference: under 18, 18-24, 25-34, 35-49, else 50+.
AGE_BANDS = [(18, "Under 18"), (25, "18-24"), (35, "25-34"), (50, "35-49")]


def age_group(birth: Column, as_of: Column) -> Column:
    """Age band from the calendar-year difference; a NULL birth date is ``50+``."""
    return bucket(year_difference(birth, as_of), AGE_BANDS, "50+")


def all_equal_flag(columns: Sequence[Column], value: str) -> Column:
    """True when every column equals ``value`` exactly; never NULL."""
    cond = None
    for c in columns:
        cond = (c == F.lit(value)) if cond is None else cond & (c == F.lit(value))
    return F.coalesce(cond, F.lit(False))


def women_led(gender1: Column, gender2: Column) -> Column:
    """Both billed actors recorded exactly as 'Female'."""
    return all_equal_flag([gender1, gender2], "Female")
