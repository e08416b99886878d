"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names are padded with trailing blanks to the width of the longest English name.
MONTH_NAME_WIDTH = 9


def padded_month_name(d: Column) -> Column:
    """English month name with an initial capital, blank-padded to nine characters."""
    return F.rpad(F.date_format(d, "MMMM"), MONTH_NAME_WIDTH, " ")


def calendar_columns(d: Column) -> dict[str, Column]:
    """Day of month, padded month name, year, ISO-8601 week and quarter of ``d``.

    The ISO week is paired with the calendar year, so 2021-01-01 is week 53 of year 2021.
    """
    return {
        "day": F.dayofmonth(d),
        "month": padded_month_name(d),
        "year": F.year(d),
        "week": F.weekofyear(d),
        "quarter": F.quarter(d),
    }
