"""Ages from birth dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_column(as_of: dt.date | str | None) -> Column:
    """A date literal, or the current date when ``as_of`` is None."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def year_difference(birth: Column, as_of: Column) -> Column:
    """Calendar-year difference; birthdays are ignored."""
    return F.year(as_of) - F.year(birth)


def completed_years(birth: Column, as_of: Column) -> Column:
    """Whole years from ``birth`` to ``as_of``; negative whole years for a later birth.

    A birthday counts as reached on its day; 29 February is reached on 1 March in other
    years. ``timestampdiff`` has exactly these rules, unlike ``months_between / 12``.
    """
    return F.timestamp_diff("YEAR", birth, as_of).cast("int")
