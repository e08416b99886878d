"""Text helpers: quote trimming, key text and Unicode simple case folding."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def trim_char(c: Column, ch: str = '"') -> Column:
    """Remove every leading and trailing ``ch``; inner ones stay, NULL stays NULL."""
    return F.btrim(c, F.lit(ch))


def key_text(columns: list[Column]) -> Column:
    """Key parts as text joined by '|' (integers in decimal, text as stored)."""
    return F.concat_ws("|", *[c.cast("string") for c in columns])


_FOLD_TABLE: dict[int, str] = {}


def simple_fold_table() -> dict[int, str]:
    """Translation table of Unicode simple case folding, derived from Python's data.

    A character's simple folding is its full folding when that is a single character,
    else its lower-case form when that is a single character, else itself (for example
    'ß' stays, 'ẞ' becomes 'ß', final 'ς' becomes 'σ', 'İ' stays).
    """
    if _FOLD_TABLE:
        return _FOLD_TABLE
    table = _FOLD_TABLE
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = ch.casefold()
        if len(folded) != 1:
            lowered = ch.lower()
            folded = lowered if len(lowered) == 1 else ch
        if folded != ch:
            table[cp] = folded
    return table


def fold_series(s: pd.Series) -> pd.Series:
    table = simple_fold_table()
    return s.map(lambda v: v.translate(table) if isinstance(v, str) else v)


# Executors need not have this package installed: ship this module's code with the UDF.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _simple_casefold(s: pd.Series) -> pd.Series:
    return fold_series(s)


def simple_casefold(c: Column) -> Column:
    """Case-insensitive comparison text (Arrow-batched; Spark's ``lower`` is contextual)."""
    return _simple_casefold(c)
