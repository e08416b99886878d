"""Statistics of whole texts as Spark columns, without user functions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.frames import computed_once

# ASCII white space, which separates words.
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return F.length(F.regexp_replace(text, f"[^{re.escape(chars)}]+", ""))


def split_words(text: Column) -> Column:
    """The words of a text; none for an empty or blank one."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def share(part: Column, whole: Column) -> Column:
    """``part`` / ``whole``, and 0 of nothing."""
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return F.size(lines) - F.size(F.array_distinct(lines))


def add_repeated_words(texts: DataFrame, words: str, name: str, window: int = 3) -> DataFrame:
    """``texts`` with the number of words inside word windows that occur more than once.

    A text's windows are sorted by 64-bit hash, so that equal ones are neighbours. Hashes are only
    compared within a text: texts of thousands of words add up to 100 TB before one collision is
    likely.
    """
    count = F.greatest(F.size(words) - (window - 1), F.lit(0))
    hashes = F.transform(
        F.slice(words, 1, count), lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, window)])
    )
    hashed = computed_once(texts, {"_hash": hashes, "_at": F.when(count > 0, F.sequence(F.lit(0), count - 1))})
    ordered = computed_once(hashed, {"_windows": F.sort_array(F.arrays_zip("_hash", "_at"))}).drop("_hash", "_at")
    neighbours = F.arrays_zip("_windows", F.slice("_windows", 2, F.greatest(F.size("_windows"), F.lit(0))))
    equal = F.filter(neighbours, lambda pair: pair["_windows"]["_hash"] == pair["1"]["_hash"])
    found = computed_once(ordered, {"_equal": equal}).drop("_windows")
    places = F.array_distinct(F.concat(F.col("_equal._windows._at"), F.col("_equal.1._at")))
    found = computed_once(found, {"_places": places}).drop("_equal")
    covered = F.array_distinct(F.flatten(F.transform("_places", lambda i: F.array(*[i + k for k in range(window)]))))
    return found.withColumn(name, F.greatest(F.size(covered), F.lit(0))).drop("_places")
