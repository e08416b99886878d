"""Rule-based quality filter: a threshold table compiled into one Spark projection."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.frames import computed_once, without
from starforge.llm.text_statistics import (
    SYMBOLS,
    add_repeated_words,
    count_chars,
    repeated_lines,
    share,
    split_words,
)

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it was for on with "
    "der die das und den von zu mit ist ein nicht "
    "le la les de des et en un une est que pour dans "
    "el los las y una por con para del no se"
).split()

# All that isn't a letter, and the letters of these languages. A text in which others make up more
# than this share of the characters is in another language, about which stop words say nothing.
OWN_CHARS = r"[\P{L}A-Za-zÄÖÜäöüßÀÂÆÇÈÉÊËÎÏÔŒÙÛŸàâæçèéêëîïôœùûÿÁÍÑÓÚáíñóú]+"
FOREIGN_SHARE = 0.02

# Statistic, smallest and largest value of a text worth keeping (None: no bound).
THRESHOLDS = (
    ("n_words", 50, None),
    ("word_length", 2.0, 15.0),
    ("symbol_share", None, 0.1),
    ("exclamation_share", None, 0.2),
    ("stop_word_share", 0.03, None),
    ("repeated_line_share", None, 0.5),
    ("repeated_word_share", None, 0.5),
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compile_thresholds(thresholds: tuple = THRESHOLDS) -> Column:
    """One condition that holds when every statistic is within its bounds."""
    low = [F.col(name) >= least for name, least, _ in thresholds if least is not None]
    high = [F.col(name) <= most for name, _, most in thresholds if most is not None]
    return reduce(and_, low + high, F.lit(True))


def judge_quality(documents: DataFrame, thresholds: tuple = THRESHOLDS, text_column: str = "text") -> DataFrame:
    """Every document with its counts, ``base_failed`` and ``kept`` in place of its text.

    Counts are words, characters in words, symbols, repeated lines and words in repeated
    three-word windows. ``base_failed`` marks texts under 50 words and those of which over half
    the words are in repeated windows; they are never kept. Texts in languages with other letters than
    those whose stop words are known pass the rule about these. NULL and empty texts have zero
    counts and fail. Repeated rows are judged alike; columns named like the results are
    replaced. An empty table gives an empty result.
    """
    documents = without(documents, [*COUNTS, "base_failed", "kept"])
    others = [c for c in documents.columns if c != text_column]
    text = F.coalesce(F.col("_text"), F.lit(""))
    stop_words = F.filter("_words", lambda w: w.isin([*STOP_WORDS, *map(str.capitalize, STOP_WORDS)]))
    counted = computed_once(documents.select(*others, F.col(text_column).alias("_text")), {
        "_words": split_words(text),
        "n_symbols": count_chars(text, SYMBOLS).cast("long"),
        "_exclamations": count_chars(text, "!"),
        "_foreign": F.length(F.regexp_replace(text, OWN_CHARS, "")),
        "n_dup_lines": repeated_lines(text).cast("long"),
        "_lines": F.size(F.split(text, "\n")),
    }).drop("_text")
    counted = computed_once(add_repeated_words(counted, "_words", "_repeats"), {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.concat_ws("", "_words")).cast("long"),
        "n_repeat_words": F.col("_repeats").cast("long"),
        "_stop_words": F.size(stop_words),
    }).drop("_words", "_repeats")
    n = F.col("n_words")
    foreign = F.col("_foreign") > FOREIGN_SHARE * F.col("word_chars")
    rated = counted.withColumns({
        "word_length": share(F.col("word_chars"), n),
        "symbol_share": share(F.col("n_symbols"), n),
        "exclamation_share": share(F.col("_exclamations"), n),
        "stop_word_share": F.when(foreign, 1.0).otherwise(share(F.col("_stop_words"), n)),
        "repeated_line_share": share(F.col("n_dup_lines"), F.col("_lines")),
        "repeated_word_share": share(F.col("n_repeat_words"), n),
    })
    failed = (n < 50) | (100 * F.col("n_repeat_words") > 50 * n)
    return rated.select(
        *others, *COUNTS, failed.alias("base_failed"), (~failed & compile_thresholds(thresholds)).alias("kept")
    )
