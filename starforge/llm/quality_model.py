"""Quality classifier from a sparse ensemble of rules.

Small decision trees are grown on text statistics, each on what the ones before leave
unexplained. Every path from a root is a rule, a conjunction of thresholds. A logistic
regression with an L1 penalty weighs the rules and drops most of them; those that stay are
compiled into one Spark column, so scoring runs without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.frames import computed_once, without
from starforge.llm.text_statistics import SYMBOLS, count_chars, repeated_lines, share, split_words

# Labelled rows read to fit a model, at most about this many.
SAMPLE_ROWS = 20_000

TREES, DEPTH, LEAST_ROWS, CUTS = 24, 3, 10, 32
SHRINKAGE = 0.3
PENALTY, STEPS = 0.002, 800

STATISTICS = (
    "words", "word_length", "symbols", "exclamations", "capitals", "digits", "punctuation",
    "same_as_next", "distinct", "repeated_lines", "letters",
)


def add_statistics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with the classifier's statistics in ``_stats``; NULL counts as empty text."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    counted = computed_once(documents, {
        "_words": split_words(text),
        "_counts": F.struct(
            F.length(text).alias("chars"),
            count_chars(text, SYMBOLS).alias("symbols"),
            count_chars(text, "!?").alias("exclamations"),
            count_chars(text, "0123456789").alias("digits"),
            count_chars(text, ".,;:").alias("punctuation"),
            repeated_lines(text).alias("repeated_lines"),
            F.size(F.split(text, "\n")).alias("lines"),
            F.length(F.regexp_replace(text, r"[^\p{L}]+", "")).alias("letters"),
            F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("capitals"),
        ),
    })
    words, n = F.col("_words"), F.size("_words")

    def of(name: str) -> Column:
        return F.col(f"_counts.{name}")

    rated = {
        "words": F.log1p(n.cast("double")),
        "word_length": share(of("chars"), n),
        "symbols": share(of("symbols"), n),
        "exclamations": share(of("exclamations"), n),
        "capitals": share(of("capitals"), of("letters")),
        "digits": share(of("digits"), of("chars")),
        "punctuation": share(of("punctuation"), n),
        "same_as_next": share(F.size(F.filter(words, lambda w, i: w == F.get(words, i + 1))), n),
        "distinct": share(F.size(F.array_distinct(words)), n),
        "repeated_lines": share(of("repeated_lines"), of("lines")),
        "letters": share(of("letters"), of("chars")),
    }
    stats = F.struct(*[rated[name].cast("double").alias(name) for name in STATISTICS])
    return computed_once(counted, {"_stats": stats}).drop("_words", "_counts")


# A condition is a statistic's number, a threshold and whether values above it are meant.
Rule = tuple[tuple[int, float, bool], ...]


def holds(rule: Rule, rows: np.ndarray) -> np.ndarray:
    return reduce(and_, [(rows[:, s] > cut) == above for s, cut, above in rule])


class _Binned:
    """Rows with each statistic's values sorted into bins between ``CUTS`` quantiles."""

    def __init__(self, rows: np.ndarray):
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, CUTS + 1)[:-1])) for c in rows.T]
        self.bins = np.stack([np.searchsorted(cuts, c) for cuts, c in zip(self.cuts, rows.T)])

    def best_split(self, at: np.ndarray, target: np.ndarray) -> tuple[int, int] | None:
        """The statistic and cut that explain most of ``target`` in the rows ``at``."""
        total, count, best, found = target.sum(), len(at), 1e-9, None
        for s, cuts in enumerate(self.cuts):
            bins = self.bins[s, at]
            low = np.cumsum(np.bincount(bins, minlength=len(cuts) + 1))[:-1]
            part = np.cumsum(np.bincount(bins, target, len(cuts) + 1))[:-1]
            fair = (low >= LEAST_ROWS) & (low <= count - LEAST_ROWS)
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = part**2 / low + (total - part) ** 2 / (count - low) - total**2 / count
            gain = np.where(fair, gain, 0)
            if len(gain) and gain.max() > best:
                best, found = gain.max(), (s, int(gain.argmax()))
        return found


def _grow(binned: _Binned, target: np.ndarray, at: np.ndarray, path: Rule) -> list[Rule]:
    """The paths to all nodes of a regression tree below ``path``, which leads to ``at``."""
    split = binned.best_split(at, target[at]) if len(path) < DEPTH else None
    if split is None:
        return []
    s, cut = split
    out = []
    for above in (False, True):
        branch = (*path, (s, float(binned.cuts[s][cut]), above))
        out += [branch, *_grow(binned, target, at[(binned.bins[s, at] > cut) == above], branch)]
    return out


def extract_rules(rows: np.ndarray, labels: np.ndarray, seed: int = 3) -> list[Rule]:
    """All distinct paths of boosted trees, each grown on a random half of the rows."""
    rng, margin, rules, binned = np.random.default_rng(seed), np.zeros(len(rows)), {}, _Binned(rows)
    for _ in range(TREES):
        left = labels - 1 / (1 + np.exp(-margin))
        tree = _grow(binned, left, rng.permutation(len(rows))[: max(1, len(rows) // 2)], ())
        rules |= dict.fromkeys(tree)
        for leaf in tree:
            if not any(len(o) > len(leaf) and o[: len(leaf)] == leaf for o in tree):
                there = holds(leaf, rows)
                margin[there] += SHRINKAGE * 4 * left[there].mean() if there.any() else 0
    return list(rules)


@dataclass
class RuleModel:
    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self) -> Column:
        """The probability of label 1 as one column over ``_stats``."""
        def condition(s: int, cut: float, above: bool) -> Column:
            value = F.col(f"_stats.{STATISTICS[s]}")
            return value > cut if above else value <= cut

        parts = [
            F.when(reduce(and_, [condition(*c) for c in rule]), F.lit(weight)).otherwise(F.lit(0.0))
            for rule, weight in self.rules
        ]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-reduce(add, parts, F.lit(self.intercept))))


def fit_lasso(features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression with an L1 penalty (proximal gradient).

    ``features`` are 0 or 1. Rows with the same features are weighed as one.
    """
    n, size = features.shape
    distinct, group, count = np.unique(np.packbits(features, axis=1), axis=0, return_inverse=True, return_counts=True)
    inputs = np.column_stack([np.ones(len(distinct)), np.unpackbits(distinct, axis=1, count=size)])
    positive = np.bincount(group.ravel(), labels)
    step = 4 * n / np.linalg.eigvalsh(inputs.T @ (count[:, None] * inputs)).max()
    rate = np.clip(labels.mean(), 0.01, 0.99)
    weights = np.r_[np.log(rate / (1 - rate)), np.zeros(size)]
    ahead, speed = weights, 1.0
    for _ in range(STEPS):
        gradient = inputs.T @ (count / (1 + np.exp(-inputs @ ahead)) - positive) / n
        new = ahead - step * gradient
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - step * PENALTY, 0)
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead, weights, speed = new + (speed - 1) / faster * (new - weights), new, faster
    return float(weights[0]), weights[1:]


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality",
    text_column: str = "text", sample_rows: int = SAMPLE_ROWS, seed: int = 9,
) -> RuleModel:
    """A model fitted on about ``sample_rows`` of the labelled documents.

    The sample is drawn from ``labels``, so texts without a label are never measured. Rows with
    a NULL id or label are passed over. Without any labelled document every text scores 0.5.
    """
    labels = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    rate = min(1.0, sample_rows / max(1, labels.count()))
    drawn = labels.select(id_column, F.col(label_column).cast("double").alias("_label"))
    drawn = drawn.sample(rate, seed).limit(2 * sample_rows).groupBy(id_column).agg(F.avg("_label").alias("_label"))
    joined = documents.select(id_column, text_column).join(F.broadcast(drawn), id_column)
    stats = add_statistics(joined, text_column).select("_label", "_stats.*").limit(2 * sample_rows).collect()
    if not stats:
        return RuleModel(0.0, [])
    table = np.array(stats, float)
    rows, target = table[:, 1:], table[:, 0]
    rules = extract_rules(rows, target)
    if not rules:
        rate = float(np.clip(target.mean(), 0.01, 0.99))
        return RuleModel(float(np.log(rate / (1 - rate))), [])
    intercept, weights = fit_lasso(np.stack([holds(r, rows) for r in rules], axis=1), target)
    return RuleModel(intercept, [(r, float(w)) for r, w in zip(rules, weights) if w])


def score_quality(documents: DataFrame, model: RuleModel, text_column: str = "text") -> DataFrame:
    """Every document with ``score``, the probability of good quality from its text alone.

    NULL and empty texts are scored as texts without words. All columns stay; one named
    ``score`` is replaced.
    """
    return add_statistics(without(documents, ["score"]), text_column).select(
        "*", model.score().alias("score")
    ).drop("_stats")
