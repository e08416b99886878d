"""Language identification with string kernels.

Two texts are as alike as the character n-grams of several lengths that both contain, each
counted once (the presence form of the blended spectrum kernel), over the geometric mean of
their own numbers. The kernel against a few landmark texts (the Nystroem method) stands in for
the one against all training texts, and kernel ridge regression fits one scorer per language
against the rest. Texts are scored in batches by matrix products.

The scorers only tell the learned languages apart. Whether a text is in one of them at all shows
in its familiarity: the share of its n-grams that are common in a language, over the share that
is usual for that language's own texts. It hardly depends on the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.frames import from_text

UNKNOWN = "und"

# Lengths of n-grams, and the number of slots that they are hashed to.
LENGTHS = (1, 2, 3)
SLOTS = 1 << 14

# Training texts and landmarks at most, over all languages together.
SAMPLE_ROWS = 3_000
LANDMARKS = 128
RIDGE = 1e-3

# N-grams that at least this share of a language's texts contain are common there.
COMMON_SHARE = 0.1

TEXTS_AT_ONCE = 64

_letters: list[np.ndarray] = []


def presence(text: str) -> np.ndarray | None:
    """Which n-gram slots a text fills; None if it has no letters.

    Letters count in lower case; each run of anything else is like a space.
    """
    if not _letters:
        _letters.append(np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool))
    codes = np.frombuffer(text.lower().encode("utf-32-le"), "<u4")
    letter = _letters[0][codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, 32)
    codes = codes[letter | np.r_[True, letter[:-1]]].astype(np.uint32)
    codes = np.r_[np.uint32(32), codes, np.uint32(32)]
    filled = np.zeros(SLOTS, np.uint8)
    grams = codes
    for length in range(1, max(LENGTHS) + 1):
        if length > 1:
            grams = grams[:-1] * np.uint32(0x01000193) + codes[length - 1 :]
        if length in LENGTHS:
            mixed = (grams + np.uint32(length)) * np.uint32(0x9E3779B1)
            filled[mixed >> np.uint32(32 - SLOTS.bit_length() + 1)] = 1
    return filled


def _normalised(filled: np.ndarray) -> np.ndarray:
    filled = filled.astype(np.float32)
    return filled / np.sqrt(filled.sum(axis=1, keepdims=True))


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray
    common: np.ndarray  # per language, 1 / usual share for its common slots and 0 for others

    def predict(self, texts: Iterator[str], least_familiar: float = 0.0) -> Iterator[tuple[str, float]]:
        """The language of each text and a score from 0 to 1.

        Texts less familiar than ``least_familiar`` in every language are in none of them.
        """
        for some in batched(texts, TEXTS_AT_ONCE):
            filled = [presence(t) for t in some]
            known = [i for i, f in enumerate(filled) if f is not None and self.languages]
            out = [(UNKNOWN, 0.0)] * len(some)
            if known:
                slots = np.stack([filled[i] for i in known])
                scores = _normalised(slots) @ self.landmarks.T @ self.weights
                strange = np.zeros(len(known), bool)
                if least_familiar > 0:
                    shares = slots.astype(np.float32) @ self.common.T / slots.sum(axis=1, keepdims=True)
                    strange = shares.max(axis=1) < least_familiar
                for i, best, row in compress(zip(known, scores.argmax(axis=1), scores), ~strange):
                    out[i] = self.languages[best], float(np.clip((row[best] + 1) / 2, 0, 1))
            yield from out


def _common_slots(filled: np.ndarray) -> np.ndarray:
    """The slots common to a language's texts, weighted so that its usual text has familiarity 1."""
    uses, others = filled.sum(axis=0, dtype=np.int64), len(filled) - 1
    # Each text is measured by what is common in the others, as a new text will be.
    shares = filled @ (uses - 1 >= COMMON_SHARE * others).astype(np.float32) / filled.sum(axis=1)
    usual = max(float(np.median(shares)), 1 / SLOTS)
    return (uses >= max(1, COMMON_SHARE * len(filled))).astype(np.float32) / np.float32(usual)


def fit_language_model(
    labelled: DataFrame, text_column: str = "text", label_column: str = "lang", sample_rows: int = SAMPLE_ROWS, seed: int = 5
) -> LanguageModel:
    """A model fitted on a sample of about ``sample_rows`` labelled texts, as many per language.

    Texts without letters or label are passed over. The driver gets the sample's n-gram slots
    (2 KB a text), never its texts. Without any labelled text the model knows no language.
    """
    labelled = labelled.where(F.col(label_column).isNotNull())
    counts = {r[0]: r["count"] for r in labelled.groupBy(label_column).count().collect()}
    rates = {k: min(1.0, sample_rows / len(counts) / n) for k, n in counts.items()}
    sample = labelled.select(F.col(label_column).alias("label"), F.col(text_column).alias("text"))

    def slots(texts: Iterator[str]) -> Iterator[tuple]:
        for filled in map(presence, texts):
            yield (None if filled is None else np.packbits(filled).tobytes(),)

    rows = (
        from_text(sample.sampleBy("label", rates, seed).limit(2 * sample_rows), "text", "slots binary", slots)
        .where("slots is not null")
        .collect()
        if counts
        else []
    )
    languages = sorted({r.label for r in rows})
    if not rows:
        none = np.zeros((0, SLOTS), np.float32)
        return LanguageModel([], none, np.zeros((0, 0), np.float32), none)
    filled = np.stack([np.unpackbits(np.frombuffer(r.slots, np.uint8)) for r in rows])
    label = np.array([languages.index(r.label) for r in rows])
    common = np.stack([_common_slots(filled[label == k]) for k in range(len(languages))])
    filled = _normalised(filled)
    each = max(1, LANDMARKS // len(languages))
    landmarks = filled[np.concatenate([np.flatnonzero(label == k)[:each] for k in range(len(languages))])]

    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    strong = values > 1e-6 * values.max()
    root = vectors[:, strong] / np.sqrt(values[strong])
    mapped = (filled @ landmarks.T) @ root
    target = np.where(label[:, None] == np.arange(len(languages)), 1.0, -1.0)
    ridge = RIDGE * len(rows) * np.eye(mapped.shape[1])
    weights = root @ np.linalg.solve(mapped.T @ mapped + ridge, mapped.T @ target)
    return LanguageModel(languages, landmarks, weights.astype(np.float32), common)


def identify_language(
    documents: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    keep_text: bool = False,
    least_familiar: float = 0.0,
) -> DataFrame:
    """Every document with ``lang_pred`` and ``score``, from its text alone.

    Texts that are NULL, empty or without letters get ``und`` and score 0, as do those less
    familiar than ``least_familiar`` (1 is usual for a learned language). The text column goes
    unless ``keep_text``; columns named like the results are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    if keep_text:
        documents = documents.withColumn("_read", F.col(text_column))
    return from_text(
        documents,
        "_read" if keep_text else text_column,
        "lang_pred string, score double",
        lambda texts: shared.value.predict(texts, least_familiar),
    )
