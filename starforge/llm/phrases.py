"""Collocations: phrases whose words occur together far more often than apart.

Phrases are counted by fingerprint, from single words up to the longest. A phrase can only be
frequent if the two phrases that are one word shorter are, so most are left out before they are
shuffled. The filter that tells this has a fixed size; when very many phrases are frequent it lets
more pass and changes no result. In a last pass each frequent fingerprint points to one of its
occurrences, all others are compared with that text, and only these phrases are written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.frames import stored
from starforge.llm.word_blocks import WordBlock, blocks, mixed, sequence_codes
from starforge.operators.skew import split_join

# Phrases end at these characters, and words at blanks and tabs.
BREAKS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"

# Bits of the filter of frequent fingerprints (8 MB).
FILTER_BITS = 1 << 26

NO_GROUP = "und"


class FrequentFilter:
    """A bit for every frequent fingerprint; some others share one."""

    def __init__(self, fingerprints: DataFrame):
        bit = F.expr(f"fingerprint & {FILTER_BITS - 1}")
        words = (
            fingerprints.select((bit / 64).cast("int").alias("at"), F.expr(f"1L << cast(fingerprint & 63 as int)").alias("bit"))
            .groupBy("at")
            .agg(F.bit_or("bit").alias("bits"))
            .toArrow()
        )
        self.bits = np.zeros(FILTER_BITS // 64, np.uint64)
        self.bits[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)

    def has(self, codes: np.ndarray) -> np.ndarray:
        at = codes & np.uint64(FILTER_BITS - 1)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


class _Phrases:
    """Fingerprints of the phrases in a block of texts, apart for each group of texts."""

    def __init__(self, batch: pa.RecordBatch):
        texts, groups = (pc.fill_null(batch.column(i), v) for i, v in ((0, ""), (1, NO_GROUP)))
        self.block = WordBlock(texts, BLANKS, BREAKS, lower=True)
        named = groups.dictionary_encode()
        self.groups = named.dictionary.to_pylist()
        self.group = named.indices.to_numpy()[self.block.text]
        seeds = [int.from_bytes(hashlib.blake2b(g.encode(), digest_size=8).digest()) for g in self.groups]
        self.seeds = np.array(seeds, np.uint64)[self.group]
        self.codes = self.block.word_codes()

    @cached_property
    def ids(self) -> np.ndarray:
        return self.block.word_ids(self.codes)

    @cached_property
    def data(self) -> bytes:
        return self.block.data.tobytes()

    def of(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """The fingerprint at every word, and whether a phrase of so many words starts there."""
        n = max(0, len(self.codes) - words + 1)
        piece = self.block.piece
        return mixed(sequence_codes(self.codes, words) ^ self.seeds[:n]), piece[:n] == piece[words - 1 :]


def _count_fingerprints(texts: DataFrame, words: int, shorter, least: int) -> DataFrame:
    """(fingerprint, uses) of the phrases of so many words that are used at least ``least`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                phrases = _Phrases(part)
                codes, there = phrases.of(words)
                if shorter is not None:
                    known = shorter.value.has(phrases.of(words - 1)[0])
                    there &= known[:-1] & known[1:]
                found, uses = np.unique(codes[there], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(uses)], ["fingerprint", "uses"])

    counted = texts.mapInArrow(count, "fingerprint bigint, uses bigint")
    return counted.groupBy("fingerprint").agg(F.sum("uses").alias("uses")).where(F.col("uses") >= least)


def _read_phrases(phrases: _Phrases, words: int, frequent: FrequentFilter) -> Iterator[tuple[str, str, int]]:
    """(group, phrase, uses) of the frequent phrases of so many words, read from the text."""
    block, ids = phrases.block, phrases.ids
    codes, there = phrases.of(words)
    places = np.flatnonzero(there & frequent.has(codes))
    _, pointers, which = np.unique(codes[places], return_index=True, return_inverse=True)
    examples = places[pointers]
    same = phrases.group[places] == phrases.group[examples][which]
    for k in range(words):
        same &= ids[places + k] == ids[examples + k][which]
    uses = np.bincount(which[same], minlength=len(examples))
    apart = places[~same]
    for place, n in zip([*examples.tolist(), *apart.tolist()], [*uses.tolist(), *[1] * len(apart)]):
        text = phrases.data[block.starts[place] : block.ends[place + words - 1]].decode()
        if "\t" in text or "  " in text:
            text = " ".join(filter(None, text.replace("\t", " ").split(" ")))
        yield phrases.groups[phrases.group[place]], text, n


def count_phrases(
    documents: DataFrame, text_column: str, group_column: str, longest: int = 4, least_uses: int = 30
) -> DataFrame:
    """(group, phrase, uses) of the phrases used at least ``least_uses`` times, single words included.

    A row with an empty phrase holds all word occurrences of its group. Counts are exact: they are
    sums over texts, not over fingerprints.
    """
    texts = documents.select(F.col(text_column).alias("text"), F.col(group_column).cast("string").alias("lang"))
    context = documents.sparkSession.sparkContext
    filters = []
    for words in range(1, longest + 1):
        found = _count_fingerprints(texts, words, filters[-1] if filters else None, least_uses)
        filters.append(context.broadcast(FrequentFilter(found)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                phrases = _Phrases(part)
                totals = np.bincount(phrases.group, minlength=len(phrases.groups))
                rows = [(g, "", n) for g, n in zip(phrases.groups, totals.tolist())]
                for words, frequent in enumerate(filters, 1):
                    rows += _read_phrases(phrases, words, frequent.value)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "phrase", "uses"])

    counted = texts.mapInArrow(read, "lang string, phrase string, uses bigint").groupBy("lang", "phrase")
    return counted.agg(F.sum("uses").alias("uses")).where((F.col("phrase") == "") | (F.col("uses") >= least_uses))


def _parts(words: str, first: str, size: str) -> str:
    return f"array_join(slice({words}, {first}, {size}), ' ')"


def mine_collocations(
    documents: DataFrame,
    text_column: str = "text",
    group_column: str = "lang",
    longest: int = 4,
    least_uses: int = 30,
    covered_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of each group of texts: lang, rank, phrase, a, l, r, n and score.

    A phrase of 2 to ``longest`` words is cut in two where its parts are used most: ``a``, ``l`` and
    ``r`` count the phrase and both parts, ``n`` all words of the group, and the score is
    2,000,000 a / (l + r) at that cut, rounded down. A phrase inside a longer one that has at least
    ``covered_percent`` of its uses is left out. Ties in score go to more uses, then to the text.

    NULL texts have no words and NULL groups count as "und". Repeated rows count each time, other
    columns play no part, and an empty table gives an empty result.
    """
    counts = stored(count_phrases(documents, text_column, group_column, longest, least_uses), "phrase-counts")
    totals = counts.where("phrase = ''").select("lang", F.col("uses").alias("n"))
    used = counts.where("phrase != ''")
    candidates = used.select("lang", "phrase", F.col("uses").alias("a"), F.split("phrase", " ").alias("words")).where(
        "size(words) > 1"
    )

    # One key for a part and its group. A part such as "the" is in a large share of all phrases.
    part = used.select(F.expr("concat_ws('\n', phrase, lang)").alias("key"), "uses")
    cuts = candidates.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut")).select(
        "lang", "phrase", "a", "cut",
        F.expr(f"concat_ws('\n', {_parts('words', '1', 'cut')}, lang)").alias("left"),
        F.expr(f"concat_ws('\n', {_parts('words', 'cut + 1', 'size(words) - cut')}, lang)").alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = split_join(cuts, part.select(F.col("key").alias(side), F.col("uses").alias(name)), side)
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), "
        f"at -> {_parts('words', 'at', 'n')})))"
    )
    covering = (
        candidates.where("size(words) > 2")
        .select("lang", "a", F.explode(inner).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    kept = scored.join(covering, ["lang", "phrase"], "left").where(
        f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {covered_percent}"
    )
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")
