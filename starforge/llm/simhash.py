"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has a bit for each bit that most of a text's word shingles' hashes set, so texts
that share most shingles differ in few bits. Two fingerprints within ``d`` bits agree in at
least one of ``d`` + 1 equal blocks of bits. Each fingerprint is therefore indexed once per
block, turned so that the block leads. Fingerprints with the same leading block come together
in Gray order, where shared leading bits stay side by side at every length: they are the nodes
of a tree whose upper levels hold bit patterns common to all below. Two branches are compared
level by level, and all pairs below them are dropped as soon as their differences add up to
more than allowed.

Copies share one fingerprint and enter the index once. A group of close fingerprints leaves it
as links to one member, never as all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.frames import from_text, stored, without
from starforge.operators.graph import component_stars
from starforge.operators.skew import split_join

HASH_SEED = 42

# Bits that each level of the tree adds to those its nodes share.
LEVEL_BITS = 8

# Pairs of tree nodes compared at once.
PAIRS = 1 << 20


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text; 0 if it has no words.

    Words are what ASCII white space separates, with A-Z in lower case. Repeated shingles
    count each time; a text with fewer words is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    total, ones = 0, np.zeros(64, np.int64)
    while len(block := np.fromiter(islice(hashes, 1 << 14), "<u8")):
        total += len(block)
        bits = np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int, text_column: str = "text") -> DataFrame:
    """``documents`` with a signed 64-bit ``fingerprint`` in place of the text."""
    return from_text(
        documents,
        text_column,
        "fingerprint bigint",
        lambda texts: ((fingerprint(t, shingle_words),) for t in texts),
    )


def _gray_rank(bits: Column) -> Column:
    """Where a bit pattern stands in the Gray code's order."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _children(level: np.ndarray, parents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First child and number of children in ``level`` of each node that begins in ``parents``."""
    first = np.searchsorted(level, parents)
    return first, np.diff(np.r_[first, len(level)])


def close_pairs(codes: np.ndarray, groups: np.ndarray, lead: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of codes of one group that differ in at most ``max_bits`` bits.

    Codes are distinct within a group, share its ``lead`` leading bits and are in Gray order.
    """
    depths = [*range(lead, 64, LEVEL_BITS), 64]
    change = np.r_[True, groups[1:] != groups[:-1]]
    levels = []
    for depth in depths:
        high = codes >> np.uint64(64 - depth) if depth else np.zeros_like(codes)
        change = change | np.r_[True, high[1:] != high[:-1]]
        levels.append(np.flatnonzero(change))
    children = [_children(below, above) for above, below in zip(levels, levels[1:])]

    def descend(depth: int, a: np.ndarray, b: np.ndarray, apart: np.ndarray) -> Iterator:
        if depth == len(levels) - 1:
            yield levels[depth][a], levels[depth][b]
            return
        first, count = children[depth]
        sizes = count[a] * count[b]
        cuts = np.searchsorted(np.cumsum(sizes), np.arange(PAIRS, sizes.sum() + PAIRS, PAIRS), side="right")
        for begin, end in zip([0, *np.unique(cuts)], [*np.unique(cuts), len(a)]):
            if begin == end:
                continue
            own = np.repeat(np.arange(begin, end), sizes[begin:end])
            at = np.arange(len(own)) - np.repeat(np.cumsum(sizes[begin:end]) - sizes[begin:end], sizes[begin:end])
            left, right = first[a[own]] + at // count[b[own]], first[b[own]] + at % count[b[own]]
            unseen = (a[own] != b[own]) | (left <= right)  # a node meets itself in one order only
            if depth == len(levels) - 2:
                unseen &= left != right
            own, left, right = own[unseen], left[unseen], right[unseen]
            differ = codes[levels[depth + 1][left]] ^ codes[levels[depth + 1][right]]
            new = differ << np.uint64(depths[depth]) >> np.uint64(64 - depths[depth + 1] + depths[depth])
            total = apart[own] + np.bitwise_count(new)
            near = total <= max_bits
            yield from descend(depth + 1, left[near], right[near], total[near])

    roots = np.arange(len(levels[0]))
    yield from descend(0, roots, roots, np.zeros(len(roots), np.int64))


def _linked(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each index the smallest one that the pairs connect it with."""
    label = np.arange(size)
    for a, b in pairs:
        while (apart := label[a] != label[b]).any():
            a, b = a[apart], b[apart]
            high, low = np.maximum(label[a], label[b]), np.minimum(label[a], label[b])
            np.minimum.at(label, high, low)
            while (label != (next_label := label[label])).any():
                label = next_label
    return label


def close_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints within ``max_bits`` bits."""
    lead = 64 // (max_bits + 1)
    turned = distinct.select(
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(turn * lead).alias("turn"),
                    F.shiftleft("fingerprint", turn * lead)
                    .bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - turn * lead) if turn else F.lit(0).cast("long"))
                    .alias("code"),
                )
                for turn in range(max_bits + 1)
            ])
        ).alias("entry")
    ).select("entry.*", F.shiftrightunsigned("entry.code", 64 - lead).alias("block"))
    ordered = turned.repartition("turn", "block").sortWithinPartitions("turn", "block", _gray_rank(F.col("code")))

    def link(turn: np.ndarray, code: np.ndarray, block: np.ndarray) -> pa.RecordBatch:
        label = _linked(len(code), close_pairs(code.view(np.uint64), turn.astype(np.int64) << 48 ^ block, lead, max_bits))
        at = np.flatnonzero(label != np.arange(len(code)))
        back = turn[at].astype(np.uint64)

        def unturned(codes: np.ndarray) -> pa.Array:
            codes = codes.view(np.uint64)
            return pa.array((codes >> back | np.where(back > 0, codes << (np.uint64(64) - back & np.uint64(63)), 0)).view(np.int64))

        return pa.RecordBatch.from_arrays([unturned(code[at]), unturned(code[label[at]])], ["src", "dst"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            new = [c.to_numpy() for c in batch.columns]
            rows = [np.concatenate(c) for c in zip(held, new)] if held else new
            if not len(rows[0]):
                continue
            same = (rows[0] == rows[0][-1]) & (rows[2] == rows[2][-1])
            last = int(np.argmax(same))  # the group that may go on in the next batch
            if last:
                yield link(*[c[:last] for c in rows])
            held = [c[last:] for c in rows]
        if held:
            yield link(*held)

    return ordered.mapInArrow(search, "src bigint, dst bigint")


def near_duplicate_groups(
    documents: DataFrame, id_column: str, shingle_words: int, max_bits: int, text_column: str = "text"
) -> DataFrame:
    """Every document with its ``fingerprint`` and ``component_id`` in place of the text.

    Fingerprints link at ``max_bits`` or fewer differing bits (at most 31). A component holds
    all documents that links connect, through any number of others; its id is the smallest id
    in it. NULL and texts without words have fingerprint 0 and link like any other. Documents
    with a NULL id take part; a component with no other ids has a NULL id. Columns of the input
    named like the results are replaced.
    """
    documents = without(documents, ["fingerprint", "component_id"])
    marked = stored(fingerprints(documents, shingle_words, text_column), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min(id_column).alias("low"))
    stars = component_stars(close_links(distinct.select("fingerprint"), max_bits))
    labelled = distinct.join(stars.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    names = labelled.groupBy("component").agg(F.min("low").alias("component_id"))
    named = labelled.join(names, "component").select("fingerprint", "component_id")
    return split_join(marked, named, "fingerprint").select(*marked.columns, "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int, max_bits: int, text_column: str = "text"
) -> DataFrame:
    """``documents`` with one row left of each group of near-duplicates; all columns stay."""
    numbered = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicate_groups(numbered.select("_row", text_column), "_row", shingle_words, max_bits, text_column)
    first = groups.where(F.col("_row") == F.col("component_id")).select("_row")
    return numbered.join(first, "_row", "left_semi").drop("_row")
