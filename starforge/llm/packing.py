"""Packing of tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared
piece lengths). Pieces are placed longest first. Among the open sequences that can take a
piece under every capacity, the best one is chosen by what it would have left: the smallest
weighted norm, or the largest weighted dot product of the piece with the space it meets.

Pieces that fill a sequence alone need no search. The others are spread at random over groups
of bounded size, which are packed in parallel; only one sequence per group stays half empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from starforge.llm.frames import from_text, stored, without
from starforge.llm.tokenizer_files import SharedVocabulary, pack_ids

# Pieces that one task packs together.
GROUP_PIECES = 16_384


def token_pieces(
    documents: DataFrame, vocabulary: SharedVocabulary, limit: int, end_id: int, text_column: str = "text"
) -> DataFrame:
    """The pieces of at most ``limit`` tokens that documents are cut into.

    A document is its token ids and ``end_id``. Longer ones are cut so that only the first
    piece may be short. The text gives way to ``piece`` (from 0), ``start`` (the ids before
    it), ``length`` and ``ids`` (little-endian 32-bit integers). A NULL or empty text is the
    end id alone.
    """
    end = pack_ids([end_id])

    def cut(texts: Iterator[str]) -> Iterable[tuple]:
        for packed in vocabulary.load().encode(texts):
            packed += end
            total = len(packed) // 4
            edges = [0, *range(total % limit or limit, total + 1, limit)]
            yield ([(i, a, b - a, packed[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))],)

    fields = "pieces array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"
    cut_up = from_text(without(documents, ["piece", "start", "length", "ids"]), text_column, fields, cut)
    return cut_up.select("*", F.explode("pieces").alias("one")).select(
        *[c for c in cut_up.columns if c != "pieces"], "one.*"
    )


def best_fit(
    needs: np.ndarray, weights: tuple[float, ...], by: str = "norm"
) -> tuple[np.ndarray, np.ndarray]:
    """(bin, order) of each item; ``needs`` has the share of each capacity that it takes."""
    bins = np.empty(len(needs), np.int64)
    order = np.lexsort((np.arange(len(needs)), -needs[:, 0]))
    least, weights = needs.min(axis=0) - 1e-12, np.asarray(weights)
    left, names, opened = np.empty((len(needs), needs.shape[1])), np.empty(len(needs), np.int64), 0
    count = 0
    for item in order:
        need = needs[item]
        spare = left[:count] - need
        fits = np.flatnonzero((spare >= -1e-12).all(axis=1))
        if len(fits):
            if by == "norm":
                best = fits[np.argmin((spare[fits] ** 2) @ weights)]
            else:
                best = fits[np.argmax(left[fits] @ (weights * need))]
            left[best] = spare[best]
        else:
            best, count = count, count + 1
            left[best], names[best], opened = 1 - need, opened, opened + 1
        bins[item] = names[best]
        if (left[best] < least).any():  # nothing fits there any more
            count -= 1
            left[best], names[best] = left[count], names[count]
    return bins, order


def pack_best_fit(
    pieces: DataFrame,
    max_tokens: int,
    max_documents: int | None = None,
    max_cost: float | None = None,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
    by: str = "norm",
    length_column: str = "length",
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the piece's place there in tokens.

    By default a sequence may hold ``max_tokens`` documents and a cost of ``max_tokens``
    squared, which never bind. A piece that fills or exceeds a capacity gets a sequence of its
    own. A NULL length counts as 0. Repeated rows are separate pieces; an empty table gives an
    empty result. Input columns named like the results are replaced.
    """
    max_documents, max_cost = max_documents or max_tokens, max_cost or max_tokens**2
    pieces = without(pieces, ["sequence_id", "offset", "_item"])
    items = stored(pieces.withColumn("_item", F.monotonically_increasing_id()), "pieces")
    length = F.coalesce(F.col(length_column), F.lit(0))
    alone = (length >= max_tokens) | (length * length >= max_cost) | F.lit(max_documents == 1)
    groups = max(1, -(-items.where(~alone).count() // GROUP_PIECES))

    def pack(table: pa.Table) -> pa.Table:
        size = table.column(length_column).fill_null(0).to_numpy().astype(np.int64)
        needs = np.stack([size / max_tokens, np.full(len(size), 1 / max_documents), size**2 / max_cost], axis=1)
        bins, order = best_fit(needs, weights, by)
        order = order[np.argsort(bins[order], kind="stable")]
        ends, first = np.cumsum(size[order]), np.r_[True, np.diff(bins[order]) != 0][: len(order)]
        starts = ends - size[order]
        offset, sequence = np.empty_like(size), np.empty_like(size)
        run = np.cumsum(first) - 1
        offset[order] = starts - starts[first][run]
        sequence[order] = table.column("_item").to_numpy()[order][first][run]
        table = table.drop_columns(["_item", "_group"])
        return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = StructType([*pieces.schema]).add("sequence_id", LongType()).add("offset", LongType())
    packed = (
        items.where(~alone)
        .withColumn("_group", F.pmod(F.xxhash64("_item"), F.lit(groups)))
        .groupBy("_group")
        .applyInArrow(pack, schema)
    )
    whole = items.where(alone).withColumn("offset", F.lit(0).cast("long"))
    return packed.unionByName(whole.withColumnRenamed("_item", "sequence_id"))
