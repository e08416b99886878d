"""Passages that repeat across or inside documents, found with suffix trees built in parts.

Every word starts a suffix. Suffixes are dealt to groups by their first words: two at first, and
more for beginnings that so many suffixes share that a group would outgrow memory. Each group
holds whole subtrees. Sorting its suffixes puts the leaves of every node side by side, and a node at
least as deep as the shortest passage sought is a repeat. Nodes further down hold the same leaves,
so a suffix ends at that depth.

A task hands on only the earliest leaf of a node among its own texts: the others already have one
before them. So a passage that a third of all documents share weighs no more than one leaf a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.frames import from_text, shuffle_partitions, without
from starforge.llm.word_blocks import WordBlock, blocks, mixed, sequence_codes

# Words of a beginning by which suffixes are dealt, and the bits that tell beginnings apart.
BEGINNINGS = ((2, 16), (5, 32), (10, 48))

# Suffixes that a group should hold at most. Each takes about 100 bytes while they are sorted.
GROUP_SUFFIXES = 1_000_000


def _beginning(codes: np.ndarray, words: int, bits: int, n: int) -> np.ndarray:
    return mixed(sequence_codes(codes, words))[:n] >> np.uint64(64 - bits)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


class _Suffixes:
    """The suffixes of a block's documents that are at least ``words`` long, by document and place."""

    def __init__(self, batch: pa.RecordBatch, words: int):
        batch = batch.take(pc.sort_indices(batch.column(0)))
        self.block = WordBlock(batch.column(1))
        self.codes = self.block.word_codes()
        text, n = self.block.text, max(0, len(self.block) - words + 1)
        self.at = np.flatnonzero(text[:n] == text[words - 1 :])
        self.document = batch.column(0).to_numpy()[text[self.at]]
        self.start = self.at - self.block.firsts[text[self.at]]

    def beginnings(self, crowded: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Each suffix's beginning, as long as it must be, and its place in ``BEGINNINGS``."""
        n = len(self.codes)
        codes = np.empty(len(self.at), np.uint64)
        level = np.zeros(len(self.at), np.int8)
        open_ = np.arange(len(self.at))
        for i, (words, bits) in enumerate(BEGINNINGS):
            codes[open_] = _beginning(self.codes, words, bits, n)[self.at[open_]]
            level[open_] = i
            if i == len(crowded):
                break
            open_ = open_[_among(codes[open_], crowded[i])]
            if not len(open_):
                break
        return codes, level


def _crowded_beginnings(texts: DataFrame, words: int, most: int) -> tuple[list[np.ndarray], int]:
    """Beginnings that more than ``most`` suffixes share, by length, and the number of suffixes.

    At most one in ``most`` suffixes has its beginning in the lists, which bounds their size.
    """
    crowded: list[np.ndarray] = []
    total = 0
    for i in range(len(BEGINNINGS) - 1):

        def count(batches: Iterator[pa.RecordBatch], i: int = i) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in blocks(batch, 1):
                    codes, level = _Suffixes(part, words).beginnings(crowded)
                    found, uses = np.unique(codes[level == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(uses)], ["code", "n"])

        counts = texts.mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))
        found = counts.agg(F.sum("n"), F.collect_list(F.when(F.col("n") > most, F.col("code")))).first()
        total = total or found[0] or 0
        if not found[1]:
            break
        crowded.append(np.sort(np.array(found[1], np.int64).view(np.uint64)))
    return crowded, total


@dataclass
class Leaves:
    """Suffixes with the path to their node, as 80 bits, in the order of these paths."""

    path: np.ndarray
    more: np.ndarray
    document: np.ndarray
    start: np.ndarray

    def take(self, which: np.ndarray) -> Leaves:
        return Leaves(self.path[which], self.more[which], self.document[which], self.start[which])

    def sorted(self) -> Leaves:
        """Leaves of one node side by side, the earliest first."""
        return self.take(np.lexsort((self.start, self.document, self.more, self.path)))

    def repeated(self) -> np.ndarray:
        """Whether a leaf has an earlier one at its node. Leaves must be sorted."""
        first = np.ones(len(self.path), bool)
        first[1:] = (self.path[1:] != self.path[:-1]) | (self.more[1:] != self.more[:-1])
        leader = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
        return (self.document != self.document[leader]) | (self.start != self.start[leader])


def _pack(*columns: np.ndarray) -> bytes:
    """Equally long columns of numbers, compressed byte by byte."""
    planes = [np.ascontiguousarray(c.view(np.uint8).reshape(len(c), c.itemsize).T) for c in columns]
    return zstandard.compress(b"".join(p.tobytes() for p in planes), 1)


def _unpack(data: bytes, *types: str) -> list[np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    widths = [np.dtype(t).itemsize for t in types]
    n, at, out = len(raw) // sum(widths), 0, []
    for kind, width in zip(types, widths):
        plane = raw[at : at + n * width].reshape(width, n)
        out.append(np.ascontiguousarray(plane.T).view(kind).reshape(n))
        at += n * width
    return out


def find_repeats(texts: DataFrame, words: int, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """(document, starts) of all stretches of ``words`` words that also start earlier.

    ``texts`` has the columns ``document`` (a number that orders the documents) and ``text``.
    """
    crowded, total = _crowded_beginnings(texts, words, group_suffixes)
    groups = max(shuffle_partitions(texts), total // group_suffixes + 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, 1):
                found = _Suffixes(part, words)
                beginning, level = found.beginnings(crowded)
                group = (mixed(beginning + level.astype(np.uint64)) % np.uint64(groups)).astype(np.int32)
                whole = mixed(sequence_codes(found.codes, words))[found.at]
                near = _beginning(found.codes, *BEGINNINGS[0], len(found.codes))[found.at]
                path = (near << np.uint64(48)) | (whole >> np.uint64(16))
                leaves = Leaves(path, whole.astype(np.uint16), found.document, found.start.astype(np.uint32))
                order = np.argsort(path, kind="stable")
                leaves, group = leaves.take(order), group[order]
                tied = leaves.path[1:] == leaves.path[:-1]
                if (leaves.more[1:][tied] != leaves.more[:-1][tied]).any():
                    order = np.lexsort((leaves.more, leaves.path))
                    leaves, group = leaves.take(order), group[order]
                again = leaves.repeated()
                order = np.argsort(group, kind="stable")
                cuts = np.flatnonzero(np.diff(group[order])) + 1
                rows = []
                for which in np.split(order, cuts) if len(order) else []:
                    new, old = leaves.take(which[~again[which]]), leaves.take(which[again[which]])
                    steps = np.diff(new.path, prepend=np.uint64(0))
                    rows.append((int(group[which[0]]), _pack(steps, new.more, new.document, new.start), _pack(old.document, old.start)))
                if rows:
                    kinds = (pa.int32(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), ["group", "leaves", "again"])

    def grow(table: pa.Table) -> pa.Table:
        parts = [_unpack(b, "u8", "u2", "i8", "u4") for b in table["leaves"].to_pylist()]
        for part in parts:
            part[0] = np.cumsum(part[0], dtype=np.uint64)
        leaves = Leaves(*map(np.concatenate, zip(*parts)))
        order = np.argsort(leaves.path, kind="stable")
        sorted_path = leaves.path[order]
        same = sorted_path[1:] == sorted_path[:-1]
        shared = leaves.take(order[np.append(same, False) | np.append(False, same)]).sorted()
        later = shared.repeated()
        known = [_unpack(b, "i8", "u4") for b in table["again"].to_pylist()]
        document = np.concatenate([shared.document[later], *(k[0] for k in known)])
        start = np.concatenate([shared.start[later], *(k[1] for k in known)])
        owner = (mixed(document.view(np.uint64)) % np.uint64(groups)).astype(np.int32)
        order = np.lexsort((document, owner))
        owners, begins = np.unique(owner[order], return_index=True)
        found = [_pack(document[which], start[which]) for which in np.split(order, begins[1:]) if len(which)]
        return pa.table({"owner": owners, "found": pa.array(found, pa.binary())})

    def by_document(table: pa.Table) -> pa.Table:
        found = [_unpack(b, "i8", "u4") for b in table["found"].to_pylist()]
        document, start = map(np.concatenate, zip(*found))
        order = np.argsort(document, kind="stable")
        documents, begins = np.unique(document[order], return_index=True)
        offsets = pa.array([*begins, len(document)], pa.int32())
        return pa.table({"document": documents, "starts": pa.ListArray.from_arrays(offsets, pa.array(start[order].astype(np.int32)))})

    dealt = texts.mapInArrow(deal, "group int, leaves binary, again binary")
    found = dealt.groupBy("group").applyInArrow(grow, "owner int, found binary")
    return found.groupBy("owner").applyInArrow(by_document, "document bigint, starts array<int>")


def drop_repeats(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 20, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Every document with ``kept``, ``n_words`` and ``n_removed`` in place of its text.

    A word goes if it lies in a stretch of ``words`` words that also starts earlier: in a document
    with a smaller id, or further up in the same one. All stretches are judged on the texts as they
    came. ``kept`` has the other words, joined by one space.

    NULL and empty texts have no words and keep an empty text. Documents without an id come before
    all others, in the order of a checksum of their text. Rows that share an id are one document
    that came more than once: what goes from one goes from all. Columns of ``documents`` named like
    the new ones are replaced; an empty table gives an empty result.
    """
    documents = without(documents, [n for n in ("kept", "n_words", "n_removed") if n not in (id_column, text_column)])
    others = [c for c in documents.columns if c != text_column]
    number = F.coalesce(F.col(id_column).cast("long"), F.xxhash64(text_column).bitwiseOR(F.lit(-(2**63))))
    text = F.coalesce(text_column, F.lit(""))
    starts = find_repeats(documents.select(number.alias("document"), text.alias("text")), words, group_suffixes)
    rows = documents.select(F.struct(F.lit(0), *others).alias("row"), number.alias("document"), text.alias("text"))

    def compress(texts: Iterator[str]) -> Iterator[tuple]:
        coder = zstandard.ZstdCompressor(level=1)
        return ((coder.compress(t.encode()),) for t in texts)

    # Texts are compressed for their only shuffle, which moves more than all else otherwise.
    packed = from_text(rows, "text", "packed binary", compress)
    joined = packed.join(starts, "document", "left").select("row", "packed", F.coalesce("starts", F.array().cast("array<int>")).alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = zstandard.ZstdDecompressor()
        for batch in batches:
            plain = pa.array([coder.decompress(b) for b in batch.column(1).to_pylist()], pa.binary()).cast(pa.string())
            for part in blocks(batch.set_column(1, "text", plain), 1):
                kept, count, removed = _without_stretches(WordBlock(part.column(1)), part.num_rows, part.column(2), words)
                yield pa.RecordBatch.from_arrays([part.column(0), kept, count, removed], ["row", "kept", "n_words", "n_removed"])

    schema = joined.select("row", F.lit("").alias("kept"), F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    return joined.mapInArrow(cut, schema).select(*[F.col("row").getField(c).alias(c) for c in others], "kept", "n_words", "n_removed")


def _without_stretches(block: WordBlock, texts: int, starts: pa.ListArray, words: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """What is left of each text without the stretches that begin at its ``starts``, and the counts."""
    first, count = block.firsts[:-1], np.diff(block.firsts)
    text = np.repeat(np.arange(texts), pc.list_value_length(starts).to_numpy(zero_copy_only=False).astype(int))
    start = starts.flatten().to_numpy().astype(np.int64)
    inside = start < count[text]
    begins = (first[text] + start)[inside]
    ends = np.minimum(begins + words, block.firsts[text[inside] + 1])
    change = np.bincount(begins, minlength=len(block) + 1) - np.bincount(ends, minlength=len(block) + 1)
    keep = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    left = np.bincount(block.text[keep], minlength=texts)

    # Each word that stays takes along the byte behind it, as a space, unless it is its text's last.
    last = np.diff(block.text[keep], append=texts) != 0
    mark = np.zeros(len(block.data) + 2, np.int8)
    mark[block.starts[keep]] += 1
    mark[block.ends[keep] + ~last] -= 1
    taken = np.cumsum(mark[: len(block.data)], dtype=np.int8).astype(bool)
    data = block.data.copy()
    data[block.ends] = 32
    lengths = np.bincount(block.text[keep], weights=(block.ends - block.starts)[keep] + ~last, minlength=texts)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    kept = pa.StringArray.from_buffers(texts, pa.py_buffer(offsets), pa.py_buffer(data[taken]))
    return kept, pa.array(count.astype(np.int64)), pa.array((count - left).astype(np.int64))
