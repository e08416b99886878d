"""BPE encoding and decoding of whole texts, with long texts encoded in parallel parts.

A long text is cut into parts without regard to words, and the parts are encoded by different
tasks. Neighbouring parts are then joined pair by pair, as in a tree: a window around the join
is encoded again and grows until its tokens agree with the left part's on one side and with the
right part's on the other. A BPE encoding is right wherever each pair of neighbouring tokens
is, so tokens shared by two right encodings can be spliced there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from starforge.llm.frames import from_text, without
from starforge.llm.tokenizer_files import SharedVocabulary, WordEndBPE

# Longer texts are cut into parts of this many characters.
PART_CHARS = 32_768

# Characters on each side of a join that are encoded again at first.
WINDOW = 64

# Neighbouring tokens that must agree before two encodings are spliced.
AGREEING = 4


@dataclass
class Encoded:
    """A text's token ids with the span of characters of each."""

    text: str
    ids: np.ndarray
    spans: np.ndarray

    @classmethod
    def of(cls, coder: WordEndBPE, text: str) -> Encoded:
        found = coder.encoding(text)
        return cls(text, np.array(found.ids, np.int64), np.array(found.offsets, np.int64).reshape(-1, 2))


def _agreement(a: Encoded, b: Encoded, shift: int, last: bool) -> tuple[int, int] | None:
    """Indexes in ``a`` and ``b`` of the first (or last) run of tokens that both have.

    ``shift`` is where the text of ``b`` begins in that of ``a``.
    """
    key_a = np.column_stack([a.ids, a.spans])
    key_b = np.column_stack([b.ids, b.spans + shift])
    at = np.searchsorted(key_a[:, 1], key_b[:, 1])
    same = np.zeros(len(key_b), bool)
    inside = at < len(key_a)
    same[inside] = (key_a[at[inside]] == key_b[inside]).all(axis=1)
    runs = np.flatnonzero(np.convolve(same, np.ones(AGREEING, int), "valid") == AGREEING) if len(same) >= AGREEING else []
    for i in reversed(runs) if last else runs:
        if (np.diff(at[i : i + AGREEING]) == 1).all():
            i += AGREEING // 2
            return int(at[i]), int(i)
    return None


def concatenate(coder: WordEndBPE, left: Encoded, right: Encoded) -> Encoded:
    """The encoding of the left text followed by the right one."""
    size, join = WINDOW, len(left.text)
    while True:
        begin, end = max(0, join - size), min(len(right.text), size)
        window = Encoded.of(coder, left.text[begin:] + right.text[:end])
        before = _agreement(left, window, begin, last=False)
        after = _agreement(right, window, begin - join, last=True)
        whole_left, whole_right = begin == 0, end == len(right.text)
        if (before or whole_left) and (after or whole_right):
            cut_left, from_window = (0, 0) if whole_left else before
            cut_right, to_window = (len(right.ids), len(window.ids)) if whole_right else after
            if from_window <= to_window:
                return Encoded(
                    left.text + right.text,
                    np.concatenate([left.ids[:cut_left], window.ids[from_window:to_window], right.ids[cut_right:]]),
                    np.concatenate([
                        left.spans[:cut_left],
                        window.spans[from_window:to_window] + begin,
                        right.spans[cut_right:] + join,
                    ]),
                )
        size *= 2


def concatenate_all(coder: WordEndBPE, parts: list[Encoded]) -> Encoded:
    """The encoding of all parts in a row, joined pair by pair."""
    while len(parts) > 1:
        joined = [concatenate(coder, a, b) for a, b in zip(parts[::2], parts[1::2])]
        parts = joined + parts[len(joined) * 2 :]
    return parts[0]


def encode_and_decode(
    documents: DataFrame, vocabulary: SharedVocabulary, text_column: str = "text", part_chars: int = PART_CHARS
) -> DataFrame:
    """Every document with ``ids`` (little-endian 32-bit integers) and ``decoded``, their text.

    NULL and empty texts have no ids and decode to an empty text. Repeated rows are documents
    of their own; an empty table gives an empty result. The text column gives way to the new
    ones, and columns named like them are replaced.
    """
    documents = without(documents, [n for n in ("ids", "decoded") if n != text_column])

    def code(texts: Iterator[str]) -> Iterator[tuple]:
        coder = vocabulary.load()
        for ids in coder.encode(texts):
            yield ids, coder.decode(ids)

    long = F.coalesce(F.char_length(text_column), F.lit(0)) > part_chars
    short = from_text(documents.where(~long), text_column, "ids binary, decoded string", code)

    others = [c for c in documents.columns if c != text_column]
    starts = F.sequence(F.lit(1), F.char_length(text_column), F.lit(part_chars))
    numbered = documents.where(long).select(
        F.monotonically_increasing_id().alias("_row"), F.struct(F.lit(0), *others).alias("_kept"), text_column
    )
    parts = (
        numbered.select("*", F.posexplode(starts).alias("_part", "_start"))
        .select(
            "_row",
            "_part",
            F.when(F.col("_part") == 0, F.col("_kept")).alias("_kept"),
            F.substring(F.col(text_column), F.col("_start"), F.lit(part_chars)).alias("_text"),
        )
        .repartition("_row", "_part")
    )

    def encode_parts(texts: Iterator[str]) -> Iterator[tuple]:
        for text in texts:
            part = Encoded.of(vocabulary.load(), text)
            yield text, part.ids.astype("<u4").tobytes(), part.spans.astype("<u4").tobytes()

    encoded = from_text(parts, "_text", "part string, ids binary, spans binary", encode_parts)

    def join(table: pa.Table) -> pa.Table:
        coder = vocabulary.load()
        rows = sorted(table.select(["_part", "part", "ids", "spans"]).to_pylist(), key=lambda r: r["_part"])
        whole = concatenate_all(coder, [
            Encoded(
                r["part"],
                np.frombuffer(r["ids"], "<u4").astype(np.int64),
                np.frombuffer(r["spans"], "<u4").astype(np.int64).reshape(-1, 2),
            )
            for r in rows
        ])
        ids = whole.ids.astype("<u4").tobytes()
        first = table.column("_part").to_pylist().index(0)
        kept = table.column("_kept").slice(first, 1)
        return pa.table({"_kept": kept, "ids": pa.array([ids]), "decoded": pa.array([coder.decode(ids)])})

    schema = StructType([encoded.schema["_kept"]]).add("ids", BinaryType()).add("decoded", StringType())
    joined = encoded.groupBy("_row").applyInArrow(join, schema)
    return short.unionByName(
        joined.select(*[F.col("_kept").getField(c).alias(c) for c in others], "ids", "decoded")
    )
