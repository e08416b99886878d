"""Words of many texts as positions in one array of bytes, with fingerprints of word sequences.

Fingerprints are Rabin-Karp polynomials modulo 2^64 over prefix sums: that of any stretch of
bytes, and of any number of words in a row, comes from two array positions. Everything is done
for whole blocks with numpy; texts don't become Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are handled together. They take about 60 bytes of memory each.
BLOCK_BYTES = 4 << 20

WHITE_SPACE = b" \t\n\v\f\r"

# Odd, so that each has an inverse modulo 2^64.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93

_BYTE_CODES = np.random.default_rng(2024).integers(0, 2**64, 256, np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """Powers 0 to ``length`` of ``base`` modulo 2^64, kept for the next block."""
    known = _powers.get(base)
    if known is None or len(known) <= length:
        factors = np.full(length + length // 8 + 2, base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors)
    return known


def _spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """The polynomial of ``codes`` from each start to its end, the same wherever they lie."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_table(base, len(codes))[: len(codes)], out=sums[1:])
    shifts = _power_table(pow(base, -1, 2**64), len(codes))
    return (sums[ends] - sums[starts]) * shifts[starts]


def mixed(codes: np.ndarray) -> np.ndarray:
    """Codes with all their bits stirred."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(_WORD_BASE)
    return codes ^ (codes >> np.uint64(29))


def sequence_codes(codes: np.ndarray, words: int) -> np.ndarray:
    """The fingerprint of every ``words`` words in a row, from the codes of the single words."""
    starts = np.arange(max(0, len(codes) - words + 1))
    return _spans(codes, starts, starts + words, _WORD_BASE)


class WordBlock:
    """The words of a block of texts.

    ``starts`` and ``ends`` are byte positions in ``data``, ``text`` is the index of each word's
    text, and ``piece`` a number that grows wherever a new text or a break lies between two words.
    """

    def __init__(self, texts: pa.Array, blanks: bytes = WHITE_SPACE, breaks: bytes = b"", lower: bool = False):
        # Every text gets an end of its own, so that it never runs into the next one.
        nothing, end = (pa.scalar(t, pa.large_string()) for t in ("", "\n"))
        ended = pc.binary_join_element_wise(texts.cast(pa.large_string()), nothing, end)
        offsets = np.frombuffer(ended.buffers()[1], np.int64)[: len(ended) + 1]
        self.data = np.frombuffer(ended.buffers()[2], np.uint8)[: offsets[-1]]
        if lower:
            self.data = self.data + ((self.data >= 65) & (self.data <= 90)) * np.uint8(32)
        kinds = np.zeros(256, np.uint8)
        kinds[list(blanks)] = 1
        kinds[list(breaks)] = 2
        kind = kinds[self.data]
        kind[offsets[1:] - 1] = 2
        edges = np.diff((kind == 0).view(np.int8), prepend=np.int8(0))
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.firsts = np.searchsorted(self.starts, offsets)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.firsts))
        self.piece = np.searchsorted(np.flatnonzero(kind == 2), self.starts)

    def __len__(self) -> int:
        return len(self.starts)

    def word_codes(self) -> np.ndarray:
        return mixed(_spans(_BYTE_CODES[self.data], self.starts, self.ends, _BYTE_BASE))

    def word_ids(self, codes: np.ndarray) -> np.ndarray:
        """Numbers that are equal only for words of equal text, checked byte by byte.

        A word that shares its code with another text gets a number of its own.
        """
        _, first, ids = np.unique(codes, return_index=True, return_inverse=True)
        like, lengths = first[ids], self.ends - self.starts
        compared = np.minimum(lengths, lengths[like])
        begins = np.cumsum(compared) - compared
        at = np.arange(compared.sum()) + np.repeat(self.starts - begins, compared)
        other = at + np.repeat(self.starts[like] - self.starts, compared)
        wrong = lengths != lengths[like]
        wrong[np.searchsorted(begins, np.flatnonzero(self.data[at] != self.data[other]), "right") - 1] = True
        ids[wrong] = len(first) + np.flatnonzero(wrong)
        return ids


def blocks(batch: pa.RecordBatch, column: int = 0) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts in ``column`` have about ``BLOCK_BYTES`` bytes together."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // BLOCK_BYTES, prepend=0)) + 1
    for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        if end > begin:
            yield batch.slice(begin, end - begin)
