"""Tokenizer vocabularies shipped to executors, with the token ids of words kept per worker.

Texts repeat words far more often than they bring new ones. Both tokenizers here never merge
across the space between two words, so a text's ids are those of its words in a row, and each
distinct word is encoded once per Python worker. The vocabulary file is read where the job is
planned and broadcast (a few MB), so executors need no copy of it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import batched, compress, pairwise
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Characters of distinct words kept per worker, at about 25 bytes of memory each. Beyond it the
# store starts anew.
KEPT_CHARS = 4_500_000

# New words encoded in one call.
NEW_WORDS = 5_000

# Characters of text whose words are looked up together.
BLOCK_CHARS = 1 << 20

# How a byte-level vocabulary splits text before merging, as public tokenizers of this kind do.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# tiktoken fails on white space of about a million characters in a row. Words that hold so much of
# it are encoded by the tokenizers library, which is slower and has no such limit.
LONG_SPACE = 100_000

_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")
_UNSAFE = re.compile(r"\s (?:\s|\Z)|\0")
_BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")

# Stands for a word's end. No text in UTF-8 has this byte.
WORD_END = b"\xff"

# Scripts whose letters, digits and small letters are the same in all recent Unicode versions: Latin,
# Greek, Cyrillic, Hebrew, Arabic, punctuation, Japanese, Chinese and Korean.
_COMMON = re.compile("[\x01-\u0557\u0590-\u085f\u2010-\u205e\u3040-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]*")

# How a vocabulary with word ends splits text before merging.
_WORD_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

_loaded: dict[str, object] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file of a vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def space_led_words(text: str) -> list[str]:
    """Parts of ``text``, each but the first led by its space, that are encoded independently.

    A cut is safe before a single space between a word's end and a word's start. Where white
    space surrounds a space, the run belongs together and is not cut.
    """
    if _UNSAFE.search(text):
        return _BEFORE_WORD.split(text)
    return text.replace(" ", "\0 ").split("\0")


def pack_ids(ids) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordStore:
    """Values of distinct words, made for many new words at once."""

    def __init__(self, make: Callable[[Sequence[str]], Iterable]):
        self.make = make
        self.kept: dict = {}
        self.chars = 0

    def look_up(self, texts: list[list[str]]) -> dict:
        """Values of at least the words in ``texts``."""
        words = set().union(*texts)
        if self.chars > KEPT_CHARS:
            self.kept, self.chars = {}, 0
        new = list(words.difference(self.kept))
        self.chars += sum(map(len, new))
        for some in batched(new, NEW_WORDS):
            self.kept.update(zip(some, self.make(some), strict=True))
        return self.kept


def blocks(texts: Iterable[str]) -> Iterator[list[str]]:
    """Texts in lists of about ``BLOCK_CHARS`` characters."""
    block, chars = [], 0
    for text in texts:
        block.append(text)
        chars += len(text)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def _cut(ids: np.ndarray, at: np.ndarray, skip: int = 0) -> list[bytes]:
    """The packed ids between one position of ``at`` and the next, less ``skip`` ids in front."""
    data, ends = ids.astype("<u4").tobytes(), [*(4 * at).tolist(), 4 * len(ids)]
    return [data[a + 4 * skip : b] for a, b in pairwise(ends)]


def shown_bytes() -> dict[str, int]:
    """How vocabulary files write each byte as a printable character.

    Those that are printable stand for themselves, the others follow in order from code point 256.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain}
    return shown | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}


class ByteLevelBPE:
    """A byte-level BPE vocabulary whose ids follow its merge order."""

    def __init__(self, data: bytes):
        self.data = data
        spec = json.loads(data)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        shown = shown_bytes()
        ranks = {
            bytes(shown[c] for c in token): number
            for token, number in spec["model"]["vocab"].items()
            if token not in special
        }
        self.coder = tiktoken.Encoding(
            "byte_level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )
        self.leads_word = np.zeros(self.coder.n_vocab, bool)
        self.leads_word[[number for token, number in ranks.items() if token[:1] == b" "]] = True
        self.words = WordStore(self.encode_words)

    @cached_property
    def unlimited(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.data.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def ids(self, text: str) -> list[int]:
        if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
            return self.unlimited.encode(text, add_special_tokens=False).ids
        return self.coder.encode(text, allowed_special="all")

    def encode_words(self, words: Sequence[str]) -> list[bytes]:
        """Plain words in one go: their leading spaces show where each one's ids begin."""
        plain = [
            w[:1] == " " and w.count(" ") == 1 and bool(w[1:2].strip() and w[-1].strip()) and "<|" not in w
            for w in words
        ]
        ids = self.coder.encode_to_numpy("".join(compress(words, plain)))
        many = iter(_cut(ids, np.flatnonzero(self.leads_word[ids])))
        return [next(many) if p else pack_ids(self.ids(w)) for w, p in zip(words, plain, strict=True)]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The packed ids of each whole text."""
        for block in blocks(texts):
            split = [space_led_words(t) for t in block]
            packed = self.words.look_up(split)
            for words in split:
                yield b"".join(map(packed.__getitem__, words))


class WordEndBPE:
    """A BPE vocabulary with word ends, whose normaliser and splitter drop white space.

    Its ids follow the merge order once a word's end is a byte of its own, so that a faster coder
    gives the same ids for words of common characters. The tokenizers library does all others.
    """

    def __init__(self, data: bytes):
        self.tokenizer = Tokenizer.from_str(data.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(data)
        shown, end = shown_bytes(), spec["model"]["end_of_word_suffix"]
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {}
        for token, number in spec["model"]["vocab"].items():
            if token not in special:
                plain = token.removesuffix(end)
                ranks[bytes(shown[c] for c in plain) + WORD_END * (plain != token)] = number
        self.coder = tiktoken.Encoding("word_end", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
        self.words = WordStore(self.encode_words)
        self.tokens = None
        if spec["decoder"] is None:
            self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]

    def encoding(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def encode_words(self, words: Sequence[str]) -> list[bytes]:
        """Words with common characters only are normalised in one go."""
        everything = "".join(words)
        if _COMMON.fullmatch(everything) and "<|" not in everything:
            plain = [True] * len(words)
        else:
            plain = [bool(_COMMON.fullmatch(w)) and "<|" not in w for w in words]
        # A capital sigma becomes the same small one everywhere, unlike in Python's lower().
        joined = unicodedata.normalize("NFC", "\0".join(compress(words, plain))).replace("Σ", "σ").lower()
        split = [[w] if w.isalpha() else _WORD_PARTS.findall(w) for w in joined.split("\0")]
        code = self.coder._encode_single_piece
        ids = {part: pack_ids(code(part.encode() + WORD_END)) for part in set().union(*split)}
        many = (b"".join(map(ids.__getitem__, parts)) for parts in split)
        return [next(many) if p else pack_ids(self.encoding(w).ids) for w, p in zip(words, plain, strict=True)]

    def decode(self, packed: bytes) -> str:
        """The text of packed ids. A vocabulary without a decoder puts a space between tokens."""
        if self.tokens:
            return " ".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))
        return self.tokenizer.decode(np.frombuffer(packed, "<u4").tolist(), skip_special_tokens=False)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The packed ids of each whole text."""
        for block in blocks(texts):
            split = [t.split(" ") for t in block]
            packed = self.words.look_up(split)
            for words in split:
                yield b"".join(map(packed.__getitem__, words))


class SharedVocabulary:
    """A vocabulary file for use inside tasks: ``load()`` gives the tokenizer, once per worker."""

    def __init__(self, spark: SparkSession, path: str, kind: type):
        data = Path(path).read_bytes()
        self.kind = kind
        self.key = f"{kind.__name__}:{hashlib.sha256(data).hexdigest()}"
        self.data = spark.sparkContext.broadcast(data)

    def load(self):
        if self.key not in _loaded:
            _loaded[self.key] = self.kind(self.data.value)
        return _loaded[self.key]
