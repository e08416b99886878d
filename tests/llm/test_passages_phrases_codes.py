"""Collocations, repeated passages and vector codes against plain brute force on small rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm import phrases, repeated_passages, vector_codes
from starforge.llm.word_blocks import WordBlock

# Made-up texts: common words, a shared passage, odd white space and characters.
random.seed(5)
COMMON = ["the", "The", "of", "ice", "cream", "naïve", "x y", "北京", "a" * 300]
PASSAGE = " ".join(f"w{i}" for i in range(25))


def _text(i: int) -> str:
    words = [random.choice(COMMON) for _ in range(60)]
    glue = random.choice([" ", "  ", "\t", " \n", ", "])
    return glue.join(words) + ". " + (PASSAGE if i % 3 == 0 else "")


TEXTS = [_text(i) for i in range(40)] + ["", None, " \n\t", "one", "spam " * 400, "spam " * 400, PASSAGE, PASSAGE + " tail"]


def _collocations(rows, longest, least, covered, top):
    uses, total = {}, Counter()
    for lang, text in rows:
        lang, lower = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                for i in range(len(words) - n + 1):
                    uses.setdefault(lang, Counter())[tuple(words[i : i + n])] += 1
    out = []
    for lang, f in uses.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        found = []
        for p, a in candidates.items():
            if any(inside(p, q) and 100 * b >= covered * a for q, b in candidates.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, text, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, text.decode(), -a, left, right, total[lang], -score))
    return out


def test_collocations_equal_brute_force(spark):
    rows = [(("en", "fr", None)[i % 3], t) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame([(*r, 7, "x") for r in rows], "lang string, text string, n int, phrase string")
    got = phrases.mine_collocations(df, least_uses=4, top=50)
    assert sorted(map(tuple, got.collect())) == sorted(_collocations(rows, 4, 4, 80, 50))


def test_collocations_of_an_empty_table(spark):
    df = spark.createDataFrame([], "lang string, text string")
    assert phrases.mine_collocations(df).collect() == []


def test_words_with_the_same_fingerprint_are_told_apart_by_their_text():
    block = WordBlock(pa.array(["ab cd ab", "ab abc"]))
    ids = block.word_ids(np.zeros(len(block), np.uint64))
    assert ids[0] == ids[2] == ids[3]
    assert len({ids[0], ids[1], ids[4]}) == 3


def _without_repeats(rows, size):
    seen, out = set(), {}
    for key, text in sorted(rows):
        words = re.findall("[^ \t\n\v\f\r]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out[key] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    return out


@pytest.mark.parametrize("group_suffixes", [5, 1_000_000])
def test_passages_that_occur_earlier_go(spark, group_suffixes):
    """Small groups need longer beginnings to tell suffixes apart; the result is the same."""
    keys = random.sample(range(1000), len(TEXTS))
    rows = list(zip(keys, TEXTS))
    df = spark.createDataFrame([(k, t, "kept", k) for k, t in rows], "doc_id long, text string, KEPT string, more long")
    got = repeated_passages.drop_repeats(df.repartition(5), words=20, group_suffixes=group_suffixes)
    assert got.columns == ["doc_id", "more", "kept", "n_words", "n_removed"]
    assert {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in got.collect()} == _without_repeats(rows, 20)


def test_passages_of_documents_without_id_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    df = spark.createDataFrame([(None, PASSAGE), (1, PASSAGE), (1, PASSAGE), (2, "a " + PASSAGE), (None, None)], schema)
    got = repeated_passages.drop_repeats(df).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in got) == [(0, ""), (0, PASSAGE), (1, ""), (1, ""), (2, "a")]
    assert repeated_passages.drop_repeats(spark.createDataFrame([], schema)).collect() == []


def _codes(rows, parts, entries, rounds):
    rows = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[:2])
    width = -(-len(rows[0][1]) // parts)
    whole = [[math.floor(256 * x) for x in r[1]] + [0] * (parts * width - len(r[1])) for r in rows]
    cut = [[tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for v in whole]
    book = [[v[p] for v in cut[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda: [[min((distance(v[p], e), i) for i, e in enumerate(book[p])) for p in range(parts)] for v in cut]
    for _ in range(rounds):
        found = nearest()
        for p in range(parts):
            for i in range(len(book[p])):
                if mine := [v[p] for v, f in zip(cut, found) if f[p][1] == i]:
                    book[p][i] = tuple(sum(c) // len(mine) for c in zip(*mine))
    found, labels = nearest(), Counter()
    for row, f in zip(rows, found):
        labels[row[2]] += sum(d for d, _ in f)
    text = ",".join(str(x) for b in book for e in b for x in e)
    return sorted(
        (r[0], bytes(i for _, i in f).hex(), sum(d for d, _ in f), labels[r[2]], hashlib.sha256(text.encode()).hexdigest())
        for r, f in zip(rows, found)
    )


@pytest.mark.parametrize("scale", [0.1, 3.0, 1e6])
def test_vector_codes_equal_brute_force(spark, scale):
    rows = [(i, [random.gauss(0, scale) for _ in range(8)], random.choice([1, 2, None])) for i in range(300)]
    rows += [(1000 + i, rows[i][1], 2) for i in range(20)]
    rows += [(-1, None, 1), (-2, [1.0] * 7 + [None], 1), (-3, [float("nan")] * 8, 1), (-4, [float("inf")] * 8, None)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, code string")
    got = vector_codes.compress_vectors(df, parts=4, entries=32, rounds=3)
    assert sorted(map(tuple, got.collect())) == _codes(rows, 4, 32, 3)


def test_vector_codes_of_few_equal_odd_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    rows = [(5, [1.0, 2.0, 3.0], 1), (5, [1.0, 2.0, 3.0], 1), (6, [1.0], 1)]
    got = vector_codes.compress_vectors(spark.createDataFrame(rows, schema), parts=2).collect()
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in got] == [(5, "0000", 0, 0)] * 2
    assert vector_codes.compress_vectors(spark.createDataFrame([], schema)).collect() == []
