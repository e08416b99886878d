"""Text operators against brute force, on small made-up rows with odd cases among them."""

import random
import re
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starforge.llm import (
    bpe_codec,
    html_text,
    language_id,
    packing,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    token_counts,
    vector_search,
)
from starforge.llm.tokenizer_files import ByteLevelBPE, SharedVocabulary, WordEndBPE, tokenizer_path

WORDS = "the of and house river stone talks under light green it's 12 Paris, now. über niño".split()

# Columns that clash with those the operators add.
CLASHING = "shard int, slot int, piece int, ids string, score int, n_tokens int, kept int, fingerprint int, lang_pred int"


def texts(count=40, seed=1):
    """Made-up texts, with copies, NULLs, blanks, odd spacing, special strings and a long one."""
    rng = random.Random(seed)
    some = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(count)]
    odd = [None, "", " ", "a  b   c \n\t d ", "x<|endoftext|>y", "\0", "日本語 テキスト", "!!!! ''s", some[0], some[0]]
    return some + odd + ["verylong" * 900 + " " + " ".join(rng.choices(WORDS, k=2_000))]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i if i % 9 else None, t) for i, t in enumerate(texts())] + [(3, "twice"), (3, "twice")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    return frame.select("*", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in CLASHING.split(", ")])


def rows_of(documents):
    return [(r.doc_id, r.text or "") for r in documents.select("doc_id", "text").collect()]


def test_shards_hold_every_row_once_and_evenly(spark, documents):
    out = sharding.shuffle_into_shards(documents, shards=4).collect()
    assert Counter((r.doc_id, r.text or "") for r in out) == Counter(rows_of(documents))
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(documents.limit(0), shards=4).count() == 0


def test_packing_keeps_every_token_within_all_capacities(spark, documents):
    vocabulary = SharedVocabulary(spark, tokenizer_path("byte_bpe_50k.json"), ByteLevelBPE)
    pieces = packing.token_pieces(documents, vocabulary, limit=128, end_id=2)
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    want = Counter()
    for key, text in rows_of(documents):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        edges = [0, *range(len(ids) % 128 or 128, len(ids) + 1, 128)]
        for i, (a, b) in enumerate(zip(edges, edges[1:])):
            want[key, i, a, b - a, struct.pack(f"<{b - a}I", *ids[a:b])] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in pieces.collect()) == want
    for by in ("norm", "dot"):
        placed = defaultdict(list)
        for r in packing.pack_best_fit(pieces, 128, max_documents=3, max_cost=9_000, by=by).collect():
            placed[r.sequence_id].append((r.offset, r.length))
        assert sum(map(len, placed.values())) == want.total()
        for sequence in placed.values():
            sequence.sort()
            assert [o for o, _ in sequence] == [sum(n for _, n in sequence[:i]) for i in range(len(sequence))]
            if len(sequence) > 1:
                assert len(sequence) <= 3 and sum(n for _, n in sequence) <= 128
                assert sum(n * n for _, n in sequence) <= 9_000


def test_pipeline_sequences_hold_their_tokens(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    found = defaultdict(list)
    rows = spark.createDataFrame(list(enumerate(t or "" for t in texts())), "doc_id bigint, text string")
    for r in corpus_pipeline.pack_sequences(spark, rows, "").collect():
        found[r.doc_id].append((r.start, list(struct.unpack(f"<{r.length}I", r.ids))))
    for key, text in enumerate(texts()):
        ids = [i for _, piece in sorted(found[key]) for i in piece]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_token_counts_equal_the_tokenizers(spark, documents):
    vocabulary = SharedVocabulary(spark, tokenizer_path("byte_bpe_50k.json"), ByteLevelBPE)
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    got = token_counts.count_tokens(documents.select("doc_id", "text", "ids"), vocabulary).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == Counter(
        (k, len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False).ids)) for k, t in rows_of(documents)
    )


def test_white_space_runs_of_over_a_million_characters_are_encoded():
    with open(tokenizer_path("byte_bpe_50k.json"), "rb") as file:
        vocabulary = ByteLevelBPE(file.read())
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    odd = ["the house" + " " * 1_200_000 + "of stone", "\n" * 1_200_000, "a" + "\t \n" * 400_000 + " b<|endoftext|>"]
    for text, packed in zip(odd, vocabulary.encode(odd), strict=True):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert packed == struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("part_chars", [150, 32_768])
def test_codec_equals_the_tokenizer_wherever_texts_are_cut(spark, documents, part_chars):
    vocabulary = SharedVocabulary(spark, tokenizer_path("word_bpe_49k.json"), WordEndBPE)
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    want = Counter()
    for key, text in rows_of(documents):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        want[key, struct.pack(f"<{len(ids)}I", *ids), tokenizer.decode(ids, skip_special_tokens=False)] += 1
    out = bpe_codec.encode_and_decode(documents, vocabulary, part_chars=part_chars).collect()
    assert Counter((r.doc_id, bytes(r.ids), r.decoded) for r in out) == want


def test_near_duplicates_are_all_links_within_the_distance(spark):
    rng = random.Random(4)
    base = [rng.choices([f"w{i}" for i in range(500)], k=60) for _ in range(30)]
    made = [" ".join(b) for b in base]
    for words in base:  # made-up near copies: one word changed
        made.append(" ".join([*words[:-1], "other"]))
    rows = list(enumerate([*made, None, "", "  ", made[0]]))
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", 3, 3)
    prints = {i: simhash.fingerprint(t or "", 3) & (1 << 64) - 1 for i, t in rows}
    label = {i: i for i in prints}
    for _ in rows:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[a] == label[label[a]] for a in label):
            break
    assert {r.doc_id: r.component_id for r in found.collect()} == label
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 3)
    assert left.count() == len(set(label.values()))


def test_search_equals_brute_force_with_ties_and_unsound_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=20).astype("f4")]) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(60)]
    rows += [(400, None), (450, [float("nan")] * 20), (500, [None] * 20), (None, rows[5][1])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = vector_search.search_top_k(frame, F.col("vec_id") % 50 == 0, k=5).collect()
    sound = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in rows if v and None not in v and v[0] == v[0]]
    want = set()
    for at, (query, q) in enumerate(sound):
        if query is not None and query % 50 == 0:
            scores = [(-int(q @ v), i is None, i) for k, (i, v) in enumerate(sound) if k != at]
            want |= {(query, r, i, -s) for r, (s, _, i) in enumerate(sorted(scores)[:5], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_search_among_vectors_without_components(spark):
    frame = spark.createDataFrame([(0, []), (1, []), (2, [])], "vec_id bigint, embedding array<double>")
    got = vector_search.search_top_k(frame, F.col("vec_id") == 0, k=5)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 0), (0, 2, 2, 0)]
    assert vector_search.search_top_k(frame.limit(0), F.lit(True), k=5).count() == 0


def test_search_ranks_large_components_by_exact_scores(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6) * 10.0 ** rng.integers(0, 14)]) for i in range(200)]
    rows += [(200, [1e6, 0.0]), (201, [2e6, 1.0]), (202, [3e6, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = vector_search.search_top_k(frame, F.col("vec_id") % 20 == 0, k=5).collect()
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows}
    want = set()
    for query in range(0, 203, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        want |= {(query, r, i, max(-(2**63), min(2**63 - 1, -s))) for r, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_quality_rules_count_like_python(spark, documents):
    out = quality_rules.judge_quality(documents.select("doc_id", "text", "kept"))
    want = Counter()
    for key, text in rows_of(documents):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        uses = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if uses[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        want[key, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside), failed] += 1
    assert Counter(tuple(r)[:7] for r in out.collect()) == want
    assert out.where("kept and base_failed").count() == 0


def test_language_and_quality_are_learned(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = language_id.fit_language_model(documents.where("doc_id % 4 != 2"))
    held_out = language_id.identify_language(documents.where("doc_id % 4 = 2 and lang is not null"), model)
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    assert list(model.predict(iter(["", "12 !"]))) == [("und", 0.0)] * 2
    rules = quality_model.fit_quality_model(documents, labels.where("doc_id % 5 != 0"))
    scored = quality_model.score_quality(documents.join(labels.where("doc_id % 5 = 0"), "doc_id"), rules)
    assert scored.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.9
    empty = language_id.fit_language_model(documents.limit(0))
    assert list(empty.predict(iter(["some text"]))) == [("und", 0.0)]


def test_pipeline_drops_texts_in_no_learned_language(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text", "lang")
    spanish = F.coalesce(F.col("lang") == "es", F.lit(False))
    taught = documents.where(~spanish & F.col("lang").isNotNull())
    unlearned = [  # made-up texts
        "Вчера вечером в городе прошёл сильный дождь, и многие улицы оказались под водой.",
        "昨天晚上城里下了大雨，许多街道被水淹没。居民们说，多年来从未见过这样的情况。",
        "Χθες το βράδυ στην πόλη έβρεξε δυνατά.",
    ]
    short = ["It rained all day.", "Thank you for your help.", "Es regnet in der Stadt.", "Il pleut dans la ville."]
    made = spark.createDataFrame([(t, None) for t in unlearned + short], "text string, lang string")
    left_out = documents.where(spanish).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, taught.union(made).union(left_out), "").cache()
    assert {r.text for r in kept.where("lang is null").collect()}.intersection(unlearned + short) == set(short)
    assert kept.where("lang is not null").count() >= 0.99 * taught.where("text rlike '[a-z]'").count()
    assert kept.where("lang is null").count() - len(short) <= 0.05 * left_out.count()


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><script>if (a<b) x("</p>")</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
    <div class="cookie-notice">We use cookies.</div><div><h1>The  title &amp; more</h1>
    <p>This is the first paragraph of the story and it has the words that a text in English has.
    <p>Short one.<p class="ad">Buy now!</p><form>Name <input></form></div>
    <section id="comments"><p>This is what one of the readers had to say about the story, and it is long.</p></section>
    <footer>&copy; Site</footer></body></html>"""  # a made-up page
    assert html_text.main_text(page) == (
        "The title & more This is the first paragraph of the story and it has the words that a text in "
        "English has. Short one."
    )
    assert html_text.main_text("") == html_text.main_text("<nav>Home</nav>") == ""
