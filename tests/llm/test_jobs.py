"""The text jobs and the pipeline over a folder of tables, checked without the library's own code.

The smallest delivery supplies labelled texts; made-up odd documents join it.
"""

import hashlib
import re
import struct
import zlib
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starforge.llm import jobs
from starforge.llm.tokenizer_files import tokenizer_path

TABLES = ["documents", "labels", "embeddings", "pages"]
# Ids far above the delivery's, so that they win no tie.
ODD = dict(enumerate([None, "", " \t", "12 + 34", "Twice the SAME text", "twice the same TEXT", "word " * 1_500], 10**12))


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        if name == "documents":
            odd = spark.createDataFrame(list(ODD.items()), "doc_id bigint, text string")
            table = table.unionByName(odd, allowMissingColumns=True)
            # Names that the jobs' results use as well.
            table = table.withColumns({c: F.lit("x") for c in ("score", "shard", "ids", "fingerprint", "kept", "piece")})
        table.write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text for r in rows}


def by_document(found, texts):
    rows = {r.doc_id: r for r in found.collect()}
    assert rows.keys() == texts.keys() and found.count() == len(texts)
    return rows


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def fold(key, folds):
    return zlib.crc32(str(key).encode()) % folds


def test_shards(spark, folder, texts):
    slots = defaultdict(list)
    for key, r in by_document(jobs.shuffled_shards(spark, folder), texts).items():
        data = (texts[key] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_packed_sequences(spark, folder, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, folder).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for key, text in texts.items():
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for i, (piece, start, length, checksum) in enumerate(sorted(pieces[key])):
            assert (piece, start, checksum) == (i, at, zlib.crc32(packed(ids[at : at + length])))
            at += length
        assert at == len(ids) and len(pieces[key]) == -(-len(ids) // 1024)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024


def test_codes_and_counts_of_tokens(spark, folder, texts):
    words, pieces = (Tokenizer.from_file(tokenizer_path(f"{n}.json")) for n in ("word_bpe_49k", "byte_bpe_50k"))
    for t in (words, pieces):
        t.no_truncation()
        t.no_padding()
    coded = by_document(jobs.coded_documents(spark, folder), texts)
    counted = by_document(jobs.document_token_counts(spark, folder), texts)
    for key, text in texts.items():
        ids = words.encode(text or "", add_special_tokens=False).ids
        decoded = words.decode(ids, skip_special_tokens=False)
        sums = [hashlib.sha256(x).hexdigest() for x in (packed(ids), decoded.encode())]
        assert tuple(coded[key]) == (key, len(ids), *sums)
        n = len(pieces.encode(text or "", add_special_tokens=False).ids)
        assert tuple(counted[key]) == (key, len((text or "").encode()), n, n > 512)


def fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents(spark, folder, texts):
    prints = {key: fingerprint(text) for key, text in texts.items()}
    group = {key: key for key in prints}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = by_document(jobs.near_duplicate_documents(spark, folder), texts)
    assert {key: (r.fingerprint, r.component_id) for key, r in got.items()} == {
        key: (f"{prints[key]:016x}", group[key]) for key in texts
    }


def test_languages_and_quality(spark, folder, texts):
    tables = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels")}
    langs = {r.doc_id: r.lang for r in tables["documents"].collect()}
    right = []
    for key, r in by_document(jobs.document_languages(spark, folder), texts).items():
        assert r.held_out == (fold(key, 4) == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not re.search(r"[^\W\d_]", texts[key] or ""))
        if r.held_out and langs[key]:
            right.append(r.lang_pred == langs[key])
    assert sum(right) >= 0.9 * len(right) > 0
    for key, r in by_document(jobs.document_quality_scores(spark, folder), texts).items():
        assert r.held_out == (fold(key, 5) == 0) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)


def test_the_pipeline_keeps_one_of_each_group_and_all_its_tokens(spark, folder, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    found = defaultdict(list)
    for r in corpus_pipeline.run(spark, folder).collect():
        found[r.doc_id].append((r.start, bytes(r.ids)))
    kept = {key: fingerprint(texts[key]) for key in found}
    assert len(kept) > len(texts) / 3 and not kept.keys() & set(list(ODD)[:4])
    assert all((kept[a] ^ kept[b]).bit_count() > 3 for a in kept for b in kept if a < b)
    for key, parts in found.items():
        ids = [*tokenizer.encode(texts[key], add_special_tokens=False).ids, 2]
        assert b"".join(ids for _, ids in sorted(parts)) == packed(ids)


@pytest.fixture(scope="module")
def empty(spark, folder, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job", [
    jobs.shuffled_shards, jobs.packed_sequences, jobs.coded_documents, jobs.document_token_counts, jobs.page_main_texts,
    jobs.nearest_vectors, jobs.near_duplicate_documents, jobs.document_languages, jobs.document_quality_rules,
    jobs.document_quality_scores, jobs.language_collocations, jobs.documents_without_repeats, jobs.compressed_vectors,
    corpus_pipeline.run,
])
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0
