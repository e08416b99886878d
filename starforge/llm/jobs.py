"""One function ``job(spark, source_dir)`` per text job, over ``<table>.parquet`` in a folder.

Jobs that use a tokenizer find its vocabulary in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (
    bpe_codec,
    html_text,
    language_id,
    packing,
    phrases,
    quality_model,
    quality_rules,
    repeated_passages,
    sharding,
    simhash,
    token_counts,
    vector_codes,
    vector_search,
)
from starforge.llm.tokenizer_files import ByteLevelBPE, SharedVocabulary, WordEndBPE, tokenizer_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _byte_level(spark: SparkSession) -> SharedVocabulary:
    return SharedVocabulary(spark, tokenizer_path("byte_bpe_50k.json"), ByteLevelBPE)


def shuffled_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's place in eight evenly filled random shards, with a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(_table(spark, source_dir, "documents"), shards=8).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of at most 1024 tokens."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(documents, _byte_level(spark), limit=1024, end_id=2)
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_best_fit(checked, max_tokens=1024)


def coded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to."""
    vocabulary = SharedVocabulary(spark, tokenizer_path("word_bpe_49k.json"), WordEndBPE)
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return bpe_codec.encode_and_decode(documents, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens and bytes of every document, and whether it has more than 512 tokens."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, _byte_level(spark)).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit")
    )


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_main_text(_table(spark, source_dir, "pages").select("page_id", "url", "html"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, source_dir, "embeddings")
    return vector_search.search_top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    groups = simhash.near_duplicate_groups(documents, "doc_id", shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language_id.fit_language_model(documents.where(_fold(4) != 2))
    texts = documents.select("doc_id", held_out.alias("held_out"), "text")
    return language_id.identify_language(texts, model)


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's rule counts and whether the quality rules keep it."""
    return quality_rules.judge_quality(_table(spark, source_dir, "documents").select("doc_id", "text"))


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score, learned from four fifths of the labels."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    labels = _table(spark, source_dir, "labels").where(_fold(5) != 0)
    model = quality_model.fit_quality_model(documents, labels)
    return quality_model.score_quality(documents, model).select(
        "doc_id",
        F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def language_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return phrases.mine_collocations(_table(spark, source_dir, "documents").select("lang", "text"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of every document without passages of 20 words or more that occur earlier."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return repeated_passages.drop_repeats(documents, words=20).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector as 16 bytes, with what that costs in accuracy."""
    return vector_codes.compress_vectors(_table(spark, source_dir, "embeddings"), parts=16, entries=64, rounds=2)
