"""From raw documents to training sequences, in stages that each store their result.

Documents whose language can't be told go, then those of poor quality, then all but one of
each group of near-duplicates. What is left is packed into sequences. Every stage reads what
the one before stored, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import language_id, packing, quality_model, simhash
from starforge.llm.frames import stored
from starforge.llm.tokenizer_files import ByteLevelBPE, SharedVocabulary, tokenizer_path

# A document with a smaller share of familiar n-grams, against what is usual for a language's own
# texts, is rejected: it is in no known language. Of 5,000 labelled texts of all lengths none fell
# below; of texts in a language left out of the training 96% did.
LEAST_FAMILIAR = 0.6

# A document that is less likely to be of good quality is rejected.
LEAST_QUALITY_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones among them teach."""
    model = language_id.fit_language_model(docs)
    texts = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    judged = language_id.identify_language(texts, model, least_familiar=LEAST_FAMILIAR)
    return judged.where(F.col("lang_pred") != language_id.UNKNOWN).select("doc.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels beside them, accepts."""
    model = quality_model.fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    judged = quality_model.score_quality(docs.select(F.struct(*docs.columns).alias("doc"), "text"), model)
    return judged.where(F.col("score") >= LEAST_QUALITY_SCORE).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents in pieces, with their places in sequences of at most 1024 tokens."""
    vocabulary = SharedVocabulary(spark, tokenizer_path("byte_bpe_50k.json"), ByteLevelBPE)
    pieces = packing.token_pieces(docs.select("doc_id", "text"), vocabulary, limit=1024, end_id=2)
    return packing.pack_best_fit(pieces, max_tokens=1024)


STAGES = [
    ("language ID", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
