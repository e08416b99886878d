"""Token counts of whole texts without token ids.

The distinct words of all texts are counted up and each is cut into pieces once. A document's
tokens are then its word frequencies times those piece counts. The most frequent words are in
most documents, so their counts (a table of bounded size) go to every task; all rarer words meet
their counts in a join, in which no single word weighs much.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.frames import from_text, stored, without
from starforge.llm.tokenizer_files import SharedVocabulary, blocks, space_led_words

# Bytes of the frequent words whose counts every task gets, and of the longest one among them.
FREQUENT_BYTES = 1_500_000
LONGEST_BYTES = 10_000

# Distinct words that a task gathers before it hands them on.
GATHERED_WORDS = 300_000


def word_piece_counts(documents: DataFrame, vocabulary: SharedVocabulary, text_column: str = "text") -> DataFrame:
    """(word, uses, pieces) of every distinct word, led by its space, in all texts."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def out() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"]
            )
            seen.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                seen.update(space_led_words(text.as_py()))
                if len(seen) >= GATHERED_WORDS:
                    yield out()
        yield out()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            pieces = [len(ids) // 4 for block in blocks(words) for ids in vocabulary.load().encode_words(block)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces, pa.int64())], ["word", "uses", "pieces"])

    texts = documents.select(documents[text_column].alias("text")).where("text is not null")
    return (
        texts.mapInArrow(gather, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("uses"))
        .mapInArrow(count, "word string, uses bigint, pieces bigint")
    )


def frequent_words(counted: DataFrame, most_bytes: int = FREQUENT_BYTES) -> dict[str, int]:
    """Piece counts of the words used most, of at most ``most_bytes`` bytes together.

    Words of about equal use go in or stay out together, so that only those that go in leave their
    tasks.
    """
    size = F.octet_length("word")
    words = counted.where(size <= LONGEST_BYTES).withColumn("level", F.floor(16 * F.log2("uses")))
    room, least = most_bytes, None
    for row in words.groupBy("level").agg(F.sum(size).alias("bytes")).orderBy(F.desc("level")).collect():
        room -= row.bytes
        if room < 0:
            break
        least = row.level
    return {} if least is None else {r.word: r.pieces for r in words.where(F.col("level") >= least).select("word", "pieces").collect()}


def count_tokens(documents: DataFrame, vocabulary: SharedVocabulary, text_column: str = "text") -> DataFrame:
    """Every document with ``n_tokens`` and ``n_bytes`` (UTF-8) in place of its text.

    NULL and empty texts have 0 of both. Repeated rows and NULL keys are documents of their
    own. Other columns are kept and must be sortable; those named like the results are
    replaced.
    """
    counted = stored(word_piece_counts(documents, vocabulary, text_column), "word-counts")
    known = documents.sparkSession.sparkContext.broadcast(frequent_words(counted))

    def look_up(texts: Iterator[str]) -> Iterator[tuple]:
        for text in texts:
            words = space_led_words(text)
            pieces = list(map(known.value.get, words, repeat(-1)))
            rare = Counter(compress(words, map((-1).__eq__, pieces)))
            yield sum(pieces) + rare.total(), list(rare.items())

    documents = without(documents, ["n_tokens", "n_bytes"])
    others = [c for c in documents.columns if c != text_column]
    numbered = documents.select(
        F.monotonically_increasing_id().alias("_row"),
        F.struct(F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"), *others).alias("_kept"),
        text_column,
    )
    looked_up = from_text(numbered, text_column, "_known bigint, _rare array<struct<word:string,uses:bigint>>", look_up)
    # One row per document carries what is known, under a word of its own so that these rows
    # spread over all tasks; it is used no times.
    own = F.array(F.struct(F.concat(F.lit("  "), F.col("_row").cast("string")).alias("word"), F.lit(0).cast("long").alias("uses")))
    rows = looked_up.select("_row", "_kept", "_known", F.posexplode(F.concat(own, "_rare")).alias("at", "one")).select(
        "_row",
        F.when(F.col("at") == 0, F.col("_kept")).alias("_kept"),
        F.when(F.col("at") == 0, F.col("_known")).otherwise(0).alias("_known"),
        "one.*",
    )
    tokens = F.col("_known") + F.col("uses") * F.coalesce("pieces", F.lit(0))
    counts = counted.select("word", "pieces")
    return (
        rows.join(counts, "word", "left")
        .groupBy("_row")
        .agg(F.max("_kept").alias("_kept"), F.sum(tokens).alias("n_tokens"))
        .select(*[F.col("_kept").getField(c).alias(c) for c in [*others, "n_bytes"]], "n_tokens")
    )
