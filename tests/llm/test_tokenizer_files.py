"""Token ids from the fast coders equal those of the tokenizers library, and shared tables stay small."""

from pathlib import Path

from starforge.llm.token_counts import frequent_words
from starforge.llm.tokenizer_files import WordEndBPE, pack_ids, tokenizer_path


def test_word_end_ids_equal_the_library_for_characters_of_all_scripts():
    coder = WordEndBPE(Path(tokenizer_path("word_bpe_49k.json")).read_bytes())
    points = [*range(1, 0x2500), *range(0x3000, 0x3200), *range(0x4E00, 0x5000), *range(0xA640, 0xAC80), *range(0x1F300, 0x1F650)]
    characters = [chr(p) for p in points if chr(p) != " "]
    words = characters + [f"A{c}1{c}'s" for c in characters] + ["ΟΔΟΣ", "ὈΔΥΣΣΕΎΣ", "é", "İs", "<|endoftext|>x", "\0", "", "it's\n'll"]
    assert coder.encode_words(words) == [pack_ids(coder.encoding(w).ids) for w in words]
    packed = b"".join(coder.encode_words(words))
    assert coder.decode(packed) == coder.tokenizer.decode([*memoryview(packed).cast("I")], skip_special_tokens=False)


def test_frequent_words_fit_the_table(spark):
    rows = [("a" * n, uses, n) for n, uses in [(9, 1000), (5, 990), (4, 300), (3, 2), (20_000, 5000)]]
    counted = spark.createDataFrame(rows, "word string, uses bigint, pieces bigint")
    assert frequent_words(counted, 18) == {"a" * 9: 9, "a" * 5: 5, "a" * 4: 4}
    assert frequent_words(counted, 17) == {"a" * 9: 9, "a" * 5: 5}
    assert frequent_words(counted, 13) == {}
    assert frequent_words(counted.limit(0)) == {}
