"""The verdict of the quality rules on ordinary and poor texts of several languages."""

import pytest

from starforge.llm.quality_rules import judge_quality

# Made-up texts. A number after every second word keeps all windows different.
GOOD = {
    "en": "the rain in town was heavy and many streets of it stood under water",
    "capitals": "The Rain In Town Was Heavy And Many Streets Of It Stood Under Water",
    "ru": "вчера в городе прошёл сильный дождь и многие улицы оказались под водой",
    "pl": "wczoraj w mieście padał silny deszcz i wiele ulic znalazło się pod wodą",
}
POOR = {
    "names": "stone river house green light talks market window",
    "symbols": "the ### of *** and <> to || in %%%",
    "shouting": "the !!! of !!!! and !!!!! to !!!!! in !!!",
}


def _text(words: str) -> str:
    words = words.split() * 10
    return " ".join(f"{a} {b} {i}" for i, (a, b) in enumerate(zip(words[::2], words[1::2])))


@pytest.mark.parametrize(("kept", "texts"), [(True, GOOD), (False, POOR)])
def test_ordinary_texts_stay_and_poor_ones_go(spark, kept, texts):
    rows = [(name, _text(words)) for name, words in texts.items()]
    got = judge_quality(spark.createDataFrame(rows, "name string, text string")).collect()
    assert {r.name: (r.base_failed, r.kept) for r in got} == dict.fromkeys(texts, (False, kept))


def test_no_texts_give_no_rows(spark):
    assert judge_quality(spark.createDataFrame([], "name string, text string")).collect() == []
