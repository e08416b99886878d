"""Main text of made-up web pages."""

import pytest

from starforge.llm.html_text import extract_main_text, main_text

STORY = "This is the first paragraph of the story and it has the words that a text in English has."
SECOND = "The second one is about the river and the house, and it is as long as the one that was before it."
REMARK = "This is what one of the readers had to say about the story, and it is long."


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "has-sidebar", "no-comments", "social-science"])
@pytest.mark.parametrize("inner", ["main", "article", "div"])
def test_names_on_what_wraps_the_article_do_not_hide_it(name, inner):
    article = f"<{inner}><p>{STORY}</p><p>{SECOND}</p></{inner}>"
    around = f'<div class="sidebar"><p>{REMARK}</p></div><div id="comments"><p>{REMARK}</p></div>'
    assert main_text(f'<body><div class="{name}">{article}{around}</div></body>') == f"{STORY} {SECOND}"
    assert main_text(f'<section id="{name}"><form action="/">{article}</form></section>') == f"{STORY} {SECOND}"


def test_comments_in_article_elements_stay_hidden():
    remarks = f'<li class="comment"><article class="comment-body"><p>{REMARK}</p></article>' * 9
    page = f'<article><p>{STORY}</p></article><div id="comments"><ol>{remarks}</ol></div>'
    assert main_text(page) == STORY
    assert main_text(f'<div class="has-sidebar">{page}</div>') == STORY


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>T</title><meta charset=utf-8><body><p>{STORY}<p>{SECOND}",
        f"<head><title>T</title><div><p>{STORY}</p><p>{SECOND}</p></div>",
        f"<head><title>T</title>{STORY}<p>{SECOND}",
        f'<div><p class="ad">Buy now!<p>{STORY}<p hidden>Later<div>{SECOND}</div></div>',
        f'<div><p><span class="ad">Buy now!<p>{STORY}<p>{SECOND}</div>',
        f'<ul><li class="promo">Buy <ul><li>this<li>that</ul> now!<li>{STORY}<li>{SECOND}</ul>',
        f'<table><tr class="ad"><td>Buy<td>now!<tr><td class="ad">Buy<td>{STORY}<tr><td>{SECOND}</table>',
        f'<dl><dt class="ad">Buy<dd>{STORY}<dt hidden>Later<dd>{SECOND}</dl>',
    ],
)
def test_hidden_elements_without_end_tag_hide_only_themselves(page):
    assert main_text(page) == f"{STORY} {SECOND}"


@pytest.mark.parametrize(
    "story",
    [
        "Вчера вечером в городе прошёл сильный дождь, и многие улицы оказались под водой. " * 4,
        "Wczoraj wieczorem w mieście padał silny deszcz i wiele ulic znalazło się pod wodą. " * 4,
        "昨天晚上城里下了大雨，许多街道被水淹没。居民们说，多年来从未见过这样的情况。" * 8,
    ],
)
def test_articles_in_languages_without_known_stop_words_are_kept(story):
    story = story.strip()
    links = "".join(f'<li><a href="/{i}">{story[:40]}</a>' for i in range(9))
    page = f"<body><ul>{links}</ul><div><h1>1</h1><p>{story}</p><p>{story}</p></div><ul>{links}</ul><p>{STORY}</p></body>"
    assert main_text(page) == f"1 {story} {story} {STORY}"


def test_long_blocks_without_stop_words_stay_out_of_articles_that_have_them():
    assert main_text(f"<p>{STORY}</p><p>{SECOND}</p><div>{'Price 12 EUR, size 7. ' * 12}</div>") == f"{STORY} {SECOND}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f'<a name="top"><div>{STORY}</div><div>{SECOND}</div>', f"{STORY} {SECOND}"),
        (
            f'<p>The <span class="social">social</span> and <em class="alert">urgent</em> side. {STORY}</p>',
            f"The social and urgent side. {STORY}",
        ),
        (f"<div><p>{STORY}</p><pre>{'x = f(y); ' * 28}</pre><p>{SECOND}</p></div>", f"{STORY} {'x = f(y); ' * 28}{SECOND}"),
        (f'<article><p>{STORY}</p><div class="notice"><p>{SECOND}</p></div></article>', f"{STORY} {SECOND}"),
        (f'<div class="header">My site</div><div><p>{STORY}</p></div>', STORY),
        (f'<div id="site-header"><p>My site</p></div><article><p>{STORY}</p></article>', STORY),
        (f'<div class="entry-header"><h1>The title</h1></div><p>{STORY}</p>', f"The title {STORY}"),
        (f"<p>{STORY}</p><div>Copyright 2020. All rights reserved.</div>", STORY),
        (f"<p>{STORY}</p><p>Copyright 2020. All rights reserved.</p>", STORY),
        (f"<p>{STORY}</p><p>The end.</p><div>My site</div>", f"{STORY} The end."),
        (f'<p class="a>{STORY}</p><p>See <a href="x"">this</a>. {SECOND}</p>', f"{STORY} See this. {SECOND}"),
        (f'<p title="a > b">{STORY}</p>', STORY),
    ],
)
def test_articles_stay_whole_and_alone(page, text):
    assert main_text(f"<body>{page}</body>") == text


def test_pages_without_html_repeated_pages_and_no_pages(spark):
    schema = "page_id long, html string, TEXT string"
    rows = [(1, None, "x"), (2, "", "x"), (3, f"<p>{STORY}", "x"), (3, f"<p>{STORY}", "x"), (None, "&amp;", None)]
    got = extract_main_text(spark.createDataFrame(rows, schema))
    assert got.columns == ["page_id", "text", "n_chars"]
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in got.collect()) == [
        (0, "&", 1), (1, "", 0), (2, "", 0), (3, STORY, len(STORY)), (3, STORY, len(STORY)),
    ]
    assert extract_main_text(spark.createDataFrame([], schema)).collect() == []
