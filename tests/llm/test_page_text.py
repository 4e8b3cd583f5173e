"""Main text of small made-up web pages."""

import pytest

from staylake.llm import html_text

LONG = "A paragraph with enough words in it to be told apart from menus and buttons, " \
       "as articles have them."
ARTICLE = f"<h1>News &amp; more</h1><p>{LONG}</p><p>Yes.</p><p>{LONG[:40]}<b>bold</b> <a href='/x'>linked</a> text.</p>"
TEXT = f"News & more\n{LONG}\nYes.\n{LONG[:40]}bold linked text."
COMMENT = f"<p>Ann: {LONG} I like it. {LONG}</p>"


@pytest.mark.parametrize("page", [
    f"<article>{ARTICLE}</article>",
    f"<nav><ul><li><a href='/a'>Home</a></ul></nav><div class='ad'>{LONG}</div><article>{ARTICLE}</article><footer>{LONG}</footer>",
    f"<body class='has-sidebar'><main><header><h1>News &amp; more</h1></header>{ARTICLE[24:]}</main><aside>{LONG}</aside>",
    f"<form id='page'><input name='q'><article>{ARTICLE}</article><button>Send {LONG}</button></form>",
    f"<article>{ARTICLE}<section id='comments'><h2>2 comments</h2><article class='comment'>{COMMENT}</article></section></article>",
    f"<article>{ARTICLE}</article><article class='teaser'><p>{LONG}</p></article>",
    f"<div><a href='/'>Home</a></div><div><a href='/b'>Shop</a></div>{ARTICLE}<div class='cookie-notice'>{LONG}</div><div>Imprint</div>",
    f"<script>var t='</p><p>{LONG}';</script><style>p {{}}</style><!-- <p>{LONG}</p> --><article>{ARTICLE}</article><script>",
    f"<ARTICLE><H1>News &amp;\n more</H1><p><b>{LONG}<p>Yes.<p>{LONG[:40]}<b>bold</b>&#32;<a title='a > b' href=/x>linked</a><br>text.",
])
def test_only_the_article_is_kept(page):
    assert html_text.main_text(f"<html><head><title>News</title></head>{page}</html>") == TEXT


def test_every_block_of_an_article_is_kept():
    blocks = [f"Part {i}." if i % 3 else f"{LONG} {i}" for i in range(500)]
    page = "<article>" + "".join(f"<p>{b}</p>" + "<aside><p>x</p></aside>" * 5 * (i % 50 == 0) for i, b in enumerate(blocks))
    assert html_text.main_text(page).split("\n") == blocks


def test_odd_pages(spark):
    pages = [None, "", " ", "<", "<p", "<!-- open", "a < b", "<nav><a>Only a menu</a></nav>", "<p>One.</p>", "<p>One.</p>",
             "<div>" * 3000 + LONG, f"<article>{(LONG + ' ') * 20000}</article>"]
    want = ["", "", "", "<", "<p", "", "a < b", "", "One.", "One.", LONG, " ".join([LONG] * 20000)]
    rows = spark.createDataFrame([(i, p, "old", 7) for i, p in enumerate(pages)], "id long, html string, text string, n_chars int")
    got = sorted(html_text.with_main_text(rows).collect())
    assert [r.text for r in got] == want
    assert [r.n_chars for r in got] == [len(t) for t in want]
    assert html_text.with_main_text(rows.where("false")).collect() == []
