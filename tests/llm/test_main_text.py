"""Main text of made-up web pages in the usual layouts."""

import time

import pytest

from roadpulse.llm.main_text import extract_main_text, main_text

LONG = "The river rose over night and by morning the lower streets stood under water, which nobody had expected so early."
MORE = "People carried what they could to the upper floors; the school stayed closed, and boats took the place of cars."
WANT = f"Flood in the old town {LONG} Yes. {MORE}"
BODY = f"<h1>Flood in the <i>old</i> town</h1><p>{LONG}</p><p>Yes.</p><p>{MORE}"

LAYOUTS = {
    "article": f"<nav><a href=/>Home</a></nav><article>{BODY}</article><footer>All rights reserved</footer>",
    "plain parts": f"<div><a href=/>Home</a> <a href=/n>News</a></div><div id=c>{BODY}</div><div>Printed on paper</div>",
    "heading above": f"<div class=page><h1>Flood in the old town</h1><div><p>{LONG}<p>Yes.<p>{MORE}</div></div><div>Printed</div>",
    "flat": f"<ul><li><a href=/>Home</a><li><a href=/n>News</a></ul>{BODY}</p><p><a href=/x>Imprint</a></p>",
    "reader comments": f"<main>{BODY}</main><section id=comments><h2>Comments</h2><article class=comment><p>{LONG * 9}</article></section>",
    "comments inside": f"<article>{BODY}<div class='post-comments'><p>{LONG * 9}</p></div></article>",
    "advert inside": f"<article><h1>Flood in the old town</h1><p>{LONG}</p><aside>{MORE}</aside><div class='ad-slot'>Buy boots</div>"
                     f"<p>Yes.</p><p>{MORE}</p></article>",
    "notice": f"<div class='cookie-banner'><p>{LONG * 5}</p></div><div class=text>{BODY}</div>",
    "whole page in a form": f"<form id=f><div class=menu>Home</div><div>{BODY}</div><input value=x><button>Send</button></form>",
    "contact form": f"<div><div>{BODY}</div><form><p>Write to us about this</p><label>Name</label><input></form></div>",
    "layout names": f"<body class='has-sidebar ad-free'><div class='sidebar-right'><main>{BODY}</main></div></body>",
    "article header": f"<header>The Paper</header><article><header><h1>Flood in the old town</h1></header><p>{LONG}<p>Yes.<p>{MORE}</article>",
    "teasers": f"<article>{BODY}</article><article><h2>Other</h2><p>Short news</p></article>",
    "hidden": f"<article>{BODY}<p style='display: none'>Secret</p><p hidden>Gone</p></article>",
    "scripts": f"<script>var a='<article>{LONG}</article>';</script><style>p{{}}</style><!-- <p>{LONG}</p> --><article>{BODY}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_the_article_is_all_that_stays(layout):
    page = f"<!DOCTYPE html><html><head><title>Flood</title></head>{LAYOUTS[layout]}</html>"
    assert main_text(page) == WANT


@pytest.mark.parametrize("page, text", [
    ("", ""), ("<p></p>", ""), ("just text", "just text"), ("<article>Of.</article>", "Of."),
    ("<article>a&amp;b &lt;c&gt; &eacute;&#233;&#xe9;&nbsp;d</article>", "a&b <c> ééé d"),
    ("<article>one<br>two\n\n three<b>four</b></article>", "one two threefour"),
    ("<article><p>a < b and c > d</p><p title='x > y'>e</p><p title=it's>f</p></article>", "a < b and c > d e f"),
    ("<article><p>cut &am", "cut &am"), ("<article><p>cut<a href=\"x", "cut"), ("<article>a<script>b", "a"),
    ("<nav>Home</nav><script>x</script>", ""),
    ("مرحبا <b>你好</b>", "مرحبا 你好")])
def test_short_and_broken_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("piece", ["<p>word ", "<b>", "<a href=\"", "<div class='x'>a", "</div>", "<!-", "&amp", "<li><a>x</a>", "<h1>a</h1>",
                                   "<script>", "<p hidden>x", "<p><i class=ad>x"])
def test_time_grows_with_the_page(piece):
    start = time.process_time()
    main_text(piece * (300_000 // len(piece)))
    assert time.process_time() - start < 6


def test_rows_columns_and_empty_tables(spark):
    page = f"<article>{BODY}</article>"
    pages = spark.createDataFrame([(1, page, "x"), (1, page, "x"), (None, None, None), (2, "", "y")], ["a b", "html", "text"])
    assert sorted((r["a b"] or 0, r["text"]) for r in extract_main_text(pages).collect()) == [(0, ""), (1, WANT), (1, WANT), (2, "")]
    assert extract_main_text(pages.limit(0)).count() == 0
