"""Main text of made-up pages with known articles."""

from __future__ import annotations

import pytest

from subscriber_lake.llm.page_text import extract_text, main_text

LONG = "It was the first of the long days and the people of the town were on the way to the old market with their goods."
OTHER = "Der Zug war spät und die Leute auf dem Bahnsteig sahen auf die Uhr, denn es war kalt und sie wollten nach Hause."
MENU = "<ul><li><a href='/a'>Home</a><li><a href='/b'>All of the news in one place for you and your family</a></ul>"


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("plain &amp; short &lt;b&gt; &#233;", "plain & short <b> é"),
    (f"<body>{MENU}<div class='ad-slot'>{LONG}</div><article><h1>A  &amp;\n b</h1><p><b>Hm.<br><p>{LONG}</article>"
     f"<footer>{LONG}</footer>", f"A & b Hm. {LONG}"),
    # Without an article element, headings and short lines go with the nearest clear block.
    (f"<div>{MENU}<p>End</p></div><div><h2>News</h2><p>{LONG}</p><p>Yes.</p><p>{OTHER}</p></div>",
     f"News {LONG} Yes. {OTHER}"),
    (f"<div>{MENU}</div><p>More</p><div>{MENU}</div><p>{LONG}", LONG),
    (f"<script>var a = '<p>{LONG}</p>';</script><style>p{{}}</style><!-- {LONG} --><p>{LONG}</p>", LONG),
    (f"<main class='with-sidebar'><header><h1>Title</h1></header><p>{LONG}</p><div id='comments'><p>{OTHER}</p></div>"
     f"<section class='cookieNotice'>{OTHER}</section><form><label>{OTHER}</label></form><p>$$$ %%% 1 2 3</p></main>",
     f"Title {LONG} $$$ %%% 1 2 3"),
    (f"<header>{LONG}</header><aside>{LONG}</aside><article>no<i>ne</i> &nbsp; &copy;<td>x</article>", "none © x"),
    (f"<article class='comment'>{LONG}</article><article class='post comments-open'>{OTHER}</article>", OTHER),
    ("<p>a < b & c > d</p>", "a < b & c > d"),
])
def test_articles(html, text):
    assert main_text(html) == text


def test_long_and_broken_pages():
    assert main_text("<p>" * 50_000 + "x" + "</b>" * 50_000 + " y") == "x y"
    assert len(main_text(f"<article>{'<p>' + LONG * 3}" * 3000)) == 3000 * (3 * len(LONG) + 1) - 1


def test_rows_keep_their_other_columns(spark):
    rows = [(1, None, "old", "u"), (1, f"<p>{LONG}", "old", None), (None, "", "old", "u")]
    table = spark.createDataFrame(rows, "page_id long, html string, text string, url string")
    got = extract_text(table)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "u", "", 0), (1, None, LONG, len(LONG)), (None, "u", "", 0)]
    assert extract_text(table.limit(0)).count() == 0
