"""The article of hand-made pages, with and without an element that marks it. All texts are made up for the test."""

import time

import pytest

from gamepulse.llm.main_text import extract, main_text

FIRST = "The harbour opened again on Monday after three weeks of repairs to its outer wall."
SECOND = "Fishing boats left before sunrise, and the first of them came back with full nets by noon."
MENU = "<ul><li><a href=/a>News</a><li><a href=/b>Sport</a><li><a href=/c>Weather</a></ul>"


@pytest.mark.parametrize("box", ["article", "main", "div", "section", "td"])
def test_article_among_boxes(box):
    page = (f"<body>{MENU}<div class=ad>Buy two, get one</div><{box}><h1>Harbour open</h1><p>{FIRST}</p><p>{SECOND}</p></{box}>"
            f"<div id=post-comments><p>{SECOND} {SECOND}</p><p>{FIRST} {FIRST}</p></div><div>Cheap boats</div></body>")
    assert main_text(page) == f"Harbour open {FIRST} {SECOND}"


def test_heading_beside_the_densest_block():
    page = f"<body><div><h1>Harbour open</h1><div><p>{FIRST}</p><p>{SECOND}</p></div>{MENU}</div></body>"
    assert main_text(page) == f"Harbour open {FIRST} {SECOND}"


def test_article_in_sections_is_whole():
    page = (f"<article><h1>Harbour</h1><section><p>{FIRST}</p><p>{SECOND}</p></section>"
            f"<section><h2>Prices</h2><p>Stable.</p></section>{MENU}<p>By <a href=/x>Ann</a></p></article>")
    assert main_text(page) == f"Harbour {FIRST} {SECOND} Prices Stable. By Ann"


def test_a_name_alone_drops_nothing():
    page = f"<article><p>{FIRST}</p><p class=share-price>Shares rose.</p><div class=share-price>By two.</div><p id=social>{SECOND}</p></article>"
    assert main_text(page) == f"{FIRST} Shares rose. By two. {SECOND}"
    assert main_text(f"<body><div class=widget><p>{FIRST}</p></div></body>") == FIRST


def test_time_grows_with_the_length_only():
    def seconds(page):
        start = time.process_time()
        assert main_text(page) == "x"
        return time.process_time() - start

    assert seconds("<div>" * 100_000 + "x") < 20 * max(seconds("<div>" * 20_000 + "x"), 0.1)


def test_empty_and_odd_pages(spark):
    schema = "page_id long, url string, html string, text int"
    rows = [(1, None, None, 1), (2, "u", "", 2), (2, "u", "<p>a</p></p></div>b", 3), (None, "v", "plain", 4)]
    got = extract(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.page_id or 0, r.url or "", r.text) for r in got) == [(0, "v", "plain"), (1, "", ""), (2, "u", ""), (2, "u", "a b")]
    assert extract(spark.createDataFrame([], schema)).collect() == []
