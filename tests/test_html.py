"""The page parser on awkward markup, and page routing on small built rows."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from sentiscope.functions.html import article_texts, page_articles, parse_page, parsed_page
from sentiscope.operators.pages import extract_pages, page_links, route_content_type

HEAD = "<html><head>{}</head><body>{}</body></html>"


def test_first_title_wins_and_is_collapsed():
    t, _, _ = parse_page(HEAD.format("<TITLE> A &amp;  B </TITLE><title>second</title>", ""))
    assert t == "A & B"


def test_missing_empty_and_commented_title():
    assert parse_page(HEAD.format("", "<p>x</p>"))[0] is None
    assert parse_page(HEAD.format("<title></title>", ""))[0] == ""
    assert parse_page(HEAD.format("<!-- <title>gone</title> -->", ""))[0] is None
    assert parse_page(HEAD.format("<script>var t='<title>no</title>';</script>", ""))[0] is None


def test_description_case_and_first():
    _, m, _ = parse_page(HEAD.format('<meta name="Description" content="no">', ""))
    assert m == ""
    _, m, _ = parse_page(
        HEAD.format('<meta name="description" content="Q&amp;A  one"><meta name="description" content="two">', "")
    )
    assert m == "Q&A  one"
    _, m, _ = parse_page(HEAD.format('<META NAME="description">', ""))
    assert m == ""


def test_links_in_order_with_repeats_comments_and_scripts():
    body = (
        '<a href="http://a.example.com/x?a=1&amp;b=2">1</a><A HREF="/rel">2</A><a>no href</a>'
        '<!-- <a href="http://hidden.example.com/">c</a> -->'
        '<script>document.write("<a href=\'http://script.example.com/\'>s</a>")</script>'
        '<a href="http://a.example.com/x?a=1&amp;b=2">again</a>'
    )
    _, _, hrefs = parse_page(HEAD.format("<title>t</title>", body))
    assert hrefs == ["http://a.example.com/x?a=1&b=2", "/rel", "", "http://a.example.com/x?a=1&b=2"]


def test_articles():
    body = (
        '<article class="review"><span>****</span><p>Good  <b>value</b>,\n fast</p></article>'
        "<!-- <article>hidden</article> --><ARTICLE>two &amp; <script>x()</script>more</ARTICLE>"
    )
    assert page_articles(HEAD.format("<title>t</title>", body)) == ["**** Good value, fast", "two & more"]
    assert page_articles(HEAD.format("<title>t</title>", "<p>none</p>")) == []


def test_inline_tags_do_not_split_words():
    assert page_articles("<article>un<b>believ</b>able<br>value<i>d</i></article>") == ["unbelievable valued"]


def test_title_and_textarea_hold_plain_text():
    page = "<title>Using <br> &amp; more</title><textarea><a href='/no'>x</a></textarea><a href='/yes'>y</a>"
    assert parse_page(page) == ("Using <br> & more", "", ["/yes"])


def test_unclosed_markup_takes_in_the_rest_of_the_page():
    assert parse_page("<title>t</title><a href='/1'>x<a href='/2' <a href='/3'")[2] == ["/1"]
    assert parse_page('<a href="/1">x</a><a href="/2><a href=/3>')[2] == ["/1"]
    assert parse_page("<a href=/1>x</a><!-- <a href=/2>")[2] == ["/1"]
    assert page_articles("<article>a < b <3 </ article> & c") == ["a < b <3 & c"]


@pytest.mark.parametrize("part", ["<a ", "<a b='", '<a b="', "<!--", "<", "</", "<title>", "<script>", "<article>", "<a =", "<a / ", "&#", "<!-", "<a b=c ", "<article></article>"])
def test_a_megabyte_of_broken_markup_takes_a_moment(part):
    page = part * (1_000_000 // len(part))
    start = time.process_time()
    parse_page(page)
    page_articles(page)
    assert time.process_time() - start < 10


# Made-up pages and URLs for the test (hosts under example.com), with the awkward cases
# a stored crawl holds: links to drop, a missing title, non-HTML and error responses.
PAGES = [
    (1, "https://s.example.com/a", "text/html; charset=utf-8", 200,
     HEAD.format("<title>A</title>", '<a href="https://b.example.com/">b</a><a href="/x">x</a>'
                 '<a href="mailto:x@example.com">m</a><a href="http://localhost/">l</a>'
                 '<a href="#top">t</a><a href="https://b.example.com/">b</a>')),
    (2, "https://s.example.com/img", "image/png", 200, None),
    (3, "https://s.example.com/none", "text/html", 200, HEAD.format("", '<a href="https://c.example.com/">c</a>')),
    (4, "https://s.example.com/up", "Text/HTML", 200, HEAD.format("<title>up</title>", "")),
    (5, "https://s.example.com/null", None, 200, None),
    (6, "https://s.example.com/err", "text/html", 404, HEAD.format("<title>404</title>", "")),
]
SCHEMA = "fetch_id bigint, url string, content_type string, status int, html string"


def test_extract_pages(spark):
    df = spark.createDataFrame(PAGES, SCHEMA)
    got = {r.fetch_id: r for r in extract_pages(df).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[1].title == "A" and got[1].meta == "" and got[1].error is None
    assert got[1].urls == ["https://b.example.com/", "https://b.example.com/"]
    assert (got[2].title, got[2].meta, got[2].urls) == ("https://s.example.com/img", "image/png", [])
    assert got[3].error == "no_title" and got[3].title is None and got[3].urls is None
    assert (got[4].title, got[4].meta) == ("https://s.example.com/up", "Text/HTML")
    assert (got[5].title, got[5].meta) == ("https://s.example.com/null", "")


def test_route_and_links(spark):
    df = spark.createDataFrame(PAGES, SCHEMA)
    routes = {r.fetch_id: r.route for r in route_content_type(df).collect()}
    assert routes == {1: "html", 2: "other", 3: "html", 4: "other", 5: "other"}
    links = sorted((r.fetch_id, r.pos, r.dst) for r in page_links(df).collect())
    assert [x for x in links if x[0] == 1][1] == (1, 1, "/x")
    assert len([x for x in links if x[0] == 1]) == 6


def test_long_pages_reach_a_worker_in_small_batches(spark):
    # made-up page
    pages = spark.createDataFrame([("<title>t</title><article>a</article>",), (None,)], "html string")
    found = pages.select(parsed_page(F.col("html")).alias("page"), article_texts(F.col("html")).alias("texts"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
    assert [(r.page and tuple(r.page), r.texts) for r in found.collect()] == [(("t", "", []), ["a"]), (None, None)]
