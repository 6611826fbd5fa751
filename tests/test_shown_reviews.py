"""Reviews on stored versions of product pages. All pages and reviews are made up for the test."""

from __future__ import annotations

from datetime import datetime

from sentiscope.operators.shown_reviews import review_history, text_overlap

PAGE = "https://shop.example.com/p"


def _day(n: int) -> datetime:
    return datetime(2024, 1, n)


def _captures(spark):
    rows = [
        (5, PAGE, "text/html", 200, _day(1), "<article>Good  tea</article><article>Good tea</article>"),
        (2, "HTTPS://SHOP.example.com:443/p", "text/html", 200, _day(3), "<article>Bad cup</article><article> </article>"),
        (9, PAGE, "text/html", 200, _day(3), "<article>Good\ntea</article>"),
        (3, PAGE, "text/html", 404, _day(8), "<article>Bad cup</article>"),
        (4, PAGE + "/q", "text/html", 200, _day(2), "<article>Good tea</article>"),
        (6, PAGE + "/q", "text/html", 200, _day(4), None),
        (7, PAGE + "/r", "text/plain", 200, _day(1), "<article>Good tea</article>"),
    ]
    return spark.createDataFrame(rows, "capture_id long, url string, content_type string, status int, fetched_at timestamp, html string")


def test_review_history(spark):
    assert {tuple(r) for r in review_history(_captures(spark)).collect()} == {
        (PAGE, "Good tea", _day(1), _day(3), 2, True),
        (PAGE, "Bad cup", _day(3), _day(3), 1, False),
        (PAGE + "/q", "Good tea", _day(2), _day(2), 1, False),
    }
    assert review_history(_captures(spark).limit(0)).count() == 0


def test_text_overlap(spark):
    rows = [
        ("labeled", "a", "Good tea ", PAGE + "/r"), ("labeled", "a", "Good tea ", PAGE + "/r"),
        ("new", "a", "Good tea", PAGE + "/q"), ("new", "b", "Bad cup", None), ("new", "c", "good tea", PAGE),
        ("new", "d", None, PAGE), ("new", "e", "  ", PAGE), ("new", "f", "Good", PAGE),
    ]
    reviews = spark.createDataFrame(rows, "source string, item_id string, text string, product_url string")
    assert sorted(tuple(r) for r in text_overlap(reviews, _captures(spark)).collect()) == [
        ("labeled", "a", 2, False, _day(1)),
        ("new", "a", 2, True, _day(1)),
        ("new", "b", 1, False, _day(3)),
    ]
