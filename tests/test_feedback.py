"""From crawl requests to customer feedback, against a plain walk over the stored pages; page revisits."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from sentiscope.functions.urls import canonical_url, is_valid_link
from sentiscope.operators.shown_reviews import recrawl_plan, review_history


def _same_form(spark, urls):
    """Compared form of each URL that is a valid link."""
    rows = spark.createDataFrame([(u,) for u in set(urls)], "url string")
    return {r.url: r.c for r in rows.filter(is_valid_link(F.col("url"))).select("url", canonical_url(F.col("url")).alias("c")).collect()}


def test_revisits_by_expected_new_reviews(spark, data_dir):
    captures = spark.read.parquet(f"{data_dir}/sf0.01/product_pages.parquet")
    plan = {r.url: r for r in recrawl_plan(captures).collect()}
    versions = captures.filter("status = 200 and html is not null and content_type like 'text/html%'").withColumn("c", canonical_url(F.col("url")))
    times: dict = {}
    for r in versions.select("c", "fetched_at").collect():
        times.setdefault(r.c, []).append(r.fetched_at)
    new = Counter(r.url for r in review_history(captures.filter("html is not null")).collect() if r.first_seen_at > min(times[r.url]))
    now = max(r[0] for r in captures.select("fetched_at").collect())
    watched = {u: (max(t) - min(t)).total_seconds() / 86400 for u, t in times.items()}
    usual = new.total() / sum(watched.values())
    assert plan.keys() == times.keys()
    for url, row in plan.items():
        expected = (new[url] + usual) / (watched[url] + 1) * (now - max(times[url])).total_seconds() / 86400
        assert row.n_new == new[url] and abs(row.expected_new - expected) < 1e-6
    hosts: dict = {}
    for row in plan.values():
        hosts.setdefault(row.host, []).append(row)
    for rows in hosts.values():
        rows.sort(key=lambda r: (-r.expected_new, r.url))
        assert [r.offset_ms for r in rows] == list(range(0, 1000 * len(rows), 1000))
