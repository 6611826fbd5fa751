"""Reviews that stored product pages show, over all stored versions of the pages.

Texts are compared with white-space runs, non-breaking spaces included, as one space and none
at the ends; URLs in their compared form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiscope.functions.html import article_texts
from sentiscope.functions.urls import canonical_url, url_host
from sentiscope.operators.pages import html_pages, review_texts
from sentiscope.operators.ranking import rank_within


def plain_text(text: Column) -> Column:
    """The text with single spaces only."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def shown_reviews(captures: DataFrame) -> DataFrame:
    """(url, capture_id, fetched_at, text) of each different review text in a stored version."""
    versions = html_pages(captures).withColumn("url", canonical_url(F.col("url")))
    found = review_texts(versions, ("url", "capture_id", "fetched_at")).drop("pos")
    return found.withColumn("text", plain_text(F.col("text"))).filter(F.col("text") != "").distinct()


def review_history(captures: DataFrame) -> DataFrame:
    """One row per page and review text: when it was first and last seen, in how many versions,
    and whether the page's latest version (of equally late ones the larger id) shows it."""
    version = F.max(F.struct("fetched_at", "capture_id"))
    latest = html_pages(captures).groupBy(canonical_url(F.col("url")).alias("url")).agg(version.alias("_latest"))
    seen = shown_reviews(captures).groupBy("url", "text").agg(
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("n_versions"),
        version.alias("_last"),
    )
    return seen.join(latest, "url").select(
        "url", "text", "first_seen_at", "last_seen_at", "n_versions", (F.col("_last") == F.col("_latest")).alias("still_shown")
    )


def shown_texts(captures: DataFrame) -> DataFrame:
    """(url, fetched_at, text, text_id) of each review in a stored version, and one row with null text per version."""
    nothing = F.array(F.lit(None).cast("string"))
    rows = html_pages(captures).select(
        canonical_url(F.col("url")).alias("url"), "fetched_at", F.explode(F.concat(nothing, article_texts(F.col("html")))).alias("text")
    )
    rows = rows.withColumn("text", plain_text(F.col("text"))).filter(F.col("text").isNull() | (F.col("text") != ""))
    return rows.withColumn("text_id", F.md5(F.encode("text", "UTF-8")))


def daily_feedback(shown: DataFrame) -> DataFrame:
    """(url, days): per page an array of (day, n_new, n_negative), empty if it has no new reviews.

    ``shown`` has (url, text_id, seen_at, negative), with null ``text_id`` for the version itself. A review
    is new if it was first seen after the page's earliest version; days are in UTC.
    """
    first = shown.groupBy("url", "text_id").agg(F.min("seen_at").alias("seen_at"), F.max("negative").alias("negative"))
    versions = first.filter(F.col("text_id").isNull()).select("url", F.col("seen_at").alias("_start"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("seen_at") / 86_400_000_000).cast("int"))
    per_day = (
        first.join(versions, "url")
        .groupBy("url", F.when(F.col("seen_at") > F.col("_start"), day).alias("day"))
        .agg(F.count("text_id").alias("n_new"), F.count_if("negative").alias("n_negative"))
    )
    counts = F.when(F.col("day").isNotNull(), F.struct("day", "n_new", "n_negative"))
    return per_day.groupBy("url").agg(F.array_sort(F.collect_list(counts)).alias("days"))


def text_overlap(reviews: DataFrame, captures: DataFrame) -> DataFrame:
    """Reviews (source, item_id, text, product_url) whose whole text a stored page shows.

    Pages are summed up per text before the join, so a common text costs one row for each review
    and never a row for each pair. Rows that repeat a source and item id count once.
    """
    digest = F.md5(F.encode("text", "UTF-8")).alias("_text")
    pages = shown_reviews(captures).groupBy(digest, "url").agg(F.min("fetched_at").alias("_first"))
    texts = pages.groupBy("_text").agg(F.count(F.lit(1)).alias("n_pages"), F.min("_first").alias("first_shown_at"))
    own = pages.select("_text", F.col("url").alias("_url"), F.lit(True).alias("_own"))
    rows = (
        reviews.withColumn("text", plain_text(F.col("text")))
        .filter(F.col("text") != "")
        .select("source", "item_id", digest, canonical_url(F.col("product_url")).alias("_url"))
        .dropDuplicates(["source", "item_id"])
    )
    return rows.join(texts, "_text").join(own, ["_text", "_url"], "left").select(
        "source", "item_id", "n_pages", F.coalesce("_own", F.lit(False)).alias("on_own_page"), "first_shown_at"
    )


def recrawl_plan(captures: DataFrame, interval_ms: int = 1000) -> DataFrame:
    """Order in which to fetch stored pages again, and when: (url, host, n_new, expected_new, offset_ms).

    ``n_new`` counts the reviews that appeared after a page's earliest version. Their number per day, drawn
    towards that of all pages where a page was watched for a short time only, times the days since its
    latest version gives the new reviews to expect. Each host's pages are fetched one after the
    other, ``interval_ms`` apart, the most promising first.
    """

    def days(start: Column, end: Column) -> Column:
        return (F.unix_micros(end) - F.unix_micros(start)) / 86_400_000_000

    now = captures.agg(F.max("fetched_at")).first()[0]
    versions = captures.filter(F.col("html").isNotNull())
    times = html_pages(versions).groupBy(canonical_url(F.col("url")).alias("url")).agg(
        F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last")
    )
    reviews = shown_reviews(versions).groupBy("url", "text").agg(F.min("fetched_at").alias("_seen"))
    new = reviews.join(times, "url").filter(F.col("_seen") > F.col("_first")).groupBy("url").agg(F.count(F.lit(1)).alias("n_new"))
    pages = (
        times.join(new, "url", "left")
        .select(
            "url",
            F.lower(url_host(F.col("url"))).alias("host"),
            F.coalesce("n_new", F.lit(0)).alias("n_new"),
            days(F.col("_first"), F.col("_last")).alias("_watched"),
            days(F.col("_last"), F.lit(now)).alias("_since"),
        )
        .filter(F.col("host") != "")
        .checkpoint()
    )
    found, watched = pages.agg(F.sum("n_new"), F.sum("_watched")).first()
    usual = found / watched if watched else 0.0
    expected = (F.col("n_new") + F.lit(usual)) / (F.col("_watched") + 1) * F.col("_since")
    ranked = rank_within(pages.withColumn("expected_new", expected), "host", [F.col("expected_new").desc(), F.col("url")], "_place")
    return ranked.select("url", "host", "n_new", "expected_new", ((F.col("_place") - 1) * interval_ms).alias("offset_ms"))
