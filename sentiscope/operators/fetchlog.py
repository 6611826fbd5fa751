"""Analytics over the crawler's attempt log and its stored responses.

The attempt log may hold the same line twice (same ``attempt_id``) and lines out of order;
every count here is over distinct attempt ids, and "latest" is always decided by the
recorded time with the id as tie-breaker, never by arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiscope.functions.urls import canonical_url, url_host
from sentiscope.operators.ranking import rank_within


def distinct_attempts(log: DataFrame) -> DataFrame:
    """One line per attempt id (repeated lines are exact copies)."""
    return log.dropDuplicates(["attempt_id"])


def attempt_counts(log: DataFrame) -> DataFrame:
    """Per URL as stored: attempts, successes, failures, first and last attempt time.

    Copies of a line are folded per (url, attempt id) with fixed-width aggregates, then
    counted per URL; both steps combine rows inside partitions before shuffling.
    """
    per_attempt = log.groupBy("url", "attempt_id").agg(
        F.bool_or("ok").alias("ok"), F.min("attempted_at").alias("attempted_at")
    )
    return per_attempt.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("ok")).alias("n_ok"),
        F.count_if(~F.col("ok")).alias("n_failed"),
        F.min("attempted_at").alias("first_at"),
        F.max("attempted_at").alias("last_at"),
    )


def status_of(attempts, n_ok, max_attempts: int = 2):
    """'indexed' when any attempt succeeded (a success wins even past the limit),
    'retry' while attempts remain, else 'failed'."""
    return (
        F.when(n_ok > 0, F.lit("indexed"))
        .when(attempts < max_attempts, F.lit("retry"))
        .otherwise(F.lit("failed"))
    )


def retry_status(log: DataFrame, max_attempts: int = 2) -> DataFrame:
    per_attempt = log.groupBy("url", "attempt_id").agg(F.bool_or("ok").alias("ok"))
    counts = per_attempt.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("ok")).alias("n_ok")
    )
    return counts.select(
        "url", "attempts", status_of(F.col("attempts"), F.col("n_ok"), max_attempts).alias("status")
    )


def pending_urls(log: DataFrame, max_attempts: int = 2) -> DataFrame:
    """URLs with attempts left: no success and fewer than ``max_attempts`` attempts.

    ``last_error`` is the error of the latest attempt by time, then attempt id. An empty
    result means the crawl recorded in the log is over.
    """
    per_url = (
        distinct_attempts(log.select("attempt_id", "url", "ok", "error", "attempted_at"))
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("ok")).alias("n_ok"),
            F.max(F.struct("attempted_at", "attempt_id", "error")).alias("_last"),
        )
    )
    return per_url.filter((F.col("n_ok") == 0) & (F.col("attempts") < max_attempts)).select(
        "url", "attempts", F.col("_last.error").alias("last_error")
    )


def with_host(df: DataFrame, url: str = "url") -> DataFrame:
    """Add the compared URL form ``url_c`` and its lower-cased ``host``."""
    c = canonical_url(F.col(url))
    return df.withColumn("url_c", c).withColumn("host", F.lower(url_host(c)))


def host_queue_sizes(log: DataFrame) -> DataFrame:
    """One queue per host: distinct admitted URLs and distinct attempts on it.

    Distinct attempts are found first, keyed by (host, URL, attempt id) so even a hub URL
    logged by every crawl spreads over many tasks; they are then counted per URL and per
    host, each step combining rows inside partitions before it shuffles.
    """
    attempts = (
        with_host(log.select("url", "attempt_id"))
        .filter(F.col("host") != "")
        .select("host", "url_c", "attempt_id")
        .distinct()
    )
    per_url = attempts.groupBy("host", "url_c").agg(F.count(F.lit(1)).alias("n"))
    return per_url.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_urls"), F.sum("n").cast("long").alias("n_attempts")
    )


def latest_by(df: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``key``: the row greatest in ``order`` (later fields break ties).

    An aggregate (max of a struct), not a window: rows are combined inside each partition
    before the shuffle, so a URL stored thousands of times costs one row per partition.
    """
    return (
        df.groupBy(key)
        .agg(F.max(F.struct(*order, *payload)).alias("_w"))
        .select(key, *[F.col(f"_w.{c}").alias(c) for c in order + payload])
    )


def latest_fetch_per_url(snapshot: DataFrame) -> DataFrame:
    """Current stored response of every compared URL, whatever its status."""
    rows = snapshot.select(
        canonical_url(F.col("url")).alias("url_c"),
        "fetched_at",
        "fetch_id",
        "status",
        "content_type",
    )
    return (
        rows.groupBy("url_c")
        .agg(
            F.max(F.struct("fetched_at", "fetch_id", "status", "content_type")).alias("_w"),
            F.count(F.lit(1)).alias("n_versions"),
        )
        .select(
            F.col("url_c").alias("url"),
            "_w.fetch_id",
            "_w.status",
            "_w.content_type",
            "_w.fetched_at",
            "n_versions",
        )
    )


def latest_success_ids(snapshot: DataFrame) -> DataFrame:
    """(url, fetch_id) of each compared URL's latest status-200 row, without touching bodies."""
    ok = snapshot.filter(F.col("status") == 200).select(canonical_url(F.col("url")).alias("url"), "fetched_at", "fetch_id")
    return latest_by(ok, "url", ["fetched_at", "fetch_id"], []).select("url", "fetch_id")


def latest_success(snapshot: DataFrame, payload: list[str]) -> DataFrame:
    """Per compared URL, its latest status-200 row (``url_c`` plus ``payload``)."""
    ok = snapshot.filter(F.col("status") == 200).withColumn("url_c", canonical_url(F.col("url")))
    return latest_by(ok, "url_c", ["fetched_at", "fetch_id"], [c for c in payload if c not in ("fetched_at", "fetch_id")])


def fetch_pages(urls: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Look up each compared URL among the stored responses.

    ``ok`` when a status-200 response exists; id, content type and time of the latest one.
    The snapshot side is reduced to one row per URL before the join.
    """
    latest = latest_success(snapshot, ["content_type"])
    return (
        urls.join(latest, urls["url"] == latest["url_c"], "left")
        .select(
            urls["url"],
            latest["fetch_id"].isNotNull().alias("ok"),
            "fetch_id",
            "content_type",
            "fetched_at",
        )
    )


def host_fetch_plan(snapshot: DataFrame, interval_ms: int = 1000) -> DataFrame:
    """Polite schedule: one request per host per ``interval_ms``, newest queued URL first.

    The queue is the distinct compared URLs, ``seq`` the smallest fetch id stored for
    each; within a host the URL with the largest ``seq`` goes first at offset 0. Ranks are
    computed without gathering a host into one task (see ``ranking``).
    """
    queue = (
        with_host(snapshot.select("url", "fetch_id"))
        .filter(F.col("host").isNotNull() & (F.col("host") != ""))
        .groupBy("url_c", "host")
        .agg(F.min("fetch_id").alias("seq"))
    )
    ranked = rank_within(queue, "host", [F.col("seq").desc()], "_pos")
    return ranked.select(
        "host",
        F.col("url_c").alias("url"),
        "seq",
        ((F.col("_pos") - 1) * F.lit(interval_ms)).cast("long").alias("offset_ms"),
    )
