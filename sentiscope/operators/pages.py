"""Content records from stored responses: routing, titles, descriptions, links, reviews.

Only status-200 responses are pages. A response is HTML when its content type starts with
``text/html`` (case matters, as the crawler checks it); anything else is recorded as a
resource whose title is its URL and whose description is its content type. HTML bodies are
parsed once on the executors; non-HTML rows hand the parser a null so it does no work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiscope.functions.html import article_texts, parsed_page
from sentiscope.functions.urls import canonical_url, is_valid_link, resolve, resolved_links, url_host, valid_links
from sentiscope.operators.fetchlog import latest_success


def successful(snapshot: DataFrame) -> DataFrame:
    return snapshot.filter(F.col("status") == 200)


def is_html():
    return F.coalesce(F.col("content_type").startswith("text/html"), F.lit(False))


def html_pages(snapshot: DataFrame) -> DataFrame:
    """Status-200 responses whose content type starts with 'text/html'."""
    return successful(snapshot).filter(is_html())


def route_content_type(snapshot: DataFrame) -> DataFrame:
    """'html' or 'other' per successful response; resources get their title and meta here."""
    other = ~is_html()
    return successful(snapshot).select(
        "fetch_id",
        F.when(other, F.lit("other")).otherwise(F.lit("html")).alias("route"),
        F.when(other, F.col("url")).alias("title"),
        F.when(other, F.coalesce(F.col("content_type"), F.lit(""))).alias("meta"),
    )


def with_parse(pages: DataFrame) -> DataFrame:
    """Add struct ``_p`` = (title, meta, hrefs) for HTML rows, null for the others."""
    return pages.withColumn("_p", parsed_page(F.when(is_html(), F.col("html"))))


def content_records(
    pages: DataFrame, keep: tuple[str, ...] = ("fetch_id", "url"), resolve_relative: bool = False
) -> DataFrame:
    """One content record per response row: title, meta, valid absolute links, error.

    With ``resolve_relative``, links are resolved against the page's URL first, so relative ones
    count too. HTML without a ``<title>`` gets ``error = 'no_title'`` and null content; resources get
    title = URL, meta = content type ('' if none) and no links.
    """
    parsed = with_parse(pages)
    html = is_html()
    no_title = html & F.col("_p.title").isNull()
    links = resolved_links(F.col("url"), F.col("_p.hrefs")) if resolve_relative else valid_links(F.col("_p.hrefs"))
    return parsed.select(
        *keep,
        F.when(~html, F.col("url")).when(~no_title, F.col("_p.title")).alias("title"),
        F.when(~html, F.coalesce(F.col("content_type"), F.lit("")))
        .when(~no_title, F.col("_p.meta"))
        .alias("meta"),
        F.when(~html, F.array().cast("array<string>"))
        .when(~no_title, links)
        .alias("urls"),
        F.when(no_title, F.lit("no_title")).alias("error"),
    )


def extract_pages(snapshot: DataFrame) -> DataFrame:
    """Content record of every successful stored response (one row per fetch id)."""
    return content_records(successful(snapshot).select("fetch_id", "url", "content_type", "html"))


def page_titles(snapshot: DataFrame) -> DataFrame:
    return with_parse(html_pages(snapshot).select("fetch_id", "content_type", "html")).select(
        "fetch_id", F.col("_p.title").alias("title")
    )


def page_descriptions(snapshot: DataFrame) -> DataFrame:
    # An HTML response stored without a body has no description either: ''.
    return with_parse(html_pages(snapshot).select("fetch_id", "content_type", "html")).select(
        "fetch_id", F.coalesce(F.col("_p.meta"), F.lit("")).alias("meta")
    )


def page_links(snapshot: DataFrame, keep: tuple[str, ...] = ("fetch_id",)) -> DataFrame:
    """Raw href of every anchor, in page order (``pos`` from 0), before validation."""
    cols = tuple(dict.fromkeys(keep + ("fetch_id", "content_type", "html")))
    parsed = with_parse(html_pages(snapshot).select(*cols))
    return parsed.select(*keep, F.posexplode("_p.hrefs").alias("pos", "dst")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def filter_valid_links(links: DataFrame, dst: str = "dst") -> DataFrame:
    return links.filter(is_valid_link(F.col(dst)))


def filter_has_host(links: DataFrame, dst: str = "dst") -> DataFrame:
    """Keep links that are absolute URLs with a non-empty host; add ``host`` as written."""
    h = url_host(F.col(dst))
    return links.withColumn("host", h).filter(F.col("host").isNotNull() & (F.col("host") != ""))


def resolve_links(links: DataFrame, page_url: str = "url", dst: str = "dst") -> DataFrame:
    """Add ``resolved``: each non-empty link resolved against its page URL (RFC 3986)."""
    return links.filter(F.col(dst) != "").withColumn(
        "resolved", resolve(F.col(page_url), F.col(dst))
    )


def review_texts(pages: DataFrame, keep: tuple[str, ...] = ("fetch_id", "url")) -> DataFrame:
    """Text of every ``<article>`` element of HTML pages, ``pos`` from 0 in page order."""
    return pages.select(*keep, F.posexplode(article_texts(F.col("html"))).alias("pos", "text")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def current_pages(snapshot: DataFrame, payload=("url", "content_type", "html")) -> DataFrame:
    """Latest status-200 response of every compared URL (``url_c``, ``fetch_id``, payload)."""
    return latest_success(snapshot, list(payload))


def current_html_pages(snapshot: DataFrame) -> DataFrame:
    """Latest status-200 HTML response per compared URL."""
    return latest_success(html_pages(snapshot), ["url", "content_type", "html"])


def current_content(snapshot: DataFrame) -> DataFrame:
    """Per compared URL: content record of its latest status-200 response.

    Columns ``url`` (compared form), ``fetch_id``, ``fetched_at``, ``title``, ``meta``,
    ``urls`` (valid links as written) and ``error``. Each URL's body is parsed once,
    however many versions are stored.
    """
    latest = current_pages(snapshot)
    return content_records(latest, keep=("url_c", "fetch_id", "fetched_at")).withColumnRenamed(
        "url_c", "url"
    )


def link_degrees(urls: DataFrame, graph: DataFrame) -> DataFrame:
    """(url, out_degree, in_degree) of every page in ``urls``, over the links ``graph``.

    Pages and both ends of the links are added up in one aggregation, so a hub's links are
    summed where they are before anything is shuffled.
    """
    rows = urls.select("url", F.lit(1).alias("_page"), F.lit(0).alias("_out"), F.lit(0).alias("_in"))
    ends = F.explode(
        F.array(
            F.struct(F.col("src").alias("url"), F.lit(0).alias("_page"), F.lit(1).alias("_out"), F.lit(0).alias("_in")),
            F.struct(F.col("dst").alias("url"), F.lit(0).alias("_page"), F.lit(0).alias("_out"), F.lit(1).alias("_in")),
        )
    )
    sums = rows.unionByName(graph.select(ends.alias("end")).select("end.*")).groupBy("url")
    totals = sums.agg(F.max("_page").alias("_page"), F.sum("_out").alias("out_degree"), F.sum("_in").alias("in_degree"))
    return totals.filter(F.col("_page") == 1).drop("_page")


def link_graph(content: DataFrame) -> DataFrame:
    """Distinct (src, dst) edges from pages with content, both in compared form."""
    return (
        content.filter(F.col("error").isNull())
        .select(F.col("url").alias("src"), F.explode_outer("urls").alias("dst"))
        .filter(F.col("dst").isNotNull())
        .select("src", canonical_url(F.col("dst")).alias("dst"))
        .distinct()
    )
