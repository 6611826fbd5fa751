"""Jobs over the crawler's stored responses, attempt log and page index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiscope.config import new_run_dir
from sentiscope.functions.urls import canonical_url, url_host as host_of
from sentiscope.operators import fetchlog, importance, index as index_ops, pages, shown_reviews
from sentiscope.sources import files
from sentiscope.sources.tables import read_table

SNAPSHOT_COLUMNS = ("fetch_id", "url", "content_type", "status", "fetched_at", "html")


def snapshot(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "page_snapshot")


def attempts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "fetch_attempts")


def page_index(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "page_index")


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    return pages.extract_pages(snapshot(spark, tables))


def page_title(spark: SparkSession, tables: str) -> DataFrame:
    return pages.page_titles(snapshot(spark, tables))


def page_description(spark: SparkSession, tables: str) -> DataFrame:
    return pages.page_descriptions(snapshot(spark, tables))


def page_links(spark: SparkSession, tables: str) -> DataFrame:
    return pages.page_links(snapshot(spark, tables))


def filter_valid_links(spark: SparkSession, tables: str) -> DataFrame:
    return pages.filter_valid_links(page_links(spark, tables))


def filter_has_host(spark: SparkSession, tables: str) -> DataFrame:
    return pages.filter_has_host(page_links(spark, tables))


def resolve_links(spark: SparkSession, tables: str) -> DataFrame:
    links = pages.page_links(snapshot(spark, tables), keep=("fetch_id", "url"))
    return pages.resolve_links(links).select("fetch_id", "pos", "dst", "resolved")


def route_content_type(spark: SparkSession, tables: str) -> DataFrame:
    return pages.route_content_type(snapshot(spark, tables))


def extract_review_text(spark: SparkSession, tables: str) -> DataFrame:
    html = pages.html_pages(snapshot(spark, tables)).select("fetch_id", "url", "html")
    return pages.review_texts(html)


def url_host(spark: SparkSession, tables: str) -> DataFrame:
    """Host of every distinct URL string stored or used as a seed."""
    urls = (
        snapshot(spark, tables)
        .select("url")
        .unionByName(read_table(spark, tables, "crawl_seeds").select("url"))
        .distinct()
    )
    return urls.select("url", host_of(F.col("url")).alias("host"))


def distinct_links(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (src, dst) links of the current stored pages, compared form."""
    return pages.link_graph(pages.current_content(snapshot(spark, tables)))


def page_link_graph_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Links out of and into every current page, to find hubs and dead ends before crawling."""
    stored = snapshot(spark, tables).filter(F.col("status") == 200).select(canonical_url(F.col("url")).alias("url"))
    return pages.link_degrees(stored, distinct_links(spark, tables))


def link_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Importance of every stored or linked page by its incoming links, so that a crawl with a budget
    can fetch the best pages first."""
    path = f"{new_run_dir(spark, 'link_graph')}/links"
    distinct_links(spark, tables).write.parquet(path)
    links = spark.read.parquet(path)
    stored = snapshot(spark, tables).filter(F.col("status") == 200).select(canonical_url(F.col("url")).alias("url"), F.lit(True).alias("is_stored"))
    all_urls = stored.unionByName(links.select(F.col("dst").alias("url"), F.lit(False).alias("is_stored")))
    urls = all_urls.groupBy("url").agg(F.max("is_stored").alias("is_stored"))
    return importance.link_importance(urls, links).join(urls, "url").select("url", "is_stored", "importance")


def recrawl_plan(spark: SparkSession, tables: str) -> DataFrame:
    """When to fetch each stored product page again: on every host one request per second, pages that
    are likely to show most new reviews first."""
    return shown_reviews.recrawl_plan(read_table(spark, tables, "product_pages"))


def unseen_links(spark: SparkSession, tables: str) -> DataFrame:
    """Link targets on current pages never indexed nor attempted, with how many distinct
    current pages link to each."""
    graph = pages.link_graph(pages.current_content(snapshot(spark, tables)))
    seen = (
        page_index(spark, tables)
        .select("url")
        .unionByName(attempts(spark, tables).select("url"))
        .select(canonical_url(F.col("url")).alias("dst"))
    )
    return (
        graph.join(seen, "dst", "left_anti")
        .groupBy("dst")
        .agg(F.count(F.lit(1)).alias("n_pages"))
        .select(F.col("dst").alias("url"), "n_pages")
    )


def fetch_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every URL named in the page index (its own and its links), looked up among the
    stored responses."""
    idx = page_index(spark, tables)
    urls = (
        idx.select("url")
        .unionByName(idx.select(F.explode("urls").alias("url")))
        .select(canonical_url(F.col("url")).alias("url"))
        .distinct()
    )
    return fetchlog.fetch_pages(urls, snapshot(spark, tables))


def latest_fetch_per_url(spark: SparkSession, tables: str) -> DataFrame:
    return fetchlog.latest_fetch_per_url(snapshot(spark, tables))


def attempt_counts(spark: SparkSession, tables: str) -> DataFrame:
    return fetchlog.attempt_counts(attempts(spark, tables))


def retry_status(spark: SparkSession, tables: str, max_attempts: int = 2) -> DataFrame:
    return fetchlog.retry_status(attempts(spark, tables), max_attempts)


def pending_urls(spark: SparkSession, tables: str) -> DataFrame:
    return fetchlog.pending_urls(attempts(spark, tables))


def host_queue_sizes(spark: SparkSession, tables: str) -> DataFrame:
    return fetchlog.host_queue_sizes(attempts(spark, tables))


def host_fetch_plan(spark: SparkSession, tables: str, interval_ms: int = 1000) -> DataFrame:
    return fetchlog.host_fetch_plan(snapshot(spark, tables), interval_ms)


def build_page_index(spark: SparkSession, tables: str) -> DataFrame:
    """Build the page index from the stored responses and write it as a table."""
    built = index_ops.build_index(snapshot(spark, tables))
    path = f"{new_run_dir(spark, 'page_index')}/index"
    built.write.parquet(path)
    return spark.read.parquet(path)


def upsert_index(spark: SparkSession, tables: str) -> DataFrame:
    """Merge freshly extracted pages into a stored copy of the page index."""
    path = f"{new_run_dir(spark, 'upsert_index')}/index"
    index_ops.store_index(page_index(spark, tables), path)
    index_ops.merge_into(path, index_ops.updates_from_snapshot(snapshot(spark, tables)))
    return index_ops.read_index(spark, path)


def page_review_history(spark: SparkSession, tables: str) -> DataFrame:
    """The review table of all stored product pages, written out and read back."""
    path = f"{new_run_dir(spark, 'page_review_history')}/reviews"
    shown_reviews.review_history(read_table(spark, tables, "product_pages")).write.parquet(path)
    return spark.read.parquet(path)


def review_text_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled and new reviews whose text a stored product page shows, to check that scraped
    reviews feed training."""
    labeled, new = (
        read_table(spark, tables, name).select(F.lit(source).alias("source"), "item_id", "text", "product_url")
        for source, name in (("labeled", "labeled_reviews"), ("new", "new_reviews"))
    )
    return shown_reviews.text_overlap(labeled.unionByName(new), read_table(spark, tables, "product_pages"))


def export_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Export the scraped review texts as CSV and read the folder back."""
    reviews = extract_review_text(spark, tables)
    path = f"{new_run_dir(spark, 'export_csv')}/reviews"
    files.export_csv(reviews, path)
    return files.scan_csv(spark, path, "fetch_id bigint, url string, pos int, text string")


INDEX_SCHEMA = "url string, title string, meta string, urls array<string>, indexed_at timestamp"


def export_json(spark: SparkSession, tables: str) -> DataFrame:
    """Export the page index as JSON Lines and read the folder back."""
    path = f"{new_run_dir(spark, 'export_json')}/page_index"
    files.export_json(page_index(spark, tables).select("url", "title", "meta", "urls", "indexed_at"), path)
    return files.scan_json(spark, path, INDEX_SCHEMA)


# Expected-result SQL (DuckDB) stating what the fetch-log and URL jobs above return, over the
# tables registered as views under their own names; the tests compare each job with it.

_ABS_SQL = r"'(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)(.*)$'"


def canonical_url_sql(u: str) -> str:
    """DuckDB expression of the compared URL form of column ``u``."""
    scheme = f"lower(regexp_extract({u}, {_ABS_SQL}, 1))"
    auth = f"regexp_extract({u}, {_ABS_SQL}, 2)"
    rest = f"regexp_extract({u}, {_ABS_SQL}, 3)"
    userinfo = f"regexp_extract({auth}, '^(.*@)', 1)"
    hostport = f"regexp_replace({auth}, '^.*@', '')"
    host = rf"regexp_extract({hostport}, '^(\[[^\]]*\]|[^:]*)', 1)"
    port = rf"regexp_extract({hostport}, '^(?:\[[^\]]*\]|[^:]*)(.*)$', 1)"
    port_kept = (
        f"(CASE WHEN ({scheme} = 'http' AND {port} = ':80') OR ({scheme} = 'https' AND {port} = ':443') "
        f"THEN '' ELSE {port} END)"
    )
    return (
        f"(CASE WHEN regexp_matches({u}, {_ABS_SQL}) "
        f"THEN {scheme} || '://' || {userinfo} || lower({host}) || {port_kept} || {rest} ELSE {u} END)"
    )


def url_host_sql(u: str) -> str:
    """DuckDB expression of the host of ``u`` as written ('' without authority, null when
    there is no scheme)."""
    auth = f"regexp_extract({u}, {_ABS_SQL}, 2)"
    hostport = f"regexp_replace({auth}, '^.*@', '')"
    host = rf"regexp_extract({hostport}, '^(\[[^\]]*\]|[^:]*)', 1)"
    return (
        f"(CASE WHEN regexp_matches({u}, {_ABS_SQL}) THEN {host} "
        f"WHEN regexp_matches({u}, '^[A-Za-z][A-Za-z0-9+.\\-]*:') THEN '' END)"
    )


_ATTEMPTS_SQL = "(SELECT DISTINCT attempt_id, url, ok, error, attempted_at FROM fetch_attempts)"

ATTEMPT_COUNTS_SQL = f"""
SELECT url, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE ok)::BIGINT AS n_ok,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS n_failed,
       min(attempted_at) AS first_at, max(attempted_at) AS last_at
FROM {_ATTEMPTS_SQL} GROUP BY url
"""

RETRY_STATUS_SQL = f"""
SELECT url, count(*)::BIGINT AS attempts,
       CASE WHEN count(*) FILTER (WHERE ok) > 0 THEN 'indexed'
            WHEN count(*) < 2 THEN 'retry' ELSE 'failed' END AS status
FROM {_ATTEMPTS_SQL} GROUP BY url
"""

PENDING_URLS_SQL = f"""
SELECT url, count(*)::BIGINT AS attempts,
       first(error ORDER BY attempted_at DESC, attempt_id DESC) AS last_error
FROM {_ATTEMPTS_SQL} GROUP BY url
HAVING count(*) FILTER (WHERE ok) = 0 AND count(*) < 2
"""

HOST_QUEUE_SIZES_SQL = f"""
WITH a AS (SELECT DISTINCT attempt_id, {canonical_url_sql('url')} AS url_c FROM fetch_attempts),
h AS (SELECT attempt_id, url_c, lower({url_host_sql('url_c')}) AS host FROM a)
SELECT host, count(DISTINCT url_c)::BIGINT AS n_urls, count(DISTINCT attempt_id)::BIGINT AS n_attempts
FROM h WHERE host IS NOT NULL AND host <> '' GROUP BY host
"""

LATEST_FETCH_PER_URL_SQL = f"""
WITH s AS (SELECT {canonical_url_sql('url')} AS url_c, * FROM page_snapshot)
SELECT url_c AS url,
       arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id,
       arg_max(status, (fetched_at, fetch_id)) AS status,
       arg_max(content_type, (fetched_at, fetch_id)) AS content_type,
       max(fetched_at) AS fetched_at,
       count(*)::BIGINT AS n_versions
FROM s GROUP BY url_c
"""

URL_HOST_SQL = f"""
SELECT url, {url_host_sql('url')} AS host
FROM (SELECT url FROM page_snapshot UNION SELECT url FROM crawl_seeds)
"""

HOST_FETCH_PLAN_SQL = f"""
WITH q AS (SELECT {canonical_url_sql('url')} AS url, min(fetch_id) AS seq FROM page_snapshot GROUP BY 1),
h AS (SELECT lower({url_host_sql('url')}) AS host, url, seq FROM q)
SELECT host, url, seq,
       ((row_number() OVER (PARTITION BY host ORDER BY seq DESC) - 1) * 1000)::BIGINT AS offset_ms
FROM h WHERE host IS NOT NULL AND host <> ''
"""

ROUTE_CONTENT_TYPE_SQL = """
SELECT fetch_id,
       CASE WHEN starts_with(content_type, 'text/html') THEN 'html' ELSE 'other' END AS route,
       CASE WHEN coalesce(starts_with(content_type, 'text/html'), false) THEN NULL ELSE url END AS title,
       CASE WHEN coalesce(starts_with(content_type, 'text/html'), false) THEN NULL
            ELSE coalesce(content_type, '') END AS meta
FROM page_snapshot WHERE status = 200
"""

EXPORT_JSON_SQL = "SELECT url, title, meta, urls, indexed_at FROM page_index"


# Expected-result SQL for the page-extraction jobs. Regular expressions state the parse the jobs
# do: comments hold nothing, script and style text is dropped, attribute and tag names
# ignore case, the first of a repeated attribute wins.

def _unescape_sql(x: str) -> str:
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"), ("&nbsp;", " ")):
        x = f"replace({x}, '{ent}', '{ch}')"
    return f"replace({x}, '&amp;', '&')"


def _collapse_sql(x: str) -> str:
    return rf"trim(regexp_replace({x}, '[ \t\n\f\r]+', ' ', 'g'), ' ')"


_CLEAN_HTML_SQL = (
    r"regexp_replace(regexp_replace(regexp_replace(coalesce(html, ''), '<!--[\s\S]*?-->', '', 'g'), "
    r"'(?i)<script\b[^>]*>[\s\S]*?</script\s*>', ' ', 'g'), "
    r"'(?i)<style\b[^>]*>[\s\S]*?</style\s*>', ' ', 'g')"
)

_HTML_ROWS_SQL = f"""
html_rows AS (
  SELECT fetch_id, url, fetched_at, {_CLEAN_HTML_SQL} AS c
  FROM page_snapshot WHERE status = 200 AND starts_with(content_type, 'text/html'))
"""

_TITLE_SQL = (
    r"CASE WHEN regexp_matches(c, '(?i)<title\b') THEN "
    + _collapse_sql(_unescape_sql(r"regexp_extract(c, '(?i)<title\b[^>]*>([\s\S]*?)(</title\s*>|$)', 1)"))
    + " END"
)

_META_TAG_SQL = (
    r"list_filter(regexp_extract_all(c, '(?i)<meta\b[^>]*>'), "
    r"""lambda t: regexp_extract(t, '(?i)\sname\s*=\s*"([^"]*)"', 1) = 'description')[1]"""
)
_META_SQL = (
    "coalesce("
    + _unescape_sql(rf"""regexp_extract({_META_TAG_SQL}, '(?i)\scontent\s*=\s*"([^"]*)"', 1)""")
    + ", '')"
)

_HREFS_SQL = (
    r"list_transform(regexp_extract_all(c, '(?i)<a(\s[^>]*)?/?>'), "
    + "lambda t: "
    + _unescape_sql(r"""regexp_extract(t, '(?i)\shref\s*=\s*"([^"]*)"', 1)""")
    + ")"
)

_ARTICLES_SQL = (
    r"list_transform(regexp_extract_all(c, '(?i)<article\b[^>]*>([\s\S]*?)</article\s*>', 1), "
    + "lambda t: "
    + _collapse_sql(_unescape_sql(
        r"regexp_replace(regexp_replace(t, '(</[^>]*>)(<[a-zA-Z])|<br\b', '\1 \2', 'gi'), '<[^>]*>', '', 'g')"
    ))
    + ")"
)

VALID_LINK_SQL = (
    r"'^(?:[Hh][Tt][Tt][Pp][Ss]?|[Ff][Tt][Pp])://"
    r"(?:(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}"
    r"|(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})(?::[0-9]+)?(?:[/?#][^ \t\n\x0B\f\r]*)?\z'"
)

PAGE_TITLE_SQL = f"WITH {_HTML_ROWS_SQL} SELECT fetch_id, {_TITLE_SQL} AS title FROM html_rows"

PAGE_DESCRIPTION_SQL = f"WITH {_HTML_ROWS_SQL} SELECT fetch_id, {_META_SQL} AS meta FROM html_rows"

_LINKS_CTE_SQL = f"""
{_HTML_ROWS_SQL},
hrefs AS (SELECT fetch_id, url, {_HREFS_SQL} AS h FROM html_rows),
links AS (SELECT fetch_id, url, (generate_subscripts(h, 1) - 1)::INTEGER AS pos, unnest(h) AS dst FROM hrefs)
"""

PAGE_LINKS_SQL = f"WITH {_LINKS_CTE_SQL} SELECT fetch_id, pos, dst FROM links"

FILTER_VALID_LINKS_SQL = (
    f"WITH {_LINKS_CTE_SQL} SELECT fetch_id, pos, dst FROM links WHERE regexp_matches(dst, {VALID_LINK_SQL})"
)

FILTER_HAS_HOST_SQL = f"""
WITH {_LINKS_CTE_SQL}
SELECT fetch_id, pos, dst, {url_host_sql('dst')} AS host FROM links
WHERE {url_host_sql('dst')} IS NOT NULL AND {url_host_sql('dst')} <> ''
"""

EXTRACT_REVIEW_TEXT_SQL = f"""
WITH {_HTML_ROWS_SQL},
arts AS (SELECT fetch_id, url, {_ARTICLES_SQL} AS a FROM html_rows)
SELECT fetch_id, url, (generate_subscripts(a, 1) - 1)::INTEGER AS pos, unnest(a) AS text FROM arts
"""

CONTENT_CTE_SQL = f"""
ok_rows AS (
  SELECT fetch_id, url, content_type, fetched_at, {_CLEAN_HTML_SQL} AS c,
         coalesce(starts_with(content_type, 'text/html'), false) AS is_html
  FROM page_snapshot WHERE status = 200),
records AS (
  SELECT fetch_id, url, fetched_at,
         CASE WHEN NOT is_html THEN url WHEN {_TITLE_SQL} IS NOT NULL THEN {_TITLE_SQL} END AS title,
         CASE WHEN NOT is_html THEN coalesce(content_type, '')
              WHEN {_TITLE_SQL} IS NOT NULL THEN {_META_SQL} END AS meta,
         CASE WHEN NOT is_html THEN []::VARCHAR[]
              WHEN {_TITLE_SQL} IS NOT NULL
              THEN list_filter({_HREFS_SQL}, lambda u: regexp_matches(u, {VALID_LINK_SQL})) END AS urls,
         CASE WHEN is_html AND {_TITLE_SQL} IS NULL THEN 'no_title' END AS error
  FROM ok_rows)
"""

EXTRACT_PAGES_SQL = f"WITH {CONTENT_CTE_SQL} SELECT fetch_id, url, title, meta, urls, error FROM records"

CURRENT_CONTENT_CTE_SQL = f"""
{CONTENT_CTE_SQL},
current AS (
  SELECT {canonical_url_sql('url')} AS url_c, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id
  FROM page_snapshot WHERE status = 200 GROUP BY 1),
content AS (SELECT cur.url_c AS url, r.* EXCLUDE (url) FROM current cur JOIN records r USING (fetch_id)),
edges AS (
  SELECT DISTINCT url AS src, {canonical_url_sql('u')} AS dst
  FROM (SELECT url, unnest(urls) AS u FROM content WHERE error IS NULL))
"""

DISTINCT_LINKS_SQL = f"WITH {CURRENT_CONTENT_CTE_SQL} SELECT src, dst FROM edges"

PAGE_LINK_GRAPH_STATS_SQL = f"""
WITH graph AS ({DISTINCT_LINKS_SQL}),
stored AS (SELECT DISTINCT {canonical_url_sql('url')} AS url FROM page_snapshot WHERE status = 200)
SELECT url, (SELECT count(*) FROM graph WHERE src = url) AS out_degree, (SELECT count(*) FROM graph WHERE dst = url) AS in_degree
FROM stored
"""

UNSEEN_LINKS_SQL = f"""
WITH {CURRENT_CONTENT_CTE_SQL},
seen AS (SELECT {canonical_url_sql('url')} AS u FROM (SELECT url FROM page_index UNION ALL SELECT url FROM fetch_attempts))
SELECT dst AS url, count(*)::BIGINT AS n_pages FROM edges WHERE dst NOT IN (SELECT u FROM seen) GROUP BY dst
"""

BUILD_PAGE_INDEX_SQL = f"""
WITH {CONTENT_CTE_SQL}
SELECT {canonical_url_sql('url')} AS url,
       arg_max(title, (fetched_at, fetch_id)) AS title, arg_max(meta, (fetched_at, fetch_id)) AS meta,
       arg_max(urls, (fetched_at, fetch_id)) AS urls, max(fetched_at) AS indexed_at
FROM records WHERE error IS NULL GROUP BY 1
"""

FETCH_PAGES_SQL = f"""
WITH urls AS (
  SELECT DISTINCT {canonical_url_sql('u')} AS url
  FROM (SELECT url AS u FROM page_index UNION ALL SELECT unnest(urls) AS u FROM page_index)),
latest AS (
  SELECT {canonical_url_sql('url')} AS url_c, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id,
         arg_max(content_type, (fetched_at, fetch_id)) AS content_type, max(fetched_at) AS fetched_at
  FROM page_snapshot WHERE status = 200 GROUP BY 1)
SELECT u.url, l.fetch_id IS NOT NULL AS ok, l.fetch_id, l.content_type, l.fetched_at
FROM urls u LEFT JOIN latest l ON l.url_c = u.url
"""


UPSERT_INDEX_SQL = f"""
WITH {CONTENT_CTE_SQL},
candidates AS (
  SELECT {canonical_url_sql('url')} AS url, title, meta, urls, indexed_at AS updated_at,
         0 AS fresh, -1::BIGINT AS fid, 'index' AS source
  FROM page_index
  UNION ALL
  SELECT {canonical_url_sql('url')}, title, meta, urls, fetched_at, 1, fetch_id, 'snapshot'
  FROM records WHERE error IS NULL)
SELECT url,
       arg_max(title, (updated_at, fresh, fid)) AS title, arg_max(meta, (updated_at, fresh, fid)) AS meta,
       arg_max(urls, (updated_at, fresh, fid)) AS urls, max(updated_at) AS updated_at,
       arg_max(source, (updated_at, fresh, fid)) AS source
FROM candidates GROUP BY url
"""
