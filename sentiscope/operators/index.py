"""The page index: one content record per URL, built from stored responses and merged
with fresh extractions, the latest write winning.

The stored index is a plain Parquet folder. Merging appends the new records to it, and reading takes the
latest record per URL. A merge that is repeated after a failure therefore changes nothing, and
nothing is deleted. To shorten a long history, write what ``read_index`` returns to a new folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiscope.functions.urls import canonical_url
from sentiscope.operators.pages import content_records, successful

def indexed_rows(snapshot: DataFrame) -> DataFrame:
    """Every status-200 response that extracts without error, with its compared URL."""
    rows = successful(snapshot).select("fetch_id", "url", "content_type", "html", "fetched_at")
    return (
        content_records(rows, keep=("fetch_id", "url", "fetched_at"))
        .filter(F.col("error").isNull())
        .withColumn("url_c", canonical_url(F.col("url")))
    )


def build_index(snapshot: DataFrame) -> DataFrame:
    """(url, title, meta, urls, indexed_at): per compared URL, its latest indexed row by
    fetch time, ties to the larger fetch id."""
    rows = indexed_rows(snapshot)
    return (
        rows.groupBy("url_c")
        .agg(F.max(F.struct("fetched_at", "fetch_id", "title", "meta", "urls")).alias("_w"))
        .select(
            F.col("url_c").alias("url"),
            "_w.title",
            "_w.meta",
            "_w.urls",
            F.col("_w.fetched_at").alias("indexed_at"),
        )
    )


def updates_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """Fresh extractions as merge candidates: (url, title, meta, urls, updated_at, fetch_id)."""
    return indexed_rows(snapshot).select(
        F.col("url_c").alias("url"),
        "title",
        "meta",
        "urls",
        F.col("fetched_at").alias("updated_at"),
        "fetch_id",
    )


def _records(rows: DataFrame, fresh: bool, fetch_id: Column, source: Column) -> DataFrame:
    """Rows in the form in which the index is stored."""
    return rows.select(
        canonical_url(F.col("url")).alias("url"),
        "updated_at",
        F.lit(fresh).alias("fresh"),
        fetch_id.cast("long").alias("fetch_id"),
        "title",
        "meta",
        "urls",
        source.alias("source"),
    )


def existing_records(existing: DataFrame) -> DataFrame:
    """Records of an index with (url, title, meta, urls, updated_at, source)."""
    return _records(existing, False, F.lit(None), F.col("source"))


def update_records(updates: DataFrame) -> DataFrame:
    """Records of fresh extractions with (url, title, meta, urls, updated_at, fetch_id)."""
    return _records(updates, True, F.col("fetch_id"), F.lit("snapshot"))


def latest_records(records: DataFrame) -> DataFrame:
    """The winning record per compared URL: (url, title, meta, urls, updated_at, source).

    Order: time, then an update over an existing record at the same time, then the larger fetch id
    between updates. ``source`` says whether the index record ('index') or a fresh
    extraction ('snapshot') won. Repeated records change nothing, and an older update never
    replaces a newer record.
    """
    won = records.groupBy("url").agg(
        F.max(F.struct("updated_at", "fresh", "fetch_id", "title", "meta", "urls", "source")).alias("_w")
    )
    return won.select("url", "_w.title", "_w.meta", "_w.urls", "_w.updated_at", "_w.source")


def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """An index and fresh extractions as one index, the latest write winning per compared URL."""
    return latest_records(existing_records(existing).unionByName(update_records(updates)))


def store_index(index: DataFrame, path: str) -> None:
    """Store an index with (url, title, meta, urls, indexed_at) in a new folder."""
    rows = index.withColumnRenamed("indexed_at", "updated_at").withColumn("source", F.lit("index"))
    existing_records(rows).write.parquet(path)


def merge_into(path: str, updates: DataFrame) -> None:
    """Merge fresh extractions into the stored index."""
    update_records(updates).write.mode("append").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The stored index, one record per URL."""
    return latest_records(spark.read.parquet(path))
