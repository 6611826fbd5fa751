"""Index merge laws, and lossless CSV / JSON Lines round trips on awkward rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from sentiscope.operators.index import build_index, merge, merge_into, read_index, store_index, updates_from_snapshot
from tests.compare import rows_of_spark

STORED = "url string, title string, meta string, urls array<string>, updated_at timestamp, source string"
UPD = "url string, title string, meta string, urls array<string>, updated_at timestamp, fetch_id bigint"
T0 = dt.datetime(2026, 3, 1)
T1 = dt.datetime(2026, 4, 1)


def test_merge_rules(spark):
    existing = spark.createDataFrame([
        ("https://a.example.com/1", "old", "", [], T1, "index"),
        ("https://a.example.com/2", "old", "", [], T0, "index"),
        ("HTTPS://A.example.com:443/3", "old", "", [], T1, "index"),
    ], STORED)
    updates = spark.createDataFrame([
        ("https://a.example.com/1", "late", "", [], T0, 5),
        ("https://a.example.com/2", "new-small", "", [], T1, 6),
        ("https://a.example.com/2", "new-big", "", [], T1, 7),
        ("https://a.example.com/3", "tie", "", ["https://b.example.com/"], T1, 8),
        ("https://a.example.com/4", "fresh", "", [], T0, 9),
    ], UPD)
    got = {r.url: (r.title, r.source) for r in merge(existing, updates).collect()}
    assert got == {
        "https://a.example.com/1": ("old", "index"),
        "https://a.example.com/2": ("new-big", "snapshot"),
        "https://a.example.com/3": ("tie", "snapshot"),
        "https://a.example.com/4": ("fresh", "snapshot"),
    }
    once = merge(existing, updates)
    twice = merge(once, updates)
    assert rows_of_spark(once) == rows_of_spark(twice)


def test_repeated_merges_into_the_stored_index_change_nothing(spark, data_dir):
    snap = spark.read.parquet(f"{data_dir}/odd/page_snapshot.parquet")
    built = build_index(snap)
    assert built.count() == built.select("url").distinct().count()
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/index"
    store_index(built, path)
    for _ in range(2):
        merge_into(path, updates_from_snapshot(snap))
        merged = read_index(spark, path).select("url", "title", "meta", "urls", F.col("updated_at").alias("indexed_at"))
        assert rows_of_spark(merged) == rows_of_spark(built)


# Made-up review text for the test, with the characters CSV handling gets wrong.
AWKWARD = [
    ("1", "0", 'say "hi", then | go', "a"),
    ("2", "1", "line one\nline two\r\nthree", None),
    ("3", " 1", "  padded  ", ""),
    ("4", None, "", "x"),
    ("5", "1", None, " nbsp\tand tab \U0001F600"),
    ("6", "0", "#not a comment", ","),
]
