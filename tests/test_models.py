"""Classifier settings, the split's laws, and training / saving / reloading."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from sentiscope.operators.reviews import split_valid, train_test_split


def test_split_laws(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.01/labeled_reviews.parquet")
    valid, _ = split_valid(raw)
    a = train_test_split(valid, seed=7).select("item_id", "text", "side")
    b = train_test_split(valid.repartition(5).orderBy(F.rand(3)), seed=7).select("item_id", "text", "side")
    n = valid.count()
    assert a.count() == n
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.filter(F.col("side") == "test").count() / n
    assert abs(share - 0.2) <= 0.05


def test_split_of_a_hot_group_of_copies(spark):
    # one review copied 6,000 times next to 4,000 distinct ones (made-up rows)
    hot = spark.range(6000).select(F.lit("hot").alias("item_id"), F.lit(1.0).alias("label"), F.lit("same text").alias("text"))
    rest = spark.range(4000).select(F.col("id").cast("string").alias("item_id"), F.lit(0.0).alias("label"), F.col("id").cast("string").alias("text"))
    rows = hot.unionByName(rest)
    a = train_test_split(rows, seed=5, key="item_id")
    b = train_test_split(rows.repartition(3), seed=5, key="item_id")
    count = lambda df, k: df.filter((F.col("item_id") == "hot") & (F.col("side") == k)).count()
    assert count(a, "test") == count(b, "test")
    assert abs(count(a, "test") / 6000 - 0.2) < 0.02
    assert abs(a.filter(F.col("side") == "test").count() / 10000 - 0.2) < 0.02
