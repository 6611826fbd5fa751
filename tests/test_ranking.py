"""Running sums within very large groups equal a plain window's."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from sentiscope.operators.ranking import copy_index, rank_within, running_sum


def _skewed(spark, n=5000):
    # one hot group with most of the rows, many small ones
    return spark.range(n).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 97).cast("string"))).alias("g"),
        (F.col("id") * 7919 % 100003).alias("o"),
        (F.col("id") % 5).alias("v"),
    )


def test_running_sum_equals_window(spark):
    df = _skewed(spark)
    ours = running_sum(df, "g", [F.col("o")], F.col("v"), "cum", partitions=16)
    plain = df.withColumn(
        "cum2", F.sum("v").over(Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0))
    )
    joined = ours.join(plain, ["g", "o", "v"])
    assert joined.count() == df.count()
    assert joined.filter(F.col("cum") != F.col("cum2")).count() == 0


def test_rank_descending(spark):
    df = _skewed(spark, 2000)
    ours = rank_within(df, "g", [F.col("o").desc()], "pos", partitions=8)
    plain = df.withColumn("pos2", F.row_number().over(Window.partitionBy("g").orderBy(F.col("o").desc())))
    joined = ours.join(plain, ["g", "o", "v"])
    assert joined.filter(F.col("pos") != F.col("pos2")).count() == 0


def test_hot_group_is_split_across_partitions(spark):
    # The range split the running sum relies on puts the hot group in several partitions.
    df = _skewed(spark).repartitionByRange(16, "g", "o").withColumn("pid", F.spark_partition_id())
    assert df.filter(F.col("g") == "hot").select("pid").distinct().count() > 4


def test_copy_index_numbers_every_copy_once(spark):
    hot = spark.range(3000).select(F.lit("hot").alias("g"))
    small = spark.range(500).select((F.col("id") % 50).cast("string").alias("g"))
    rows = hot.unionByName(small)
    numbered = copy_index(rows, "g", "i", seed=3, partitions=12)
    got = numbered.groupBy("g").agg(F.min("i").alias("lo"), F.max("i").alias("hi"), F.count_distinct("i").alias("k"), F.count(F.lit(1)).alias("n"))
    assert got.filter((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("k") != F.col("n"))).count() == 0
    assert got.filter(F.col("g") == "hot").first().n == 3000


def test_rows_without_copies_stay_where_they_are(spark):
    # made-up rows: the text is what would be costly to move
    rows = spark.range(400).select((F.col("id") % 390).cast("string").alias("k"), F.lit("long text").alias("text"))
    numbered = copy_index(rows, "k", "n")
    assert numbered.groupBy("n").count().sort("n").collect() == [(1, 390), (2, 10)]
    assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
