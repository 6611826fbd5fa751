"""Importance of pages by the importance of the pages that link to them.

A reader follows a random link of a page with probability ``damping``, and otherwise, or where a page has no
links, goes to any page. A page's importance is the share of time spent there.

Up to a common factor, this is the solution of y(u) = 1 + damping * sum of y(v) / out(v) over the pages v
that link to u: the restarts and the pages without links give the same to all pages. Sums
started from 1 only grow towards the solution, which makes the error left after each round known.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiscope.config import new_run_dir

#: Rounds planned at once, before their result is written and the error checked.
_ROUNDS = 4


def link_importance(pages: DataFrame, links: DataFrame, damping: float = 0.85, error: float = 0.008) -> DataFrame:
    """(url, importance) of every page; the values sum to 1, each within ``error`` of the exact one.

    ``pages`` has each ``url`` once, ``links`` each (src, dst) once, and all their ends are in ``pages``. The
    links stay partitioned by their source, so a round shuffles one sum for each page and partition.
    """
    spark = pages.sparkSession
    run = new_run_dir(spark, "link_importance")
    out = links.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    links.join(out, "src").write.parquet(f"{run}/links")
    pages.select("url", F.lit(1.0).alias("y")).write.parquet(f"{run}/round0")
    values, done = spark.read.parquet(f"{run}/round0"), 0
    total = values.count()
    # After this many rounds, all that is still to come is below the error even for the least important page.
    enough = math.ceil(math.log(max(total, 1) * 10 / (error * (1 - damping))) / -math.log(damping))
    edges = spark.read.parquet(f"{run}/links").repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    nodes = pages.select("url").repartition("url").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while done < enough:
            start = values.withColumnRenamed("y", "_before")
            for _ in range(_ROUNDS):
                given = edges.join(values.withColumnRenamed("url", "src"), "src").groupBy("dst")
                given = given.agg(F.sum(F.col("y") / F.col("_out")).alias("_sum")).withColumnRenamed("dst", "url")
                sums = nodes.join(given, "url", "left")
                values = sums.select("url", (1 + damping * F.coalesce("_sum", F.lit(0.0))).alias("y"))
            done += _ROUNDS
            values.write.parquet(f"{run}/round{done}")
            values = spark.read.parquet(f"{run}/round{done}")
            # The largest relative growth never rises from one set of rounds to the next.
            growth = values.join(start, "url").agg(F.max((F.col("y") - F.col("_before")) / F.col("y"))).first()[0] or 0.0
            if growth * max((enough - done) / _ROUNDS, 1) < error / 2:
                break
    finally:
        edges.unpersist()
        nodes.unpersist()
    whole = values.agg(F.sum("y")).first()[0] or 1.0
    return values.select("url", (F.col("y") / F.lit(whole)).alias("importance"))
