"""Running sums and ranks within groups that may be very large.

``Window.partitionBy(g).orderBy(o)`` sends every row of a group to one task. When one
group holds a large share of the rows (one host holding a tenth of all URLs, one seed
crawl finding most new links, one review copied many times), that task becomes the job's
tail. The running sum here is computed without ever gathering a group:

1. range-partition the rows on ``(group, order)`` -- plus a seeded random tie-breaker when
   the order does not separate rows -- so a hot group spans many partitions, each holding
   a contiguous slice of the group's order;
2. inside each partition, take the running sum per group (a window keyed by partition
   and group, so each window covers at most one partition's rows);
3. only a group that crosses a partition boundary needs the sums of its earlier slices:
   there are at most two such groups per partition (the partition's first and last), so
   their slice totals form a table bounded by twice the partition count, which is
   prefix-summed and broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# So many keys are sent to every executor, some 100 MB at most, rather than move the rows they are joined with.
FEW_KEYS = 1_000_000


def running_sum(
    df: DataFrame,
    group: str,
    order: list[Column],
    value: Column,
    out: str,
    partitions: int | None = None,
    tie_break_seed: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the same ``group`` up to and
    including this one in ``order``.

    ``order`` should be unique within a group. When it is not -- identical copies of a row
    -- pass ``tie_break_seed``: tied rows are then ordered by a seeded random number, so a
    group of copies is still split across partitions and each copy gets its own position;
    which copy gets which position is arbitrary, and copies are indistinguishable.

    The partition-tagged sums are checkpointed (to the session's checkpoint folder) before
    they are read again, so every read sees one and the same assignment of rows to
    partitions; range bounds are sampled, and a second evaluation could draw new ones.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_v", value)
    keys = [F.col(group), *order]
    if tie_break_seed is not None:
        keyed = keyed.withColumn("_tie", F.rand(tie_break_seed))
        keys.append(F.col("_tie"))
    ranged = keyed.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn(
        "_local",
        F.sum("_v").over(
            Window.partitionBy("_pid", group)
            .orderBy(*keys[1:])
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    ).checkpoint(eager=True)
    # Only the first and last group of each partition can continue in another partition.
    ends = local.groupBy("_pid").agg(F.min(group).alias("_first"), F.max(group).alias("_last"))
    edge_groups = ends.select(F.explode(F.array("_first", "_last")).alias(group)).distinct()
    slices = (
        local.join(F.broadcast(edge_groups), group, "left_semi")
        .groupBy(group, "_pid")
        .agg(F.sum("_v").alias("_slice"))
    )
    prefix = slices.withColumn(
        "_before",
        F.coalesce(
            F.sum("_slice").over(
                Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(group, "_pid", "_before")
    return (
        local.join(F.broadcast(prefix), [group, "_pid"], "left")
        .withColumn(out, F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local"))
        .drop("_v", "_pid", "_local", "_before", "_tie")
    )


def rank_within(
    df: DataFrame, group: str, order: list[Column], out: str, partitions: int | None = None
) -> DataFrame:
    """1-based position of each row within its group in ``order`` (unique order keys)."""
    return running_sum(df, group, order, F.lit(1).cast("long"), out, partitions)


def copy_index(df: DataFrame, group: str, out: str, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """Number the rows of each group 1..k, where the rows of a group are identical copies
    (so which copy gets which number does not matter), without gathering a group into one
    task. Only rows with copies are moved and numbered; all others are number 1 and stay where
    they are, unless more than ``FEW_KEYS`` groups have copies."""
    repeated = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(group).checkpoint()
    if repeated.count() <= FEW_KEYS:
        repeated = F.broadcast(repeated)
    single = df.join(repeated, group, "left_anti").filter(F.col(group).isNotNull()).withColumn(out, F.lit(1).cast("long"))
    copies = df.join(repeated, group, "left_semi").unionByName(df.filter(F.col(group).isNull()))
    numbered = running_sum(copies, group, [], F.lit(1).cast("long"), out, partitions, tie_break_seed=seed)
    return single.select(*df.columns, out).unionByName(numbered.select(*df.columns, out))
