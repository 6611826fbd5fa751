"""Cutting lineage: intermediate tables written to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sentiscope.config import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder of shared storage and read it back.

    Later steps then read files that survive lost executors, and expensive columns are
    computed once however many steps use them.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schema_with(df: DataFrame, columns: list[str], added: str) -> StructType:
    """The schema of some columns of ``df`` followed by those that the DDL text ``added`` lists."""
    return StructType([*(df.schema[c] for c in columns), *StructType.fromDDL(added)])


def looked_up(rows: DataFrame, table: DataFrame, key: str, most: int = 200_000) -> DataFrame:
    """``rows`` joined with their row of ``table``, which has each ``key`` once and its number ``n`` of rows.

    The most frequent keys, at most ``most``, are broadcast, so that no task gets all rows of a
    frequent key; the others are joined by a shuffle. ``table`` should be stored: it is read
    several times. Rows whose key is null or not in ``table`` are left out.
    """
    level = F.floor(F.log2("n") * 8).cast("int")
    sizes = sorted(table.where("n > 0").groupBy(level.alias("level")).count().collect(), reverse=True)
    least, held = (sizes[0].level + 1 if sizes else 0), 0
    for size in sizes:
        held += size["count"]
        if held > most:
            break
        least = size.level
    frequent = F.broadcast(table.where(level >= least))
    found = rows.join(frequent, key)
    if held <= most:
        return found
    others = rows.join(frequent.select(key), key, "left_anti").join(table.where(level < least), key)
    return found.unionByName(others)


def without_ids(rows: DataFrame, ids: DataFrame, most: int = 1_000_000) -> DataFrame:
    """The ``rows`` whose ``doc_id`` is not in ``ids``; rows without id are kept.

    The ids are stored first. At most ``most`` of them are broadcast, so texts stay where they are; with
    more, the rows are joined by a shuffle.
    """
    ids = stored(ids.select("doc_id").distinct(), "left-out-ids")
    if ids.count() <= most:
        ids = F.broadcast(ids)
    return rows.join(ids, "doc_id", "left_anti").select(*rows.columns)


def sampled(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows at most, each with the same chance: by a hash of ``doc_id``, if there is one.

    All rows stay if there are no more. Texts play no part, so copies of a text don't enter together.
    """
    total = rows.count()
    if total <= most:
        return rows
    if "doc_id" not in rows.columns:
        return rows.where(F.rand(0) < most / total)
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 62)) < int(most / total * (1 << 62)))
