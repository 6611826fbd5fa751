"""Preparing labelled review rows for training: labels, validation, profiling, splitting.

Rows arrive as exported, every field a string. A row is valid when its label trims to a
finite number equal to 0 or 1 and its text is not null (empty text is valid). Invalid rows
are set aside with a reason instead of failing the job, or, in strict mode, fail it with
the first bad value named.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiscope.operators.ranking import copy_index
from sentiscope.functions.text import (
    is_valid_label,
    label_value,
    tokens,
    utf16_length,
    validation_outcome,
)

# Legacy columns of the exported training file, dropped before training, in any case and with or
# without underscores (``SentimentText``). The item id is listed twice: older exports carry a
# byte-order mark on the first header.
SOURCE_COLUMNS = ("item_id", "\ufeffitem_id", "sentiment", "sentiment_source", "sentiment_text")

OUTCOMES = ("bad_label", "null_text", "ok")


def cast_label(df: DataFrame, label: str = "label") -> DataFrame:
    """Add ``label_value`` (the number the label denotes, or null) and ``valid`` (0 or 1)."""
    return df.withColumn("label_value", label_value(F.col(label))).withColumn(
        "valid", is_valid_label(F.col(label))
    )


def drop_source_columns(df: DataFrame, columns=SOURCE_COLUMNS) -> DataFrame:
    """Drop the legacy source columns that are present; the others pass through in order."""
    def plain(name: str) -> str:
        return name.replace("_", "").lower()

    dropped = set(map(plain, columns))
    present = [c for c in df.columns if plain(c) in dropped]
    return df.drop(*present)


def with_outcome(df: DataFrame) -> DataFrame:
    return df.withColumn("outcome", validation_outcome(F.col("label"), F.col("text")))


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with a numeric label, quarantined rows with a reason)."""
    tagged = with_outcome(df)
    valid = tagged.filter(F.col("outcome") == "ok").withColumn(
        "label", label_value(F.col("label"))
    ).drop("outcome")
    bad = tagged.filter(F.col("outcome") != "ok").select(
        *[c for c in ("item_id",) if c in df.columns],
        F.col("label"),
        F.col("text"),
        F.col("outcome").alias("reason"),
    )
    return valid, bad


def assert_all_valid(df: DataFrame) -> None:
    """Strict mode: fail naming the first bad value (first by item id, then label)."""
    tagged = with_outcome(df).filter(F.col("outcome") != "ok")
    order = [c for c in ("item_id",) if c in df.columns] + ["label"]
    first = tagged.orderBy(*order).select(*order, "outcome").limit(1).collect()
    if first:
        row = first[0].asDict()
        raise ValueError(f"invalid training row ({row['outcome']}): {row}")


def clean_labeled_reviews(df: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Cleaned training table (numeric 0/1 label, text, source columns dropped) and the
    quarantine. With ``strict=True`` the first invalid row fails the job instead."""
    if strict:
        assert_all_valid(df)
    valid, bad = split_valid(df)
    return drop_source_columns(valid), bad


def validate_labeled_reviews(df: DataFrame) -> DataFrame:
    """Row counts per validation outcome; all three outcomes always present."""
    spark = df.sparkSession
    outcomes = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    counts = with_outcome(df).groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows"))
    return outcomes.join(F.broadcast(counts), "outcome", "left").select(
        "outcome", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows as read, before any cleaning."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


def text_length(df: DataFrame) -> DataFrame:
    return df.select("item_id", utf16_length(F.col("text")).alias("text_length"))


def avg_length_by_label(valid: DataFrame) -> DataFrame:
    """Mean UTF-16 text length per class over valid rows (numeric label)."""
    return valid.groupBy("label").agg(
        F.avg(utf16_length(F.col("text"))).alias("avg_text_length")
    )


def tokenize(df: DataFrame, text: str = "text", out: str = "words") -> DataFrame:
    return df.withColumn(out, tokens(F.col(text)))


def preview(df: DataFrame, n: int = 10, order_by=("item_id",)) -> DataFrame:
    """The first ``n`` rows in a stable order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def split_side(keys: list[Column], seed: int, train_fraction: float = 0.8) -> Column:
    """'train' or 'test' from a seeded 64-bit hash of ``keys``: a draw per row that depends
    only on the row's keys and the seed, never on partitioning or row order."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1_000_000))
    return F.when(bucket < int(train_fraction * 1_000_000), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(
    valid: DataFrame, seed: int = 42, train_fraction: float = 0.8, key: str = "item_id"
) -> DataFrame:
    """Add ``side`` ('train' or 'test') to every valid row, about ``train_fraction`` train.

    Rows that share ``key`` are copies of one another; each copy is numbered 1..k and
    drawn on its own, so even a group of copies holding a large share of the rows splits
    in the same proportion. The numbering is computed without gathering a group into one
    task (see ``ranking.copy_index``), and the outcome does not depend on how the rows are
    partitioned or ordered.
    """
    numbered = copy_index(valid, key, "_copy", seed=seed)
    return numbered.withColumn("side", split_side([F.col(key), F.col("_copy")], seed, train_fraction)).drop(
        "_copy"
    )
