"""Bag-of-words features: the term vocabulary and raw term counts in long form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The classifiers keep at most this many terms, the most frequent first. Lookups broadcast the
# vocabulary to every task, so a caller's own size must fit in an executor's memory too.
VOCAB_SIZE = 262_144


def explode_terms(words: str = "words"):
    """One row per token as column ``term`` (null for a document without tokens; callers
    drop it). ``explode_outer`` is used on purpose: a plain ``explode`` makes the optimizer
    add a ``size(words) > 0`` filter below the tokenizing projection, which tokenizes every
    text twice."""
    return F.explode_outer(words).alias("term")


def term_frequencies(docs: DataFrame, words: str = "words") -> DataFrame:
    """(term, tf) over all documents; combined per partition before the shuffle, so a
    very common term costs one row per partition, not one per occurrence."""
    return docs.select(explode_terms(words)).filter(F.col("term").isNotNull()).groupBy("term").agg(
        F.count(F.lit(1)).alias("tf")
    )


def most_frequent(counts: DataFrame, size: int) -> DataFrame:
    """The ``size`` rows of ``counts`` (term, tf, ...) with the highest ``tf``, ties by term ascending.

    No task sees all terms. How many terms have each frequency, a table of few rows, tells the lowest
    frequency that is needed; only the terms at that frequency are compared by name.
    """
    more_frequent = Window.orderBy(F.col("tf").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy("tf").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.select("tf", "n", F.coalesce(F.sum("n").over(more_frequent), F.lit(0)).alias("before"))
    least = sizes.filter(F.col("before") < size).orderBy("tf").first()
    if least is None:
        return counts.limit(0)
    if least.before + least.n <= size:
        return counts.filter(F.col("tf") >= least.tf)
    tied = counts.filter(F.col("tf") == least.tf).orderBy("term").limit(size - least.before)
    return counts.filter(F.col("tf") > least.tf).unionByName(tied)


def fit_vocabulary(docs: DataFrame, vocab_size: int = VOCAB_SIZE, words: str = "words") -> DataFrame:
    """The ``vocab_size`` most frequent terms: (term_id, term, tf).

    Ranked by tf descending, then term ascending (byte order of UTF-8, which is code point
    order), so the ids do not depend on partitioning. One task numbers the terms that are kept.
    """
    kept = most_frequent(term_frequencies(docs, words).checkpoint(), vocab_size)
    term_id = F.row_number().over(Window.orderBy(F.col("tf").desc(), "term")) - 1
    return kept.select(term_id.alias("term_id"), "term", F.col("tf").cast("long").alias("tf"))


def count_vectors(docs: DataFrame, vocab: DataFrame, key: str = "item_id", words: str = "words") -> DataFrame:
    """(key, term, tf): raw counts of vocabulary terms per document, long form.

    The vocabulary is broadcast: its size is bounded by the ``vocab_size`` it was fitted with.
    """
    counts = docs.select(key, explode_terms(words)).filter(F.col("term").isNotNull()).groupBy(key, "term").agg(
        F.count(F.lit(1)).alias("tf")
    )
    return counts.join(F.broadcast(vocab.select("term")), "term", "left_semi").select(
        key, "term", F.col("tf").cast("long").alias("tf")
    )
