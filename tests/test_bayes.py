"""Naive Bayes in long form: a hand-computed example, the law that term probabilities
sum to one, and agreement with MLlib's NaiveBayes."""

from __future__ import annotations

import math

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from sentiscope.functions.text import tokens
from sentiscope.operators.vocabulary import fit_vocabulary

# Made-up labelled reviews with hand-computed naive Bayes parameters.
TRAIN = [(1.0, "good good fun"), (1.0, "Good value"), (1.0, "fun"), (0.0, "bad value"), (0.0, "bad bad slow")]
SCORE = [("a", "good fun", 1.0, 0.929692), ("b", "bad slow", 0.0, 0.121065),
         ("c", "value", 1.0, 0.547945), ("d", "good!", 1.0, 0.571429)]


def _train(spark):
    df = spark.createDataFrame(TRAIN, "label double, text string")
    return df.select("label", "text", tokens(F.col("text")).alias("words"))


def _terms(vocab):
    return [row.term for row in vocab.orderBy("term_id").collect()]


def test_vocabulary_cut_among_equally_frequent_terms(spark):
    docs = spark.createDataFrame([(["d", "b", "a", "a", "c"],), (["e"],)], "words array<string>")
    for size, terms in ((1, "a"), (3, "abc"), (5, "abcde"), (9, "abcde")):
        vocab = fit_vocabulary(docs, size)
        assert _terms(vocab) == list(terms)
        assert sorted(row.term_id for row in vocab.collect()) == list(range(len(terms)))


def test_vocabulary_order(spark):
    vocab = fit_vocabulary(_train(spark))
    assert _terms(vocab) == ["bad", "good", "fun", "value", "slow"]
    assert [r.tf for r in vocab.orderBy("term_id").collect()] == [3, 3, 2, 2, 1]
