"""Labels, UTF-16 lengths and tokens on small hand-built rows."""

from __future__ import annotations

from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from sentiscope.functions.text import is_valid_label, label_value, tokens, utf16_length

TOKEN_CASES = [
    ("Good, GREAT!", ["good,", "great!"], 12),
    ("a  b", ["a", "", "b"], 4),
    (" a", ["", "a"], 2),
    ("a  ", ["a"], 3),
    ("", [""], 0),
    ("  ", [], 2),
    ("a\r\nb", ["a", "", "b"], 4),
    ("a b", ["a b"], 3),
    ("ok \U0001F600", ["ok", "\U0001F600"], 5),
    ("ÉTÉ\tçA", ["été", "ça"], 6),
    ("x\x0by\x0cz", ["x", "y", "z"], 5),
]


def test_tokens_and_length(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKEN_CASES], "text string")
    got = df.select("text", tokens(F.col("text")).alias("w"), utf16_length(F.col("text")).alias("n")).collect()
    expected = {t: (w, n) for t, w, n in TOKEN_CASES}
    for r in got:
        assert (r.w, r.n) == expected[r.text], r.text


def test_tokens_match_mllib_tokenizer(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKEN_CASES], "text string")
    both = Tokenizer(inputCol="text", outputCol="mllib").transform(df).withColumn("ours", tokens(F.col("text")))
    assert both.filter(F.col("mllib") != F.col("ours")).count() == 0


def test_null_text(spark):
    df = spark.createDataFrame([(None,)], "text string")
    r = df.select(tokens(F.col("text")).alias("w"), utf16_length(F.col("text")).alias("n")).first()
    assert r.w is None and r.n is None


LABEL_CASES = [
    ("1", 1.0, True), (" 1 ", 1.0, True), ("1.0", 1.0, True), ("1e0", 1.0, True), ("0 ", 0.0, True),
    ("\t1\n", 1.0, True), ("+0", 0.0, True), (".0", 0.0, True), ("1.", 1.0, True),
    ("2", 2.0, False), ("-1", -1.0, False), ("0.5", 0.5, False),
    ("1d", None, False), ("pos", None, False), ("positive", None, False), ("", None, False),
    ("NaN", None, False), ("inf", None, False), ("1 0", None, False), (None, None, False),
    ("1e999", None, False),
]


def test_labels(spark):
    df = spark.createDataFrame([(l,) for l, _, _ in LABEL_CASES], "label string")
    got = df.select("label", label_value(F.col("label")).alias("v"), is_valid_label(F.col("label")).alias("ok")).collect()
    expected = {l: (v, ok) for l, v, ok in LABEL_CASES}
    assert len(got) == len(LABEL_CASES)
    for r in got:
        assert (r.v, r.ok) == expected[r.label], r.label
