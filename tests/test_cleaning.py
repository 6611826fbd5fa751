"""Cleaning sets invalid rows aside with a reason, or fails naming one in strict mode."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sentiscope.operators.reviews import clean_labeled_reviews, validate_labeled_reviews

SCHEMA = "item_id string, label string, text string, sentiment string, product_url string"
# Made-up review rows for the test, including the kinds of bad labels exports carry.
ROWS = [
    ("1", "1", "great", None, "u"), ("2", " 0 ", "", "0", "u"), ("3", "pos", "x", None, None),
    ("4", "1", None, None, "u"), ("5", "2", "y", None, "u"), ("6", None, "z", None, "u"),
    ("1", "1", "great", None, "u"),
]


def test_quarantine_law(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    cleaned, bad = clean_labeled_reviews(df)
    assert cleaned.columns == ["label", "text", "product_url"]
    assert cleaned.count() + bad.count() == df.count()
    assert sorted((r.item_id, r.reason) for r in bad.collect()) == [
        ("3", "bad_label"), ("4", "null_text"), ("5", "bad_label"), ("6", "bad_label")
    ]
    assert sorted(r.label for r in cleaned.collect()) == [0.0, 1.0, 1.0]
    outcomes = {r.outcome: r.n_rows for r in validate_labeled_reviews(df).collect()}
    assert outcomes == {"bad_label": 3, "null_text": 1, "ok": 3}


def test_strict_mode_names_first_bad_row(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    with pytest.raises(ValueError, match="bad_label.*'3'"):
        clean_labeled_reviews(df, strict=True)
    good = df.filter(F.col("item_id").isin("1", "2"))
    cleaned, bad = clean_labeled_reviews(good, strict=True)
    assert cleaned.count() == 3 and bad.count() == 0
