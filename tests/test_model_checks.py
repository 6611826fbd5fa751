"""Word effects, suspect labels, cross-validation and monthly models against plain versions."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sentiscope.functions.text import tokens
from sentiscope.operators import reviews
from sentiscope.plans import classify
from sentiscope.plans import reviews as review_jobs


def _model(rows):
    """Plain naive Bayes of (label, words): priors and term log probabilities, by class."""
    counts = {c: Counter(w for label, words in rows for w in words if label == c) for c in (0.0, 1.0)}
    terms = set(counts[0.0]) | set(counts[1.0])
    n = Counter(label for label, _ in rows)
    prior = {c: math.log((n[c] + 1) / (len(rows) + 2)) for c in counts}
    return prior, {c: {w: math.log((k[w] + 1) / (k.total() + len(terms))) for w in terms} for c, k in counts.items()}


def _labeled(spark, data_dir, folder="sf0.001"):
    rows, _ = reviews.split_valid(spark.read.parquet(f"{data_dir}/{folder}/labeled_reviews.parquet"))
    return rows.withColumn("words", tokens(F.col("text")))


def test_drivers_equal_a_plain_ranking(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    _, model = _model([(r.label, r.words) for r in _labeled(spark, data_dir).select("label", "words").collect()])
    uses: dict = {}
    for r in review_jobs.scoring_docs(spark, tables, carry=("product_url",)).filter("product_url is not null").collect():
        uses.setdefault(r.product_url, Counter()).update(w for w in r.words if w and w in model[1.0])
    want = set()
    for url, counts in uses.items():
        effects = {w: n * (model[1.0][w] - model[0.0][w]) for w, n in counts.items()}
        for direction, sign in (("positive", 1), ("negative", -1)):
            best = sorted((-round(sign * e, 9), w) for w, e in effects.items() if sign * e > 0)[:10]
            want |= {(url, direction, k + 1, w, counts[w]) for k, (_, w) in enumerate(best)}
    found = review_jobs.sentiment_drivers_by_product(spark, tables).collect()
    assert {(r.product_url, r.direction, r.place, r.term, r.n_uses) for r in found} == want


def test_monthly_models_equal_separate_fits(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rows = [(r.scraped_at.date().replace(day=1), r.label, r.words) for r in _labeled(spark, data_dir).select("scraped_at", "label", "words").collect()]
    found = {r.month: r for r in classify.backtest_by_month(spark, tables).collect()}
    months = sorted({m for m, *_ in rows})
    assert sorted(found) == months[1:]
    for month in months[1:]:
        prior, model = _model([(label, words) for m, label, words in rows if m < month])
        own = [(label, words) for m, label, words in rows if m == month]
        right = 0
        for label, words in own:
            score = {c: prior[c] + sum(model[c].get(w, 0.0) for w in words) for c in prior}
            right += label == float(score[1.0] > score[0.0])
        r = found[month]
        assert (r.n_train, r.n_scored, r.n_correct) == (sum(m < month for m, *_ in rows), len(own), right)
    assert isinstance(months[0], datetime.date)


def test_every_row_is_predicted_once_for_each_candidate(spark, data_dir):
    found = classify.tune_logistic_regression(spark, f"{data_dir}/sf0.001", reg_params=(0.001, 0.1)).collect()
    assert {r.n_valid for r in found} == {_labeled(spark, data_dir).count()}
    assert [r.chosen for r in sorted(found, key=lambda r: (r.n_correct, r.reg_param))] == [False, True]
    assert all(0 < r.n_correct < r.n_valid for r in found)
