"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Toxic texts are rarely labelled in full, so nothing is taken as confirmed clean. A linear
classifier over words is trained with the non-negative positive-unlabelled risk: unlabelled
texts count as clean, minus the share of toxic ones that the class prior says are among them,
and that difference may not fall below zero, which would reward overfitting.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiscope.llm.shingles import U64, slices, word_hashes
from sentiscope.llm.stages import sampled, schema_with, stored


_LEAST_DEVIATIONS = 4.0


class ToxicityModel(NamedTuple):
    """Word hashes in ascending order, a row of weights for each classifier, and their biases."""

    words: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of each text and the number of the text they stand in."""
    words, first = word_hashes(texts, plain=True)
    sets = [np.unique(words[a:b]) for a, b in zip(first[:-1], first[1:])]
    return np.concatenate([words[:0], *sets]), np.repeat(np.arange(len(sets)), list(map(len, sets)))


def _train(docs: np.ndarray, words: np.ndarray, toxic: np.ndarray, width: int, prior: float, rounds: int = 400):
    """Weights and bias of a logistic classifier, by Adam on the non-negative risk.

    Entry i says that document ``docs[i]`` has the word ``words[i]``.
    """
    x, step, m, v = np.zeros(width + 1), 0.05, np.zeros(width + 1), np.zeros(width + 1)
    x[-1] = np.log(prior / (1 - prior))
    share = np.where(toxic, 1 / max(toxic.sum(), 1), 1 / max((~toxic).sum(), 1))
    for t in range(1, rounds + 1):
        z = np.bincount(docs, x[words], len(toxic)) + x[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean_loss = np.logaddexp(0, z) * share
        negative = clean_loss[~toxic].sum() - prior * clean_loss[toxic].sum()
        pull = np.where(toxic, prior * share * (p - 1), 0)
        if negative > 0:
            pull += np.where(toxic, -prior * share * p, share * p)
        g = np.append(np.bincount(words, pull[docs], width), pull.sum())
        g[:-1] += 1e-5 * x[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        x -= step * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return x[:-1], x[-1]


def fit_toxicity_model(
    toxic: DataFrame, unlabelled: DataFrame, prior: float, sample_rows: int = 20_000, n_words: int = 4096, classifiers: int = 4
) -> ToxicityModel:
    """Train on the column ``text`` of confirmed toxic rows and of unlabelled rows.

    ``prior`` is the share of toxic texts among the unlabelled ones. About ``sample_rows`` texts of
    either kind at most are used (see ``sampled``), and the ``n_words`` words whose frequency differs
    most between the kinds, by four standard deviations at least. Without such words, all scores
    are the prior. Several classifiers are trained side by side, each on its own three quarters of the
    sample; a task gets the chosen words of the sample only.
    """

    def chosen(df: DataFrame, is_toxic: bool) -> DataFrame:
        return sampled(df.where("text is not null"), sample_rows).select("text", F.lit(is_toxic).alias("toxic"))

    def run(batches):
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                words, rows = _distinct_words(texts)
                hashes = batch.column("doc").slice(start, len(texts)).to_numpy(zero_copy_only=False)
                toxic = batch.column("toxic").slice(start, len(texts)).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[rows]), pa.array(toxic[rows]), pa.array(words.view(np.int64))], ["doc", "toxic", "word"])

    sample = chosen(toxic, True).union(chosen(unlabelled, False)).withColumn("doc", F.monotonically_increasing_id())
    entries = stored(sample.mapInArrow(run, "doc long, toxic boolean, word long"), "toxicity-sample")
    sizes = {row.toxic: row.n for row in entries.groupBy("toxic").agg(F.countDistinct("doc").alias("n")).collect()}
    untrained = ToxicityModel(np.zeros(0, U64), np.zeros((1, 0)), np.full(1, np.log(prior / (1 - prior))))
    if not sizes.get(True) or not sizes.get(False):
        return untrained
    a, b = (F.count_if(F.col("toxic") == k) / sizes[k] for k in (True, False))
    deviation = F.sqrt(F.count("*") / sum(sizes.values()) * (1 / sizes[True] + 1 / sizes[False]))
    words = entries.groupBy("word").agg((F.abs(a - b) / deviation).alias("differs")).where(F.col("differs") >= _LEAST_DEVIATIONS)
    words = np.sort(np.array([r.word for r in words.orderBy(F.desc("differs"), "word").limit(n_words).collect()], np.int64).view(U64))
    if not len(words):
        return untrained

    def train(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, first, doc = np.unique(rows["doc"].to_numpy(), return_index=True, return_inverse=True)
        place = rows["place"].to_numpy()
        here = place >= 0
        weights, bias = _train(doc[here], place[here], rows["toxic"].to_numpy(bool)[first], len(words), prior)
        return pd.DataFrame({"weights": [weights], "bias": [bias]})

    places = entries.sparkSession.createDataFrame(list(zip(words.view(np.int64).tolist(), range(len(words)))), "word long, place int")
    # Each document's chosen words, and one row for the document itself, which may have none of them.
    known = entries.join(F.broadcast(places), "word").select("doc", "toxic", "place")
    known = known.union(entries.select("doc", "toxic", F.lit(-1)).distinct())
    bags = F.explode(F.array(*(F.lit(k) for k in range(classifiers)))).alias("bag")
    bagged = known.select("doc", "toxic", "place", bags).where(F.pmod("doc", F.lit(classifiers)) != F.col("bag"))
    models = bagged.groupBy("bag").applyInPandas(train, "weights array<double>, bias double").collect()
    return ToxicityModel(words, np.array([m.weights for m in models]), np.array([m.bias for m in models]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` to the rows of ``docs``: how likely their ``text`` is toxic, from 0 to 1.

    The score is the mean of the classifiers' probabilities. A null or empty text, or one
    with none of the model's words, gets the score of the biases alone. A column ``score`` is replaced; all others stay.
    """
    others = [c for c in docs.columns if c != "score"]

    def run(batches):
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                words, rows = _distinct_words(texts)
                z = np.repeat(model.biases[:, None], len(texts), 1)
                if len(model.words):
                    at = np.minimum(np.searchsorted(model.words, words), len(model.words) - 1)
                    here = model.words[at] == words
                    for k, weights in enumerate(model.weights):
                        z[k] += np.bincount(rows[here], weights[at[here]], len(texts))
                part = batch.slice(start, len(texts))
                scores = (1 / (1 + np.exp(-np.clip(z, -30, 30)))).mean(0)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), pa.array(scores)], [*others, "score"])

    return docs.select(*others).mapInArrow(run, schema_with(docs, others, "score double"))
