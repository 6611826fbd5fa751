"""Text quality by a generalised additive model with pairwise interactions.

Each text is described by a few shape features, such as its share of symbols or of repeated
words. Every feature is cut into bins. Boosting cycles over the features and fits a shallow
tree of one feature at a time; summed up, a feature's trees are a table with one value per
bin. Pairs of features get small tables of their own afterwards. A score is a sum of table
entries, so the model can be read table by table and applied to whole batches at once.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sentiscope.llm.shingles import byte_buffer, shingle_hashes, slices, word_hashes
from sentiscope.llm.stages import sampled, schema_with

FEATURES = ("bytes", "upper", "digits", "symbols", "exclamations", "stops", "beyond_ascii", "lines", "word_length", "new_words", "new_runs", "symbol_words")


def _classes() -> np.ndarray:
    table = np.zeros((256, 8), np.float32)
    for code in range(256):
        char = chr(code)
        if code >= 128:
            table[code, 5] = 1
        elif char.isupper():
            table[code, 0] = 1
        elif char.isdigit():
            table[code, 1] = 1
        elif char == "\n":
            table[code, 6] = 1
        elif char in ".,;:?":
            table[code, 4] = 1
        elif char == "!":
            table[code, 3] = 1
        elif not char.isalpha() and not char.isspace():
            table[code, 2] = 1
    return table


_CLASSES = _classes()


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each text; zeros for null and empty texts."""
    raw, offsets = byte_buffer(texts)
    sizes = np.diff(offsets)
    some = sizes > 0
    sums = np.zeros((len(texts), 8))
    for k in range(7):
        counts = np.concatenate([[0], np.cumsum(_CLASSES[:, k][raw], dtype=np.float64)])
        sums[:, k] = np.diff(counts[offsets])
    words, first = word_hashes(texts)
    runs, starts = shingle_hashes(texts, 3)
    n_words = np.diff(first)
    new = [len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:])]
    new_runs = [len(np.unique(runs[a:b])) for a, b in zip(starts[:-1], starts[1:])]
    per_byte = sums / np.maximum(sizes, 1)[:, None]
    columns = [np.log1p(sizes), *(per_byte[:, k] for k in (0, 1, 2, 3, 4, 5, 6)), sizes / np.maximum(n_words, 1)]
    # The share of different words falls with length in any text, the more the longer it is.
    columns += [np.array(new) / np.maximum(n_words, 1) ** 0.9, np.array(new_runs) / np.maximum(np.diff(starts), 1), sums[:, 2] / np.maximum(n_words, 1)]
    return np.stack(columns, 1) * some[:, None]


class QualityModel(NamedTuple):
    """Bin edges of each feature, a table for each, and tables for pairs over coarser bins."""

    bias: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def scores(self, features: np.ndarray) -> np.ndarray:
        bins = [np.searchsorted(e, features[:, k], "right") for k, e in enumerate(self.edges)]
        z = self.bias + sum(table[b] for table, b in zip(self.tables, bins))
        z = z + sum((table[bins[i] // _COARSE, bins[j] // _COARSE] for i, j, table in self.pairs), np.zeros(len(features)))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


_BINS, _COARSE = 64, 8


def _shallow_tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values per bin of a regression tree with ordered splits, from sums of gradients."""
    if depth:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        right_g, right_h = g.sum() - left_g, h.sum() - left_h
        gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1)
        if len(gain) and gain.max() > g.sum() ** 2 / (h.sum() + 1) + 1e-9:
            cut = int(gain.argmax()) + 1
            return np.concatenate([_shallow_tree(g[:cut], h[:cut], depth - 1), _shallow_tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), -g.sum() / (h.sum() + 1))


def boost(features: np.ndarray, good: np.ndarray, rounds: int = 150, pairs: int = 6, rate: float = 0.1) -> QualityModel:
    """Fit the model to a table of features and labels (true: good)."""
    share = np.clip(good.mean() if len(good) else 0.5, 0.001, 0.999)
    bias = float(np.log(share / (1 - share)))
    quantiles = np.linspace(0, 1, _BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(c, quantiles)) if len(good) else np.zeros(0) for c in features.T]
    bins = [np.searchsorted(e, c, "right") for e, c in zip(edges, features.T)]
    tables = [np.zeros(_BINS) for _ in edges]
    z = np.full(len(good), bias)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-z))
        return np.bincount(at, p - good, size), np.bincount(at, p * (1 - p), size)

    for _ in range(rounds):
        for table, b in zip(tables, bins):
            step = rate * _shallow_tree(*sums(b, _BINS))
            table += step
            z += step[b]
    width = _BINS // _COARSE
    cells = {(i, j): bins[i] // _COARSE * width + bins[j] // _COARSE for i, j in combinations(range(len(bins)), 2)}

    def gain(at: np.ndarray) -> float:
        g, h = sums(at, width * width)
        return float((g**2 / (h + 1)).sum())

    chosen = sorted(cells, key=lambda pair: -gain(cells[pair]))[:pairs]
    extra = {pair: np.zeros(width * width) for pair in chosen}
    for _ in range(rounds // 3):
        for pair, table in extra.items():
            g, h = sums(cells[pair], width * width)
            step = -rate * g / (h + 1)
            table += step
            z += step[cells[pair]]
    return QualityModel(bias, edges, tables, [(i, j, t.reshape(width, width)) for (i, j), t in extra.items()])


def _features_column(docs: DataFrame, name: str, score) -> DataFrame:
    """``docs`` with a column computed from each text's features."""
    others = [c for c in docs.columns if c != name]
    kind = "double" if name == "score" else "array<double>"

    def run(batches):
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), score(text_features(texts))], [*others, name])

    return docs.select(*others).mapInArrow(run, schema_with(docs, others, f"{name} {kind}"))


def fit_quality_model(labelled: DataFrame, sample_rows: int = 50_000) -> QualityModel:
    """Learn from the columns ``text`` and ``quality`` (1: good, 0: bad) of labelled rows.

    About ``sample_rows`` rows at most are used (see ``sampled``); only their
    features reach the driver. Rows without label are left out. Without rows, all scores are 0.5.
    """
    chosen = sampled(labelled.where("quality is not null"), sample_rows).select("text", "quality")
    rows = _features_column(chosen, "features", lambda x: pa.array(list(x))).select("features", "quality").toArrow()
    features = np.array(rows.column("features").to_pylist()).reshape(-1, len(FEATURES))
    return boost(features, rows.column("quality").to_numpy() == 1)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` to the rows of ``docs``: how likely their ``text`` is good, from 0 to 1.

    Null and empty texts get the score of a text whose features are all zero. A column
    ``score`` is replaced; all others stay.
    """
    return _features_column(docs, "score", lambda x: pa.array(model.scores(x)))
