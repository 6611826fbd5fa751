"""Language of whole texts, with spans for texts that mix languages.

Words are runs of letters. The scripts a word is written in narrow its candidate languages to
those that use the script. Each candidate scores the word by its letter trigrams, and the Viterbi
algorithm labels the words of a text with the likeliest languages when every switch between
languages costs a fixed penalty. So a few words that look foreign don't break a span, while a
quoted paragraph gets its own.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiscope.llm.shingles import slices
from sentiscope.llm.stages import sampled, schema_with

BUCKETS = 1 << 16
_LETTERS_END = 0x32400  # No letters are assigned above.


class LanguageModel(NamedTuple):
    """``languages`` in order; per trigram bucket and per script their scores."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


@lru_cache(1)
def _letter_tables() -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Per code point its lower-case form and the number of its script; 0 if it's no letter.

    A letter's script is the first word of its Unicode name, such as LATIN or CYRILLIC.
    """
    lower = np.zeros(_LETTERS_END + 1, np.uint32)
    script = np.zeros(_LETTERS_END + 1, np.uint8)
    names: dict[str, int] = {}
    for code in range(_LETTERS_END):
        char = chr(code)
        if char.isalpha():
            lower[code] = ord(char.lower()[0])
            name = unicodedata.name(char, "OTHER").split()[0].split("-")[0]
            script[code] = min(names.setdefault(name, len(names) + 1), 255)
    return lower, script, list(names)


def _words(texts: list[str]):
    """Of all texts in one row: each letter's trigram bucket and script, the first letter of each
    word, and each text's first word."""
    lower, script, _ = _letter_tables()
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    codes = np.minimum(codes, _LETTERS_END)
    low = lower[codes]
    letter = low > 0
    at = np.flatnonzero(letter)
    # A letter always has neighbours but for the very first, whose left one is the last newline.
    grams = low[at - 1] * np.uint32(0x9E3779B1) + low[at] * np.uint32(0x85EBCA77) + low[at + 1] * np.uint32(0xC2B2AE3D)
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    begins = np.flatnonzero(~letter[at - 1]) if len(at) else at
    edges = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return grams, script[codes[at]], begins, np.searchsorted(at[begins], edges), at


def fit_language_model(docs: DataFrame, sample_rows: int = 20_000) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang`` of labelled rows.

    About ``sample_rows`` rows at most are used (see ``sampled``). The counts come
    back as one row per language with 65,536 buckets, however large the sample.
    """
    chosen = sampled(docs.where("lang is not null and text is not null"), sample_rows).select("text", "lang")

    def run(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for start, texts in slices(batch.column("text")):
                own = langs[start : start + len(texts)]
                for lang in dict.fromkeys(own):
                    grams, scripts, *_ = _words([t for t, x in zip(texts.to_pylist(), own) if x == lang])
                    sums = counts.setdefault(lang, np.zeros(BUCKETS + 256, np.int64))
                    sums += np.concatenate([np.bincount(grams, minlength=BUCKETS), np.bincount(scripts, minlength=256)])
        for lang, sums in counts.items():
            at = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(sums[at])], ["lang", "bucket", "n"])

    rows = chosen.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(rows.column("lang").to_pylist()))
    place = {lang: k for k, lang in enumerate(languages)}
    counts = np.zeros((BUCKETS + 256, len(languages)))
    counts[rows.column("bucket").to_numpy(), [place[x] for x in rows.column("lang").to_pylist()]] = rows.column("n").to_numpy()
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    used = scripts >= 0.01 * scripts.sum(0)
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), used)


def _label(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word: Viterbi over all texts at once, word by word.

    ``scores`` has a row per word; text i has the words ``first[i]:first[i + 1]``.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    starts, counts = first[:-1][order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(longest), "left")  # texts with more than t words
    small = np.min_scalar_type(scores.shape[1])
    came_from = np.zeros(scores.shape, small)
    own = np.arange(scores.shape[1], dtype=small)
    best = np.zeros((len(counts), scores.shape[1]), np.float32)
    for t in range(longest):
        n = active[t]
        now = best[:n]
        top = now.argmax(1)
        switched = now[np.arange(n), top][:, None] - penalty
        at = starts[:n] + t
        came_from[at] = np.where(now >= switched, own, top[:, None])
        best[:n] = np.maximum(now, switched) + scores[at]
    labels = np.zeros(len(scores), np.int64)
    state = best.argmax(1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        labels[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return labels


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to the rows of ``docs``.

    ``spans`` lists the stretches of one language: ``start`` and ``length`` in code points, and
    ``lang``. ``lang_pred`` is the language with most letters, ties to the first in order, and
    ``score`` its share of all letters. Texts that are null or have no letter get ``und``, 0 and
    no spans. Words in a script of no learned language take the language around them. Columns
    with the new names are replaced; all others stay.
    """
    others = [c for c in docs.columns if c not in ("lang_pred", "score", "spans")]
    languages = np.array([*model.languages, "und"], object)
    k = len(model.languages)
    # A language that doesn't use a word's script is out, unless none does.
    barred = np.where(model.scripts.any(1, keepdims=True) & ~model.scripts, np.float32(-1e4), np.float32(0))
    known = model.scripts.any(1)

    def run(batches):
        for batch in batches:
            for start, part in slices(batch.column("text"), 1 << 20):
                texts = [t or "" for t in part.to_pylist()]
                grams, scripts, begins, first, at = _words(texts)
                langs, shares, spans = np.full(len(texts), k), np.zeros(len(texts)), [[] for _ in texts]
                if len(begins) and k:
                    scores = np.add.reduceat(model.trigrams[grams], begins) * known[scripts[begins]][:, None] + barred[scripts[begins]]
                    labels = _label(scores, first, penalty)
                    letters = np.diff(np.append(begins, len(grams)))
                    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
                    sums = np.bincount(text_of * k + labels, letters, len(texts) * k).reshape(-1, k)
                    some = np.diff(first) > 0
                    langs[some] = sums[some].argmax(1)
                    shares[some] = sums[some].max(1) / sums[some].sum(1)
                    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
                    change = np.flatnonzero(np.append(True, (np.diff(labels) != 0) | (np.diff(text_of) != 0)))
                    last = np.append(change[1:], len(labels)) - 1
                    begin = at[begins[change]] - offsets[text_of[change]]
                    end = at[begins[last] + letters[last] - 1] + 1 - offsets[text_of[change]]
                    for i, a, b, label in zip(text_of[change].tolist(), begin.tolist(), end.tolist(), labels[change].tolist()):
                        spans[i].append({"start": a, "length": b - a, "lang": languages[label]})
                rows = batch.slice(start, len(texts))
                kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("lang", pa.string())]))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in others), pa.array(languages[langs], pa.string()), pa.array(shares), pa.array(spans, kind)],
                    [*others, "lang_pred", "score", "spans"],
                )

    schema = schema_with(docs, others, "lang_pred string, score double, spans array<struct<start:bigint,length:bigint,lang:string>>")
    return docs.select(*others).mapInArrow(run, schema)
