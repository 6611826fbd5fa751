"""Finding benchmark items inside documents.

For every item, windows of as many words as the item has slide over the documents. A window's
SimHash fingerprint is looked up among the items' fingerprints with a multi-index: the 64 bits
are cut into 8 blocks of 8 bits, and by the pigeonhole principle every fingerprint within 23
bits agrees with the window's in some block but for two bits at most. What is found is verified
by the exact similarity of the shingles of five words, each weighted by how often it occurs.

A window that shares no shingle with any item has similarity 0, so only windows around shared
shingles are fingerprinted. Words are compared in lower case and without ASCII punctuation.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiscope.llm.shingles import U64, shingle_hashes, slices, word_hashes
from sentiscope.llm.stages import without_ids

SHINGLE, RADIUS = 5, 23
#: All ways to change up to two bits of a block.
_CHANGES = sorted({1 << a | 1 << b for a in range(8) for b in range(8)} | {0})
_BLOCK_ITEMS = 20_000


class ItemIndex:
    """Fingerprints and shingles of up to some thousand items, with the block tables."""

    def __init__(self, texts: pa.Array):
        words, first = word_hashes(texts, plain=True)
        runs, starts = shingle_hashes(texts, SHINGLE, plain=True)
        self.sizes = np.diff(first)
        long_enough = np.flatnonzero(self.sizes >= SHINGLE)
        self.shingles = {int(i): np.unique(runs[starts[i] : starts[i + 1]], return_counts=True) for i in long_enough}
        bits = _cumulated(words)
        self.prints = _fingerprints(bits, first[:-1], self.sizes)
        # Every shingle with the window sizes of the items that hold it.
        pairs = {(h, int(self.sizes[i])) for i, (hashes, _) in self.shingles.items() for h in hashes.tolist()}
        table = sorted(pairs)
        self.known = np.array([h for h, _ in table], U64)
        self.known_sizes = np.array([n for _, n in table], np.int64)
        # By number of words, block and the block's value.
        self.near: dict[tuple[int, int, int], list[int]] = {}
        for i in long_enough.tolist():
            for block in range(8):
                own = int(self.prints[i]) >> 8 * block & 255
                for change in _CHANGES:
                    self.near.setdefault((int(self.sizes[i]), block, own ^ change), []).append(i)
        self.all_sizes = sorted({int(self.sizes[i]) for i in long_enough})

    def within_radius(self, fingerprint: int, size: int, whole: bool) -> set[int]:
        """All items of ``size`` words whose fingerprint differs in at most ``RADIUS`` bits; for a
        window that is the ``whole`` document, longer items too."""
        sizes = [n for n in self.all_sizes if n >= size] if whole else [size]
        found = {i for n in sizes for block in range(8) for i in self.near.get((n, block, fingerprint >> 8 * block & 255), ())}
        return {i for i in found if (int(self.prints[i]) ^ fingerprint).bit_count() <= RADIUS}


def _cumulated(words: np.ndarray) -> np.ndarray:
    """Running sums of the words' bits as +1 and -1, from a row of zeros."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, 0, dtype=np.int32)])


def _fingerprints(cumulated: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.packbits(cumulated[starts + sizes] > cumulated[starts], axis=1).view(U64).reshape(-1)


def _similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets of shingles with their counts."""
    _, i, j = np.intersect1d(a[0], b[0], True, True)
    common = int(np.minimum(a[1][i], b[1][j]).sum())
    return common / int(a[1].sum() + b[1].sum() - common)


def _find(index: ItemIndex, words: np.ndarray, runs: np.ndarray, least: float) -> list[tuple[int, float, int, int]]:
    """Best window of each item found in one document: item, similarity, first word, words."""
    at = np.searchsorted(index.known, runs)
    hits = np.flatnonzero(index.known[np.minimum(at, len(index.known) - 1)] == runs)
    if not len(hits):
        return []
    ends = np.searchsorted(index.known, runs[hits], "right")
    windows = set()
    for hit, a, b in zip(hits.tolist(), at[hits].tolist(), ends.tolist()):
        for size in index.known_sizes[a:b].tolist():
            size = min(size, len(words))
            windows.update((s, size) for s in range(max(0, hit - size + SHINGLE), min(hit, len(words) - size) + 1))
    starts, sizes = np.array(sorted(windows)).T
    low, high = int(starts.min()), int((starts + sizes).max())
    prints = _fingerprints(_cumulated(words[low:high]), starts - low, sizes)
    best: dict[int, tuple[float, int, int]] = {}
    for start, size, fingerprint in zip(starts.tolist(), sizes.tolist(), prints.tolist()):
        for item in index.within_radius(fingerprint, size, size == len(words)):
            own = np.unique(runs[start : start + size - SHINGLE + 1], return_counts=True)
            similarity = _similarity(own, index.shingles[item])
            if similarity >= least and similarity > best.get(item, (0.0,))[0]:
                best[item] = similarity, start, size
    return [(item, *found) for item, found in sorted(best.items())]


def find_benchmark_items(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item, with its place.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Returns one row for
    each document and item with a window of similarity ``least`` or more: ``doc_id``, ``item_id``,
    ``similarity``, ``first_word`` and ``n_words`` of the best window (the first of equals). Null
    and empty texts match nothing, and neither do texts and items of fewer than five words.

    Items are held in memory 20,000 at a time; with more, the documents are read once for each
    such block.
    """
    blocks = items.count() // _BLOCK_ITEMS + 1
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = []
    for block in range(blocks):
        rows = items.where(block_of == block).select("item_id", "text").orderBy("item_id", "text").toArrow()
        found.append(_scan(docs, rows, least))
    return reduce(DataFrame.union, found)


def _scan(docs: DataFrame, items: pa.Table, least: float) -> DataFrame:
    names = items.column("item_id").to_pylist()
    index = ItemIndex(pc.utf8_lower(pa.array(items.column("text").to_pylist(), pa.string())))

    def run(batches):
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                if not len(index.known):
                    continue
                texts = pc.utf8_lower(texts)
                words, first = word_hashes(texts, plain=True)
                runs, starts = shingle_hashes(texts, SHINGLE, plain=True)
                at = np.minimum(np.searchsorted(index.known, runs), len(index.known) - 1)
                hits = np.flatnonzero(index.known[at] == runs)
                ids = batch.column("doc_id").slice(start, len(texts)).to_pylist()
                rows = []
                for i in np.unique(np.searchsorted(starts, hits, "right") - 1).tolist():
                    if first[i + 1] - first[i] >= SHINGLE:
                        found = _find(index, words[first[i] : first[i + 1]], runs[starts[i] : starts[i + 1]], least)
                        rows += [{"doc_id": ids[i], "item_id": names[k], "similarity": s, "first_word": a, "n_words": n} for k, s, a, n in found]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, similarity double, first_word long, n_words long")


def without_benchmark_items(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; rows without id are kept."""
    return without_ids(docs, find_benchmark_items(docs, items, least))
