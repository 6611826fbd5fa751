"""Word and shingle hashes of whole batches of texts, computed on the Arrow buffers.

A word is a run of bytes other than space and the control characters 0x09-0x0D or, with
``plain=True``, other than every ASCII character that is neither letter nor digit. A-Z count
as a-z. All functions work on a whole Arrow string array at once, so the cost is a few numpy
passes over its bytes whatever the lengths of the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_ODD = U64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (an invertible finaliser)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def _byte_values() -> np.ndarray:
    values = mix((np.arange(256, dtype=U64) + U64(1)) * _ODD)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[[0x20, *range(0x09, 0x0E)]] = 0
    return values


_WHITE = _byte_values()
_PLAIN = np.where([b < 128 and not chr(b).isalnum() for b in range(256)], U64(0), _WHITE)
_powers = np.ones(1, U64)


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 1024), U64(0xD6E8FEB86659FD93), U64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=U64)
    return _powers


def byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty) and the texts' offsets, from 0."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = 4 << 20):
    """The array in consecutive slices of about ``size`` bytes (one longer text stays whole)."""
    _, offsets = byte_buffer(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, texts.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and for each text the index of its first word (one entry
    more than texts, so that text i has the words ``first[i]:first[i + 1]``)."""
    values = _PLAIN if plain else _WHITE
    raw, offsets = byte_buffer(texts)
    if not len(raw):
        return np.empty(0, U64), np.zeros(len(texts) + 1, np.int64)
    space = (values == 0)[raw]
    begins = ~space
    begins[1:] &= space[:-1]
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    begins[edges] = ~space[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, U64), np.zeros(len(texts) + 1, np.int64)
    ends = np.append(starts[1:], len(raw))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, ends - starts)
    parts = values[raw[starts[0] :]] * _power_table(int(place.max()) + 1)[place]
    hashes = mix(np.add.reduceat(parts, starts - starts[0]))
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(texts: pa.Array, size: int, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words in order, and the texts' offsets in them.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    words, first = word_hashes(texts, plain)
    counts = np.diff(first)
    factors = mix(np.arange(1, size + 1, dtype=U64) * _ODD) | U64(1)
    padded = np.concatenate([words, np.zeros(size, U64)])
    runs = np.zeros(len(words), U64)
    for k in range(size):
        runs += padded[k : k + len(words)] * factors[k]
    left = np.repeat(first[1:], counts) - np.arange(len(words))  # words from here to the text's end
    kept = left >= size
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        a, n = first[i], counts[i]
        runs[a] = (words[a : a + n] * factors[:n]).sum(dtype=U64) + U64(n)
        kept[a] = True
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(runs[kept]), np.concatenate([[0], np.cumsum(sizes)])


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, with the texts' offsets."""
    runs, offsets = shingle_hashes(texts, size)
    sets = [np.unique(runs[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return (np.concatenate(sets) if sets else runs), np.concatenate([[0], np.cumsum(sizes)])
