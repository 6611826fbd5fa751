"""Short codes for vectors: each part of a vector becomes the number of the closest codebook entry.

Components are turned into integers, and a vector is cut into equal parts with a codebook each, so
all distances and means are exact. In few rounds, every part is assigned to its closest entry and
entries move to the mean of their parts.

Components take few different integer values. So for each dimension, a batch's values are
replaced by their numbers in a dictionary, and the squared differences of every dictionary value to
all entries are tabulated once. A part's distances to all entries are then sums of table rows,
picked by the dictionary numbers. Tasks add up the parts of each entry before anything is
shuffled, so a round moves a few numbers for each entry and dimension, whatever the size of the table.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiscope.llm.stages import looked_up, stored

#: Components are multiplied by this before they are rounded down.
SCALE = 256
#: Larger integers count as this, so that squared distances fit in 64 bits.
_MOST = 1 << 26
_ROWS = 4096


class Codebooks(NamedTuple):
    """``entries`` (entry, dimension) and the first dimension of each part, with the end."""

    entries: np.ndarray
    edges: np.ndarray

    def sha256(self) -> str:
        """Digest of all entries' decimal components by part, entry and position, joined by commas."""
        numbers = [x for a, b in zip(self.edges, self.edges[1:]) for x in self.entries[:, a:b].ravel().tolist()]
        return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()

    def assign(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Closest entry (ties: the first) of each part of integer vectors, and the squared distances."""
        codes = np.empty((len(values), len(self.edges) - 1), np.int64)
        errors = np.empty_like(codes)
        for part, (a, b) in enumerate(zip(self.edges, self.edges[1:])):
            distances = np.zeros((len(values), len(self.entries)), np.int64)
            for dimension in range(a, b):
                numbered = pa.array(values[:, dimension]).dictionary_encode()
                differences = numbered.dictionary.to_numpy()[:, None] - self.entries[:, dimension]
                distances += (differences * differences)[numbered.indices.to_numpy()]
            codes[:, part] = distances.argmin(1)
            errors[:, part] = distances.min(1)
        return codes, errors


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` is there and holds only finite numbers."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(~F.coalesce(bad, F.lit(True)))


def _integers(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of integers."""
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return np.clip(flat, -_MOST, _MOST).astype(np.int64).reshape(len(column), -1)


def _sums(vectors: DataFrame, books: Codebooks) -> list:
    """Number and sum of the parts assigned to each entry, for each of their dimensions."""
    entries, dimensions = books.entries.shape
    part_of = np.repeat(np.arange(len(books.edges) - 1), np.diff(books.edges))

    def run(batches):
        counts, sums = np.zeros((2, dimensions, entries), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                values = _integers(batch.column("embedding").slice(start, _ROWS))
                codes, _ = books.assign(values)
                for dimension, part in enumerate(part_of):
                    counts[dimension] += np.bincount(codes[:, part], minlength=entries)
                    # Exact: the sums of a few thousand such integers fit in a double.
                    sums[dimension] += np.bincount(codes[:, part], values[:, dimension], entries).astype(np.int64)
        at, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (at, entry, counts[at, entry], sums[at, entry]))), ["dimension", "entry", "n", "total"])

    found = vectors.select("embedding").mapInArrow(run, "dimension long, entry long, n long, total long")
    return found.groupBy("dimension", "entry").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks | None:
    """Codebooks that start as the vectors with the smallest ``vec_id`` and move in ``rounds`` rounds.

    All vectors take part; they must have the same length. If it is no multiple of ``parts``, the
    first parts are longer by one. Unused entries stay. Returns None for an empty table.
    """
    first = vectors.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    if not first:
        return None
    start = _integers(pa.array([row.embedding for row in first], pa.list_(pa.float64())))
    sizes = [len(part) for part in np.array_split(np.arange(start.shape[1]), parts)]
    books = Codebooks(start, np.cumsum([0, *sizes]))
    for _ in range(rounds):
        moved = books.entries.copy()
        for row in _sums(vectors, books):
            moved[row.entry, row.dimension] = row.total // row.n
        books = Codebooks(moved, books.edges)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hexadecimal digits for each part) and ``error``, the
    squared distance between the vector's integers and the entries."""

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                part = batch.slice(start, _ROWS)
                codes, errors = books.assign(_integers(part.column("embedding")))
                texts = [row.tobytes().hex() for row in codes.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), part.column("label"), pa.array(texts, pa.string()), pa.array(errors.sum(1))],
                    ["vec_id", "label", "code", "error"],
                )

    return vectors.select("vec_id", "label", "embedding").mapInArrow(run, "vec_id long, label string, code string, error long")


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Fit codebooks on all usable vectors and encode them.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Vectors that are
    null, or hold a null or non-finite component, take no part, and neither do those of another
    length than the vector with the smallest id. ``entries`` is at most 256. Returns one row for each
    remaining row: ``vec_id`` (null stays null), ``code``, ``error``, ``label_error`` (the errors of all
    rows with the same label, rows without label together) and ``codebooks_sha256``. An empty table
    gives an empty result.
    """
    vectors = usable_vectors(vectors).select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").select(F.size("embedding").alias("n")).first()
    vectors = vectors.where(F.size("embedding") == (first.n if first else 0))
    books = fit_codebooks(vectors, parts, entries, rounds)
    if books is None:
        return vectors.select("vec_id", F.lit("").alias("code"), *(F.lit(0).cast("long").alias(c) for c in ("error", "label_error")), F.lit("").alias("codebooks_sha256"))
    # A key that is never null: equal labels have equal keys.
    key = F.concat(F.when(F.col("label").isNull(), "-").otherwise("+"), F.coalesce("label", F.lit("")))
    coded = stored(encode_vectors(vectors, books).withColumn("key", key), "vector-codes")
    labels = stored(coded.groupBy("key").agg(F.count("*").alias("n"), F.sum("error").alias("label_error")), "label-errors")
    return looked_up(coded, labels, "key").select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
