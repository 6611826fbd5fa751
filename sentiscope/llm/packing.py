"""Packing documents into training sequences of a fixed number of tokens: best two fit.

A sequence is filled greedily, always with the longest piece that fits. Then its shortest piece
is replaced by two unpacked pieces that fill the widened gap better, if there are such two.

Only lengths matter for this, so the plan is made on the number of pieces of each length, a
table of at most as many rows as a sequence has tokens, whatever the size of the corpus. Each
arrangement found is repeated as often as the counts allow. Spark then numbers the pieces of
each length and looks up the place of every piece.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiscope.llm.shingles import slices
from sentiscope.llm.stages import stored
from sentiscope.llm.tokens import encoder

_GROUP_ROWS = 20_000


def token_pieces(docs: DataFrame, definition: str, end_id: int, size: int = 1024, checksums: bool = False) -> DataFrame:
    """Token ids of every document, with ``end_id`` appended, in pieces of at most ``size``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit) or, with ``checksums``, their CRC-32 as
    ``ids_crc32`` instead. Only longer documents are cut, and only their first piece is shorter than
    ``size``. A null text counts as empty: one piece with the end id.
    """
    end = np.array([end_id], np.uint32)

    def run(batches):
        encode = encoder(definition).ids_of
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                ids, offsets = encode(texts)
                ids = np.insert(ids, offsets[1:], end)
                totals = np.diff(offsets) + 1
                pieces = -(-totals // size)
                doc = np.repeat(np.arange(len(totals)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                after = (np.repeat(pieces, pieces) - piece - 1) * size
                length = np.where(piece == 0, totals[doc] - after, size)
                ends = np.cumsum(length)
                data = memoryview(np.ascontiguousarray(ids)).cast("B")
                own = [data[4 * a : 4 * b] for a, b in zip((ends - length).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, len(texts)).take(pa.array(doc)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(totals[doc] - after - length),
                        pa.array(length),
                        pa.array(map(zlib.crc32, own), pa.int64()) if checksums else pa.array(own, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32" if checksums else "ids"],
                )

    last = "ids_crc32 long" if checksums else "ids binary"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, piece int, start long, length long, {last}")


def best_two_fit(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Arrangements of piece lengths and how many sequences use each.

    ``counts[n]`` is the number of pieces of length n; the last index is the sequence size.
    """
    counts = counts.copy()
    size = len(counts) - 1
    lengths = np.arange(size + 1)
    plan = []
    while counts[1:].any():
        left = counts.copy()
        left[0] = 0

        def fitting() -> np.ndarray:
            """For each gap, the longest unpacked piece that fits (0: none)."""
            return np.maximum.accumulate(np.where(left > 0, lengths, 0))

        used: list[int] = []
        gap, swapped = size, False
        while True:
            while (longest := int(fitting()[gap])) > 0:
                used.append(longest)
                left[longest] -= 1
                gap -= longest
            if swapped or not gap or not left.any():
                break
            swapped = True
            shortest = min(used)
            room = gap + shortest
            one = np.flatnonzero(left[: room + 1])
            left_twice = left >= 2
            other = fitting()[room - one]
            lower = np.maximum.accumulate(np.where(left > 0, lengths, 0))
            same = (other == one) & ~left_twice[one]
            other = np.where(same, lower[np.maximum(one - 1, 0)], other)
            sums = np.where(other > 0, one + other, 0)
            if len(one) and sums.max() > shortest:
                best = int(sums.argmax())
                used.remove(shortest)
                left[shortest] += 1
                for n in (int(one[best]), int(other[best])):
                    used.append(n)
                    left[n] -= 1
                gap = room - int(sums[best])
        need = np.bincount(used, minlength=size + 1)
        times = int((counts[need > 0] // need[need > 0]).min())
        counts -= need * times
        plan.append((used, times))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """For runs of equally long pieces, by length and number: first sequence and offset."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for used, times in plan:
        offset = 0
        for n in used:
            rows.append((n, taken.get(n, 0), sequence, offset))
            taken[n] = taken.get(n, 0) + times
            offset += n
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return tuple(table.T)


def pack(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; gapless from 0.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``size``); its other columns, of any
    name but these and the two new ones, are carried along. Repeated rows are packed
    separately. An empty table gives an empty result.
    """
    pieces = stored(pieces, "pieces")
    lengths = pieces.groupBy("length").count().collect()
    counts = np.zeros(size + 1, np.int64)
    for n, count in lengths:
        counts[n] = count
    length, number, sequence, offset = _places(best_two_fit(counts))
    key = length << 44 | number

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(key, lengths.to_numpy() << 44 | numbers.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + numbers.to_numpy() - number[at], "offset": offset[at]})

    # Number the pieces of each length in groups of bounded size, however frequent a length is.
    groups = int(counts.sum()) // _GROUP_ROWS + 1
    spread = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = spread.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    firsts = firsts.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece"))
    numbered = spread.withColumn("_number", within).join(firsts, ["length", "_group"])
    placed = numbered.withColumn("_place", place("length", F.col("_first") + F.col("_number") - 1))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def token_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``doc_ids`` in order and the joined ``ids``.

    ``packed`` is the result of ``pack`` on pieces with their ``ids``.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.aggregate("parts.ids", F.lit(b""), lambda joined, ids: F.concat(joined, ids)).alias("ids"),
    )
