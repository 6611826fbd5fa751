"""Removing lines that repeat across documents, with a sharded minimal perfect hash.

Lines are compared by a key: the line without white space at its ends, A-Z in lower case. The
hashes of keys that occur in several documents are split into shards of bounded size. Each
shard's minimal perfect hash gives every key its own slot in three compact arrays: fingerprint,
number of documents, and the smallest document id. Tasks then look the lines of their
documents up in these arrays, one shard at a time, so texts are neither shuffled nor joined.

The arrays lie in the folder ``spark.checkpoint.dir``, from which tasks read them with
pyarrow's file systems. Keys are told apart by 64-bit hashes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset
import pyarrow.fs
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiscope.config import new_run_dir
from sentiscope.llm.shingles import U64, mix, slices
from sentiscope.llm.stages import schema_with, stored

_SHARD_KEYS = 500_000
_WHITE = b" \t\n\x0b\x0c\r"


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys, as levels of bit arrays.

    On each level every remaining key hashes to a bit. Keys alone on their bit are placed there;
    the others go on to the next level. A key's slot is the number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._firsts = np.cumsum([0, *(int(bits.sum()) for bits in levels)])
        self._ranks = [np.cumsum(bits, dtype=np.int32) - 1 for bits in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            at = cls._bits(keys, len(levels), 2 * len(keys))
            alone = np.bincount(at, minlength=2 * len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    @staticmethod
    def _bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = U64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        return (mix(keys + seed) % U64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; -1 or any slot for keys that weren't there when it was built."""
        found = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            at = self._bits(keys[left], level, len(bits))
            here = bits[at]
            found[left[here]] = self._firsts[level] + self._ranks[level][at[here]]
            left = left[~here]
        return found


def _line_hashes(text: bytes, shortest: int) -> np.ndarray:
    """Hash of each line's key; 0 for keys of fewer than ``shortest`` code points."""
    keys = [line.strip(_WHITE).lower() for line in text.split(b"\n")]
    enough = (len(k) >= shortest and (len(k) >= 4 * shortest or len(k.decode()) >= shortest) for k in keys)
    return np.fromiter((xxhash.xxh3_64_intdigest(k) or 1 if ok else 0 for k, ok in zip(keys, enough)), U64, len(keys))


def repeated_lines(docs: DataFrame, shortest: int) -> DataFrame:
    """Hash, number of documents and smallest ``doc_id`` of each key found in several documents."""

    def run(batches):
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                hashes = [np.unique(_line_hashes((t or "").encode(), shortest)) for t in texts.to_pylist()]
                ids = np.repeat(batch.column("doc_id").slice(start, len(texts)).to_numpy(zero_copy_only=False), list(map(len, hashes)))
                keys = np.concatenate(hashes)
                yield pa.RecordBatch.from_arrays([pa.array(keys[keys != 0].view(np.int64)), pa.array(ids[keys != 0])], ["line", "doc_id"])

    lines = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(run, "line long, doc_id long")
    found = lines.groupBy("line").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    return found.where("first_doc < last_doc").drop("last_doc")


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    keys = rows["line"].to_numpy(np.int64).view(U64)
    index = PerfectHash.build(keys)
    order = np.argsort(index.slots(keys))
    arrays = [keys[order], rows["n_docs"].to_numpy(np.int64)[order], rows["first_doc"].to_numpy(np.int64)[order]]
    levels = [np.packbits(bits).tobytes() for bits in index.levels]
    return pd.DataFrame(
        {"shard": [rows["shard"].iloc[0]], "levels": [levels], "sizes": [[len(b) for b in index.levels]]}
        | {name: [a.tobytes()] for name, a in zip(("fingerprints", "n_docs", "first_docs"), arrays)}
    )


@lru_cache(4)
def _read_shard(path: str, shard: int):
    """One shard's perfect hash and arrays, or None if it has no keys; the last few stay in memory."""
    files, folder = pyarrow.fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pyarrow.fs.LocalFileSystem(), path)
    folder = f"{folder}/shard={shard}"
    if files.get_file_info(folder).type == pyarrow.fs.FileType.NotFound:
        return None
    row = pyarrow.dataset.dataset(folder, filesystem=files, format="parquet").to_table().to_pylist()[0]
    levels = [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for b, n in zip(row["levels"], row["sizes"])]
    return PerfectHash(levels), np.frombuffer(row["fingerprints"], U64), np.frombuffer(row["first_docs"], np.int64)


def drop_repeated_lines(docs: DataFrame, shortest: int = 10) -> DataFrame:
    """Keep each line that repeats across documents only in the document with the smallest id.

    Returns the columns of ``docs`` with the shortened ``text``, and ``n_lines`` (before) and
    ``n_dropped``. Lines whose key has fewer than ``shortest`` code points stay, and so do
    repeats within the smallest document. A null or empty text is one empty line and becomes
    empty. Rows that repeat an id are one document; rows without id keep all their lines.
    """
    found = stored(repeated_lines(docs, shortest), "repeated-lines")
    shards = found.count() // _SHARD_KEYS + 1
    path = new_run_dir(docs.sparkSession, "line-index")
    (
        found.withColumn("shard", F.pmod("line", F.lit(shards)))
        .groupBy("shard")
        .applyInPandas(_build_shard, "shard long, levels array<binary>, sizes array<long>, fingerprints binary, n_docs binary, first_docs binary")
        .write.partitionBy("shard")
        .parquet(path)
    )
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]

    def run(batches):
        for batch in batches:
            for start, texts in slices(batch.column("text"), 16 << 20):
                texts = [(t or "").encode() for t in texts.to_pylist()]
                hashes = [_line_hashes(t, shortest) for t in texts]
                sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
                keys = np.concatenate(hashes)
                rows = batch.slice(start, len(texts))
                ids = rows.column("doc_id")
                owner = np.repeat(ids.fill_null(0).to_numpy(zero_copy_only=False), sizes)
                known = np.repeat(ids.is_valid().to_numpy(zero_copy_only=False), sizes) & (keys != 0)
                home = np.where(known, keys.view(np.int64) % shards, -1)
                drop = np.zeros(len(keys), bool)
                for shard in range(shards):
                    here = np.flatnonzero(home == shard)
                    if not len(here) or (index := _read_shard(path, shard)) is None:
                        continue
                    slots = index[0].slots(keys[here])
                    same = (slots >= 0) & (index[1][slots] == keys[here])
                    drop[here] = same & (index[2][slots] != owner[here])
                ends = np.cumsum(sizes)
                dropped = np.diff(np.concatenate([[0], np.cumsum(drop)])[np.concatenate([[0], ends])])
                kept = [
                    b"\n".join([line for line, gone in zip(t.split(b"\n"), drop[end - n : end]) if not gone]) if k else t
                    for t, end, n, k in zip(texts, ends, sizes, dropped)
                ]
                text = pa.array(kept, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), text, pa.array(sizes), pa.array(dropped)], [*others, "text", "n_lines", "n_dropped"])

    return docs.select(*others, "text").mapInArrow(run, schema_with(docs, others, "text string, n_lines long, n_dropped long"))
