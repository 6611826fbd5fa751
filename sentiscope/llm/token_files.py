"""Token files: all documents' ids in compact binary files, in ascending order of ``doc_id``.

A file holds chunks of documents. A chunk is four little-endian 32-bit integers (the magic
number, its documents, its blocks, and the CRC-32 of the tables that follow), a table of the
documents (id as 64-bit, number of tokens as 32-bit integers), a table of the blocks (ids,
checksum and code length, 32 bits each) and the blocks' codes, as ``token_coder`` makes them.

Tasks write the files straight to the folder with pyarrow's file systems, each attempt under a
name of its own. Only the files of attempts that succeeded are listed in the result.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from sentiscope.llm.shingles import slices
from sentiscope.llm.stages import stored
from sentiscope.llm.token_coder import MAX_ID, decode, encode
from sentiscope.llm.tokens import encoder

MAGIC = 0x314B4F54
_CHUNK_IDS = 2_000_000


def _file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if path.startswith("/"):
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(path)


def chunk_bytes(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One chunk with the given documents, their numbers of tokens, and all their tokens."""
    blocks = encode(ids)
    tables = doc_ids.astype("<i8").tobytes() + counts.astype("<u4").tobytes()
    tables += np.array([(n, crc, len(code)) for n, crc, code in blocks], "<u4").tobytes()
    head = np.array([MAGIC, len(doc_ids), len(blocks), zlib.crc32(tables)], "<u4").tobytes()
    return b"".join([head, tables, *(code for *_, code in blocks)])


def read_chunks(file):
    """Each chunk's document ids, numbers of tokens, and tokens; ``ValueError`` if damaged."""
    while head := file.read(16):
        magic, docs, blocks, crc = np.frombuffer(head, "<u4").tolist()
        tables = file.read(12 * (docs + blocks))
        if magic != MAGIC or zlib.crc32(tables) != crc:
            raise ValueError("not a token file, or damaged")
        sizes = np.frombuffer(tables, "<u4", offset=12 * docs).reshape(-1, 3).tolist()
        ids = decode([(n, check, file.read(length)) for n, check, length in sizes])
        yield np.frombuffer(tables, "<i8", docs), np.frombuffer(tables, "<u4", docs, 8 * docs), ids


def write_token_files(docs: DataFrame, definition: str, end_id: int, folder: str) -> DataFrame:
    """Write all texts' ids, ``end_id`` after each document, and list the files in order.

    ``docs`` has ``doc_id`` and ``text``; rows without id are left out, a null text is empty, and
    rows that repeat an id follow each other. Returns one row per file: ``path``, ``first_doc``,
    ``docs`` and ``tokens``. Ids must be at most 65,535. An empty table writes no files.
    """
    def run(batches):
        files, root = _file_system(folder)
        name, first, docs_written, tokens = f"{uuid.uuid4().hex}.tokens", None, 0, 0
        files.create_dir(root)
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def write() -> None:
            nonlocal waiting, docs_written, tokens
            doc_ids, counts, ids = map(np.concatenate, zip(*waiting))
            if ids.max() > MAX_ID:
                raise ValueError(f"token ids above {MAX_ID} don't fit this format")
            waiting = []
            out.write(chunk_bytes(doc_ids, counts, ids))
            docs_written, tokens = docs_written + len(doc_ids), tokens + len(ids)

        out = None
        encode_texts = encoder(definition).ids_of
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                out = out or files.open_output_stream(f"{root}/{name}")
                doc_ids = batch.column("doc_id").slice(start, len(texts)).to_numpy()
                first = int(doc_ids[0]) if first is None else first
                ids, offsets = encode_texts(texts)
                waiting.append((doc_ids, np.diff(offsets) + 1, np.insert(ids, offsets[1:], end_id)))
                if sum(len(ids) for *_, ids in waiting) >= _CHUNK_IDS:
                    write()
        if out:
            if waiting:
                write()
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "first_doc": first, "docs": docs_written, "tokens": tokens}])

    rows = docs.select("doc_id", "text").where("doc_id is not null")
    ordered = rows.repartitionByRange(max(rows.rdd.getNumPartitions(), 1), "doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(run, "path string, first_doc long, docs long, tokens long"), "token-files").orderBy("first_doc")


def read_token_files(spark: SparkSession, files: DataFrame, checksums: bool = False) -> DataFrame:
    """The documents in the files that ``write_token_files`` listed.

    Returns ``doc_id``, ``start`` (the number of tokens of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit) or, with ``checksums``, their CRC-32 as ``ids_crc32``
    instead.
    """
    listed = sorted(files.select("first_doc", "path", "tokens").collect())
    starts = np.cumsum([0, *(row.tokens for row in listed)]).tolist()
    rows = [(row.path, start) for row, start in zip(listed, starts)]

    def run(batches):
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = _file_system(path)
                with system.open_input_stream(name) as file:
                    for doc_ids, counts, ids in read_chunks(file):
                        ends = np.cumsum(counts, dtype=np.int64)
                        data = memoryview(ids.astype("<u4").tobytes())
                        own = [data[4 * (b - n) : 4 * b] for b, n in zip(ends.tolist(), counts.tolist())]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids), pa.array(start + ends - counts), pa.array(counts.astype(np.int64)), pa.array(map(zlib.crc32, own), pa.int64()) if checksums else pa.array(own, pa.binary())],
                            ["doc_id", "start", "n_tokens", "ids_crc32" if checksums else "ids"],
                        )
                        start += int(ends[-1])

    paths = spark.createDataFrame(rows, "path string, start long").repartition(max(len(rows), 1))
    last = "ids_crc32 long" if checksums else "ids binary"
    return paths.mapInArrow(run, f"doc_id long, start long, n_tokens long, {last}")
