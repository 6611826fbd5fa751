"""Aligning the tokens of two tokenizers on the bytes of their texts.

Tokenizer A is a byte-level ``tokenizers`` definition, B a ``sentencepiece`` model. Each tokenizer's
tokens form a sparse matrix, one row for each token and one column for each byte, which holds a one
where the token covers the byte. The product of A's matrix with the transposed one of B has an
entry for each pair of tokens that overlap: the number of bytes that they share. Offsets where a
token of A and one of B end together cut the tokens into groups; the product of the two
token-by-group matrices has an entry for each pair of tokens in the same group.

Both tokenizers cut texts at single spaces first, so whole texts are aligned from the alignments of
their words, which each worker computes once and remembers (see ``tokens``).
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiscope.llm.shingles import slices
from sentiscope.llm.stages import looked_up, stored
from sentiscope.llm.tokens import PieceMemo, WordEncoder, cut_pieces, gathered

_EXPANDED = 1 << 20
_EMPTY, _SPACE = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_overlaps", "n_shared")


class Csr(NamedTuple):
    """A sparse matrix of ones by rows: row i has the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def transposed(self, width: int) -> Csr:
        """The matrix of ``width`` columns with rows and columns exchanged."""
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=width))])
        return Csr(starts, rows[np.argsort(self.columns, kind="stable")])


def product(one: Csr, other: Csr):
    """Gustavson's product: rows of ``other`` added up for each row of ``one``.

    Yields arrays of rows, columns and values of the entries that aren't zero, by row and column, for
    some rows at a time, so that memory stays bounded.
    """
    sizes = np.diff(other.starts)[one.columns]
    before = np.concatenate([[0], np.cumsum(sizes)])
    width = int(other.columns.max()) + 1 if len(other.columns) else 1
    start, end = 0, len(one.starts) - 1
    while start < end:
        limit = before[one.starts[start]] + _EXPANDED
        stop = max(start + 1, int(np.searchsorted(before[one.starts], limit, "right")) - 1)
        part = slice(one.starts[start], one.starts[stop])
        count, first = sizes[part], before[part.start]
        place = np.arange(before[part.stop] - first) - np.repeat(before[part] - first, count)
        columns = other.columns[np.repeat(other.starts[one.columns[part]], count) + place]
        rows = np.repeat(np.repeat(np.arange(start, stop), np.diff(one.starts[start : stop + 1])), count)
        entries, values = np.unique(rows * width + columns, return_counts=True)
        yield entries // width, entries % width, values
        start = stop


def _byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it is printable, else
    the next one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Aligns pieces of text that start with a space, as ``cut_pieces`` gives them."""

    def __init__(self, definition: str, model: bytes):
        self._a = WordEncoder(definition, plain=True)
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        characters = _byte_characters()
        entries = self._a.vocabulary()
        a = [bytes(characters.get(c, 0) for c in entries.get(k, "")) for k in range(max(entries) + 1)]
        b = [self._b.id_to_piece(k) for k in range(self._b.vocab_size())]
        b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(b)]
        self._bytes = [pa.array(values, pa.large_binary()) for values in (a, b)]
        self._lengths = [np.array(list(map(len, values))) for values in (a, b)]
        # Every id with each sign that may follow it.
        self._texts = pa.array([f"{k}{sign}".encode() for n, end in ((len(a), "|"), (len(b), ";")) for sign in ("," + end) for k in range(n)], pa.large_binary())
        self.pieces = PieceMemo(self._aligned, 100_000)

    def _ids(self, pieces: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both tokenizers, and where each piece's ids start."""
        a = self._a.encode_pieces(pieces)
        a_ids = np.frombuffer(b"".join(a), np.uint32).astype(np.int64)
        # The model puts a space before a text. A piece that starts with a line break gets it as a token of its own.
        own = [piece[piece.startswith(b" ") :].decode() for piece in pieces]
        b = [ids[1:] if piece[:1] == b"\n" else ids for piece, ids in zip(pieces, self._b.encode(own, num_threads=1))]
        b_ids = np.array([k for ids in b for k in ids], np.int64)
        return [(a_ids, np.cumsum([0, *(len(x) // 4 for x in a)])), (b_ids, np.cumsum([0, *map(len, b)]))]

    def _same_bytes(self, pieces: list[bytes], tokens: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Whether the joined bytes of both tokenizers' tokens are those of each piece."""
        same = np.ones(len(pieces), bool)
        for (ids, firsts), values in zip(tokens, self._bytes):
            raw, offsets = gathered(values, pa.array(ids), firsts)
            raw, offsets = raw.tobytes(), offsets.tolist()
            same &= [raw[a:b] == piece for a, b, piece in zip(offsets, offsets[1:], pieces)]
        return same

    def _aligned(self, pieces: list[bytes]) -> list[tuple[bytes, bytes, bytes] | None]:
        """For each piece its ``COUNTS``, groups as text, and links; None if its bytes are not kept."""
        tokens = self._ids(pieces)
        same = self._same_bytes(pieces, tokens)
        if not same.all():
            kept = iter(self._aligned([piece for piece, ok in zip(pieces, same) if ok]) if same.any() else [])
            return [next(kept) if ok else None for ok in same]
        (a_ids, a_firsts), (b_ids, b_firsts) = tokens
        a_ends, b_ends = (np.cumsum(lengths[ids]) for lengths, ids in zip(self._lengths, (a_ids, b_ids)))
        covered = [Csr(np.concatenate([[0], ends]), np.arange(ends[-1])) for ends in (a_ends, b_ends)]
        common = np.intersect1d(a_ends, b_ends)
        a_groups, b_groups = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        grouped = [Csr(np.arange(len(g) + 1), g) for g in (a_groups, b_groups)]

        counts = np.zeros((len(pieces), len(COUNTS)), np.int64)
        counts[:, 0], counts[:, 1] = np.diff(a_firsts), np.diff(b_firsts)
        counts[:, 2] = np.diff(np.searchsorted(common, np.concatenate([[0], np.cumsum(list(map(len, pieces)))]), "right"))
        links, link_pieces = [], []
        for a, b, _ in product(covered[0], covered[1].transposed(int(a_ends[-1]))):
            piece = np.searchsorted(a_firsts, a, "right") - 1
            counts[:, 4] += np.bincount(piece, minlength=len(pieces))
            together = a_ends[a] == b_ends[b]
            links.append(a_ids[a[together]] << 32 | b_ids[b[together]])
            link_pieces.append(piece[together])
        counts[:, 3] = np.bincount(np.concatenate(link_pieces), minlength=len(pieces))
        for a, _, _ in product(grouped[0], grouped[1].transposed(len(common))):
            counts[:, 5] += np.bincount(np.searchsorted(a_firsts, a, "right") - 1, minlength=len(pieces))

        # All tokens by group, those of A first; the last of each kind in a group has another sign after it.
        n_a, n_b = map(len, self._lengths)
        signs = [np.append(np.diff(g) > 0, True) for g in (a_groups, b_groups)]
        texts = np.concatenate([a_ids + n_a * signs[0], 2 * n_a + b_ids + n_b * signs[1]])
        order = np.argsort(np.concatenate([2 * a_groups, 2 * b_groups + 1]), kind="stable")
        raw, offsets = gathered(self._texts, pa.array(texts[order]), a_firsts + b_firsts)
        groups, link_data = raw.tobytes(), np.concatenate(links).tobytes()
        ends = np.cumsum(counts[:, 3]) * 8
        return [
            (row.tobytes(), groups[a:b], link_data[end - 8 * row[3] : end])
            for row, a, b, end in zip(counts, offsets.tolist(), offsets[1:].tolist(), ends.tolist())
        ]


@lru_cache(1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def align_tokens(docs: DataFrame, definition: str, model: bytes, checksums: bool = False) -> DataFrame:
    """The aligned tokens of every text, with a space before it.

    Returns one row per input row: ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links``,
    the pairs of tokens that end together; ``n_overlaps``, those that share a byte; ``n_shared``,
    those in the same group; ``groups`` as text like ``a1,a2|b1;a3|b2,b3`` or, with ``checksums``, its
    SHA-256 as ``groups_sha256``; and ``links``, for each link A's id times 2**32 plus B's id.

    A text has no tokens if it is null or empty, or if the tokens of one tokenizer don't have its
    bytes: all numbers are 0, and the others are empty. Strings of special tokens are plain text.
    """

    def run(batches):
        align = _aligner(definition, model)
        for batch in batches:
            for start, texts in slices(batch.column("text"), 1 << 20):
                filled = pc.fill_null(texts.cast(pa.large_string()), "")
                pieces, numbers, firsts = cut_pieces(pc.binary_join_element_wise(_EMPTY, filled, _SPACE))
                found = align.pieces(pieces)
                bad = np.array([value is None for value in found], np.int64)[numbers.to_numpy()]
                usable = (np.diff(np.concatenate([[0], np.cumsum(bad)])[firsts]) == 0) & (pc.binary_length(filled).to_numpy() > 0)
                found = [value or (bytes(8 * len(COUNTS)), b"", b"") for value in found]
                counts, groups, links = (gathered([value[k] for value in found], numbers, firsts) for k in range(3))
                rows = np.frombuffer(counts[0], np.int64).reshape(-1, len(COUNTS))
                sums = np.concatenate([np.zeros((1, len(COUNTS)), np.int64), np.cumsum(rows, 0)])
                sums = np.diff(sums[firsts], axis=0) * usable[:, None]
                raw = memoryview(np.ascontiguousarray(groups[0]))
                own = [raw[a : b - 1] if ok else b"" for a, b, ok in zip(groups[1].tolist(), groups[1][1:].tolist(), usable)]
                own = [hashlib.sha256(x).hexdigest() if len(x) else "" for x in own] if checksums else [bytes(x).decode() for x in own]
                lists = pa.ListArray.from_arrays(pa.array((links[1] // 8).astype(np.int32)), pa.array(np.frombuffer(links[0], np.int64)))
                lists = pc.if_else(pa.array(usable), lists, pa.scalar([], lists.type))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), *map(pa.array, sums.T), pa.array(own, pa.string()), lists],
                    ["doc_id", *COUNTS, "groups_sha256" if checksums else "groups", "links"],
                )

    schema = f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, {'groups_sha256' if checksums else 'groups'} string, links array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by how common they are among those of all rows.

    A pair of ids counts as often as it is linked anywhere. Adds ``count_sum``, the sum of these
    counts over a row's links, and ``n_best``, its links whose count is the highest of their B id.
    """
    aligned = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-tokens")
    links = aligned.select("_row", F.explode("links").alias("link"))
    pairs = stored(links.groupBy("link").agg(F.count("*").alias("n")), "token-pairs")
    b_id = F.col("link").bitwiseAND(F.lit((1 << 32) - 1)).alias("b_id")
    best = pairs.groupBy(b_id).agg(F.max("n").alias("most"))  # at most one row for each of B's ids
    pairs = pairs.withColumn("b_id", b_id).join(F.broadcast(best), "b_id").select("link", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    scores = looked_up(links, stored(pairs, "scored-pairs"), "link")
    scores = scores.groupBy("_row").agg(F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))
    return aligned.drop("links").join(scores, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
